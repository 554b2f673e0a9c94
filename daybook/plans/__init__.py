"""The jobs: warehouse loads, the daily run, backfills, audits and reports."""

from importlib import resources


def sql_text(name: str) -> str:
    """The text of ``<name>.sql`` beside the jobs: SQL that states what a job returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
