"""Dated Parquet snapshots: each table has the rows of every logical date as they were then.

Layout: ``<root>/<table>/write=<unique>/execution_date=YYYY-MM-DD/part-*.parquet``. Every write
goes to new folders; a ``FolderList`` then names those that make up each date. So a rerun
replaces the date's snapshot for every reader without deleting what an earlier run wrote, and
a write that died half way is never read. An empty content still writes a schema-only file, so
the columns survive.

A date may consist of several parts, such as the micro-batches of a stream. Writing a part
again replaces that part alone.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.session import path_join
from daybook.sources import fs
from daybook.sources.folders import FolderList


class MissingSnapshot(RuntimeError):
    """A load asked for a snapshot date that was never written."""


def _date_text(logical_date) -> str:
    if isinstance(logical_date, (dt.date, dt.datetime)):
        return logical_date.strftime("%Y-%m-%d")
    return str(logical_date)


def _new_write(root: str, table: str) -> str:
    return path_join(root, table, f"write={uuid.uuid4().hex}")


def _date_of(part: str) -> str:
    return part.split("/", 1)[0]


def write_snapshot(df: DataFrame, root: str, table: str, logical_date,
                   count_rows: bool = True) -> int | None:
    """Write ``df`` as the snapshot of ``table`` for ``logical_date``; it replaces that date only.

    Returns the number of rows written, measured on the write itself with an
    observation, so the data is not scanned twice.
    """
    from pyspark.sql import Observation

    date = _date_text(logical_date)
    target = path_join(_new_write(root, table), f"execution_date={date}")
    obs = Observation(f"rows_{table}")
    rows = df.observe(obs, F.count(F.lit(1)).alias("rows")) if count_rows else df
    rows.write.parquet(target)
    _replace_dates(df.sparkSession, root, table, [date], {date: target})
    return int(obs.get["rows"]) if count_rows else None


def write_part(rows: DataFrame, root: str, table: str, part: str) -> None:
    """Add rows, each under its ``execution_date``, as one part of the dates' snapshots.

    Writing the same part again, as a stream does with a batch that was cut off, replaces its rows.
    """
    folders = _written_dates(rows, root, table)
    parts = FolderList(rows.sparkSession, path_join(root, table))
    gone = {name: None for name in parts.read() if name.endswith(f"/{part}")}
    parts.replace(gone | {f"{date}/{part}": folder for date, folder in folders.items()})


def rewrite_dates(rows: DataFrame, root: str, table: str, dates: list) -> None:
    """Replace the snapshots of exactly these dates by ``rows``, each under its ``execution_date``, all at once."""
    folders = _written_dates(rows, root, table)
    _replace_dates(rows.sparkSession, root, table, [_date_text(d) for d in dates], folders)


def _written_dates(rows: DataFrame, root: str, table: str) -> dict[str, str]:
    target = _new_write(root, table)
    rows.write.partitionBy("execution_date").parquet(target)
    return {name.split("=", 1)[1]: path_join(target, name) for name in fs.list_subdirs(rows.sparkSession, target)}


def _replace_dates(spark: SparkSession, root: str, table: str, dates: list[str], folders: dict[str, str]) -> None:
    parts = FolderList(spark, path_join(root, table))
    gone = {name: None for name in parts.read() if _date_of(name) in dates}
    parts.replace(gone | folders)


def snapshot_folders(spark: SparkSession, root: str, table: str) -> dict[str, list[str]]:
    """The current folders of each date with a snapshot."""
    out: dict[str, list[str]] = {}
    for name, folder in sorted(FolderList(spark, path_join(root, table)).read().items()):
        if folder:
            out.setdefault(_date_of(name), []).append(folder)
    return out


def read_snapshot(spark: SparkSession, root: str, table: str, logical_date,
                  schema: T.StructType | None = None, with_position: bool = False) -> DataFrame:
    """One table's snapshot for one date; raises ``MissingSnapshot`` when absent."""
    folders = snapshot_folders(spark, root, table).get(_date_text(logical_date))
    if not folders:
        raise MissingSnapshot(f"no snapshot of {table} for {_date_text(logical_date)}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*folders)
    if with_position:
        df = df.select("*", F.col("_metadata.file_path").alias("_src_file"),
                       F.col("_metadata.row_index").alias("_src_row"))
    return df


def read_snapshots(spark: SparkSession, root: str, table: str, schema: T.StructType,
                   dates: list | None = None) -> DataFrame:
    """All dates of one table, or the given ones, with ``execution_date``, as one scan.

    A filter on ``execution_date`` prunes whole dates.
    """
    wanted = None if dates is None else {_date_text(d) for d in dates}
    paths = [f for date, folders in snapshot_folders(spark, root, table).items()
             if wanted is None or date in wanted for f in folders]
    fields = [f for f in schema.fields if f.name != "execution_date"]
    full = T.StructType([*fields, T.StructField("execution_date", T.DateType()), T.StructField("write", T.StringType())])
    if not paths:
        return spark.createDataFrame([], full).drop("write")
    return spark.read.schema(full).option("basePath", path_join(root, table)).parquet(*paths).drop("write")
