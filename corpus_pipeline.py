"""A corpus from raw documents to token ids: language, near-duplicates, benchmarks, secrets, encoding.

Each stage takes (spark, docs, folder) and returns the documents that go on, with the
columns of ``documents``; the last returns the token ids. ``folder`` holds the tables.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import byte_bpe, decontamination, language, near_duplicates, secret_scan
from daybook.session import new_workspace


READ = {"doc_id", "text", "lang", "n_chars"}


def among_own_columns(stage):
    """Rename, for the time of a stage, all columns that it doesn't read.

    None of them then gives way to a column that the stage adds for its own use.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        aside = {c: f"kept_{k}" for k, c in enumerate(docs.columns) if c not in READ}
        out = stage(spark, docs.withColumnsRenamed(aside), folder)
        return out.withColumnsRenamed({new: c for c, new in aside.items()})

    return run


@among_own_columns
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the models recognise; texts without letters go, too."""
    return language.identify(docs, language.fit(docs)).where("NOT rejected").select(docs.columns)


@among_own_columns
def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_of_each(docs).select(docs.columns)


@among_own_columns
def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without the passages that it shares with the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return measured(decontamination.without_items(docs, benchmark), docs.columns)


@among_own_columns
def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with a mask in place of each secret."""
    found = secret_scan.find_secrets(docs, secret_scan.fit(secret_scan.labelled_strings(docs)))
    return measured(secret_scan.redact(found), docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and whether decoding them restores its text."""
    return byte_bpe.encode_and_verify(docs, byte_bpe.default_vocabulary(), ["doc_id"])


def measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` as the texts now are."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
