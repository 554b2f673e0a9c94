"""CSV and JSON reads and writes with options that round-trip awkward text.

Spark's CSV writer trims leading and trailing white space by default; both
trims are turned off so padded text survives. Quotes are escaped by doubling,
and multi-line values are read back with ``multiLine``. JSON output keeps null
fields (``ignoreNullFields=false``) so every column appears as a key.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daybook.sources import fs

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# The reader gives a bare empty field this value, which stands for null; a quoted empty one is ''.
READ_NULL = "\0null"
# Each open file takes some memory for its buffers and its compressor.
OPEN_FILES_LIMIT = 200


@contextmanager
def open_together(spark: SparkSession, folders: int):
    """Let a task of a partitioned write keep the files of so many folders open.

    Rows then go to their files in the order they come, without a sort by folder. Past
    ``OPEN_FILES_LIMIT`` folders, Spark sorts the rows of the others.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    # Spark turns to sorting once the limit is reached, not when it is passed.
    spark.conf.set(name, str(min(folders, OPEN_FILES_LIMIT) + 1))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False,
              partition_by: list[str] | None = None) -> None:
    if single_file:
        df = df.coalesce(1)
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             fail_fast: bool = True) -> DataFrame:
    reader = spark.read.options(**{**CSV_OPTIONS, "nullValue": READ_NULL, "emptyValue": ""}).option("multiLine", "true")
    reader = reader.option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False,
               partition_by: list[str] | None = None) -> None:
    """JSON Lines: one object per row, null fields written as null."""
    if single_file:
        df = df.coalesce(1)
    writer = (df.write.mode(mode).option("ignoreNullFields", "false")
              .option("dateFormat", "yyyy-MM-dd"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)


def csv_head(spark: SparkSession, path: str, n: int, schema: T.StructType) -> DataFrame:
    """The first ``n`` data rows of the CSV files under ``path``, in the order of their names.

    Files are opened one after another, only until ``n`` rows are found. The head is small
    by its nature: its rows pass through the driver.
    """
    rows: list = []
    for file in fs.file_paths(spark, path):
        if len(rows) >= n:
            break
        rows += read_csv(spark, file, schema).take(n - len(rows))
    return spark.createDataFrame(rows, schema)
