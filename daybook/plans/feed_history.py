"""The order-line feed over all dates, from snapshots whose column types differ from date to date.

A date's snapshot is typed from that date's values alone: whole numbers where every value is
one, floats otherwise. No single schema reads such files, so dates with the same types form
one part of the table; each part is read with its own types and then converted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.values import clean_double
from daybook.plans.specs import FEED_COLUMNS, FEED_SCHEMA, read_table
from daybook.session import new_workspace, path_join
from daybook.sources.folders import FolderList
from daybook.sources.snapshots import write_part

WHOLE, FLOAT = "long", "double"
TWO_TO_63 = 2.0 ** 63


def is_whole(column: str) -> Column:
    """Whether a value is there and is a whole number that fits 64 bits."""
    if not isinstance(FEED_SCHEMA[column].dataType, T.DoubleType):
        return F.col(column).isNotNull()
    value = clean_double(column)
    return F.coalesce((value == F.rint(value)) & (value >= -TWO_TO_63) & (value < TWO_TO_63), F.lit(False))


def write_typed_by_date(feed: DataFrame, root: str, table: str) -> None:
    """Write one snapshot for each date, in the types that its own values ask for."""
    kinds = feed.groupBy("execution_date").agg(*[F.bool_and(is_whole(c)).alias(c) for c in FEED_COLUMNS])
    dates: dict[str, list] = {}
    for row in kinds.collect():  # one for each day
        dates.setdefault("-".join(WHOLE if row[c] else FLOAT for c in FEED_COLUMNS), []).append(row.execution_date)
    for part, days in dates.items():  # at most one for each combination of types
        typed = [clean_double(c).alias(c) if kind == FLOAT else F.col(c).cast(kind).alias(c)
                 for c, kind in zip(FEED_COLUMNS, part.split("-"))]
        rows = feed.where(F.col("execution_date").isin(days)).select(*typed, "execution_date")
        write_part(rows.repartition("execution_date"), root, table, part)


def read_typed_by_date(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All dates as one table with the feed's declared types; the files stay as they are."""
    parts: dict[str, list[str]] = {}
    for name, folder in sorted(FolderList(spark, path_join(root, table)).read().items()):
        if folder:
            parts.setdefault(name.split("/", 1)[1], []).append(folder)
    date = T.StructField("execution_date", T.DateType())
    tables = [spark.createDataFrame([], T.StructType([*FEED_SCHEMA.fields, date]))]
    for part, folders in parts.items():
        stored = ", ".join(f"{c} {kind}" for c, kind in zip(FEED_COLUMNS, part.split("-")))
        rows = (spark.read.schema(f"{stored}, execution_date date, write string")
                .option("basePath", path_join(root, table)).parquet(*folders))
        tables.append(rows.select(*[F.col(f.name).cast(f.dataType) for f in FEED_SCHEMA.fields], "execution_date"))
    return reduce(DataFrame.union, tables)


def read_feed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store each date's lines in that date's own types, and read all dates back as one table."""
    root = new_workspace(spark, "feed-history")
    write_typed_by_date(read_table(spark, folder, "order_lines"), root, "order_lines")
    return read_typed_by_date(spark, root, "order_lines")
