"""Thinning out old order extracts, so that the warehouse can still be rebuilt for every later date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.plans.specs import read_table
from daybook.plans.warehouse import as_date
from daybook.session import new_workspace
from daybook.sources.snapshots import read_snapshots, rewrite_dates, snapshot_folders, write_part


def needed(extracts: DataFrame) -> DataFrame:
    """``extracts`` with ``_needed``: whether a row may still decide what a later load stores.

    Of each order these are the rows of its last date with the earliest extraction time
    there; rows that tie all count, since a load may take any of them.
    """
    order = Window.partitionBy("order_id").orderBy(F.col("execution_date").desc(), F.col("extracted_at").asc())
    return extracts.withColumn("_needed", F.rank().over(order) == 1)


def prune_extracts(spark: SparkSession, root: str, schema, cutoff: dt.date, table: str = "order_snapshots") -> list:
    """Drop the rows before ``cutoff`` that later orders loads don't need; returns the rewritten dates.

    All dates that lose rows are replaced in one step: a run that stops before it leaves every
    date as it was. Dates from the cutoff on, and older ones that lose nothing, keep their files.
    """
    old = [d for d in snapshot_folders(spark, root, table) if d < cutoff.isoformat()]
    if not old:
        return []
    marked = needed(read_snapshots(spark, root, table, schema, old))
    dates = [r[0] for r in marked.groupBy("execution_date").agg(F.bool_and("_needed").alias("whole"))
             .where("NOT whole").select("execution_date").collect()]  # one for each day at most
    if dates:
        left = marked.where(F.col("_needed") & F.col("execution_date").isin(dates)).select(*schema.names)
        rewrite_dates(left, root, table, dates)
    return sorted(dates)


def prune_order_extracts(spark: SparkSession, folder: str, cutoff="2024-03-01") -> DataFrame:
    """Store the order extracts by date, prune those before ``cutoff``, and return all that stay."""
    root, extracts = new_workspace(spark, "retention"), read_table(spark, folder, "order_snapshots")
    write_part(extracts.repartition("execution_date"), root, "order_snapshots", "extract")
    prune_extracts(spark, root, extracts.schema, as_date(cutoff))
    return read_snapshots(spark, root, "order_snapshots", extracts.schema).select(*extracts.columns)
