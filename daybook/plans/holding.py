"""Order-line loads that hold lines back instead of failing a whole batch.

A line whose values don't fit the warehouse's types is rejected. A line that names an
order not known yet is held, and stored on the date the order first appears. All other
lines are stored on their own date, whatever else their batch holds.

``HoldingLoad.load_date`` is the daily job; ``HoldingLoad.load_all`` gives the same tables
for all dates in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators.joins import join_dimension
from daybook.operators.surrogate import assign_surrogate_keys, buckets_for
from daybook.plans.specs import FEED_COLUMNS, FEED_SCHEMA, LINES_SCHEMA, read_feed, read_table
from daybook.plans.warehouse import POSITION_COLUMNS, convert_lines, date_text, line_order
from daybook.session import new_workspace, path_join
from daybook.sources.tables import LoadTable

STORED_SCHEMA = T.StructType([*LINES_SCHEMA.fields[:-1], T.StructField("delivered_date", T.DateType()),
                              T.StructField("loaded_date", T.DateType())])
# Rejected and held lines keep the values of the feed.
FEED_ROWS = T.StructType([*FEED_SCHEMA.fields, T.StructField("delivered_date", T.DateType())])


def checked(feed: DataFrame) -> DataFrame:
    """Feed rows as delivered (``raw``) beside their converted values, and whether those fit."""
    raw = F.struct(*FEED_COLUMNS, F.col("execution_date").alias("delivered_date")).alias("raw")
    return convert_lines(feed.withColumn("raw", raw), keep=["raw", "execution_date", *POSITION_COLUMNS])


def first_dates(extracts: DataFrame) -> DataFrame:
    """The date on which each order first appears."""
    return extracts.groupBy("order_id").agg(F.min("execution_date").alias("first_date"))


def with_orders(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join of lines to their orders, in which lines without an order_id take no part."""
    named = join_dimension(rows.where("order_id IS NOT NULL"), orders, "order_id")
    return named.unionByName(rows.where("order_id IS NULL"), allowMissingColumns=True)


class HoldingLoad:
    """The stored, held and rejected lines under one root folder, and the orders known so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.stored = LoadTable(spark, path_join(root, "order_details"), STORED_SCHEMA)
        self.rejected = LoadTable(spark, path_join(root, "rejected_lines"), FEED_ROWS)
        self.held = LoadTable(spark, path_join(root, "held_lines"), FEED_ROWS)  # all that wait, after each date
        self.orders = LoadTable(spark, path_join(root, "known_orders"),
                                T.StructType([T.StructField("order_id", T.LongType())]))

    def load_date(self, extract: DataFrame, feed: DataFrame, logical_date: dt.date) -> None:
        """Load one date: its new orders first, then its lines and the held ones that they release.

        Running the last date again replaces what it stored, since the lines that waited before it are kept.
        """
        date = date_text(logical_date)
        self.orders.write_load(extract.select("order_id").distinct(), date)
        waiting = self.held_lines(date).withColumnRenamed("delivered_date", "execution_date")
        rows = checked(feed.unionByName(waiting, allowMissingColumns=True))
        # Only the orders that these lines name are looked up among the known ones.
        wanted = rows.select("order_id").where("order_id IS NOT NULL").distinct()
        known = join_dimension(self.orders.read(), wanted, "order_id", "left_semi").distinct()
        rows = with_orders(rows, known.withColumn("known", F.lit(True)))
        loaded = F.when(F.col("order_id").isNull() | F.col("known"), F.lit(logical_date))
        self._store(rows.withColumn("loaded_date", loaded), [date], date)

    def held_lines(self, before: str = "9999") -> DataFrame:
        """The lines that still wait, after the last date or the last one before a given date."""
        last = max([d for d in self.held.loads() if d < before], default="")
        return self.held.read(with_load=True).where(F.col("load_id") == last).drop("load_id")

    def load_all(self, extracts: DataFrame, feed: DataFrame) -> None:
        """Load every date of the feed and the extracts, in one pass over both."""
        firsts = first_dates(extracts)
        rows = with_orders(checked(feed), firsts)
        own = F.col("execution_date")
        loaded = F.when(F.col("order_id").isNull(), own).when(F.col("first_date").isNotNull(), F.greatest("first_date", own))
        dates = [date_text(r[0]) for r in feed.select("execution_date").union(extracts.select("execution_date"))
                 .distinct().collect()]  # one for each day
        self.orders.write_loads(firsts.select("order_id", F.col("first_date").alias("load_id")), dates)
        self._store(rows.withColumn("loaded_date", loaded), dates, None)

    def _store(self, rows: DataFrame, loads: list[str], rejected_on: str | None) -> None:
        fits, stored = F.col("_fits"), F.col("loaded_date").isNotNull()
        earlier = self.stored.read(with_load=True).where(~F.col("load_id").isin(loads))
        start = earlier.agg(F.max("order_detail_id")).first()[0] or 0
        good = rows.where(fits & stored).withColumn("delivered_date", F.col("execution_date"))
        most = good.groupBy("loaded_date").count().agg(F.max("count")).first()[0] or 0
        numbered = assign_surrogate_keys(good, "order_detail_id", start, [F.col("delivered_date"), *line_order(good)],
                                         group_col="loaded_date", buckets=buckets_for(most))
        bad = rows.where(~fits).select("raw.*")
        load_id = F.lit(rejected_on) if rejected_on else F.col("delivered_date")
        self.stored.write_loads(numbered.withColumn("load_id", F.col("loaded_date")), loads)
        self.rejected.write_loads(bad.withColumn("load_id", load_id), loads)
        if loads:
            self.held.write_load(rows.where(fits & ~stored).select("raw.*"), max(loads))


def load_lines_with_holding(spark: SparkSession, folder: str) -> DataFrame:
    """The lines stored after the last date, when unfit lines are rejected and early ones held."""
    job = HoldingLoad(spark, new_workspace(spark, "holding"))
    job.load_all(read_table(spark, folder, "order_snapshots"), read_feed(spark, folder))
    return job.stored.read()
