"""The order extracts through time: versions, differences and open orders per date."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.dedup import earliest_extracted, latest_version
from daybook.plans.specs import read_table
from daybook.plans.warehouse import as_date
from daybook.session import new_workspace, path_join

KEY_COLUMNS = ["order_id", "execution_date", "extracted_at"]


def day_versions(snapshots: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per order and extract date, the earliest extracted row (with ``cols`` only, when given)."""
    return earliest_extracted(snapshots, ["order_id", "execution_date"], cols=cols)


def order_change_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every version of each order with its validity dates, written as the history table.

    A new version starts at an order's first extract date and at every date
    whose day version differs from the previous date's in a data column (null
    equal to null). Rows are partitioned by order_id only once.
    """
    snapshots = read_table(spark, folder, "order_snapshots")
    data_cols = [c for c in snapshots.columns if c not in KEY_COLUMNS]
    day = day_versions(snapshots)
    w = Window.partitionBy("order_id").orderBy("execution_date")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in data_cols])
    starts = day.withColumn("_new", F.lag("execution_date").over(w).isNull() | ~same).where("_new")
    history = starts.select(
        "order_id", F.col("execution_date").alias("valid_from"),
        F.lead("execution_date").over(w).alias("valid_to"),
        "customer_id", "order_date", "shipped_date", "ship_via", "freight")
    history = history.select("order_id", "valid_from", "valid_to",
                             F.col("valid_to").isNull().alias("is_current"),
                             "customer_id", "order_date", "shipped_date", "ship_via", "freight")
    target = target or path_join(new_workspace(spark, "history"), "order_history")
    history.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def state_at(snapshots: DataFrame, as_of: dt.date, cols: list[str]) -> DataFrame:
    """Per order extracted by ``as_of``: its row from the latest such date, earliest extracted."""
    return latest_version(snapshots.where(F.col("execution_date") <= F.lit(as_of)), cols=cols)


def extract_diff(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Orders inserted or updated in the warehouse state between two extract dates."""
    snapshots = read_table(spark, folder, "order_snapshots")
    if end is None or start is None:
        last_two = (snapshots.select("execution_date").distinct()
                    .orderBy(F.col("execution_date").desc()).limit(2).collect())
        end = end if end is not None else last_two[0][0]
        start = start if start is not None else last_two[-1][0]
    start, end = as_date(start), as_date(end)
    cols = ["customer_id", "order_date", "shipped_date"]
    a = state_at(snapshots, start, cols).select("order_id", *[F.col(c).alias(f"_a_{c}") for c in cols])
    b = state_at(snapshots, end, cols).select("order_id", *cols)
    same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_a_{c}")) for c in cols])
    joined = b.join(a.withColumn("_in_a", F.lit(True)), "order_id", "left")
    change = F.when(F.col("_in_a").isNull(), F.lit("inserted")).when(~same, F.lit("updated"))
    return joined.select("order_id", change.alias("change")).where(F.col("change").isNotNull())


def open_orders_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract date X: orders known by X, those unshipped at X, and those also past due at X.

    Each day version is in force from its date until the order's next extract
    date. It adds +1 to a count from the first date it counts until it stops
    counting, so the counts per date are running sums of small per-date event
    tables, without expanding orders over dates.
    """
    snapshots = read_table(spark, folder, "order_snapshots")
    day = day_versions(snapshots, ["required_date", "shipped_date"]).select(
        "order_id", "execution_date", "shipped_date", "required_date")
    w = Window.partitionBy("order_id").orderBy("execution_date")
    v = day.select("order_id", F.col("execution_date").alias("_from"),
                   F.lead("execution_date").over(w).alias("_to"),
                   F.min("execution_date").over(Window.partitionBy("order_id")).alias("_first"),
                   "shipped_date", "required_date")
    open_v = v.where(F.col("shipped_date").isNull())
    overdue_from = F.greatest(F.col("_from"), F.date_add("required_date", 1))
    events = (v.where(F.col("_from") == F.col("_first")).select(F.col("_from").alias("d"), F.lit(1).alias("o"),
                                                               F.lit(0).alias("u"), F.lit(0).alias("p"))
              .unionByName(open_v.select(F.col("_from").alias("d"), F.lit(0).alias("o"), F.lit(1).alias("u"),
                                         F.lit(0).alias("p")))
              .unionByName(open_v.where(F.col("_to").isNotNull()).select(
                  F.col("_to").alias("d"), F.lit(0).alias("o"), F.lit(-1).alias("u"), F.lit(0).alias("p")))
              .unionByName(open_v.where(F.col("required_date").isNotNull()
                                        & (F.col("_to").isNull() | (overdue_from < F.col("_to")))).select(
                  overdue_from.alias("d"), F.lit(0).alias("o"), F.lit(0).alias("u"), F.lit(1).alias("p")))
              .unionByName(open_v.where(F.col("required_date").isNotNull() & F.col("_to").isNotNull()
                                        & (overdue_from < F.col("_to"))).select(
                  F.col("_to").alias("d"), F.lit(0).alias("o"), F.lit(0).alias("u"), F.lit(-1).alias("p"))))
    per_day = events.groupBy("d").agg(F.sum("o").alias("o"), F.sum("u").alias("u"), F.sum("p").alias("p"))
    dates = snapshots.select(F.col("execution_date").alias("d")).distinct().withColumn("_x", F.lit(True))
    timeline = per_day.join(dates, "d", "full").fillna(0, ["o", "u", "p"])
    upto = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    return (timeline.select("d", "_x", F.sum("o").over(upto).alias("orders"),
                            F.sum("u").over(upto).alias("open_orders"),
                            F.sum("p").over(upto).alias("overdue_orders"))
            .where(F.col("_x")).select(F.col("d").alias("execution_date"),
                                       F.col("orders").cast("long"), F.col("open_orders").cast("long"),
                                       F.col("overdue_orders").cast("long")))
