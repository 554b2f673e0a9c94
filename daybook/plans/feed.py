"""Quality and volume reports on the order-line feed and the order extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.values import sales_amount
from daybook.operators.joins import join_dimension
from daybook.plans.specs import FEED_COLUMNS, read_table

ROWS_PER_TASK = 250_000


def by_order_and_product(feed: DataFrame) -> DataFrame:
    """The feed dealt to tasks by order and product, so many that none gets much over ``ROWS_PER_TASK`` rows.

    Feed lines seldom repeat. To group them as they are read would fill each task's memory
    with nearly all of its rows; dealt like this, equal lines meet in small tasks.
    """
    return feed.repartition(max(1, -(-feed.count() // ROWS_PER_TASK)), "order_id", "product_id")


def duplicate_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed values (five data columns) delivered more than once, with how often and on which dates."""
    feed = by_order_and_product(read_table(spark, folder, "order_lines"))
    return (feed.groupBy(*FEED_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("execution_date").alias("dates"),
                 F.min("execution_date").alias("first_date"),
                 F.max("execution_date").alias("last_date"))
            .where(F.col("copies") > 1))


def first_extracts(snapshots: DataFrame) -> DataFrame:
    """Per order_id, the first date it was extracted."""
    return snapshots.groupBy("order_id").agg(F.min("execution_date").alias("first_extract"))


def late_parent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines delivered before their order was first extracted, per order and delivery date."""
    feed = read_table(spark, folder, "order_lines")
    snapshots = read_table(spark, folder, "order_snapshots")
    per_date = (feed.where(F.col("order_id").isNotNull())
                .groupBy("order_id", F.col("execution_date").alias("line_date"))
                .agg(F.count(F.lit(1)).alias("lines")))
    return (per_date.join(first_extracts(snapshots), "order_id")
            .where(F.col("first_extract") > F.col("line_date"))
            .select("order_id", "line_date", "first_extract",
                    F.datediff("first_extract", "line_date").alias("days_early"), "lines"))


def daily_feed_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery date: rows, distinct lines, orders, null order ids and gross amount.

    Rows are first counted per (date, value); the per-date figures are then
    sums and counts over those groups.
    """
    feed = by_order_and_product(read_table(spark, folder, "order_lines"))
    per_value = feed.groupBy("execution_date", *FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("execution_date").agg(
        F.sum("_n").cast("long").alias("feed_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum(F.when(F.col("order_id").isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("null_order_rows"),
        F.coalesce(F.sum(sales_amount() * F.col("_n")), F.lit(0.0)).alias("gross_amount"))


def price_deviation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (order, product, price) of the feed charged at other than the rounded list price."""
    feed = read_table(spark, folder, "order_lines")
    products = read_table(spark, folder, "products").select(
        F.col("product_id").cast("int").alias("product_id"),
        F.round(F.col("unit_price").cast("double"), 2).alias("list_price"))
    lines = (feed.where(F.col("unit_price").isNotNull() & ~F.isnan("unit_price"))
             .select("order_id", "product_id", "unit_price").distinct())
    joined = join_dimension(lines, products.where(F.col("list_price").isNotNull()), "product_id", "inner")
    fed = F.round("unit_price", 2)
    return (joined.where(fed != F.col("list_price"))
            .select("order_id", "product_id", "unit_price", "list_price",
                    (fed - F.col("list_price")).alias("deviation")))


def run_status_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per logical date: tries, failed tries, tasks that succeeded, whether it finished, last end."""
    runs = read_table(spark, folder, "task_runs")
    return runs.groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("tries"),
        F.count_if(F.col("state") == "failed").alias("failed_tries"),
        F.count_distinct(F.when(F.col("state") == "success", F.col("task_id"))).alias("tasks_succeeded"),
        F.max((F.col("task_id") == "log_execution_results") & (F.col("state") == "success")).alias("finished"),
        F.max("end_ts").alias("last_end_ts"))


def extract_volume_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract date: rows, distinct orders, orders seen for the first time, rows sent twice."""
    snapshots = read_table(spark, folder, "order_snapshots")
    cols = snapshots.columns
    per_row = snapshots.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_date = per_row.groupBy("execution_date").agg(
        F.sum("_n").cast("long").alias("extract_rows"),
        F.count_distinct("order_id").alias("orders"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"))
    new = (first_extracts(snapshots).groupBy(F.col("first_extract").alias("execution_date"))
           .agg(F.count(F.lit(1)).alias("new_orders")))
    return per_date.join(new, "execution_date", "left").select(
        "execution_date", "extract_rows", "orders",
        F.coalesce("new_orders", F.lit(0)).cast("long").alias("new_orders"), "repeated_rows")
