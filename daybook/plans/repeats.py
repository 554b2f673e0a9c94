"""Orders that a customer may have placed twice by mistake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.text import tidy_upper
from daybook.plans.sales import current_orders
from daybook.plans.specs import read_table


def set_digest(value: Column) -> Column:
    """A checksum of the set of a group's values, given as text; null counts as a value."""
    return F.sha2(F.array_join(F.array_sort(F.collect_set(F.coalesce(value, F.lit("null")))), ","), 256)


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order with checksums of its set of products and of its set of products with quantities."""
    product = F.coalesce(F.col("product_id").cast("string"), F.lit("null"))
    quantity = F.coalesce((F.col("quantity") + F.lit(0.0)).cast("string"), F.lit("null"))  # -0.0 becomes 0.0
    return (lines.where("order_id IS NOT NULL").groupBy("order_id")
            .agg(set_digest(product).alias("products"), set_digest(F.concat_ws(":", product, quantity)).alias("amounts")))


def repeats(orders: DataFrame, days: int) -> DataFrame:
    """Orders whose customer had ordered the same products at most ``days`` before, with the latest such order.

    ``orders`` has order_id, customer, order_date, products and amounts. The latest order
    before another is its neighbour by date and id. Neighbours are sought within stretches of
    dates, to which the last order of the stretch before is added. So a customer who always
    orders the same is spread over many tasks.
    """
    same = ["customer", "products"]
    orders = orders.withColumn("stretch", F.floor(F.unix_date("order_date") / max(days, 1)))
    place = F.struct("order_date", "order_id", "amounts")
    last = (orders.groupBy(*same, "stretch").agg(F.max(place).alias("last"))
            .select(*same, (F.col("stretch") + 1).alias("stretch"), "last.*", F.lit(True).alias("added")))
    rows = orders.withColumn("added", F.lit(False)).unionByName(last, allowMissingColumns=True)
    before = F.lag(place).over(Window.partitionBy(*same, "stretch").orderBy("order_date", "order_id"))
    return (rows.withColumn("earlier", before).where("NOT added AND earlier IS NOT NULL")
            .withColumn("days_between", F.date_diff("order_date", "earlier.order_date")).where(F.col("days_between") <= days))


def repeated_orders(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Orders with the same products as one that the same customer placed at most ``days`` before.

    Customers are the same whatever the case and outer white space of their id.
    """
    orders = (current_orders(read_table(spark, folder, "order_snapshots"), ["customer_id", "order_date"])
              .where("customer_id IS NOT NULL AND order_date IS NOT NULL")
              .select("order_id", "customer_id", "order_date", tidy_upper("customer_id").alias("customer")))
    lines = read_table(spark, folder, "order_lines").select("order_id", "product_id", "quantity")
    return repeats(orders.join(baskets(lines), "order_id"), days).select(
        "order_id", "customer_id", F.col("earlier.order_id").alias("earlier_order_id"), "days_between",
        (F.col("amounts") == F.col("earlier.amounts")).alias("same_quantities"))
