"""Giving the stock of each product to the orders that wait for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.values import to_rounded_int
from daybook.operators.joins import join_dimension
from daybook.plans.sales import current_orders
from daybook.plans.specs import FEED_COLUMNS, read_table

BLOCK_BITS = 16  # orders of one date are summed up in blocks of 65,536 order ids


def demand_before(demand: DataFrame) -> DataFrame:
    """Add ``before``: the units of the same product that earlier orders ask for.

    ``demand`` has product_id, order_date, order_id and ordered, one row for each order and
    product. Earlier is by order_date, nulls last, then by order_id. Blocks of orders are
    summed up first, so that a product in a third of all orders is no single task's work:
    a running total over its blocks, and one inside each block.
    """
    demand = demand.withColumn("block", F.shiftright("order_id", BLOCK_BITS))
    keys = ["product_id", "order_date", "block"]
    date = F.col("order_date").asc_nulls_last()
    earlier = Window.partitionBy("product_id").orderBy(date, "block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys).orderBy("order_id").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (demand.groupBy(*keys).agg(F.sum("ordered").alias("total"))
              .select(*keys, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("blocks_before")))
    both = demand.alias("d").join(blocks.alias("b"), (F.col("d.product_id") == F.col("b.product_id"))
                                  & F.col("d.order_date").eqNullSafe(F.col("b.order_date"))
                                  & (F.col("d.block") == F.col("b.block"))).select("d.*", "blocks_before")
    own = F.coalesce(F.sum("ordered").over(inside), F.lit(0))
    return both.withColumn("before", F.col("blocks_before") + own).drop("block", "blocks_before")


def allocate_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Units that each open order gets of each product, oldest orders first, and whether it is served in full.

    Lines without a product or with less than one unit ask for nothing. A product that is
    unknown, or whose stock is null or negative, has none to give.
    """
    orders = current_orders(read_table(spark, folder, "order_snapshots"), ["order_date", "shipped_date"])
    waiting = orders.where("shipped_date IS NULL").select("order_id", "order_date")
    lines = (read_table(spark, folder, "order_lines").select(*FEED_COLUMNS).distinct()
             .select("order_id", "product_id", to_rounded_int("quantity").alias("units"))
             .where("product_id IS NOT NULL AND units >= 1"))
    demand = (lines.groupBy("order_id", "product_id").agg(F.sum("units").alias("ordered"))
              .join(waiting, "order_id"))
    stock = read_table(spark, folder, "products").select(F.col("product_id").cast("int").alias("product_id"),
                                                         F.col("units_in_stock").cast("long").alias("stock"))
    given = join_dimension(demand_before(demand), stock, "product_id").withColumn(
        "left", F.greatest(F.coalesce("stock", F.lit(0)) - F.col("before"), F.lit(0)))
    given = given.withColumn("allocated", F.least("ordered", "left"))
    complete = F.bool_and(F.col("allocated") == F.col("ordered")).over(Window.partitionBy("order_id"))
    return given.select("order_id", "product_id", "ordered", "allocated", complete.alias("order_complete"))
