"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.plans.specs import read_table

BLOCK = 200  # products; a task pairs up at most about this many with as many others at a time


def count_pairs(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """Unordered pairs of products, with the number of orders that hold both.

    ``items`` has order_id and product_id, neither null. An order is cut into blocks of its
    products, and each two blocks are paired up apart. So an order of thousands of products is
    spread over many tasks, while an ordinary one is a single block that needs no join.
    """
    distinct = items.select("order_id", "product_id").distinct()
    sized = distinct.withColumn("blocks", F.ceil(F.count("*").over(Window.partitionBy("order_id")) / block))
    blocks = (sized.withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
              .groupBy("order_id", "blocks", "block").agg(F.collect_list("product_id").alias("products")))
    inside = blocks.select(F.col("products").alias("a"), F.col("products").alias("b"))
    large = blocks.where("blocks > 1")
    others = large.select("order_id", F.col("block").alias("other"), F.col("products").alias("b"))
    across = large.join(others, "order_id").where("block < other").select(F.col("products").alias("a"), "b")

    def pairs(both: DataFrame, same: bool) -> DataFrame:
        ones = both.select(F.explode("a").alias("one"), "b").select("one", F.explode("b").alias("two"))
        return ones.where("one < two") if same else ones.select(F.least("one", "two").alias("one"),
                                                                 F.greatest("one", "two").alias("two"))

    return (pairs(inside, True).unionByName(pairs(across, False))
            .groupBy(F.col("one").alias("product_a"), F.col("two").alias("product_b")).agg(F.count("*").alias("orders")))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products with sales lines in the same known order, with the number of such orders."""
    known = read_table(spark, folder, "order_snapshots").select("order_id").distinct()
    items = read_table(spark, folder, "order_lines").where("product_id IS NOT NULL").select("order_id", "product_id")
    return count_pairs(items.distinct().join(known, "order_id", "left_semi"))
