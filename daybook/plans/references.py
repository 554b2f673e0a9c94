"""Loading all source tables with their references enforced.

A row is loaded if every reference of it names a loaded row; a null reference names none
and passes. All other rows are set aside with the column that failed. Tables are loaded
parents first. Employees refer to each other, so for them the rows that must go are found
round by round, from those without a manager's row down; managers in a loop stay together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.dedup import latest_version
from daybook.operators.joins import join_dimension
from daybook.plans.specs import SOURCE_KEYS, read_table
from daybook.session import new_workspace, path_join
from daybook.sources import files

# Each table's references: column and the table it names. Parents come before their children.
REFERENCES = {
    "categories": {},
    "shippers": {},
    "suppliers": {},
    "employees": {"reports_to": "employees"},
    "products": {"category_id": "categories", "supplier_id": "suppliers"},
    "customers": {},
    "orders": {"customer_id": "customers", "employee_id": "employees", "ship_via": "shippers"},
    "order_lines": {"order_id": "orders"},
}
KEYS = SOURCE_KEYS | {"orders": "order_id"}
LOADED, MISSING, SET_ASIDE = "loaded", "missing_parent", "parent_set_aside"
NULL_SHARES = 1000  # rows with a null reference are dealt to so many groups of a join


def parents_within(rows: DataFrame, key: str, reference: str, folder: str) -> DataFrame:
    """Keys of a table that refers to itself, each with whether a row of it can be loaded."""
    spark, ids = rows.sparkSession, rows.select(F.col(key).alias("parent")).distinct()
    left = rows.select(F.col(key).alias("parent"), F.col(reference).alias("above")).distinct()
    size, turn = left.count(), 0
    while True:
        names = left.select(F.col("parent").alias("above")).distinct()
        kept = left.where("above IS NULL").unionByName(left.where("above IS NOT NULL").join(names, "above", "left_semi"))
        kept.write.parquet(path_join(folder, f"turn-{turn}"))
        left = spark.read.parquet(path_join(folder, f"turn-{turn}"))
        before, size, turn = size, left.count(), turn + 1
        if size == before:
            return ids.join(left.select("parent", F.lit(True).alias("there")).distinct(), "parent", "left").select(
                "parent", F.coalesce("there", F.lit(False)).alias("there"))


def judged(rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``outcome`` and ``failed_reference`` to each row.

    ``parents`` has, for each referring column, the keys it may name (``parent``) and whether
    each was loaded (``there``). A reference to no row at all counts before one to a row set aside.
    """
    columns = rows.columns
    for column, keys in parents.items():
        # Rows without the reference would all meet in one task of a large join.
        share = F.when(F.col(column).isNull(), F.pmod(F.xxhash64(*columns), F.lit(NULL_SHARES))).otherwise(F.lit(0))
        keys = keys.select(F.col("parent").alias(column), F.lit(0).cast("long").alias("_share"),
                           F.col("there").alias(f"_{column}"))
        rows = join_dimension(rows.withColumn("_share", share.cast("long")), keys, [column, "_share"]).drop("_share")
    missing = [F.when(F.col(c).isNotNull() & F.col(f"_{c}").isNull(), F.lit(c)) for c in parents]
    aside = [F.when(~F.col(f"_{c}"), F.lit(c)) for c in parents]
    none = F.lit(None).cast("string")
    no_row, no_load = F.coalesce(*missing, none), F.coalesce(*aside, none)
    outcome = F.when(no_row.isNotNull(), MISSING).when(no_load.isNotNull(), SET_ASIDE).otherwise(LOADED)
    return rows.select(*columns, F.coalesce(no_row, no_load).alias("failed_reference"), outcome.alias("outcome"))


class ReferenceLoad:
    """Tables under one root folder: ``<table>/outcome=loaded`` is the warehouse table, its neighbours hold the rest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.schemas = spark, root, {}

    def load(self, table: str, rows: DataFrame) -> None:
        """Judge the rows of one table, whose parents are loaded already, and write them once."""
        parents = {column: parents_within(rows, KEYS[table], column, path_join(self.root, "turns", table))
                   if parent == table else self.keys(parent) for column, parent in REFERENCES[table].items()}
        rows = judged(rows, parents)
        with files.open_together(self.spark, len((LOADED, MISSING, SET_ASIDE))):  # no sort of all rows by outcome
            rows.write.partitionBy("outcome").parquet(path_join(self.root, table))
        self.schemas[table] = rows.schema  # a table without rows has no file that tells it

    def rows(self, table: str) -> DataFrame:
        """All rows of a table with their outcome."""
        return self.spark.read.schema(self.schemas[table]).parquet(path_join(self.root, table))

    def loaded(self, table: str) -> DataFrame:
        """The warehouse table: the rows loaded, as they were read."""
        return self.rows(table).where(F.col("outcome") == LOADED).drop("outcome", "failed_reference")

    def keys(self, table: str) -> DataFrame:
        return self.rows(table).groupBy(F.col(KEYS[table]).alias("parent")).agg(
            F.bool_or(F.col("outcome") == LOADED).alias("there"))

    def summary(self, table: str) -> DataFrame:
        """Rows read, loaded and set aside for either reason."""
        counts = [F.count_if(F.col("outcome") == x).alias(name)
                  for x, name in ((LOADED, "rows_loaded"), (MISSING, "missing_parent"), (SET_ASIDE, "parent_set_aside"))]
        return self.rows(table).agg(F.count("*").alias("rows_read"), *counts).select(F.lit(table).alias("table_name"), "*")


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's latest extracted row, whole.

    The extracts are dealt by order first; else each task would sort all the wide rows it reads.
    """
    return latest_version(read_table(spark, folder, "order_snapshots").repartition("order_id"))


def load_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the eight source tables, orders in their current version, and count what was loaded and set aside."""
    job = ReferenceLoad(spark, new_workspace(spark, "references"))
    for table in REFERENCES:
        job.load(table, current_orders(spark, folder) if table == "orders" else read_table(spark, folder, table))
    return reduce(DataFrame.union, [job.summary(table) for table in REFERENCES])
