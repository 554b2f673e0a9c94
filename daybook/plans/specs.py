"""Table layouts of the source database, the feed and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.session import path_join

# The source database's tables, each with its primary key column.
SOURCE_KEYS = {
    "categories": "category_id",
    "shippers": "shipper_id",
    "suppliers": "supplier_id",
    "employees": "employee_id",
    "products": "product_id",
    "customers": "customer_id",
}
SOURCE_TABLES = list(SOURCE_KEYS)

# Data columns of the order-line feed, in file order; together they identify a line.
FEED_COLUMNS = ["order_id", "product_id", "unit_price", "quantity", "discount"]

FEED_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
])

# The warehouse's orders table, keyed by order_id; customer_id holds at most 50 characters.
ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("shipped_date", T.DateType()),
])
ORDER_COLUMNS = [f.name for f in ORDERS_SCHEMA.fields]
CUSTOMER_ID_LIMIT = 50

# The warehouse's order-line table; order_detail_id is generated, processed_date defaults to the load day.
LINES_SCHEMA = T.StructType([
    T.StructField("order_detail_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DecimalType(4, 2)),
    T.StructField("processed_date", T.DateType()),
])

# The priced order-line report.
REPORT_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("shipped_date", T.DateType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DecimalType(4, 2)),
    T.StructField("total_amount", T.DecimalType(27, 4)),
])

# The run summary.
SUMMARY_SCHEMA = T.StructType([
    T.StructField("execution_date", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_order_details", T.LongType()),
    T.StructField("execution_timestamp", T.StringType()),
])

# Tasks of the daily job, in the order they run.
DAILY_TASKS = [
    "extract_postgres_data",
    "extract_csv_data",
    "load_orders_to_warehouse",
    "load_order_details_to_warehouse",
    "log_execution_results",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(path_join(folder, f"{name}.parquet"))


def with_position(df: DataFrame) -> DataFrame:
    """Add each row's file and row index, captured at the Parquet scan, for repeatable ordering."""
    return df.select("*", F.col("_metadata.file_path").alias("_src_file"),
                     F.col("_metadata.row_index").alias("_src_row"))


def read_feed(spark: SparkSession, folder: str, name: str = "order_lines") -> DataFrame:
    """The order-line feed with each row's position in its file."""
    return with_position(read_table(spark, folder, name))
