"""Small tables built by the tests, with the layouts of the real ones."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("execution_date", T.DateType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("employee_id", T.ShortType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("required_date", T.DateType()),
    T.StructField("shipped_date", T.DateType()),
    T.StructField("ship_via", T.ShortType()),
    T.StructField("freight", T.FloatType()),
    T.StructField("ship_name", T.StringType()),
    T.StructField("ship_address", T.StringType()),
    T.StructField("ship_city", T.StringType()),
    T.StructField("ship_region", T.StringType()),
    T.StructField("ship_postal_code", T.StringType()),
    T.StructField("ship_country", T.StringType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("execution_date", T.DateType()),
])


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n - 1)


def order(order_id, execution_day, customer="C1", shipped=None, minute=0, order_date=None, required=None):
    """One extract row; the order placed on ``order_date`` (default: the extract day)."""
    d = day(execution_day)
    return (order_id, d, dt.datetime.combine(d + dt.timedelta(days=1), dt.time(2, minute)), customer, 1,
            order_date or d, required or d + dt.timedelta(days=30), shipped, 1, 10.0,
            "Ship", "1 Road", "Town", None, "1000", "Land")


def snapshots(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def write_tables(spark, folder: str, **tables) -> str:
    """Write DataFrames as ``<folder>/<name>.parquet``, the layout the jobs read."""
    os.makedirs(folder, exist_ok=True)
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
