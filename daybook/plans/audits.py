"""Integrity audits of the source tables and the feed, and the quarantine of bad lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.values import fits_decimal, fits_int
from daybook.operators.checks import (
    column_rule_violations,
    decimal_overflow_rule,
    foreign_key_violations as fk_violations,
    int_overflow_rule,
    max_length_rule,
    not_null_rule,
    primary_key_violations as pk_violations,
)
from daybook.plans.feed import first_extracts
from daybook.plans.specs import SOURCE_KEYS, read_table
from daybook.session import new_workspace, path_join

# References between the tables: (child table, child column, parent table, parent column).
REFERENCES = [
    ("products", "category_id", "categories", "category_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("employees", "reports_to", "employees", "employee_id"),
    ("order_snapshots", "customer_id", "customers", "customer_id"),
    ("order_snapshots", "employee_id", "employees", "employee_id"),
    ("order_snapshots", "ship_via", "shippers", "shipper_id"),
    ("order_lines", "order_id", "order_snapshots", "order_id"),
]

# Source column limits: required columns and maximum text lengths in characters.
NOT_NULL = {
    "customers": ["company_name"],
    "suppliers": ["company_name"],
    "products": ["product_name"],
    "employees": ["last_name", "first_name"],
    "categories": ["category_name"],
}
_PARTY_LIMITS = {"company_name": 40, "contact_name": 30, "contact_title": 30, "address": 60,
                 "city": 15, "region": 15, "country": 15, "postal_code": 10, "phone": 24, "fax": 24}
MAX_LENGTH = {
    "categories": {"category_name": 15},
    "customers": _PARTY_LIMITS,
    "suppliers": _PARTY_LIMITS,
    "employees": {"last_name": 20, "first_name": 10, "title": 30},
    "products": {"product_name": 40, "quantity_per_unit": 20},
    "order_snapshots": {"customer_id": 50, "ship_name": 40, "ship_address": 60, "ship_city": 15,
                        "ship_region": 15, "ship_country": 15, "ship_postal_code": 10},
}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated keys of every keyed table; the extracts are keyed by (date, order)."""
    frames = [pk_violations(read_table(spark, folder, t), [k], t) for t, k in SOURCE_KEYS.items()]
    frames.append(pk_violations(read_table(spark, folder, "order_snapshots"),
                                ["execution_date", "order_id"], "order_snapshots"))
    return _union_all(frames)


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Child values with no parent for every declared reference; null children pass."""
    tables = {}

    def table(name):
        if name not in tables:
            tables[name] = read_table(spark, folder, name)
        return tables[name]

    return _union_all([fk_violations(table(c), c, cc, table(p), pc) for c, cc, p, pc in REFERENCES])


def column_limit_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the source's column rules, per table, column and rule."""
    frames = []
    for table in sorted(set(NOT_NULL) | set(MAX_LENGTH)):
        rules = [not_null_rule(c) for c in NOT_NULL.get(table, [])]
        rules += [max_length_rule(c, n) for c, n in MAX_LENGTH.get(table, {}).items()]
        frames.append(column_rule_violations(read_table(spark, folder, table), table, rules))
    frames.append(column_rule_violations(read_table(spark, folder, "order_lines"), "order_lines", [
        decimal_overflow_rule("unit_price", 10, 2),
        decimal_overflow_rule("discount", 4, 2),
        int_overflow_rule("quantity"),
    ]))
    return _union_all(frames)


def quarantine_bad_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Feed rows that would fail a warehouse load, each with its first reason, written aside.

    Reasons, first that applies: 'overflow' (a value does not fit its type),
    'unknown_order' (the order never appears in an extract), 'early_line'
    (the order is first extracted after the line's date).
    """
    feed = read_table(spark, folder, "order_lines")
    snapshots = read_table(spark, folder, "order_snapshots")
    fits = fits_decimal("unit_price", 10, 2) & fits_int("quantity") & fits_decimal("discount", 4, 2)
    with_first = (feed.where(F.col("order_id").isNotNull()).join(first_extracts(snapshots), "order_id", "left")
                  .unionByName(feed.where(F.col("order_id").isNull())
                               .withColumn("first_extract", F.lit(None).cast("date"))))
    reason = (F.when(~fits, F.lit("overflow"))
              .when(F.col("order_id").isNotNull() & F.col("first_extract").isNull(), F.lit("unknown_order"))
              .when(F.col("first_extract") > F.col("execution_date"), F.lit("early_line")))
    bad = with_first.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *feed.columns, "reason")
    target = target or path_join(new_workspace(spark, "quarantine"), "bad_lines")
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
