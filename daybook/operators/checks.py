"""Integrity checks that return their violations as DataFrames.

Checks never raise; loaders decide to fail. Every check is an aggregation
with map-side partial aggregation, so a value held by a large share of the
rows is reduced before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import key_text
from daybook.functions.values import clean_double


def primary_key_violations(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Key values that are null (any part) or held by more than one row.

    Output: table_name, key_value (text; parts joined with '|'; null for a
    null key), row_count.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return (counted.where((F.col("row_count") > 1) | any_null)
            .select(F.lit(table_name).alias("table_name"),
                    key_text(*keys).alias("key_value"),
                    F.col("row_count").cast("long")))


def foreign_key_violations(child: DataFrame, child_table: str, child_column: str,
                           parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null child values with no parent row, with the number of child rows holding each.

    The child is aggregated per value before the anti-join, so the join
    shuffles one row per distinct value rather than every child row.
    """
    values = (child.where(F.col(child_column).isNotNull())
              .groupBy(F.col(child_column).alias("_v"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    parents = parent.select(F.col(parent_column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return (values.join(parents, "_v", "left_anti")
            .select(F.lit(child_table).alias("child_table"),
                    F.lit(child_column).alias("child_column"),
                    F.col("_v").cast("string").alias("missing_value"),
                    F.col("row_count").cast("long")))


def not_null_rule(column: str):
    return column, "not_null", F.col(column).isNull()


def max_length_rule(column: str, limit: int):
    return column, "max_length", F.char_length(F.col(column)) > limit


def decimal_overflow_rule(column: str, precision: int, scale: int):
    cleaned = clean_double(column)
    return column, "overflow", cleaned.isNotNull() & cleaned.try_cast(f"decimal({precision},{scale})").isNull()


def int_overflow_rule(column: str):
    cleaned = clean_double(column)
    return column, "overflow", cleaned.isNotNull() & F.round(cleaned, 0).try_cast("int").isNull()


def column_rule_violations(df: DataFrame, table_name: str, rules: list) -> DataFrame:
    """Count the rows breaking each (column, rule, predicate) in one pass over ``df``.

    Output: table_name, column_name, rule, violations; rules without violations
    give no row.
    """
    aggs = [F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_r{i}") for i, (_, _, pred) in enumerate(rules)]
    counts = df.agg(*aggs)
    stack_args = ", ".join(f"'{c}', '{r}', _r{i}" for i, (c, r, _) in enumerate(rules))
    return (counts.selectExpr(f"stack({len(rules)}, {stack_args}) as (column_name, rule, violations)")
            .where(F.col("violations") > 0)
            .select(F.lit(table_name).alias("table_name"), "column_name", "rule",
                    F.col("violations").cast("long")))
