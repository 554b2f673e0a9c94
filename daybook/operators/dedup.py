"""Keep one whole row per key.

``dropDuplicates`` keeps an arbitrary row, so "first" is made explicit with
``row_number`` over a window ordered by the caller's columns. Catalyst turns
``row_number() == 1`` into a window group limit that also runs before the
shuffle, so a key held by many rows is cut down on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order_by``; ties give any one row, whole."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def tie_break(df: DataFrame, exclude: list[str]) -> list[Column]:
    """Every other column, ascending with nulls first: rows that tie on the chosen order
    are then picked the same way on every run, and the pick is always a whole row."""
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in exclude and not c.startswith("_")]


def latest_version(snapshots: DataFrame, key: str = "order_id", date_col: str = "execution_date",
                   ts_col: str = "extracted_at", cols: list[str] | None = None) -> DataFrame:
    """Per key, the row of the latest date, and within it the earliest extraction time.

    With ``cols`` only the key, date, time and those columns (in table order)
    are kept, so the scan reads nothing else.
    """
    if cols is not None:
        keep = [key, date_col, ts_col]
        snapshots = snapshots.select(*keep, *[c for c in snapshots.columns if c in cols and c not in keep])
    return keep_first(snapshots, [key], [F.col(date_col).desc(), F.col(ts_col).asc()]
                      + tie_break(snapshots, [key, date_col, ts_col]))


def earliest_extracted(rows: DataFrame, keys: list[str], ts_col: str = "extracted_at",
                       cols: list[str] | None = None) -> DataFrame:
    """Per ``keys``, the earliest extracted row, ties broken repeatably (by ``cols`` when given)."""
    if cols is not None:
        rows = rows.select(*keys, ts_col, *[c for c in rows.columns if c in cols and c not in keys + [ts_col]])
    return keep_first(rows, keys, [F.col(ts_col).asc()] + tie_break(rows, keys + [ts_col]))


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def null_safe_anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose ``keys`` match no row of ``right``, null equal to null."""
    r = right.select(*keys).distinct()
    return left.join(r, null_safe_condition(left, r, keys), "left_anti")
