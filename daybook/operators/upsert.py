"""Upserts and conflict-skipping inserts as anti-join plus union.

The incoming row wins in full, nulls included; keys missing from the batch
stay; nothing is deleted. The result is a new table content that the caller
writes as a new version, never over the folder it was read from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.dedup import keep_first, null_safe_anti_join
from daybook.operators.joins import join_dimension


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: list[str],
                  null_safe: bool = False) -> DataFrame:
    """Insert new keys, overwrite every other column of existing ones.

    ``batch`` must hold one row per key (use ``keep_first`` first). With
    ``null_safe`` the keys compare null equal to null, as for a composite key
    over nullable columns.
    """
    batch = batch.select(*target.columns)
    if null_safe:
        kept = null_safe_anti_join(target, batch, keys)
    else:
        # A day's batch is small next to the table: when its keys are few enough they are
        # broadcast, and the table is filtered where it lies instead of being shuffled.
        kept = join_dimension(target, batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch)


def insert_skip_conflicts(target: DataFrame, batch: DataFrame, keys: list[str] | None,
                          order_by: list[Column] | None = None) -> DataFrame:
    """The rows of ``batch`` to append: those whose key is neither stored nor earlier in the batch.

    With ``keys=None`` every row is appended (a plain append). Keys compare
    null equal to null.
    """
    if not keys:
        return batch
    order_by = order_by or [F.lit(1)]
    first = keep_first(batch, keys, order_by)
    return null_safe_anti_join(first, target, keys)
