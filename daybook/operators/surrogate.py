"""Dense surrogate keys without a single-partition window.

A global ``row_number`` runs in one task, and ``monotonically_increasing_id``
depends on the partitioning, so neither survives scale or task retries. Rows
are instead spread over hash buckets of a deterministic ordering key; the
small table of per-(group, bucket) counts is turned into running offsets; and
each row's id is the offset of its bucket plus its ``row_number`` inside the
bucket. Ids are unique, dense from ``start + 1``, and a later group always gets
higher ids than an earlier one. A retried task recomputes the same ids.

With groups, the rows are dealt to tasks by group and bucket in ascending order. One shuffle
so both numbers them and leaves each task with one span of ids, ready to be written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ROWS_PER_BUCKET = 1_000_000
ROWS_PER_TASK = 250_000


def buckets_for(rows: int) -> int:
    """Enough buckets for a group of so many rows that none holds much over a million."""
    return max(64, -(-rows // ROWS_PER_BUCKET))


def tasks_for(rows: int) -> int:
    """Enough tasks for so many rows that none gets much over ``ROWS_PER_TASK`` of them."""
    return max(1, -(-rows // ROWS_PER_TASK))


def assign_surrogate_keys(df: DataFrame, id_col: str, start, order_by: list[Column],
                          group_col: str | None = None, buckets: int = 64,
                          tasks: int | None = None) -> DataFrame:
    """Add ``id_col`` numbered from ``start + 1``.

    ``order_by`` must order rows totally, up to rows that are identical, so the
    numbering is repeatable. Groups (for example load dates) are numbered in
    ascending order, by so many ``tasks`` (default: Spark's choice), each of which
    gets one span of the ids. The count table has at most ``groups x buckets`` rows,
    so it is broadcast to every task.
    """
    grp = F.col(group_col) if group_col else F.lit(0)
    bucketed = df.withColumn("_grp", grp).withColumn(
        "_bucket", F.pmod(F.xxhash64(*order_by), F.lit(buckets)))
    counts = bucketed.groupBy("_grp", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_grp", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_grp", "_bucket",
                            F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    if group_col:
        bucketed = bucketed.repartitionByRange(*([tasks] if tasks else []), "_grp", "_bucket")
    within = Window.partitionBy("_grp", "_bucket").orderBy(*order_by)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (bucketed.join(F.broadcast(offsets), ["_grp", "_bucket"])
            .withColumn(id_col, (start_col + F.col("_offset") + F.row_number().over(within)).cast("long"))
            .drop("_grp", "_bucket", "_offset"))
