"""Bounded samples of labelled rows for fitting classifiers, and the split that holds rows out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS, HELD_OUT_FOLD = 4, 2


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that is never learnt from; a null id counts as learnable."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def sampled_ids(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` distinct doc_ids of each label, picked by hash, so that reruns pick the same."""
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return (rows.select("doc_id", label).where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).distinct()
            .withColumn("pick", F.row_number().over(order)).where(F.col("pick") <= per_label).drop("pick"))
