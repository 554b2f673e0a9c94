"""Reporting chains: depth, top manager and whole teams.

Both walks are joins repeated until nothing changes, on a parent-pointer
table (one row per member). The depth walk doubles its step each round
(pointer jumping), so it ends after about log2(depth) joins. Intermediate
results are checkpointed to the shared checkpoint folder to keep the plans short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    """Write the frame to the shared checkpoint folder and continue from the written copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def levels(members: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Per member: level (steps to the top) and top (the member reached at the top).

    A member whose parent is null or names no member is a top, at level 0.
    Members whose chain loops without reaching a top get null for both.
    """
    ids = members.select(F.col(id_col).alias("_id")).distinct()
    edges = (members.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_p"))
             .join(ids.withColumnRenamed("_id", "_p").withColumn("_pk", F.lit(True)), "_p", "left"))
    # state: member, current ancestor, steps to it, whether that ancestor is a top
    state = edges.select(
        "_id",
        F.when(F.col("_pk"), F.col("_p")).otherwise(F.col("_id")).alias("_anc"),
        F.when(F.col("_pk"), F.lit(1)).otherwise(F.lit(0)).alias("_dist"),
        F.col("_pk").isNull().alias("_top_self"),
    )
    tops = state.where("_top_self").select(F.col("_id").alias("_anc"), F.lit(True).alias("_is_top"))
    state = _cut(state.join(tops, "_anc", "left").select(
        "_id", "_anc", "_dist", F.coalesce("_is_top", F.lit(False)).alias("_done")))
    # After k rounds every chain of up to 2**k steps is resolved; a chain has fewer steps than members.
    rounds = max(1, math.ceil(math.log2(max(state.count(), 2)))) + 1
    for _ in range(rounds):
        if state.where(~F.col("_done")).limit(1).count() == 0:
            break
        step = state.select(F.col("_id").alias("_anc"), F.col("_anc").alias("_anc2"),
                            F.col("_dist").alias("_d2"), F.col("_done").alias("_done2"))
        state = _cut(state.join(step, "_anc", "left").select(
            "_id",
            F.when(F.col("_done"), F.col("_anc")).otherwise(F.col("_anc2")).alias("_anc"),
            F.when(F.col("_done"), F.col("_dist")).otherwise(F.col("_dist") + F.col("_d2")).alias("_dist"),
            (F.col("_done") | F.col("_done2")).alias("_done")))
    return state.select(
        F.col("_id").alias(id_col),
        F.when(F.col("_done"), F.col("_dist")).cast("int").alias("level"),
        F.when(F.col("_done"), F.col("_anc")).alias("top"),
    )


def ancestor_pairs(members: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Distinct (member, ancestor) pairs reached by following the parent one or more steps.

    Semi-naive evaluation: each round extends only the pairs found in the
    previous round, and stops when a round finds nothing new. Loops end too,
    since pairs are kept distinct.
    """
    ids = members.select(F.col(id_col).alias("_a")).distinct()
    edges = (members.where(F.col(parent_col).isNotNull())
             .select(F.col(id_col).alias("_m"), F.col(parent_col).alias("_a"))
             .join(ids, "_a", "left_semi").distinct())
    edges = _cut(edges)
    pairs = edges
    frontier = edges
    while True:
        step = frontier.join(edges.withColumnRenamed("_m", "_mid").withColumnRenamed("_a", "_a2"),
                             frontier["_a"] == F.col("_mid")).select("_m", F.col("_a2").alias("_a"))
        new = _cut(step.distinct().join(pairs, ["_m", "_a"], "left_anti"))
        if new.limit(1).count() == 0:
            break
        pairs = _cut(pairs.unionByName(new))
        frontier = new
    return pairs.select(F.col("_m").alias("member"), F.col("_a").alias("ancestor"))
