"""The trie of conversations by their turns, with totals of every subtree.

A node is a distinct sequence of first turns. Its totals depend on those of the nodes
below it, so nodes are sorted by level, deepest first, and each passes its totals forward
to its parent through a priority queue (time-forward processing).

The trie is cut below the nodes that more than ``shard`` conversations share. What hangs
there are small subtrees; Spark deals them out to tasks, sorts them on disk, and each task
processes its own ones together. Of their roots only sums go on to the shared nodes above,
of which there are at most (turns / ``shard``), so that one task can process them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.session import new_workspace

from .spilling_queue import SpillingQueue

KEY = ["depth", "key_1", "key_2"]  # a node: its depth, and 128 bits for the turns that lead to it
PARENT = ["above_1", "above_2"]
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NODE = pa.schema([(c, pa.string() if c == "ends_sha256" else pa.int64()) for c in (*COLUMNS, *PARENT)])
NO_ENDS = hashlib.sha256().hexdigest()
MOST_SHARED = 100_000


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each conversation and each node on its way through the trie, the root included.

    A node's bits are the exclusive or of the hashes of its turns, each taken with its place.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(*text).alias("hash_1"),
        F.xxhash64(F.lit(1), *text).alias("hash_2"), F.length(text[1]).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "hash_1", "hash_2")
    placed = (hashed.withColumn("depth", F.row_number().over(order).cast("long"))
              .withColumn("last", F.lead(F.lit(False), 1, True).over(order))
              .withColumn("hash_1", F.xxhash64("depth", "hash_1")).withColumn("hash_2", F.xxhash64("depth", "hash_2")))
    ways = placed.select(
        "conv_id", "depth", *[F.bit_xor(f"hash_{k}").over(order.rowsBetween(Window.unboundedPreceding, 0))
                              .alias(f"key_{k}") for k in (1, 2)], "hash_1", "hash_2", "chars", "last")
    below = ways.select("conv_id", *KEY, *[F.col(f"key_{k}").bitwiseXOR(F.col(f"hash_{k}")).alias(f"above_{k}")
                                           for k in (1, 2)], "chars", "last")
    everyone = hashed.select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        everyone = everyone.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("last")))
    zero = F.lit(0).cast("long")
    root = everyone.groupBy("conv_id").agg(F.min("last").alias("last")).select(
        "conv_id", *[zero.alias(c) for c in (*KEY, *PARENT, "chars")], "last")
    return below.unionByName(root)


def build(turns: DataFrame, conversations: DataFrame | None = None, shard: int | None = None,
          queue: int = 200_000) -> DataFrame:
    """Every node of the trie over the conversations' turns (conv_id, turn, role, text).

    ``conversations`` may name further conversations (conv_id), which have no turns. Null
    roles and texts count as empty; a null turn comes first; turns of the same number come
    in a fixed order that depends on their content; rows without a conv_id are left out.
    Without any conversation there is no node.

    Columns: conv_id (the smallest member), depth (0 for the root), parent_conv_id (of the
    parent's node), n_convs (members), n_children, n_leaves (childless nodes in the subtree,
    which includes the node), saved_tokens (over the subtree, the characters of each node's
    last text for every member but one), ends_sha256 (of the decimal conv_ids that end here,
    ascending, joined by commas). ``shard`` is the number of conversations from which on a
    node counts as shared; ``queue`` the number of waiting nodes that a task keeps in memory.
    """
    spark, folder, schema = turns.sparkSession, new_workspace(turns.sparkSession, "trie"), from_arrow_schema(NODE)
    paths(turns, conversations).write.parquet(f"{folder}/paths")
    ways = spark.read.parquet(f"{folder}/paths")
    shard = shard or max(1000, ways.count() // MOST_SHARED)

    nodes = ways.groupBy(*KEY).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                   *[F.first(c).alias(c) for c in (*PARENT, "chars")])
    nodes.where(F.col("n_convs") > shard).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")  # at most turns / shard rows
    marked = ways.join(F.broadcast(shared.select(*KEY, F.lit(True).alias("shared"))), KEY, "left")

    # The topmost node on a conversation's way that isn't shared names the subtree for all nodes below it.
    top = F.min(F.when(F.col("shared").isNull(), F.struct(*KEY))).over(Window.partitionBy("conv_id"))
    small = (marked.withColumn("top", top).where("shared IS NULL").repartition("top")
             .sortWithinPartitions(F.desc("depth"), *KEY[1:], "conv_id").drop("top", "shared"))
    small.mapInArrow(lambda batches: forwarded(members(batches), queue), schema).write.parquet(f"{folder}/small")
    found = spark.read.schema(schema).parquet(f"{folder}/small")
    roots = found.where("above_1 IS NOT NULL").withColumn("depth", F.col("depth") - 1)
    sums = roots.groupBy("depth", *PARENT).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    ends = (marked.where("shared AND last").select(*KEY, "conv_id").repartition(*KEY)
            .sortWithinPartitions(*KEY, "conv_id").mapInArrow(digests, "depth long, key_1 long, key_2 long, ends string"))
    upper = (shared.join(ends, KEY, "left")
             .join(sums.withColumnsRenamed({"above_1": "key_1", "above_2": "key_2"}), KEY, "left")
             .repartition(1).sortWithinPartitions(F.desc("depth"), *KEY[1:]))
    upper = upper.select(*KEY, *PARENT, "conv_id", "n_convs", "chars", F.coalesce("ends", F.lit(NO_ENDS)).alias("ends"),
                         *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    above = upper.mapInArrow(lambda batches: forwarded(map(tuple, rows(batches)), queue), schema).select(COLUMNS)
    # The subtrees' roots learn their parent's conversation from the shared nodes.
    parents = shared.select("depth", F.col("key_1").alias("above_1"), F.col("key_2").alias("above_2"),
                            F.col("conv_id").alias("parent"))
    joined = (roots.join(F.broadcast(parents), ["depth", *PARENT], "left")
              .withColumn("parent_conv_id", F.col("parent")).withColumn("depth", F.col("depth") + 1))
    return above.unionByName(joined.select(COLUMNS)).unionByName(found.where("above_1 IS NULL").select(COLUMNS))


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple, dict[str, np.ndarray]]]:
    """The stretches of rows with the same node, cut where a batch ends; whether each begins a node."""
    before = None
    for batch in batches:
        columns = {name: c.to_numpy(zero_copy_only=False) for name, c in zip(batch.schema.names, batch.columns)}
        keys = np.stack([columns[c].astype(np.int64) for c in KEY], 1)
        if not len(keys):
            continue
        begins = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
        for start, end in zip(begins.tolist(), [*begins[1:].tolist(), len(keys)]):
            key = tuple(keys[start].tolist())
            yield key != before, key, {name: c[start:end] for name, c in columns.items()}
            before = key


def members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Nodes from the sorted rows of their members, of which only one batch is in memory."""
    node = None
    for new, key, own in groups(batches):
        if new:
            if node:
                yield (*node, size, chars, ends.hexdigest(), 0, 0, 0)
            node = (*key, int(own["above_1"][0]), int(own["above_2"][0]), int(own["conv_id"][0]))
            size, chars, ends, comma = 0, int(own["chars"][0]), hashlib.sha256(), ""
        size += len(own["conv_id"])
        if len(ended := own["conv_id"][own["last"].astype(bool)]):
            ends.update((comma + ",".join(map(str, ended.tolist()))).encode())
            comma = ","
    if node:
        yield (*node, size, chars, ends.hexdigest(), 0, 0, 0)


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The checksum of each node's sorted conversations, however many there are."""
    def finished(key: tuple, ends) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(KEY, key), ends=ends.hexdigest())])

    node = ends = None
    for new, key, own in groups(batches):
        if new:
            if node:
                yield finished(node, ends)
            node, ends = key, hashlib.sha256()
        ends.update((("" if new else ",") + ",".join(map(str, own["conv_id"].tolist()))).encode())
    if node:
        yield finished(node, ends)


def forwarded(nodes: Iterator[tuple], queue: int) -> Iterator[pa.RecordBatch]:
    """Process nodes, deepest first; each waits in the queue for its parent, with its totals.

    Nodes come with the totals of children that were processed elsewhere. A node is put out
    when its parent is reached, with the parent's conversation. Those whose parent doesn't
    come keep its bits instead.
    """
    waiting, out = SpillingQueue(queue), []

    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, kind) for c, kind in zip(zip(*out), NODE.types)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, schema=NODE)

    for depth, key_1, key_2, above_1, above_2, conv_id, n_convs, chars, ends, n_children, n_leaves, saved in nodes:
        place = (-depth, key_1, key_2)
        while (first := waiting.first()) and first[:3] <= place:
            (_, *above), child = first[:3], first[3:]
            waiting.pop()
            if first[:3] == place:
                n_children, n_leaves, saved = n_children + 1, n_leaves + child[3], saved + child[4]
                out.append((child[0], depth + 1, conv_id, *child[1:], None, None))
            else:
                out.append((child[0], 1 - first[0], None, *child[1:], *above))
        saved += (n_convs - 1) * chars
        waiting.push((1 - depth, above_1, above_2, conv_id, n_convs, n_children, n_leaves or 1, saved, ends))
        if len(out) >= 10_000:
            yield batch()
    while first := waiting.first():
        waiting.pop()
        out.append((first[3], 1 - first[0], None, *first[4:], *first[1:3]))
        if len(out) >= 10_000:
            yield batch()
    if out:
        yield batch()
