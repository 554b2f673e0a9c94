"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is the weighted set of its runs of five words. Rows with equal text are one
node. Nodes that agree in a whole band of their signatures meet in a bucket. There, each is
first compared with two others, which joins nearly all that belong together. Then the nodes
outside a bucket's largest class are compared with all others in it, block by block. So
every two nodes of a bucket have been compared, or are in one class already. Signatures only
estimate the similarity; a link counts if the exact one, from the texts themselves, is high
enough. Classes are the connected components of these links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.joins import join_dimension
from daybook.session import new_workspace

from .batches import slices
from .components import connected_components
from .dart_minhash import cells, signatures
from .fingerprints import starts_inside, stretches, word_prints
from .ngrams import MIX, mixed
from .storage import stored

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 8
ORDERS = 2
BLOCK_NODES = 200
SPACES = b" \t\n\x0b\x0c\r"


def shingles(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of five words, and the text of each; a shorter text is one run."""
    prints, bounds = word_prints([(t or "").lower().encode("utf-8", "surrogatepass") for t in texts], SPACES)
    values = stretches(prints, SHINGLE_WORDS)
    whole = np.flatnonzero(starts_inside(bounds, SHINGLE_WORDS)[:len(values)])
    sizes = np.diff(bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    few = np.array([np.bitwise_xor.reduce(mixed(prints[bounds[k]:bounds[k + 1]] + np.arange(sizes[k], dtype=np.uint64)
                                                * MIX)) for k in short], np.uint64)
    return (np.concatenate([values[whole], few]),
            np.concatenate([np.searchsorted(bounds, whole, "right") - 1, short]))


def signed(rows: DataFrame) -> DataFrame:
    """``id``, ``signature`` (16 bits of each coordinate) and ``keys`` (one for each band) of texts with a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            elements, owner = shingles(texts)
            some, owner = np.unique(owner, return_inverse=True)
            table = signatures(elements, owner, len(some), BANDS * BAND_ROWS)
            keys = np.zeros((len(some), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for column in range(BAND_ROWS):
                keys = mixed(keys + table[:, column::BAND_ROWS])
            short = (mixed(table) >> np.uint64(48)).astype("<u2")
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(some)), pa.array([x.tobytes() for x in short], pa.binary()),
                 pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))], ["id", "signature", "keys"])

    return rows.select("id", "text").mapInArrow(run, "id long, signature binary, keys array<long>")


def similar(pairs: DataFrame, least: float) -> DataFrame:
    """Add ``alike``: whether the signatures ``one`` and ``two`` agree in a share of at least ``least``."""
    @F.pandas_udf("boolean")
    def agree(one, two):
        import pandas as pd

        a, b = (np.frombuffer(b"".join(x), "<u2").reshape(len(x), -1) for x in (one, two))
        return pd.Series((a == b).mean(1) >= least)

    return pairs.withColumn("alike", agree("one", "two"))


def weighted_sets(rows: DataFrame) -> DataFrame:
    """``id`` and ``cells`` (the weighted set of runs of words, as sorted unit cells) of texts with a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            elements, owner = shingles(texts)
            if not elements.size:
                continue
            cell, owner = cells(elements, owner)
            cell = cell[np.lexsort((cell, owner))]
            some, first = np.unique(owner, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(some)),
                 pa.array([x.tobytes() for x in np.split(cell, first[1:])], pa.binary())], ["id", "cells"])

    return rows.select("id", "text").mapInArrow(run, "id long, cells binary")


def confirmed(links: DataFrame, rows: DataFrame, least: float) -> DataFrame:
    """The links (a, b) between texts whose exact weighted Jaccard index is at least ``least``."""
    @F.pandas_udf("boolean")
    def alike(one, two):
        import pandas as pd

        def index(a: bytes, b: bytes) -> float:
            both = np.sort(np.frombuffer(a + b, np.uint64), kind="stable")
            common = np.count_nonzero(both[1:] == both[:-1])
            return common / (len(both) - common)

        return pd.Series([index(a, b) >= least for a, b in zip(one, two)], dtype=bool)

    linked = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # Only the linked texts are shuffled, once for all their copies.
    sets = weighted_sets(join_dimension(rows, linked, "id", "left_semi").dropDuplicates(["id"]))
    return (links.join(sets.select(F.col("id").alias("a"), F.col("cells").alias("one")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("cells").alias("two")), "b")
            .where(alike("one", "two")).select("a", "b"))


def first_links(nodes: DataFrame, folder: str, least: float) -> DataFrame:
    """Links (a, b) that a first comparison within the buckets finds.

    Each node is compared with the first and the last node of its buckets. In a bucket of up
    to three nodes these are all pairs; in larger ones the work still grows with the bucket.
    The order is one of ``ORDERS``, by band. So in the many buckets that a group of near copies
    shares, a node meets some different partners, but not others in each of them.
    """
    prints = nodes.select("id", "signature")
    members = nodes.select("id", F.posexplode("keys").alias("band", "key"))
    place = F.struct(F.xxhash64("id", F.col("band") % ORDERS).alias("turn"), "id")
    ends = members.groupBy("key").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high")
    pairs = (members.join(ends, "key").select("id", F.explode(F.array("low.id", "high.id")).alias("leader"))
             .where("id <> leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")))
    pairs = stored(pairs.distinct(), f"{folder}/pairs")
    pairs = (pairs.join(prints.select(F.col("id").alias("a"), F.col("signature").alias("one")), "a")
             .join(prints.select(F.col("id").alias("b"), F.col("signature").alias("two")), "b"))
    return stored(similar(pairs, least).where("alike").select("a", "b"), f"{folder}/links")


def missed_links(nodes: DataFrame, roots: DataFrame, folder: str, least: float) -> DataFrame:
    """Links (a, b) between similar nodes of one bucket that are in different classes.

    Only buckets of several classes are read. A block holds about ``BLOCK_NODES`` nodes, so
    that a large bucket is spread over many tasks.
    """
    members = (nodes.select("id", "keys").join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select("id", F.coalesce("root", "id").alias("root"), F.explode("keys").alias("key")))
    buckets = (members.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key")
               .agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("main")).where("n > 3 AND n > main.n")
               .select("key", F.col("main.root").alias("main"), F.ceil(F.col("n") / BLOCK_NODES).alias("blocks"),
                       F.ceil((F.col("n") - F.col("main.n")) / BLOCK_NODES).alias("outer_blocks")))
    rows = stored(members.join(buckets, "key").join(nodes.select("id", "signature"), "id"), f"{folder}/open-buckets")

    def blocks(part: DataFrame, count: str, name: str) -> DataFrame:
        return (part.groupBy("key", "outer_blocks", F.pmod(F.xxhash64("id", "key"), count).alias("block"))
                .agg(F.collect_list(F.struct("id", "root", "signature")).alias(name)))

    outer = blocks(rows.where("root <> main"), "outer_blocks", "one").drop("outer_blocks")
    every = (blocks(rows, "blocks", "two").drop("block")
             .select("key", F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)).alias("block"), "two"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch.column("one"), batch.column("two")):
                (a, own, one), (b, other, two) = (
                    (x.values.field("id").to_numpy(), x.values.field("root").to_numpy(), np.frombuffer(
                        b"".join(x.values.field("signature").to_pylist()), "<u2").reshape(len(x), -1)) for x in pair)
                near = [b[((two == x).mean(1) >= least) & (other != root)] for root, x in zip(own, one)]
                a, b = np.repeat(a, [len(x) for x in near]), np.concatenate(near)
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return stored(outer.join(every, ["key", "block"]).select("one", "two").mapInArrow(compare, "a long, b long")
                  .distinct(), f"{folder}/missed-links")


def classes(nodes: DataFrame, folder: str, least: float,
            confirm: Callable[[DataFrame], DataFrame] = lambda links: links) -> DataFrame:
    """``node`` and ``root`` for all nodes that similarity links to a smaller one, directly or through others.

    ``least`` holds for the estimates; ``confirm`` picks the links that count.
    """
    roots = connected_components(confirm(first_links(nodes, folder, least)))
    missed = confirm(missed_links(nodes, roots, folder, least))
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(missed))


def text_id(text: str = "text"):
    return F.xxhash64(F.coalesce(text, F.lit("")))


def classify(docs: DataFrame, least: float = 0.8, slack: float = 0.05) -> DataFrame:
    """Add ``class_key`` to each row: equal for equal texts, and for texts linked by similarity.

    Similarity is the weighted Jaccard index of runs of five words. Pairs whose estimate from
    256 coordinates is at most ``slack`` (two standard errors) too low are computed exactly, and
    linked from ``least`` on. Texts without a word (null ones too) form a class of their own for each different text.
    """
    folder = new_workspace(docs.sparkSession, "near-duplicates")
    rows = docs.select("text").withColumn("id", text_id())
    nodes = stored(signed(rows).dropDuplicates(["id"]), f"{folder}/nodes")
    roots = classes(nodes, folder, least - slack, lambda links: confirmed(links, rows, least))
    names = [c for c in docs.columns if c.lower() != "class_key"]
    return (docs.select(*names, text_id().alias("_id")).join(roots.withColumnRenamed("node", "_id"), "_id", "left")
            .select(*names, F.coalesce("root", "_id").alias("class_key")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each class of near-duplicates: that with the smallest doc_id, null ones last."""
    order = Window.partitionBy("class_key").orderBy(F.col("doc_id").asc_nulls_last(), text_id())
    return classify(docs).withColumn("_turn", F.row_number().over(order)).where("_turn = 1").drop("_turn", "class_key")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest doc_id, and the class's size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rows = classify(docs).select("doc_id", "class_key")
    classes = rows.groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(classes, "class_key").select("doc_id", "class_id", "class_size")
