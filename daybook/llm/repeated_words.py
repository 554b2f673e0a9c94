"""Removal of word sequences that an earlier document holds, by level-wise doubling.

Whether a long window of words occurs in two documents is asked step by step. Short
windows come first, only a sample of them: of each window of the next length, the short
one inside it with the lowest fingerprint. Only where a short window is repeated across
documents are windows of about twice the length looked at, and so on up to the wanted
length. Most texts share nothing, so they drop out at the first level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.session import new_workspace

from .batches import annotate, slices
from .fingerprints import lowest, starts_inside, stretches, word_prints
from .storage import stored

SPACES = b" \t\n\x0b\x0c\r"
SHORTEST = 8
SMALLEST_ID = -(1 << 63)


def levels(length: int) -> list[int]:
    """Window lengths from short to ``length``; each is half of the next, rounded up."""
    out = [length]
    while out[0] > SHORTEST:
        out.insert(0, -(-out[0] // 2))
    return out


def encoded(texts: list) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in texts]


def emit(rows: DataFrame, pick, columns: list[str]) -> DataFrame:
    """Rows (print, id, place) for the windows that ``pick`` chooses in each text.

    ``place`` holds the window's first word in its upper half and a checksum of the text in
    its lower half, which tells texts with the same id apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            prints, bounds = word_prints(encoded(texts), SPACES)
            value, at = pick(prints, bounds, part)
            text = np.searchsorted(bounds, at, "right") - 1
            ids = part.column("id").to_numpy()[text]
            place = (at - bounds[text] << 32) | part.column("sum").to_numpy()[text]
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(ids), pa.array(place)],
                                             ["print", "id", "place"])

    return rows.select("id", "sum", "text", *columns).mapInArrow(run, "print long, id long, place long")


def shared(windows: DataFrame, path: str) -> DataFrame:
    """The places of windows that also occur under another id, by document: begins, and whether an
    earlier document has them. Written to ``path``, so that later steps don't repeat this one.

    The windows are made and shuffled once, for the ids that share one as well as for its places.
    """
    same = Window.partitionBy("print")
    ids = windows.withColumn("first", F.min("id").over(same)).withColumn("last", F.max("id").over(same))
    found = ids.where("first < last").select(
        "id", (F.col("place").bitwiseAND(F.lit(0xFFFFFFFF))).alias("sum"),
        F.struct(F.shiftright("place", 32).cast("int").alias("begin"), (F.col("first") < F.col("id")).alias("later"))
        .alias("window"))
    return stored(found.groupBy("id", "sum").agg(F.collect_list("window").alias("windows")), path)


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """For each document (id, sum) the ``windows`` of ``length`` words that other ids have too."""
    folder = new_workspace(docs.sparkSession, "repeated-words")
    first, *longer = levels(length)
    span = (longer or [first])[0]

    def sample(prints, bounds, part):
        values = stretches(prints, first)
        at = np.unique(lowest(values, span - first + 1)[starts_inside(bounds, span)[:max(0, len(prints) - span + 1)]])
        return values[at], at

    found = shared(emit(docs, sample, []), f"{folder}/{first}")
    for shorter, size in zip([first, *longer], longer):
        sampled = shorter == first

        def extend(prints, bounds, part, shorter=shorter, size=size, sampled=sampled):
            known = np.zeros(len(prints) + 1, bool)
            lists = part.column("windows")
            begins = lists.flatten().field("begin").to_numpy()
            known[begins + np.repeat(bounds[:-1], lists.value_lengths().to_numpy())] = True
            values = stretches(prints, size)
            inside = starts_inside(bounds, size)[:len(values)]
            if sampled:
                known = known[lowest(stretches(prints, shorter), size - shorter + 1)]
            else:
                known = known[:len(values)] & known[size - shorter:size - shorter + len(values)]
            at = np.flatnonzero(known & inside)
            return values[at], at

        found = shared(emit(docs.join(found, ["id", "sum"]), extend, ["windows"]), f"{folder}/{size}")
    return found


def remove_repeated(docs: DataFrame, length: int = 13, keep: list[str] | None = None) -> DataFrame:
    """Add ``kept_text`` (the words left, joined by spaces), ``n_words`` and ``n_removed``.

    A word goes if a window of ``length`` words around it also begins in a document with a
    smaller doc_id; windows are judged on the texts as given. A null text has no words. A
    null doc_id counts as the smallest. Rows that share a doc_id don't remove from each other.
    """
    names = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in names]).alias("row"), "text",
                       F.coalesce("doc_id", F.lit(SMALLEST_ID)).alias("id"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("sum"))
    found = repeated_windows(rows, length).select("id", "sum", F.transform(
        F.filter("windows", lambda x: x["later"]), lambda x: x["begin"]).alias("begins")).where("size(begins) > 0")
    rows = rows.join(found, ["id", "sum"], "left").select("row", F.struct("text", "begins").alias("text"))

    def setup():
        def run(texts: list) -> dict:
            out = {"n_words": [], "n_removed": [], "kept_text": []}
            for row in texts:
                words = encoded([row["text"]])[0].split()
                gone = np.zeros(len(words) + 1, np.int64)
                begins = np.unique(np.array(row["begins"] or [], np.int64))
                gone[begins] += 1
                np.subtract.at(gone, begins + length, 1)
                left = np.cumsum(gone[:-1]) == 0
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - int(left.sum()))
                out["kept_text"].append(b" ".join(
                    words if left.all() else [words[k] for k in np.flatnonzero(left)]).decode("utf-8", "surrogatepass"))
            return out

        return run

    found = annotate(rows, setup, "n_words long, n_removed long, kept_text string", ["row"])
    new = ("n_words", "n_removed", "kept_text")
    return found.select(*[F.col(f"row.`{c}`") for c in names if c.lower() not in new], *new)


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 13-word sequences of earlier ones."""
    found = remove_repeated(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
