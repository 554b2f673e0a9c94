"""Token-id files: frequency-ranked ids in byte-aligned variable-length codes.

A file holds blocks of some million ids. In a block, the most frequent id has rank 0,
and so on. Each rank takes one to four bytes; two bits for each rank, kept apart in
control bytes, tell how many. So a control byte finds the layout of four codes in a
table, and numpy decodes a whole block at once. Blocks stand on their own: a lost task
only writes its own blocks again, and readers take any part of a file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.session import new_workspace

from .batches import TokenMemo, slices

BLOCK_IDS = 4_000_000
MARKS = ".,;:!?"
BLOCK_SCHEMA = ("shard int, block int, start long, doc_ids array<bigint>, sizes array<bigint>, "
                "ids binary, control binary, data binary")
# For each control byte, which of the 16 bytes of four 32-bit numbers are stored.
LAYOUT = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]
LAYOUT = LAYOUT.reshape(256, 16)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, np.uint32)
    padded[:len(numbers)] = numbers
    extra = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), padded.astype("<u4").view(np.uint8).reshape(-1, 16)[LAYOUT[control]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` numbers that ``pack`` stored."""
    layout = LAYOUT[np.frombuffer(control, np.uint8)]
    out = np.zeros(layout.shape, np.uint8)
    out[layout] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")[:count]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> TokenMemo:
    """Encodes words by a tokenizer that drops white space; kept for the later tasks of a worker."""
    tokenizer = Tokenizer.from_file(path)
    tokenize, letters = tokenizer.model.tokenize, ByteLetters(tokenizer)

    def encode(words: list[str]) -> list[list[int]]:
        # Most words are letters with a mark or none behind them. The letters are one piece for the
        # tokenizer; they come in both cases and with several marks, but are merged only once.
        plain, out, rest = {}, [], {}
        for word in words:
            stem = word.rstrip(MARKS)
            low = stem.lower()
            if not low.isalpha() or not (low.isascii() or "Σ" not in stem and is_normalized("NFC", stem)):
                out.append(rest.setdefault(word, []))
                continue
            ids = plain.get(low)
            if ids is None:
                ids = plain[low] = [t.id for t in tokenize(low if low.isascii() else low.translate(letters))]
            out.append(ids if len(stem) == len(word) else ids + marks(word[len(stem):]))
        for ids, found in zip(rest.values(), tokenizer.encode_batch_fast(list(rest), add_special_tokens=False)):
            ids += found.ids
        return out

    @lru_cache(maxsize=10_000)
    def marks(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return TokenMemo(encode, 700_000)


class ByteLetters(dict):
    """How the tokenizer writes the bytes of a letter, by code point."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, point: int) -> str:
        letter = self[point] = self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(point))[0][0]
        return letter


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending doc_id order.

    Null texts are empty; rows with a null doc_id come first; rows that share a doc_id
    are ordered by text.
    """
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
               .withColumn("shard", F.spark_partition_id()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer), np.uint32(end_id)
        kept, size, start, number = [], 0, 0, 0
        for part, texts in slices(batches):
            ids = [np.append(x, end) for x in encode([t.replace("\n", " ").split(" ") for t in texts])]
            kept.append((part.column("doc_id"), np.concatenate(ids), np.array([len(x) for x in ids])))
            size += len(kept[-1][1])
            shard = part.column("shard")[0].as_py()
            if size >= BLOCK_IDS:
                yield block(shard, number, start, kept)
                kept, size, start, number = [], 0, start + size, number + 1
        if kept:
            yield block(shard, number, start, kept)

    ordered.mapInArrow(write, BLOCK_SCHEMA).write.parquet(path)


def block(shard: int, number: int, start: int, parts: list) -> pa.RecordBatch:
    ids = np.concatenate([x[1] for x in parts])
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    control, data = pack(rank[ids])
    columns = [pa.array([shard], pa.int32()), pa.array([number], pa.int32()), pa.array([start], pa.int64()),
               pa.array([[x for part in parts for x in part[0].to_pylist()]], pa.list_(pa.int64())),
               pa.array([np.concatenate([x[2] for x in parts])], pa.list_(pa.int64())),
               *[pa.array([x], pa.binary()) for x in (ranked.astype("<u4").tobytes(), control, data)]]
    return pa.RecordBatch.from_arrays(columns, BLOCK_NAMES)


BLOCK_NAMES = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the files: doc_id, start, n_tokens and its ids as little-endian bytes.

    ``start`` counts the ids of all documents before it, over all files.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("shard").agg(
        F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = sizes.selectExpr("shard", "coalesce(sum(n) OVER (ORDER BY shard "
                              "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                ids = np.frombuffer(row["ids"], "<u4")[unpack(row["control"], row["data"], ends[-1])]
                starts = ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"] + row["before"]),
                     pa.array(sizes), pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    # One row for each file part: as many as there are write tasks.
    return blocks.join(F.broadcast(before), "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def tokenize_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token files of all documents and read them back: place, length and checksum of each."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_workspace(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer, end_id)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
