"""Alignment of two tokenizers' tokens, with an inverted index from id pairs to documents.

Both tokenizers cut a text before each space that follows another character, so each
distinct chunk between such cuts is encoded and aligned once in a task. Two tokens are
linked where their bytes overlap.

Documents are dealt into blocks, and each block writes a posting for every linked id pair
in it: a compressed bitmap of the block's documents (only its bytes that aren't zero,
with their places), in one plane for each binary digit of the number of links in the
document. The planes merged by OR count the documents that hold the pair. Summed over
all blocks these give the corpus-wide counts, which go back to the postings; a posting
then adds its pair's count to each of its documents, as often as the planes say.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daybook.session import new_workspace

from .batches import slices

BLOCK_CHARS = 4_000_000  # of text in a block; each document counts for 64 more
# White space, then all up to a space that follows another character.
CHUNKS = re.compile(r"\s++(?:\S++(?:[^\S ]\s*+)?+)*+")
ID_BITS, SLOT_BITS = 20, 17

STATS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTING = "a int, b int, docs int, places binary, planes binary"


def byte_alphabet() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary.

    Bytes with a visible Latin-1 character are written as that, the others, in order, as the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """A byte-level tokenizer (a) and a SentencePiece one (b), with a table of the chunks aligned so far."""

    def __init__(self, byte_level: str, pieces: str, limit: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=pieces)
        alphabet = byte_alphabet()
        self.a_bytes = {k: bytes(map(alphabet.get, token)) for token, k in self.a.get_vocab(False).items()}
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode()
                        for k, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        if max(len(self.b_bytes), *self.a_bytes) >= 1 << ID_BITS:
            raise ValueError(f"ids of {ID_BITS} bits at most")
        self.limit, self.known = limit, {}

    def align(self, texts: list) -> tuple[list[tuple], list[np.ndarray]]:
        """For each text its STATS, and the id pairs of its links, each as one number.

        Null and empty texts, and those whose tokens don't give back their bytes, have no tokens.
        """
        if len(self.known) > self.limit:
            self.known = {}
        lists = [CHUNKS.findall(" " + t) if t else [] for t in texts]
        new = list({c for chunks in lists for c in chunks if c not in self.known})
        a_ids = [e.ids for e in self.a.encode_batch(new, add_special_tokens=False)]
        b_ids = self.b.encode([c[1:] for c in new], num_threads=1)  # it adds the first space itself
        self.known.update((c, self.chunk(c.encode("utf-8", "replace"), a, b or [self.b.piece_to_id("▁")]))
                          for c, a, b in zip(new, a_ids, b_ids))
        stats, links = [], []
        for chunks in lists:
            entries = list(map(self.known.__getitem__, chunks))
            if not entries or None in entries:
                stats.append((0, 0, 0, 0, ""))
                links.append(np.zeros(0, np.int64))
                continue
            n_a, n_b, n_groups, pairs, groups = zip(*entries)
            links.append(np.frombuffer(b"".join(pairs), np.int64))
            stats.append((sum(n_a), sum(n_b), sum(n_groups), len(links[-1]),
                          hashlib.sha256(";".join(groups).encode()).hexdigest()))
        return stats, links

    def chunk(self, data: bytes, a: list[int], b: list[int]) -> tuple | None:
        """Numbers of tokens and groups, link pairs and groups of one chunk; None if the tokens have other bytes."""
        a_parts, b_parts = [self.a_bytes[k] for k in a], [self.b_bytes[k] for k in b]
        if b"".join(a_parts) != data or b"".join(b_parts) != data:
            return None
        pairs, groups, i, j = [], [], 0, 0
        a_end, b_end, a_from, b_from = len(a_parts[0]), len(b_parts[0]), 0, 0
        while True:
            pairs.append(a[i] << ID_BITS | b[j])
            if a_end == b_end:
                groups.append(",".join(map(str, a[a_from:i + 1])) + "|" + ",".join(map(str, b[b_from:j + 1])))
                a_from, b_from = i + 1, j + 1
            on_a, on_b = a_end <= b_end, b_end <= a_end
            if on_a:
                i += 1
                if i == len(a):
                    break
                a_end += len(a_parts[i])
            if on_b:
                j += 1
                b_end += len(b_parts[j])
        return len(a), len(b), len(groups), np.array(pairs, np.int64).tobytes(), ";".join(groups)


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The tokenizers and their chunk table, kept for the later tasks of a worker."""
    return Aligner(byte_level, pieces)


def postings(links: list[np.ndarray]) -> dict[str, pa.Array]:
    """The POSTING columns of one block, from the links of each of its documents."""
    slots = np.repeat(np.arange(len(links)), [len(x) for x in links])
    keys, times = np.unique(np.concatenate(links) << SLOT_BITS | slots, return_counts=True)
    pair, slot = keys >> SLOT_BITS, keys & ((1 << SLOT_BITS) - 1)
    # A cell is a byte of a pair's bitmap that holds at least one document.
    first = np.flatnonzero(np.diff(keys >> 3, prepend=-1))
    cell_pair, places = pair[first], (slot[first] >> 3).astype("<u2")
    begins = np.flatnonzero(np.diff(cell_pair, prepend=-1))
    cells = np.diff(begins, append=len(first))
    own = np.repeat(np.arange(len(begins)), cells)
    levels = np.ceil(np.log2(np.maximum.reduceat(times, first[begins]) + 1)).astype(np.int64)
    ends = np.cumsum(cells * levels)
    planes = np.zeros(ends[-1], np.uint8)
    inside = np.arange(len(first)) - begins[own]
    for level in range(levels.max()):
        digit = np.where(times >> level & 1, 1 << (slot & 7), 0)
        there = levels[own] > level
        at = (ends - cells * levels)[own] + level * cells[own] + inside
        planes[at[there]] = np.add.reduceat(digit, first)[there]
    merged = np.bitwise_or.reduceat(1 << (slot & 7), first)
    docs = np.add.reduceat(np.bitwise_count(merged), begins, dtype=np.int32)
    pairs = cell_pair[begins]
    return {"a": pa.array((pairs >> ID_BITS).astype(np.int32)), "b": pa.array((pairs % (1 << ID_BITS)).astype(np.int32)),
            "docs": pa.array(docs), "places": binaries(places.view(np.uint8), 2 * np.cumsum(cells)),
            "planes": binaries(planes, ends)}


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def expanded(places: pa.Array, planes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents of many postings: the posting's number, the document's slot, and its number of links."""
    sizes = np.array([len(x) // 2 for x in places.to_pylist()])
    levels = np.array([len(x) for x in planes.to_pylist()]) // sizes
    place = np.frombuffer(b"".join(places.to_pylist()), "<u2").astype(np.int64)
    byte = np.frombuffer(b"".join(planes.to_pylist()), np.uint8)
    # Each byte of the planes: its posting, its level, and which of the posting's places it belongs to.
    total = sizes * levels
    own = np.repeat(np.arange(len(sizes)), total)
    inside = np.arange(len(byte)) - np.repeat(np.cumsum(total) - total, total)
    level, nth = inside // sizes[own], inside % sizes[own]
    bits = np.unpackbits(byte[:, None], axis=1, bitorder="little")
    at, digit = np.nonzero(bits)
    slot = place[(np.cumsum(sizes) - sizes)[own[at]] + nth[at]] * 8 + digit
    return own[at], slot, np.int64(1) << level[at]


def align(docs: DataFrame, byte_level: str, pieces: str, keep: list[str] | None = None) -> DataFrame:
    """Add the alignment of each row's whole text, and how common its links are among all rows.

    ``byte_level`` is the file of a byte-level tokenizer that encodes a space and the text,
    ``pieces`` that of a SentencePiece model. New columns: ``n_a`` and ``n_b`` (tokens),
    ``n_groups`` (stretches at whose end both have a token's end), ``n_links``,
    ``groups_sha256``, ``n_best`` (links whose pair is in as many rows as any pair of the
    same first id) and ``count_sum`` (over the links, the rows that hold the pair). Null
    and empty texts, and those whose tokens don't give back the text's bytes, have zeros and
    an empty checksum. A kept column with the name of a new one gives way to it.
    """
    spark = docs.sparkSession
    new = [f.name for f in T._parse_datatype_string(STATS)] + ["n_best", "count_sum"]
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    kept = F.struct(*[docs[f"`{c}`"] for c in keep]) if keep else F.struct(F.lit(0).alias("none"))
    rows = docs.select(kept.alias("row"), docs["text"].alias("text"))
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("slot", T.IntegerType()),
                           T.StructField("row", rows.schema["row"].dataType), *T._parse_datatype_string(STATS), *T._parse_datatype_string(POSTING)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_level, pieces)
        types, block, links, size = None, TaskContext.get().partitionId() << 32, [], 0
        for part, texts in slices(batches):
            if types is None:
                types = arrow_schema(schema, part.schema.field("row").type)
            stats, found = both.align(texts)
            columns = dict(zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), map(list, zip(*stats))))
            yield batch(types, len(texts), block=np.full(len(texts), block), row=part.column("row"),
                        slot=np.arange(len(links), len(links) + len(texts)), **columns)
            links += found
            size += sum(len(t or "") + 64 for t in texts)
            if size >= BLOCK_CHARS:
                yield from closed(types, block, links)
                block, links, size = block + 1, [], 0
        yield from closed(types, block, links)

    path = new_workspace(spark, "alignment")
    rows.mapInArrow(run, schema).write.parquet(path)
    stored = spark.read.schema(schema)
    index = stored.parquet(path).where("a IS NOT NULL").select("block", "a", "b", "docs", "places", "planes")
    counts = index.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    scores = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    scored = index.drop("docs").join(scores, ["a", "b"]).select("block", "places", "planes", "count", "best")
    aligned = stored.parquet(path).where("a IS NULL").select("block", "slot", "row", *new[:-2])
    out_schema = T.StructType([*aligned.schema.fields[2:], T.StructField("n_best", T.LongType()),
                               T.StructField("count_sum", T.LongType())])
    out = aligned.groupBy("block").cogroup(scored.groupBy("block")).applyInArrow(summed, out_schema)
    return out.select(*[out["row"][c].alias(c) for c in keep], *new)


def summed(rows: pa.Table, found: pa.Table) -> pa.Table:
    """Add to the documents of one block what their postings return."""
    best, total = np.zeros((2, rows.num_rows), np.int64)
    if found.num_rows:
        found = found.combine_chunks()
        posting, slot, times = expanded(found.column("places"), found.column("planes"))
        np.add.at(total, slot, times * found.column("count").to_numpy()[posting])
        np.add.at(best, slot, times * found.column("best").to_numpy()[posting])
    slots = rows.column("slot").to_numpy()
    return (rows.drop_columns(["block", "slot"]).append_column("n_best", pa.array(best[slots]))
            .append_column("count_sum", pa.array(total[slots])))


def arrow_schema(schema: T.StructType, row: pa.DataType) -> pa.Schema:
    """The schema for Arrow, with the type that the kept columns have there."""
    own = to_arrow_schema(schema)
    return own.set(own.get_field_index("row"), pa.field("row", row))


def batch(types: pa.Schema, size: int, **columns) -> pa.RecordBatch:
    """A batch with these columns; the others are null."""
    arrays = [pa.nulls(size, f.type) if (own := columns.get(f.name)) is None
              else own if isinstance(own, pa.Array) else pa.array(own, f.type) for f in types]
    return pa.RecordBatch.from_arrays(arrays, schema=types)


def closed(types: pa.Schema | None, block: int, links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The postings of a finished block, some thousands at a time."""
    if any(map(len, links)):
        columns = postings(links)
        size = len(columns["a"])
        whole = batch(types, size, block=np.full(size, block), **columns)
        for start in range(0, size, 20_000):
            yield whole.slice(start, 20_000)


def align_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align the tokens of every document between a byte-level vocabulary and a SentencePiece one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return align(docs, os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"), ["doc_id"])
