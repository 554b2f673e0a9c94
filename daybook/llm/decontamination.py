"""Benchmark decontamination with an FM-index for each shard of the training texts.

The benchmark's windows of words are the phrases to look up. A shard's words become
numbers, the Burrows-Wheeler transform of their suffix array goes into a wavelet tree,
and backward search narrows each phrase to a range of suffixes by rank queries. Sampled
suffix positions turn the range back into places in the documents, whose spans are merged.

Only runs of benchmark words that are long enough to hold a phrase enter the index; no
phrase can occur elsewhere, so the index stays small next to the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import annotate

WINDOW_WORDS = 10
BLOCK_CHARS = 8_000_000
POSITION_SAMPLE = 8
# Lower-cases A-Z and turns every other byte that is no word character into a space.
WORD_BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32
                   for b in range(256))


WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")  # the same words, before lower-casing


def text_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


class WaveletTree:
    """Counts of a symbol in any prefix of a sequence, by one bit of the symbol at each level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.ones, self.zeros = bits, [], []
        for bit in range(bits - 1, -1, -1):
            one = symbols >> bit & 1
            self.ones.append(np.concatenate([[0], np.cumsum(one)]))
            self.zeros.append(len(one) - self.ones[-1][-1])
            symbols = np.concatenate([symbols[one == 0], symbols[one == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        start = np.zeros_like(end)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            one = symbol >> (self.bits - 1 - level) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


class FmIndex:
    """Finds phrases in a sequence of numbers from 1; 0 separates parts that no phrase crosses.

    Inside, all numbers are one higher, and a 0 that occurs nowhere else ends the sequence. So no
    two rotations are equal, not even where the sequence repeats itself.
    """

    def __init__(self, sequence: np.ndarray):
        self.text = np.append(np.asarray(sequence, np.int64) + 1, 0)
        order = self.suffix_order(self.text)
        self.last = self.text[order - 1]
        self.tree = WaveletTree(self.last, max(1, int(self.text.max()).bit_length()))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.text))])
        self.sampled = order % POSITION_SAMPLE == 0
        self.before = np.concatenate([[0], np.cumsum(self.sampled)])
        self.positions = order[self.sampled]

    @staticmethod
    def suffix_order(text: np.ndarray) -> np.ndarray:
        """Rotations in sorted order, by ranks of prefixes that double in length."""
        rank, length = np.unique(text, return_inverse=True)[1], 1
        while True:
            key = rank * (len(text) + 1) + np.roll(rank, -length)
            values, new = np.unique(key, return_inverse=True)
            if len(values) == len(text) or length >= len(text):
                return np.argsort(new, kind="stable")
            rank, length = new, 2 * length

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.tree.rank(symbol, row)

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and begin of every occurrence. A phrase fills its row of ``phrases`` from the left."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.text), np.int64)
        for k in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((k < sizes) & (low < high))
            symbol = phrases[live, k] + 1
            inside = symbol < len(self.first) - 1
            low[live[~inside]] = high[live[~inside]]
            live, symbol = live[inside], symbol[inside]
            low[live], high[live] = self.step(symbol, low[live]), self.step(symbol, high[live])
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        steps = np.zeros_like(row)
        while (lost := np.flatnonzero(~self.sampled[row])).size:
            row[lost] = self.step(self.last[row[lost]], row[lost])
            steps[lost] += 1
        return phrase, self.positions[self.before[row]] + steps


class Phrases:
    """The distinct windows of a block of benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW_WORDS):
        self.words = {w: k for k, w in enumerate(sorted({w for _, words in items for w in words}), 1)}
        owners: dict[tuple, set] = {}
        for item, words in items:
            numbers = [self.words[w] for w in words]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(numbers[start:start + window]), set()).add(item)
        self.owners = [sorted(x) for x in owners.values()]
        self.sizes = np.array([len(p) for p in owners], np.int64)
        self.rows = np.array([p + (0,) * (window - len(p)) for p in owners], np.int64).reshape(-1, window)

    def finder(self):
        least = int(self.sizes.min()) if len(self.sizes) else 0

        def find(texts: list) -> dict:
            lists = [text_words(t) for t in texts]
            sizes = np.array([len(x) for x in lists], np.int64)
            get = self.words.get
            numbers = np.fromiter((get(w, 0) for x in lists for w in (*x, b"")), np.int64, sizes.sum() + len(lists))
            hits: list[set] = [set() for _ in lists]
            spans: list[list] = [[] for _ in lists]
            places = np.flatnonzero(long_runs(numbers, least))
            if places.size and least:
                # Parts that lay apart stay apart: a 0 goes before each place that doesn't follow the last one.
                apart = np.flatnonzero(np.diff(places) > 1) + 1
                sequence = np.insert(numbers[places], apart, 0)
                origin = np.insert(places, apart, -1)
                phrase, begin = FmIndex(sequence).search(self.rows, self.sizes)
                begin = origin[begin]
                doc = np.searchsorted(np.cumsum(sizes + 1), begin, "right")
                offset = begin - (np.cumsum(sizes + 1) - sizes - 1)[doc]
                for d, start, p in sorted(zip(doc.tolist(), offset.tolist(), phrase.tolist())):
                    hits[d].update(self.owners[p])
                    end = start + int(self.sizes[p])
                    if spans[d] and start <= spans[d][-1][1]:
                        spans[d][-1][1] = max(spans[d][-1][1], end)
                    else:
                        spans[d].append([start, end])
            return {"n_words": sizes, "hits": [sorted(x) for x in hits],
                    "spans": [[{"begin": a, "end": b} for a, b in x] for x in spans]}

        return find


def long_runs(numbers: np.ndarray, least: int) -> np.ndarray:
    """True where a number other than 0 is in a run of at least ``least`` of them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers != 0, [0]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    keep = ends - starts >= least
    change = np.zeros(len(numbers) + 1, np.int64)
    change[starts[keep]] = 1
    change[ends[keep]] -= 1
    return np.cumsum(change[:-1]) > 0


FIELDS = "n_words long, hits array<string>, spans array<struct<begin:int,end:int>>"


def item_blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The benchmark in blocks of bounded size, read one after another. A null item_id counts as ''."""
    block, size = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        block.append((row[0], text_words(row[1])))
        size += len(row[1] or "")
        if size >= BLOCK_CHARS:
            yield Phrases(block)
            block, size = [], 0
    yield Phrases(block)


def find_items(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``hits`` (ids of the items found in the text) and ``spans`` (the words they cover).

    An item occurs where ten consecutive words of it do, or all of them if it has fewer.
    Each block of the benchmark is broadcast alone, so its size is bounded, and takes one
    pass over the rows. A null text has no words; repeated items count once.
    """
    names = [c for c in (docs.columns if keep is None else keep)]
    found, blocks = None, 0
    for phrases in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)
        source = docs if found is None else found.withColumnsRenamed(
            {"n_words": "old_words", "hits": "old_hits", "spans": "old_spans"})
        kept = list(dict.fromkeys([*names, "text", *(["old_hits", "old_spans"] if blocks else [])]))
        found = annotate(source, lambda shared=shared: shared.value.finder(), FIELDS, kept)
        if blocks:
            found = (found.withColumn("hits", F.array_sort(F.array_union("old_hits", "hits")))
                     .withColumn("spans", merged_spans(F.concat("old_spans", "spans"))).drop("old_hits", "old_spans"))
        blocks += 1
    return found.select(*[c for c in names if c.lower() not in ("n_words", "hits", "spans")], "n_words", "hits", "spans")


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The same rows, whose ``text`` has lost all words that lie in an occurrence of a benchmark item."""
    found = find_items(docs, benchmark).select(*docs.columns, F.struct("text", "spans").alias("_found"))

    def setup():
        def run(texts: list) -> dict:
            return {"_text": [without_words(row["text"], row["spans"]) for row in texts]}

        return run

    cut = annotate(found, setup, "_text string", docs.columns, "_found")
    return cut.withColumn("text", F.col("_text")).drop("_text")


def without_words(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    words = [m.span() for m in WORD.finditer(text)]
    parts, at = [], 0
    for span in spans:
        parts.append(text[at:words[span["begin"]][0]])
        at = words[span["end"] - 1][1]
    return "".join([*parts, text[at:]])


def merged_spans(spans):
    """Sorted spans with those that touch or overlap made one."""
    grown = F.aggregate(
        F.array_sort(spans), F.array().cast("array<struct<begin:int,end:int>>"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["begin"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                F.element_at(done, -1)["begin"].alias("begin"),
                F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(x))))
    return F.when(F.size(spans) > 0, grown).otherwise(spans)


def decontaminate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and which of its items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), ["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["begin"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("hits").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hits", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
