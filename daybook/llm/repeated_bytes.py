"""Removal of long byte strings that occur more than once, by deep-shallow suffix sorting.

Sorting every suffix of a corpus is out of reach, and most of them have no equal. So a
sparse sample of stretches, three quarters as long as the strings in question, comes
first: in each string, the stretch with the lowest fingerprint stands for it. Strings can
only be equal where these stretches are. A context is a stretch with all strings that it
stands for. Contexts equal as a whole need no sorting, and one of them stands for all;
the suffixes of the others are sorted, and equal strings become neighbours.

Around the edges of a passage that very many texts share, one stretch has very many
different contexts. Those are cut into parts of few strings each, dealt by the bytes that
all strings of a part hold, and judged again as contexts of their own. So no task sorts
more than a bounded number of contexts of one stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import new_workspace

from .batches import slices
from .fingerprints import BASE, lowest, powers, starts_inside, stretches
from .ngrams import mixed
from .storage import stored
from .suffix_sort import equal_prefixes

SORTED_AT_ONCE = 2_000_000
SEEN_AT_ONCE = 300_000
# A stretch with more different contexts than this has them cut into parts of so many strings, then into single ones.
CROWD = 2000
PART_STRINGS = (10, 1)


def contexts(rows: DataFrame, length: int) -> DataFrame:
    """Rows for the contexts of every text: print (of the stretch), context (a fingerprint of the
    whole), id, sum, begin, the number of strings that begin in it, and the place of the stretch in its first string.

    Copies of a text have the same contexts; a task makes them once.
    """
    stretch = length * 3 // 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for part, texts in slices(batches):
            if len(seen) > SEEN_AT_ONCE:
                seen = set()
            ids, sums = part.column("id").to_numpy(), part.column("sum").to_numpy()
            new = []
            for k, (name, check) in enumerate(zip(ids.tolist(), sums.tolist())):
                if (name := name << 32 | check) not in seen:
                    seen.add(name)
                    new.append(k)
            if not new:
                continue
            ids, sums = ids[new], sums[new]
            data = [(texts[k] or "").encode("utf-8", "surrogatepass") for k in new]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in data])])
            values = np.frombuffer(b"".join(data), np.uint8).astype(np.uint64) + np.uint64(1)
            prints = stretches(values, stretch)
            best = lowest(prints, length - stretch + 1)
            start = np.flatnonzero(starts_inside(bounds, length)[:len(best)])
            if not start.size:
                continue
            best = best[start]
            text = np.searchsorted(bounds, start, "right") - 1
            first = np.flatnonzero(np.concatenate([[True], (best[1:] != best[:-1]) | (text[1:] != text[:-1])]))
            begin, count = start[first], np.diff(np.append(first, len(start)))
            size = 1 << (len(values) - 1).bit_length()
            total = np.concatenate([[0], np.cumsum(values * powers(BASE, size)[:len(values)])]).astype(np.uint64)
            whole = (total[begin + count + length - 1] - total[begin]) * powers(pow(BASE, -1, 1 << 64), size)[begin]
            whole = mixed(whole + mixed(count.astype(np.uint64)))
            columns = [prints[best[first]].view(np.int64), whole.view(np.int64),
                       ids[text[first]], sums[text[first]],
                       (begin - bounds[text[first]]).astype(np.int32), count.astype(np.int32),
                       (best[first] - begin).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns],
                                             ["print", "context", "id", "sum", "begin", "count", "ahead"])

    return rows.select("id", "sum", "text").mapInArrow(
        run, "print long, context long, id long, sum long, begin int, count int, ahead int")


def equal_strings(sent: DataFrame, length: int) -> DataFrame:
    """Spans (id, sum, begin, end) covered by equal strings in the contexts sent, by suffix sorting."""
    def resolve(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        text = b"".join(row["bytes"] for row in rows)
        ends = np.cumsum([len(row["bytes"]) for row in rows])
        begins = ends - [len(row["bytes"]) for row in rows]
        counts = np.array([row["count"] for row in rows])
        owner = np.repeat(np.arange(len(rows)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        hits = np.sort(np.array([x for group in equal_prefixes(text, begins[owner] + offset, length) for x in group],
                                np.int64))
        if not hits.size:
            return
        row = np.searchsorted(ends, hits, "right")
        new = np.concatenate([[True], (np.diff(hits) > 1) | (np.diff(row) > 0)])
        first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(hits)) - 1
        row = row[first]
        base = np.array([r["begin"] for r in rows])[row] - begins[row]
        yield pa.RecordBatch.from_arrays(
            [pa.array([rows[k]["id"] for k in row], pa.int64()), pa.array([rows[k]["sum"] for k in row], pa.int64()),
             pa.array((hits[first] + base).astype(np.int32)), pa.array((hits[last] + base + length).astype(np.int32))],
            ["id", "sum", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                # Rows repeated with their doc_id all send their bytes; one of them is enough.
                place = row["print"], row["id"], row["sum"], row["begin"]
                if place == last:
                    continue
                last = place
                if size >= SORTED_AT_ONCE and row["print"] != rows[-1]["print"]:
                    yield from resolve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["bytes"])
        if rows:
            yield from resolve(rows)

    return sent.repartition("print").sortWithinPartitions("print", "id", "sum", "begin").mapInArrow(
        run, "id long, sum long, begin int, end int")


def judged(found: DataFrame, path: str) -> DataFrame:
    """What becomes of each context: ``settled`` if an equal one exists elsewhere; ``sent`` if it must be compared
    with different ones of its print, for which one of several equal contexts stands; ``crowded`` if those are many.
    """
    place = F.xxhash64("id", "sum", "begin")  # one number, so that Spark aggregates without sorting
    kinds = found.groupBy("print", "context").agg(F.min(place).alias("a"), F.max(place).alias("b"))
    prints = kinds.groupBy("print").agg(F.count("*").alias("kinds"))
    found = (found.join(kinds, ["print", "context"]).join(prints, "print")
             .withColumn("settled", F.col("a") < F.col("b"))
             .withColumn("sent", (F.col("kinds") > 1) & (~F.col("settled") | (F.col("a") == place))))
    return stored(found.where("settled OR sent").select("print", "id", "sum", "begin", "count", "ahead", "settled",
                                                        "sent", (F.col("kinds") > CROWD).alias("crowded")), path)


def with_bytes(found: DataFrame, rows: DataFrame, copies: DataFrame, length: int) -> DataFrame:
    """The given contexts with their ``bytes``; one row of a group of copies gives them for all."""
    # Copies that several tasks read have their contexts as often; the set holds each once.
    wanted = (found.groupBy("id", "sum").agg(F.collect_set(F.struct("print", "begin", "count", "ahead")).alias("at"))
              .join(copies.select("id", "sum", "owner"), ["id", "sum"], "left"))
    return (rows.join(wanted, ["id", "sum"]).where("owner IS NULL OR owner = doc_id")
            .select("id", "sum", F.encode("text", "utf-8").alias("all"), F.explode("at").alias("x"))
            .select("x.print", "id", "sum", "x.begin", "x.count", "x.ahead",
                    F.expr(f"substring(all, x.begin + 1, x.count + {length - 1})").alias("bytes")))


def parts(found: DataFrame, strings: int, length: int) -> DataFrame:
    """Cut contexts into parts of at most so many strings each, as contexts of their own.

    A part takes the strings that hold the stretch at certain places. Equal strings hold it
    at the same place, so they fall into the same part; and they have the bytes in common
    that all strings of the part hold, so these make the new print.
    """
    cut = found.withColumn("part", F.explode(F.expr(
        f"sequence(int((ahead - count + 1) div {strings}), int(ahead div {strings}))")))
    cut = (cut.withColumn("most", F.least("ahead", F.col("part") * strings + strings - 1))
           .withColumn("least", F.greatest(F.expr("ahead - count + 1"), F.col("part") * strings)))
    common = F.expr(f"substring(bytes, ahead - part * {strings} + 1, {length - strings + 1})")
    whole = F.expr(f"substring(bytes, ahead - most + 1, most - least + {length})")
    return cut.select(F.xxhash64("print", "part", common).alias("print"),
                      F.xxhash64("most", "least", whole).alias("context"), "id", "sum", F.expr("begin + ahead - most").alias("begin"),
                      F.expr("most - least + 1").alias("count"), F.col("most").alias("ahead"))


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """Byte spans of each text (id, sum) that repeated strings cover, written to the shared folder."""
    folder = new_workspace(rows.sparkSession, "repeated-bytes")
    copies = (rows.groupBy("id", "sum").agg(F.count("*").alias("rows"), F.min("doc_id").alias("owner"),
                                            F.max(F.octet_length("text")).alias("size"))
              .where((F.col("rows") > 1) & (F.col("size") >= length)))
    copies = stored(copies, f"{folder}/copies")
    found = contexts(rows, length)
    place = F.xxhash64("id", "sum", "begin")
    often = (found.groupBy("print").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b")
             .select("print"))
    found = stored(found.join(often, "print", "left_semi"), f"{folder}/contexts")
    levels = [judged(found, f"{folder}/judged")]
    for strings in PART_STRINGS:
        crowded = levels[-1].where("sent AND crowded")
        if crowded.isEmpty():
            break
        cut = parts(with_bytes(crowded, rows, copies, length), strings, length)
        levels.append(judged(stored(cut, f"{folder}/parts-{strings}"), f"{folder}/judged-{strings}"))
    found = reduce(DataFrame.union, levels)
    sent = with_bytes(found.where("sent AND NOT crowded"), rows, copies, length)
    # Copied texts go as a whole, so their own spans add nothing.
    spans = (equal_strings(sent, length)
             .union(found.where("settled").selectExpr("id", "sum", "begin", f"begin + count + {length - 1}"))
             .join(copies, ["id", "sum"], "left_anti").union(copies.selectExpr("id", "sum", "0", "size")))
    return stored(spans.groupBy("id", "sum").agg(F.collect_list(F.struct("begin", "end")).alias("spans")),
                  f"{folder}/spans")


def merged(spans: str) -> Column:
    """Spans that overlap or touch as one run each, in order; null where there are none."""
    run = lambda begin, end: F.struct(begin.alias("begin"), end.alias("end"))
    start = F.struct(F.lit(-1).alias("begin"), F.lit(-1).alias("end"),
                     F.array().cast("array<struct<begin:int,end:int>>").alias("done"))

    def add(now, x):
        apart = x["begin"] > now["end"]
        done = F.when(apart & (now["end"] >= 0), F.concat(now["done"], F.array(run(now["begin"], now["end"]))))
        return F.struct(F.when(apart, x["begin"]).otherwise(now["begin"]).alias("begin"),
                        F.greatest(now["end"], x["end"]).alias("end"), done.otherwise(now["done"]).alias("done"))

    return F.aggregate(F.sort_array(spans), start, add,
                       lambda now: F.concat(now["done"], F.array(run(now["begin"], now["end"]))))


def remove_repeated(docs: DataFrame, length: int = 400, keep: list[str] | None = None) -> DataFrame:
    """Add ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of bytes removed) to each row.

    A byte goes if a string of ``length`` bytes around it also begins anywhere else, in the
    same text or another; strings are judged on the texts as given, and never cross texts.
    A null text is empty. Rows repeated as a whole are copies of each other.
    """
    names = docs.columns if keep is None else keep
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in names]).alias("row"), text.alias("text"),
                       F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64(text).alias("id"),
                       F.crc32(text).alias("sum"))
    found = repeated_spans(rows, length)
    data, runs = F.col("text").cast("binary"), F.col("runs")
    rows = rows.join(found, ["id", "sum"], "left").withColumn("runs", merged("spans"))
    begins = F.concat(F.array(F.lit(0)), F.transform(runs, lambda x: x["end"]))
    ends = F.concat(F.transform(runs, lambda x: x["begin"]), F.array(F.octet_length("text")))
    left = F.array_join(F.zip_with(begins, ends, lambda a, b: F.hex(F.substring(data, a + 1, b - a))), "")
    rows = rows.select("row", F.octet_length("text").cast("long").alias("n_bytes"),
                       F.when(runs.isNull(), 0).otherwise(F.size(runs)).cast("long").alias("n_spans"),
                       F.when(runs.isNull(), data).otherwise(F.unhex(left)).alias("kept_bytes"))
    removed = (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed")
    new = ("n_bytes", "n_removed", "n_spans", "kept_bytes")
    return rows.select(*[F.col(f"row.`{c}`") for c in names if c.lower() not in new],
                       "n_bytes", removed, "n_spans", "kept_bytes")


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    found = remove_repeated(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), keep=["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
