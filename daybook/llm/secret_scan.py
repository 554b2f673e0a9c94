"""Secret scans: fixed patterns, and two character Markov models for what no pattern names.

One model holds the transitions of random strings, the other those of ordinary words and
identifiers. A long run of key characters whose mean log-likelihood ratio speaks for the
random model is a secret too. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind, pattern of a match, and how many characters it needs: of its value, for assignments.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [("assign", ASSIGNED, 12), ("access", r"AKIA[A-Z0-9]+", 18), ("hex", r"[0-9a-f]{16,}", 16)]
KINDS = [*[kind for kind, _, _ in PATTERNS], "random"]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LEAST_RANDOM = 20  # characters of a random string
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{LEAST_RANDOM},}}"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])(?:[A-Za-z_-]{4,}|[0-9/_-]{4,})(?![A-Za-z0-9+/_=-])"
SPANS = "array<struct<start:int,rank:int,end:int>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def located(text: Column, pattern: str, found: Column, rank: int, accept) -> Column:
    """Spans of the matches ``found`` of a pattern in a text that ``accept`` lets through.

    The text is split by the same pattern, so each match lies behind as many characters
    as the parts and matches before it have.
    """
    begin = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))

    def add(done, pair):
        start = done["at"] + F.length(pair["part"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(accept(pair["match"]), F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found,
                       lambda part, match: F.struct(part.alias("part"), match.alias("match")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, begin, add)["spans"]).otherwise(no_spans())


def all_matches(text: str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def pattern_spans(docs: DataFrame, text: str) -> DataFrame:
    """Add ``base``, the spans of the fixed patterns, to rows with a text that isn't null."""
    docs = docs.withColumns({f"_{kind}": all_matches(text, pattern) for kind, pattern, _ in PATTERNS})
    parts = []
    for rank, (kind, pattern, least) in enumerate(PATTERNS):
        value = (lambda m: F.regexp_extract(m, ASSIGNED, 1)) if kind == "assign" else (lambda m: m)
        parts.append(located(F.col(text), pattern, F.col(f"_{kind}"), rank,
                             lambda m, value=value, least=least: F.length(value(m)) >= least))
    return docs.withColumn("base", F.concat(*parts)).drop(*[f"_{kind}" for kind, _, _ in PATTERNS])


def transitions(strings: DataFrame) -> list:
    """Counts of neighbouring characters by label; ``strings`` has value and random. Bounded by the alphabet."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda k: F.substring("value", k, F.lit(2)))
    return (strings.where(F.length("value") > 1).select("random", F.explode(pairs).alias("pair"))
            .where(F.col("pair").rlike(f"^[{ALPHABET}]{{2}}$")).groupBy("random", "pair").count().collect())


def fit(strings: DataFrame, weight: float = 5.0) -> list[float]:
    """Log-likelihood ratio of each transition, random over ordinary, from labelled strings.

    How often a character follows any other of its class counts like ``weight`` samples more.
    So a character that ordinary strings hardly ever have speaks against them, whatever
    stands before it. Without samples of a class, its characters all have equal chances.
    """
    count = {(row["random"], row["pair"]): row["count"] for row in transitions(strings)}
    chances = {}
    for label in (True, False):
        table = [[count.get((label, a + b), 0) for b in ALPHABET] for a in ALPHABET]
        follows = [sum(column) + 0.5 for column in zip(*table)]
        any_other = [n / sum(follows) for n in follows]
        chances[label] = [(n + weight * p) / (sum(row) + weight) for row in table for n, p in zip(row, any_other)]
    return [math.log(p / q) for p, q in zip(chances[True], chances[False])]


def labelled_strings(docs: DataFrame, documents: int = 4000) -> DataFrame:
    """Labelled samples from at most ``documents`` texts: values of pattern matches are random strings,
    words without digits and numbers without letters are ordinary ones. The bound is on training rows only."""
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text")
    secrets = F.concat(F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(1)),
                       *[all_matches("text", pattern) for _, pattern, _ in PATTERNS[1:]])
    random = sample.select(F.explode(secrets).alias("value"), F.lit(True).alias("random")).where("length(value) >= 12")
    plain = F.array_distinct(all_matches("text", ORDINARY))
    return random.union(sample.select(F.explode(plain).alias("value"), F.lit(False).alias("random")))


def looks_random(run: Column, ratios: list[float], threshold: float) -> Column:
    """Whether a run of key characters is long enough, has a letter, and has a mean ratio over ``threshold``."""
    table = F.split(F.lit(" ".join(map(repr, ratios))), " ").cast("array<double>")
    codes = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    total = F.aggregate(codes, start, lambda done, c: F.struct(
        c.alias("last"), (done["sum"] + F.when(done["last"] >= 0, F.get(table, done["last"] * len(ALPHABET) + c))
                          .otherwise(0.0)).alias("sum")))["sum"]
    return (F.length(run) >= LEAST_RANDOM) & run.rlike("[A-Za-z]") & (total > threshold * (F.length(run) - 1))


def uncovered(span: Column, base: Column) -> Column:
    """The parts of a span that none of the spans ``base`` covers; these are sorted by start."""
    def upto(done, end):
        part = F.struct(done["at"].alias("start"), span["rank"].alias("rank"), end.alias("end"))
        return F.when(done["at"] < end, F.concat(done["spans"], F.array(part))).otherwise(done["spans"])

    begin = F.struct(span["start"].alias("at"), no_spans().alias("spans"))
    return F.aggregate(base, begin, lambda done, x: F.struct(
        F.greatest(done["at"], x["end"]).alias("at"), upto(done, F.least(x["start"], span["end"])).alias("spans")),
        lambda done: upto(done, span["end"]))


def find_secrets(docs: DataFrame, ratios: list[float], threshold: float = 0.5, text: str = "text") -> DataFrame:
    """Add ``secrets``: spans (start, end, kind) of all secrets in a text, by start, then kind.

    Positions count code points; ends are exclusive. Spans of the models never overlap
    those of the patterns: where a pattern matches a part of a run of key characters, the
    models judge each rest of it on its own. A null text has no secrets.
    """
    columns = [c for c in docs.columns if c.lower() != "secrets"]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in columns]).alias("_row"),
                       F.coalesce(docs[text], F.lit("")).alias("_text"))
    rows = pattern_spans(rows, "_text").withColumn("_runs", all_matches("_text", CANDIDATE))
    every = located(F.col("_text"), CANDIDATE, F.col("_runs"), len(PATTERNS), lambda run: F.lit(True))
    rows = rows.withColumn("more", every).withColumn("base", F.sort_array("base"))

    def random_parts(span: Column, run: Column) -> Column:
        return F.filter(uncovered(span, F.col("base")), lambda x: looks_random(
            F.substring(run, x["start"] - span["start"] + 1, x["end"] - x["start"]), ratios, threshold))

    apart = F.flatten(F.zip_with("more", "_runs", random_parts))
    spans = F.transform(F.sort_array(F.concat("base", apart)), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"),
        F.get(F.array(*map(F.lit, KINDS)), x["rank"]).alias("kind")))
    return rows.select("_row.*", spans.alias("secrets"))


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every span of ``secrets`` in ``text`` by a mask; overlapping spans get one mask."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done, x):
        part = F.when(x["start"] >= done["at"], F.array(
            F.substring("text", done["at"] + 1, x["start"] - done["at"]), F.lit(mask))).otherwise(
                F.array().cast("array<string>"))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), F.concat(done["parts"], part).alias("parts"))

    done = F.aggregate("secrets", begin, cut)
    rest = F.substring("text", done["at"] + 1, F.length("text"))
    return docs.withColumn("text", F.when(F.size("secrets") > 0, F.concat(F.array_join(done["parts"], ""), rest))
                           .otherwise(F.col("text")))


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def is_kind(kind: str):
    return lambda x: x["kind"] == kind


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts by pattern, and where they are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, fit(labelled_strings(docs))).select("doc_id", "secrets")
    counts = [F.size(F.filter("secrets", is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:-1]]
    base = F.filter("secrets", lambda x: x["kind"] != KINDS[-1])
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
