"""Operators that compare texts with each other, against brute-force versions. All texts are made up."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader

import corpus_pipeline
from daybook.llm import dart_minhash, near_duplicates, repeated_bytes, repeated_words, storage
from daybook.llm.components import connected_components
from daybook.llm.suffix_sort import equal_prefixes

SCHEMA = "doc_id long, text string, id string, spans int"


def corpus(seed=1):
    """Texts that share passages, copies, repeated ids, nulls and texts without words."""
    pick = np.random.default_rng(seed)
    words = lambda n: " ".join(pick.choice(["ab", "cde", "fg", "hij", "é", "klm"], n))
    shared = words(60)
    texts = [f"{words(9)} {shared} {words(12)}", f"{shared}\n{words(30)}", words(40), shared, shared, None, "", " ",
             f"{words(5)} {shared[:70]} {words(5)}", "ab " * 80]
    return [(k, t, "x", 0) for k, t in enumerate(texts)] + [(3, words(20), "x", 0), (None, shared, "x", 0)]


@pytest.mark.parametrize("length", [5, 13, 20])
def test_repeated_words_against_brute_force(spark, length):
    rows = corpus(length)
    docs = [(-1 << 63 if k is None else k, (t or "").encode().split()) for k, t, _, _ in rows]
    first: dict = {}
    for k, words in docs:
        for at in range(len(words) - length + 1):
            window = tuple(words[at:at + length])
            first[window] = min(first.get(window, k), k)
    expected = Counter()
    for (k, _, _, _), (own, words) in zip(rows, docs):
        gone = {j for at in range(len(words) - length + 1) if first[tuple(words[at:at + length])] < own
                for j in range(at, at + length)}
        expected[k, len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()] += 1
    found = repeated_words.remove_repeated(spark.createDataFrame(rows, SCHEMA), length)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found.collect()) == expected
    assert found.columns[:4] == ["doc_id", "text", "id", "spans"]


def test_repeated_words_makes_its_windows_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repeated_words, "stored", lambda rows, path: rows)
    docs = spark.createDataFrame([(1, 5, "a b c d")], "id long, sum long, text string")
    windows = repeated_words.emit(docs, lambda prints, bounds, part: (prints, np.arange(len(prints))), [])
    plan = repeated_words.shared(windows, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_shuffles_are_freed_once_the_written_rows_are_open(spark, tmp_path, monkeypatch):
    """Opening them is a job; until there is one, Spark's scheduler holds the files of the last shuffle."""
    steps, free, read = [], storage.free_shuffles, DataFrameReader.parquet
    monkeypatch.setattr(storage, "free_shuffles", lambda session: (steps.append("free"), free(session)))
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths: (steps.append("open"), read(self, *paths))[1])
    rows = storage.stored(spark.range(1000).repartition(3, "id"), str(tmp_path / "rows"))
    assert steps == ["free", "open", "free"] and rows.count() == 1000


def check_repeated_bytes(spark, rows, length):
    data = [(t or "").encode() for _, t, _, _ in rows]
    count = Counter(d[at:at + length] for d in data for at in range(len(d) - length + 1))
    expected = Counter()
    for (k, _, _, _), d in zip(rows, data):
        gone = {j for at in range(len(d) - length + 1) if count[d[at:at + length]] > 1 for j in range(at, at + length)}
        runs = sum(j - 1 not in gone for j in gone)
        expected[k, len(d), len(gone), runs, bytes(b for j, b in enumerate(d) if j not in gone)] += 1
    found = repeated_bytes.remove_repeated(spark.createDataFrame(rows, SCHEMA), length)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in found.collect()) == expected


@pytest.mark.parametrize("length", [40, 100])
def test_repeated_bytes_against_brute_force(spark, length):
    check_repeated_bytes(spark, corpus(length), length)


@pytest.mark.parametrize("length", [40, 101])
def test_a_passage_with_very_many_different_edges(spark, monkeypatch, length):
    """Stretches with more than three different contexts are cut into parts; no sorting task gets more of them."""
    most, sort = [], repeated_bytes.equal_strings

    def watched(rows, length):
        most.append(max((r["count"] for r in rows.groupBy("print").count().collect()), default=0))
        return sort(rows, length)

    monkeypatch.setattr(repeated_bytes, "CROWD", 3)
    monkeypatch.setattr(repeated_bytes, "equal_strings", watched)
    pick = np.random.default_rng(length)
    letters = lambda n: "".join(pick.choice(list("ab "), n))
    shared = letters(160)
    rows = [(k, letters(k % 7) + shared[k % 3:160 - k % 5] + letters(30), "x", 0) for k in range(40)]
    check_repeated_bytes(spark, rows + corpus(length), length)
    assert most[0] <= 3


def test_copies_of_a_text_are_sorted_once(spark, monkeypatch):
    """Forty copies share a passage with another text: each context's bytes go to one sorting task once."""
    sent, sort = [], repeated_bytes.equal_strings

    def watched(rows, length):
        sent.extend(rows.select("print", "id", "sum", "begin").collect())
        return sort(rows, length)

    monkeypatch.setattr(repeated_bytes, "equal_strings", watched)
    pick = np.random.default_rng(3)
    one, shared, two = ("".join(pick.choice(list("abcdefgh "), n)) for n in (300, 200, 300))
    texts = [one + shared] * 40 + [shared + two]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in repeated_bytes.remove_repeated(docs, 40).collect()}
    assert found == {**{k: (500, 1) for k in range(40)}, 40: (200, 1)}
    assert 0 < len(sent) == len(set(sent))


def test_suffix_groups_come_in_order():
    text = np.random.default_rng(2).choice(list(b"ab"), 3000).astype(np.uint8).tobytes() + b"b" * 50
    text = text + text[100:400] + text[90:300]
    starts, length = np.arange(len(text) - 40), 40
    groups = {}
    for at in starts.tolist():
        groups.setdefault(text[at:at + length], []).append(at)
    expected = [sorted(groups[key]) for key in sorted(groups) if len(groups[key]) > 1]
    assert [sorted(g) for g in equal_prefixes(text, starts, length)] == expected


def test_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(4)
    one = pick.integers(0, 2**62, 400).astype(np.uint64)
    two = one.copy()
    two[:40] = pick.integers(0, 2**62, 40)
    elements = np.concatenate([one, one[:100], two, two[:100]])  # a hundred elements weigh two
    table = dart_minhash.signatures(elements, np.repeat([0, 1], 500), 2, 4096)
    assert abs((table[0] == table[1]).mean() - 420 / 580) < 0.03


def test_large_buckets_lose_no_link(spark, tmp_path, monkeypatch):
    """One bucket of 90 nodes in chains of similar ones, against all of its pairs."""
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 7)
    pick = np.random.default_rng(4)
    signs = []
    for _ in range(90):
        sign = pick.integers(0, 1 << 16, 20) if len(signs) % 6 == 0 else signs[-1].copy()
        sign[pick.integers(0, 20, 3)] = pick.integers(0, 1 << 16, 3)
        signs.append(sign)
    rows = [(k, s.astype("<u2").tobytes(), [5, 100 + k]) for k, s in enumerate(signs)]
    nodes = spark.createDataFrame(rows, "id long, signature binary, keys array<long>")
    root = list(range(90))
    for a in range(90):
        for b in range(a):
            if (signs[a] == signs[b]).mean() >= 0.8 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    found = near_duplicates.classes(nodes, str(tmp_path), 0.8)
    assert {r.node: r.root for r in found.collect()} == {k: r for k, r in enumerate(root) if k != r}
    assert len(near_duplicates.first_links(nodes, str(tmp_path / "again"), 0.8).collect()) < 90 - len(set(root))


def test_near_duplicates_join_and_others_stay_apart(spark):
    pick = np.random.default_rng(6)
    words = lambda n: [str(x) for x in pick.integers(0, 10**6, n)]
    base = words(300)
    near = [base.copy() for _ in range(30)]
    for k, copy in enumerate(near):
        copy[9 * k] = "changed"
    texts = [" ".join(x) for x in [base, *near, *[words(300) for _ in range(20)], base]] + [None, "", "hi", "hi", "hi you"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    key = {r.doc_id: r.class_key for r in near_duplicates.classify(docs).collect()}
    group = {*range(31), 51}
    assert len({key[k] for k in group}) == 1 and len({key[k] for k in range(31, 51)} | {key[0]}) == 21
    assert key[52] == key[53] != key[54] == key[55] != key[56]
    kept = sorted(r.doc_id for r in near_duplicates.one_of_each(docs).collect())
    assert kept == [0, *range(31, 51), 52, 54, 56]
    assert near_duplicates.classify(docs.limit(0)).count() == 0


def test_texts_just_below_the_limit_stay_apart(spark):
    """Twenty texts on one template, each two 0.78 alike, and one more that is 0.83 like the first."""
    pick = np.random.default_rng(8)
    words = lambda n: [str(x) for x in pick.integers(0, 10**6, n)]
    template = words(263)
    texts = [template + words(37) for _ in range(20)]
    texts.append(texts[0][:273] + words(27))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    key = {r.doc_id: r.class_key for r in near_duplicates.classify(docs).collect()}
    assert key[0] == key[20] and len(set(key.values())) == 20


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 130)}, 201: 200, 202: 200}


def test_pipeline_stages_keep_the_columns_of_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[2:4]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and {r.doc_id for r in out.select("doc_id").collect()} == ids, name
    out = corpus_pipeline.run(spark, folder)
    assert 0.7 * len(ids) < out.count() <= len(ids) and out.where(F.size("token_ids") == 0).count() == 0
