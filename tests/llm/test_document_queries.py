"""The queries over ``documents`` as users run them, column by column against plain versions.

All texts, keys and insults are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
from tokenizers import Tokenizer

from daybook.llm import (byte_bpe, decontamination, language, line_rules, near_duplicates, repeated_bytes,
                         repeated_words, secret_scan, token_files, toxicity)

DICE = random.Random(11)
WORDS = "the river rose over old stone walls while people sang about bread and gold near a quiet northern harbour".split()
PASSAGE = " ".join(DICE.choices(WORDS, k=90))
ITEMS = [("b2", " ".join(DICE.choices(WORDS, k=14))), ("b1", "Seven grey Whales"), ("b3", None), ("b4", "...")]
HEX = "0123456789abcdef"


def prose(n):
    return " ".join(DICE.choices(WORDS, k=n)) + "."


TEXTS = [None, "", " \n ", "Ünï çødé — 日本語", prose(80), prose(60), PASSAGE, PASSAGE, f"{prose(20)} {PASSAGE} {prose(9)}",
         f"{prose(30)}\n{ITEMS[0][1]}\n{prose(30)}", "they saw seven, GREY whales today", prose(12) * 6,
         f'DB_PASSWORD="{HEX[:12]}XYZ" and token: short', f"AKIA{'B7' * 8} {HEX}{HEX}", "a line\nb line\n\na line\n" * 9,
         "# menu | home | *** | $$$", *[prose(DICE.randrange(5, 70)) for _ in range(24)]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(k, t, ("en", "de", None)[k % 3], "s", len(t or "")) for k, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(
        str(path / "documents.parquet"))
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(str(path / "benchmark.parquet"))
    spark.createDataFrame([(k, 1, k % 2) for k in range(len(TEXTS))], "doc_id long, quality int, toxic int").write.parquet(
        str(path / "labels.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def found(df, columns):
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len(TEXTS)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_token_files(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, expected = 0, {}
    for k, t in enumerate(TEXTS):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        expected[k] = start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)
    assert found(token_files.tokenize_documents(spark, folder), ["start", "n_tokens", "ids_crc32"]) == expected


def test_secrets(spark, folder):
    assigned = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    expected = {}
    for k, t in enumerate(TEXTS):
        t = t or ""
        spans = [(m.start(), 0, m.end()) for m in assigned.finditer(t) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 16]
        kinds = Counter(rank for _, rank, _ in spans)
        text = ",".join(f"{('assign', 'access', 'hex')[rank]}:{a}:{b}" for a, rank, b in sorted(spans))
        expected[k] = kinds[0], kinds[1], kinds[2], sha(text)
    assert sum(x[0] + x[1] + x[2] for x in expected.values()) == 3
    assert found(secret_scan.scan_documents(spark, folder), ["n_assign", "n_access", "n_hex", "base_sha256"]) == expected


def windows(words, size):
    return [tuple(words[k:k + size]) for k in range(len(words) - size + 1)]


def covered(hits, size):
    return {k + j for k in hits for j in range(size)}


def test_line_rules(spark, folder):
    expected = {}
    for k, t in enumerate(TEXTS):
        words = re.findall(r"[^ \t-\r]+", t or "")
        lines = [x for x in (t or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        count = Counter(windows(words, 3))
        repeated = len(covered([i for i, w in enumerate(windows(words, 3)) if count[w] > 1], 3))
        expected[k] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)),
                       repeated, len(words) < 50 or 100 * repeated > 50 * len(words))
    rows = line_rules.judge_documents(spark, folder)
    assert found(rows, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]) == expected
    assert rows.where("base_failed AND kept").count() == 0 and rows.where("doc_id = 4 AND kept").count() == 1


def test_byte_bpe(spark, folder):
    bpe = byte_bpe.vocabulary(byte_bpe.default_vocabulary())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    ids = {k: library.encode_ordinary(t or "") for k, t in enumerate(TEXTS)}
    assert found(byte_bpe.encode_documents(spark, folder), ["n_tokens", "ids_sha256", "decoded_sha256"]) == {
        k: (len(x), sha(" ".join(map(str, x))), sha(TEXTS[k] or "")) for k, x in ids.items()}


def test_decontamination(spark, folder):
    words_of = lambda t: re.findall(r"[^\x00-/:-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = {k: words_of(t) for k, t in ITEMS if words_of(t)}
    expected = {}
    for k, t in enumerate(TEXTS):
        words, hit, names = words_of(t), set(), set()
        for name, item in items.items():
            size = min(10, len(item))
            at = [i for i, w in enumerate(windows(words, size)) if w in windows(item, size)]
            hit |= covered(at, size)
            names |= {name} if at else set()
        expected[k] = len(words), len(hit), len(names), sha(",".join(sorted(names))), bool(hit)
    assert sum(x[4] for x in expected.values()) >= 2
    assert found(decontamination.decontaminate_documents(spark, folder),
                 ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]) == expected


def test_repeated_bytes(spark, folder):
    data = [(t or "").encode() for t in TEXTS]
    count = Counter(x[k:k + 400] for x in data for k in range(len(x) - 399))
    expected = {}
    for k, x in enumerate(data):
        gone = covered([i for i in range(len(x) - 399) if count[x[i:i + 400]] > 1], 400)
        expected[k] = len(x), len(gone), sum(i - 1 not in gone for i in gone), sha(bytes(b for i, b in enumerate(x) if i not in gone))
    assert sum(x[1] > 0 for x in expected.values()) >= 3
    assert found(repeated_bytes.deduplicate_documents(spark, folder), ["n_bytes", "n_removed", "n_spans", "kept_sha256"]) == expected


def test_repeated_words(spark, folder):
    words = [re.findall(r"[^ \t-\r]+", t or "") for t in TEXTS]
    first = defaultdict(lambda: len(TEXTS))
    for k, x in enumerate(words):
        for w in windows(x, 13):
            first[w] = min(first[w], k)
    expected = {}
    for k, x in enumerate(words):
        gone = covered([i for i, w in enumerate(windows(x, 13)) if first[w] < k], 13)
        expected[k] = len(x), len(gone), sha(" ".join(w for i, w in enumerate(x) if i not in gone))
    assert found(repeated_words.deduplicate_documents(spark, folder), ["n_words", "n_removed", "kept_sha256"]) == expected


def test_held_out_rows_and_scores(spark, folder):
    held = {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in range(len(TEXTS))}
    toxic = found(toxicity.score_documents(spark, folder), ["held_out", "score", "predicted"])
    assert all(x[0] == held[k] and 0 <= x[1] <= 1 and x[2] == (x[1] >= 0.3) for k, x in toxic.items())
    languages = found(language.identify_documents(spark, folder), ["held_out", "lang_pred", "score"])
    assert all(x[0] == held[k] and 0 <= x[2] <= 1 for k, x in languages.items())
    assert {k for k, x in languages.items() if x[1] == "und"} == {0, 1, 2}


def test_near_duplicate_classes(spark, folder):
    classes = {k: x[0] for k, x in found(near_duplicates.group_documents(spark, folder), ["class_id"]).items()}
    assert {k: c for k, c in classes.items() if c != k} == {1: 0, 7: 6}  # null is empty text, the other two are equal


@pytest.mark.parametrize("query", [
    toxicity.score_documents, token_files.tokenize_documents, secret_scan.scan_documents, language.identify_documents,
    line_rules.judge_documents, byte_bpe.encode_documents, decontamination.decontaminate_documents,
    near_duplicates.group_documents, repeated_bytes.deduplicate_documents, repeated_words.deduplicate_documents])
def test_empty_tables(spark, empty, query):
    assert query(spark, empty).count() == 0


def test_models_find_keys_that_no_pattern_names(spark):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    key = lambda: "".join(DICE.choices(letters, k=40))
    names = ["-".join(DICE.choices(WORDS, k=5)) for _ in range(200)]
    docs = [f"{prose(9)} token = {key()} {prose(9)} {name}" for name in names]
    ratios = secret_scan.fit(secret_scan.labelled_strings(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")))
    planted = [*[f"see {key()} there" for _ in names], *[f"see {name}-{name} there" for name in names],
               f"DB_PASSWORD={key()}", f"commit-{HEX}{HEX}-ok"]
    rows = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(planted)), "doc_id long, text string"), ratios).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in rows}
    assert sum(spans[k] == [("random", 4, 44)] for k in range(200)) >= 190
    assert not any(spans[k] for k in range(200, 400))
    assert spans[400] == [("assign", 3, 52)] and spans[401] == [("hex", 7, 39)]


def test_prose_that_begins_like_a_menu_stays(spark):
    lines = ["Search teams found nothing in the woods that night.", "Next came the rain!", "„Home“, sagte sie, „ist weit.”",
             "Next week the whole committee will meet again to talk about the"]
    menu = ["Home | News | Sport | Weather | Money | Travel | Search", "Next page", "Back to top"]
    row = line_rules.clean(spark.createDataFrame([("\n".join(lines + menu),)], "text string")).first()
    assert row.clean_text == "\n".join(lines)
