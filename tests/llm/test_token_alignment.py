"""SentencePiece encoding against its library, and token alignment against a plain version.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daybook.llm import alignment, piece_bpe

ODD = [None, "", " ", "\n \n  ", "a", "a▁b", "Ünï çødé 日本語 text", "<s> <|endoftext|>", "word" * 3000,
       "tab\tand  two　spaces \n ", "same words same words", "same words same words", "\x00 a\x1c b"]
SCHEMA = "doc_id long, text string, n_links string, slot int, a int"


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "clash", -1, -1) for k, t in enumerate(texts)], SCHEMA).repartition(3)


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="ab ▁cé\n'!1 \t　\x00中👍", max_size=40), min_size=1, max_size=5),
       st.lists(st.integers(0, 31999) | st.integers(0, 300), max_size=12))
def test_pieces_equal_the_library(texts, ids):
    own = piece_bpe.vocabulary(piece_bpe.default_vocabulary())
    library = SentencePieceProcessor(model_file=piece_bpe.default_vocabulary())
    assert [x.tolist() for x in own.encode(texts)] == library.encode(texts)
    assert own.decode(ids) == library.decode(ids)


def test_pieces_over_rows_round_trip(spark):
    library = SentencePieceProcessor(model_file=piece_bpe.default_vocabulary())
    docs = frame(spark, ODD)
    encoded = piece_bpe.encode(docs, piece_bpe.default_vocabulary())
    assert encoded.columns == [*docs.columns, "token_ids"]
    rows = piece_bpe.decode(encoded, piece_bpe.default_vocabulary()).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert row.token_ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == (row.text or "").replace("▁", " ")
        assert row.n_links == "clash"
    assert piece_bpe.encode(docs.limit(0), piece_bpe.default_vocabulary()).count() == 0


def test_piece_digests_of_documents(spark, tmp_path):
    frame(spark, ODD).write.parquet(str(tmp_path / "documents.parquet"))
    library = SentencePieceProcessor(model_file=piece_bpe.default_vocabulary())
    rows = piece_bpe.encode_documents(spark, str(tmp_path)).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        ids = library.encode(ODD[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha(b"".join(k.to_bytes(4, "little") for k in ids))
        assert row.decoded_sha256 == sha(library.decode(ids))


def plain_alignment(texts):
    """Token by token and byte by byte, over whole texts."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    alphabet = alignment.byte_alphabet()

    def piece_bytes(k):
        piece = b.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(k) else piece.replace("▁", " ").encode()

    out, links = [], []
    for text in texts:
        data = (" " + (text or "")).encode()
        a_ids = a.encode(data.decode(), add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_parts = [bytes(alphabet[c] for c in a.id_to_token(k)) for k in a_ids]
        b_parts = [piece_bytes(k) for k in b_ids]
        if not text or b"".join(a_parts) != data or b"".join(b_parts) != data:
            out.append((0, 0, 0, 0, ""))
            links.append(Counter())
            continue
        owner_a = [i for i, part in enumerate(a_parts) for _ in part]
        owner_b = [j for j, part in enumerate(b_parts) for _ in part]
        pairs = sorted(set(zip(owner_a, owner_b)))
        groups, own = [], ([], [])
        for at in range(len(data)):
            last = at + 1 == len(data)
            a_ends, b_ends = last or owner_a[at] != owner_a[at + 1], last or owner_b[at] != owner_b[at + 1]
            own[0].extend([str(a_ids[owner_a[at]])] * a_ends)
            own[1].extend([str(b_ids[owner_b[at]])] * b_ends)
            if a_ends and b_ends:
                groups.append(",".join(own[0]) + "|" + ",".join(own[1]))
                own = ([], [])
        out.append((len(a_ids), len(b_ids), len(groups), len(pairs), sha(";".join(groups))))
        links.append(Counter((a_ids[i], b_ids[j]) for i, j in pairs))
    count = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (first, _), n in count.items():
        best[first] = max(best[first], n)
    return [(*row, sum(n for pair, n in own.items() if count[pair] == best[pair[0]]),
             sum(n * count[pair] for pair, n in own.items())) for row, own in zip(out, links)]


@pytest.mark.parametrize("block", [200, 4_000_000])
def test_alignment_equals_a_plain_version(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block)
    dice = random.Random(3)
    words = ["the", "The", "naïve", "token", "tokens", "xqzt", " ", "\n", "end.", "中文", "12", "'s", "un", "▁"]
    texts = ODD + [" ".join(dice.choices(words[:13 + (k % 9 == 0)], k=dice.randrange(1, 60))) for k in range(150)]
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(spark, str(tmp_path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum").collect()}
    assert found == dict(enumerate(plain_alignment(texts)))


def test_alignment_keeps_columns_and_takes_empty_tables(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    docs = frame(spark, ODD)
    out = alignment.align(docs, *files)
    assert out.columns[:4] == ["doc_id", "text", "slot", "a"] and out.where("slot = -1 AND a = -1").count() == len(ODD)
    assert alignment.align(docs.limit(0), *files).count() == 0
    assert alignment.align(docs.where("text IS NULL"), *files).select("n_links", "count_sum").collect() == [(0, 0)]
