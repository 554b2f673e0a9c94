"""Byte-level BPE encoding and decoding.

Each piece of a text is merged by its own segment tree over byte positions. A leaf holds
the rank of the pair that begins there; inner nodes hold the leftmost lowest rank below
them, so the root names the next merge, and a merge updates the paths of three leaves.
The trees of many different pieces of about the same length advance together in numpy.
"""

from __future__ import annotations

import hashlib
import os
import re
from base64 import b64decode
from copy import copy
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from .batches import TokenMemo, annotate

# The published split pattern of this vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space before a single space and after it: there, a space may belong to the piece before it.
SPACES = re.compile(r"\s (?:\s|\Z)")
NEVER = np.int64(1) << 62


def cut(text: str) -> list[str]:
    """The text cut before each space: unless SPACES occurs, pieces never cross these cuts."""
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


class ByteBpe:
    """A vocabulary of byte strings by rank; a token's id is its rank."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        pairs = sorted((self.ranks[t[:k]] << 32 | self.ranks[t[k:]], rank) for t, rank in self.ranks.items()
                       for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks)
        self.pairs = np.array([key for key, _ in pairs] + [NEVER], np.int64)
        self.merged = np.array([rank for _, rank in pairs] + [NEVER], np.int64)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.pattern = regex.compile(PATTERN)
        self.pieces, self.words = TokenMemo(self.encode_pieces), TokenMemo(self.encode_words)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours make; NEVER if there is none or no right neighbour (-1)."""
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        at[right < 0] = len(self.pairs) - 1
        return np.where(self.pairs[at] == key, self.merged[at], NEVER)

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        out: list = [None] * len(pieces)
        groups: dict[int, list] = {}
        for k, piece in enumerate(pieces):
            data = piece.encode("utf-8", "replace")
            whole = self.ranks.get(data)
            if whole is not None:
                out[k] = [whole]
            else:
                groups.setdefault((len(data) - 1).bit_length(), []).append((k, data))
        for depth, group in groups.items():
            step = max(1, (1 << 18) >> depth)
            for start in range(0, len(group), step):
                part = group[start:start + step]
                for (k, _), ids in zip(part, self.merge([data for _, data in part], depth)):
                    out[k] = ids
        return out

    def merge(self, pieces: list[bytes], depth: int) -> list[list[int]]:
        """Ids of pieces of at most 2**depth bytes each."""
        width, count = 1 << depth, len(pieces)
        sizes = np.array([len(p) for p in pieces])
        text = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        live = np.arange(width) < sizes[:, None]
        # One spare column on the right stands for "no neighbour"; its token is -1.
        token = np.full((count, width + 1), -1, np.int64)
        token[:, :width] = np.where(live, self.bytes[text], -1)
        after = np.minimum(np.arange(1, width + 2), sizes[:, None])
        after = np.where(after >= sizes[:, None], width, after)
        before = np.tile(np.arange(-1, width), (count, 1))
        # Nodes 1 .. 2*width-1 of each tree; a node's value orders by rank, then by position.
        tree = np.full((count, 2 * width), NEVER, np.int64)
        leaf = self.pair_ranks(token[:, :width].ravel(), np.append(token[:, 1:width], token[:, width:], 1).ravel())
        leaf = leaf.reshape(count, width)
        place = np.arange(width)
        tree[:, width:] = np.where((leaf < NEVER) & live, leaf << 32 | place, NEVER)
        for level in range(depth - 1, -1, -1):
            row = tree[:, 2 << level:4 << level]
            tree[:, 1 << level:2 << level] = np.minimum(row[:, ::2], row[:, 1::2])
        rows = np.arange(count)
        while True:
            rows = rows[tree[rows, 1] < NEVER]
            if not rows.size:
                break
            best = tree[rows, 1]
            at = best & 0xFFFFFFFF
            gone = after[rows, at]
            follower = after[rows, gone]
            token[rows, at], token[rows, gone] = best >> 32, -1
            after[rows, at] = follower
            before[rows, follower] = at
            tree[rows, width + gone] = NEVER
            self.update(tree, rows, at, self.pair_ranks(token[rows, at], token[rows, follower]), width)
            left = before[rows, at]
            some = left >= 0
            own, left = rows[some], left[some]
            self.update(tree, own, left, self.pair_ranks(token[own, left], token[own, at[some]]), width)
            self.update(tree, rows, gone, None, width)
        return [row[row >= 0].tolist() for row in token]

    @staticmethod
    def update(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, rank: np.ndarray | None, width: int) -> None:
        """Set the leaves at these positions (None: they are set already) and the nodes above them."""
        node = at + width
        if rank is not None:
            tree[rows, node] = np.where(rank < NEVER, rank << 32 | at, NEVER)
        while width > 1:
            node, width = node >> 1, width >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [ids.tolist() for ids in self.pieces([self.pattern.findall(w) for w in words])]

    def encode(self, texts: list) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        return self.words([[] if not t else [t] if SPACES.search(t) else cut(t) for t in texts])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def vocabulary(path: str) -> ByteBpe:
    """The vocabulary, kept for the later tasks of a worker."""
    return ByteBpe(path)


def encoder(path: str) -> ByteBpe:
    """The vocabulary with an empty table of words, whose memory ends with the task."""
    bpe = copy(vocabulary(path))
    bpe.pieces, bpe.words = TokenMemo(bpe.encode_pieces), TokenMemo(bpe.encode_words)
    return bpe


def encode(docs: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``, the ids of each row's whole text; a null text has none."""
    def setup():
        bpe = encoder(path)

        def run(texts: list) -> dict:
            return {"token_ids": [ids.astype(np.int32) for ids in bpe.encode(texts)]}

        return run

    return annotate(docs, setup, "token_ids array<int>", keep)


def encode_and_verify(docs: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` as ``encode`` does, and ``restored``: whether the decoded ids give the text again."""
    def setup():
        bpe = encoder(path)

        def run(texts: list) -> dict:
            lists = bpe.encode(texts)
            return {"token_ids": [ids.astype(np.int32) for ids in lists],
                    "restored": [bpe.decode(ids.tolist()) == (t or "").encode() for ids, t in zip(lists, texts)]}

        return run

    return annotate(docs, setup, "token_ids array<int>, restored boolean", keep)


def digests(docs: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """Encode and decode each row's whole text; add the number of ids and checksums of both directions."""
    def setup():
        bpe = encoder(path)
        names = [str(k) for k in range(len(bpe.tokens))]

        def run(texts: list) -> dict:
            lists = [ids.tolist() for ids in bpe.encode(texts)]
            return {"n_tokens": [len(ids) for ids in lists],
                    "ids_sha256": [hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest()
                                   for ids in lists],
                    "decoded_sha256": [hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in lists]}

        return run

    return annotate(docs, setup, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and return the digests of both."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return digests(docs, path or default_vocabulary(), ["doc_id"])
