"""SentencePiece encoding and decoding of BPE models with a table of distinct chunks.

A text is marked as the library marks it: one marker in front, and one for each space.
A chunk is a run of markers with the characters behind it, up to the next marker. If no
piece of the vocabulary holds a marker behind another character, no merge crosses a
chunk's edge. So each distinct chunk of a task is segmented once, and the texts' ids are
joined from the table in the order of their chunks.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from .batches import TokenMemo, annotate

MARK = "▁"
CHUNKS = re.compile(f"{MARK}+[^{MARK}]*")


class PieceBpe:
    """A SentencePiece BPE model with byte fallback, whose pieces don't cross markers."""

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        self.begin, self.end, self.mark = model.bos_id(), model.eos_id(), model.piece_to_id(MARK)
        self.tokens, self.marked = [], []  # what an id decodes to, and whether that begins with a marker
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                self.tokens.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(k):
                self.tokens.append(b"")
            elif model.is_unknown(k):
                self.tokens.append(" ⁇ ".encode())
            else:
                self.tokens.append(piece.replace(MARK, " ").encode())
            self.marked.append(piece.startswith(MARK))
            if MARK in piece.lstrip(MARK):
                raise ValueError(f"piece {piece!r} crosses a white space marker")
        self.chunks = TokenMemo(self.segment)

    def segment(self, chunks: list[str]) -> list[list[int]]:
        """Ids of each chunk. The library adds the first marker itself, but gives an empty string no ids."""
        return [ids or [self.mark] for ids in self.model.encode([c[1:] for c in chunks], num_threads=1)]

    def encode(self, texts: list) -> list[np.ndarray]:
        """Ids of each text, without begin and end; a null text has none."""
        return self.chunks([CHUNKS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts])

    def decode(self, ids: list[int]) -> str:
        """The text of these ids; each byte outside a whole UTF-8 character gives U+FFFD."""
        data = b"".join(map(self.tokens.__getitem__, ids))
        first = next((k for k in ids if self.tokens[k]), None)
        if first is not None and self.marked[first]:
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", data.decode("utf-8", "surrogateescape"))


@lru_cache(maxsize=1)
def vocabulary(path: str) -> PieceBpe:
    """The vocabulary, kept for the later tasks of a worker."""
    return PieceBpe(path)


def encode(docs: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``, the ids of each row's whole text between the begin and end id.

    A null or empty text has these two alone.
    """
    def setup():
        bpe = vocabulary(path)
        return lambda texts: {"token_ids": framed(bpe, texts)}

    return annotate(docs, setup, "token_ids array<int>", keep)


def decode(docs: DataFrame, path: str, keep: list[str] | None = None, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; null ids give null."""
    def setup():
        bpe = vocabulary(path)
        return lambda lists: {"decoded": [None if x is None else bpe.decode(x) for x in lists]}

    return annotate(docs, setup, "decoded string", keep, text=ids)


def framed(bpe: PieceBpe, texts: list) -> list[np.ndarray]:
    return [np.concatenate([[bpe.begin], ids, [bpe.end]]).astype("<u4") for ids in bpe.encode(texts)]


def digests(docs: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """Encode and decode each row's whole text; add the number of ids and checksums of both directions."""
    def setup():
        bpe = vocabulary(path)

        def run(texts: list) -> dict:
            lists = framed(bpe, texts)
            return {"n_tokens": [len(ids) for ids in lists],
                    "ids_sha256": [hashlib.sha256(ids.tobytes()).hexdigest() for ids in lists],
                    "decoded_sha256": [hashlib.sha256(bpe.decode(ids.tolist()).encode()).hexdigest()
                                       for ids in lists]}

        return run

    return annotate(docs, setup, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and return the digests of both."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return digests(docs, path or default_vocabulary(), ["doc_id"])
