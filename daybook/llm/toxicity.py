"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams, so a misspelling never seen in training
shares most of its vectors with the word it stands for. The n-gram vectors of a short
passage are averaged and go through a linear softmax; vectors and softmax weights are
trained together. A document is as toxic as its worst passage, so one insult in a long
text isn't averaged away.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import WordMemo, annotate, sums
from .ngrams import code_points, gram_hashes
from .sampling import held_out, sampled_ids

BUCKETS = 1 << 18
LENGTHS = (3, 4, 5)
PASSAGE_WORDS = 12
WORD = re.compile(r"[^\W_]+")


def word_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-gram buckets of all words, one word after another, and each word's bounds among them."""
    points, bounds = code_points(words, "<", ">")
    word = np.repeat(np.arange(len(words)), np.diff(bounds))
    owners, buckets = [], []
    for length in LENGTHS:
        grams = gram_hashes(points, length)
        inside = word[:len(grams)] == word[length - 1:length - 1 + len(grams)]
        owners.append(word[:len(grams)][inside])
        buckets.append(grams[inside] % BUCKETS)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    counts = np.bincount(owner, minlength=len(words))
    return np.concatenate(buckets)[order].astype(np.int64), np.concatenate([[0], np.cumsum(counts)])


def text_words(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def passages(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins of the passages of documents with so many words each, and the document of each passage."""
    counts = np.maximum(1, -(-sizes // PASSAGE_WORDS))
    doc = np.repeat(np.arange(len(sizes)), counts)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    start = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    return start[doc] + (np.arange(len(doc)) - first[doc]) * PASSAGE_WORDS, doc


class ToxicityModel:
    """For each n-gram bucket, what its vector adds to the log-odds; and the softmax's bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def word_values(self, words: list[str]) -> np.ndarray:
        buckets, bounds = word_buckets(words)
        return sums(self.weights[buckets], bounds) / np.maximum(1, np.diff(bounds))

    def scorer(self):
        memo = WordMemo(self.word_values)

        def score(texts: list) -> dict:
            values, bounds = memo([text_words(t) for t in texts])
            begins, doc = passages(np.diff(bounds))
            ends = np.minimum(begins + PASSAGE_WORDS, bounds[doc + 1])
            total = np.concatenate([[0], np.cumsum(values)])
            logits = (total[ends] - total[begins]) / PASSAGE_WORDS + self.bias
            worst = np.full(len(texts), -np.inf)
            np.maximum.at(worst, doc, logits)
            return {"score": 1 / (1 + np.exp(-np.clip(worst, -500, 500)))}

        return score


def train(texts: list[str], toxic: np.ndarray, dimension: int = 4, steps: int = 120, rate: float = 0.3,
          seed: int = 7) -> ToxicityModel:
    """Fit n-gram vectors and softmax weights to document labels by gradient descent with momentum.

    Only document labels are known, so each document's loss is on a soft maximum over
    its passages, which sharpens as training goes on. Steps have a fixed length for all
    vectors together, not for each: so n-grams that many documents support move most,
    and rare words aren't learnt by heart.
    """
    lists = [text_words(t) for t in texts]
    words: dict[str, int] = {}
    tokens = np.array([words.setdefault(w, len(words)) for x in lists for w in x], np.int64)
    if not tokens.size or toxic.min() == toxic.max():
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    sizes = np.array([len(x) for x in lists])
    begins, doc = passages(sizes)
    passage = np.repeat(np.arange(len(doc)), np.diff(np.append(begins, len(tokens))))
    buckets, bounds = word_buckets(list(words))
    owner, grams = np.repeat(np.arange(len(words)), np.diff(bounds)), np.maximum(1, np.diff(bounds))
    used, bucket = np.unique(buckets, return_inverse=True)
    generator = np.random.default_rng(seed)
    parts = [generator.normal(0, 0.1, (len(used), dimension)), generator.normal(0, 0.5, (dimension, 2)), np.zeros(2)]
    momenta = [np.zeros_like(p) for p in parts]
    weight = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    doc_first = np.concatenate([[0], np.flatnonzero(np.diff(doc)) + 1])
    for step in range(1, steps + 1):
        vectors, softmax, bias = parts
        contrast = softmax[:, 1] - softmax[:, 0]
        value = np.bincount(owner, (vectors @ contrast)[bucket], len(words)) / grams
        logit = np.bincount(passage, value[tokens], len(doc)) / PASSAGE_WORDS + bias[1] - bias[0]
        sharp = 1 + 4 * step / steps
        peak = np.maximum.reduceat(logit, doc_first)
        share = np.exp(sharp * (logit - peak[doc]))
        share /= np.bincount(doc, share)[doc]
        score = 1 / (1 + np.exp(-np.clip(np.bincount(doc, share * logit), -50, 50)))
        slope = ((score - toxic) * weight / len(toxic))[doc] * share
        on_words = np.bincount(tokens, slope[passage], len(words)) / PASSAGE_WORDS / grams
        on_buckets = np.bincount(bucket, on_words[owner], len(used))
        on_contrast = vectors.T @ on_buckets
        slopes = [np.outer(on_buckets, contrast), np.stack([-on_contrast, on_contrast], 1),
                  np.array([-slope.sum(), slope.sum()])]
        for part, momentum, slope in zip(parts, momenta, slopes):
            momentum *= 0.8
            momentum -= slope * rate / (np.linalg.norm(slope) + 1e-9)
            part += momentum
    vectors, softmax, bias = parts
    weights = np.zeros(BUCKETS)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> ToxicityModel:
    """Train on at most ``per_label`` labelled documents of each class; ``labels`` has doc_id and toxic.

    The bound is on the classifier's training rows only: every document is scored.
    """
    marks = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = sampled_ids(marks, "toxic", per_label)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text").toArrow()
    toxic = np.asarray(rows.column("toxic").to_pylist(), float)
    if not len(toxic):
        return ToxicityModel(np.zeros(BUCKETS), 0.0)
    return train(rows.column("text").to_pylist(), toxic)


def score(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) to each row; null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, lambda: shared.value.scorer(), "score double", keep)


def score_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
