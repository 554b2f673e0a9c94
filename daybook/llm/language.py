"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the characters of its words, given the characters before
them in the word. The models share sorted arrays of n-gram hashes, with a column for
each language. A text gets the language whose model gives it the lowest cross-entropy
for each character; a text that even this model finds stranger than nearly all texts of
its language is rejected.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import WordMemo, annotate, sums
from .ngrams import code_points, gram_hashes
from .sampling import held_out, sampled_ids

ORDER = 4
UNKNOWN = "und"
BEGIN, END = "\x02" * (ORDER - 1), "\x03"
LETTERS = regex.compile(r"\p{L}+")


def text_words(text: str | None) -> list[str]:
    return LETTERS.findall(text.lower()) if text else []


def predicted_positions(bounds: np.ndarray) -> np.ndarray:
    """Positions that a model predicts: every letter and end mark, but no begin mark."""
    first = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(first, bounds[:-1], 1)
    np.add.at(first, bounds[:-1] + ORDER - 1, -1)
    return np.flatnonzero(np.cumsum(first[:-1]) == 0)


class LanguageModels:
    """Discounted probabilities of n-grams and back-off weights of their contexts, by order and language."""

    def __init__(self, languages: list[str], words: list[str], counts: np.ndarray):
        """``counts`` has a row for each word and a column for each language."""
        self.languages = languages
        self.limits = np.full(len(languages), np.inf)
        points, bounds = code_points(words, BEGIN, END)
        at = predicted_positions(bounds)
        word = np.repeat(np.arange(len(words)), np.diff(bounds))[at]
        self.floor = 1 / (len(np.unique(points[at])) + 1)
        hashes = {n: gram_hashes(points, n) for n in range(1, ORDER + 1)}
        self.grams, self.contexts = {}, {}
        seen = None
        for n in range(ORDER, 0, -1):
            keys, where, kind = np.unique(hashes[n][at - n + 1], return_index=True, return_inverse=True)
            if seen is None:  # the longest n-grams count as often as they occur
                count = self._by_key(kind, counts[word], len(keys))
            else:  # shorter ones, once for each different character before them
                longer, longer_at = seen
                count = self._by_key(kind[longer_at], (longer > 0).astype(float), len(keys))
            seen = count, where
            begins = at[where] - n + 1
            context = hashes[n - 1][begins] if n > 1 else np.zeros(len(keys), np.uint64)
            context_keys, of = np.unique(context, return_inverse=True)
            total = self._by_key(of, count, len(context_keys))
            once, twice = (count == 1).sum(0), (count == 2).sum(0)
            discount = np.clip((once + 1) / (once + 2 * twice + 2), 0.1, 0.95)
            share = np.maximum(count - discount, 0) / np.maximum(total, 1)[of]
            discounted = np.where(count > 0, np.minimum(count, discount), 0)
            weight = np.where(total > 0, self._by_key(of, discounted, len(context_keys)) / np.maximum(total, 1), 1)
            self.grams[n], self.contexts[n] = (keys, share), (context_keys, weight)

    @staticmethod
    def _by_key(key: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(key, column, size) for column in values.T], 1)

    @staticmethod
    def _rows(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
        known, values = table
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where((known[at] == keys)[:, None], values[at], missing)

    def word_values(self, words: list[str]) -> np.ndarray:
        """For each word, its negative log-likelihood under each model, then its number of symbols."""
        if not words:
            return np.zeros((0, len(self.languages) + 1))
        points, bounds = code_points(words, BEGIN, END)
        at = predicted_positions(bounds)
        chance = np.full((len(at), len(self.languages)), self.floor)
        for n in range(1, ORDER + 1):
            begins = at - n + 1
            context = gram_hashes(points, n - 1)[begins] if n > 1 else np.zeros(len(at), np.uint64)
            chance *= self._rows(self.contexts[n], context, 1.0)
            chance += self._rows(self.grams[n], gram_hashes(points, n)[begins], 0.0)
        sizes = np.diff(bounds) - (ORDER - 1)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return np.column_stack([sums(-np.log(chance), ends), sizes])

    def identifier(self):
        memo = WordMemo(self.word_values)
        names = np.array([*self.languages, UNKNOWN], object)

        def identify(texts: list) -> dict:
            values, bounds = memo([text_words(t) for t in texts])
            total = sums(values, bounds)
            size = total[:, -1]
            entropy = total[:, :-1] / np.maximum(size, 1)[:, None]
            best = np.argmin(entropy, 1)
            lowest = entropy[np.arange(len(texts)), best]
            odds = np.exp(np.maximum((lowest[:, None] - entropy) * np.minimum(size, 50)[:, None], -700)).sum(1)
            blank = size == 0
            return {"lang_pred": names[np.where(blank, len(self.languages), best)].tolist(),
                    "score": np.where(blank, 0.0, 1 / odds), "entropy": lowest,
                    "rejected": blank | (lowest > self.limits[best])}

        return identify


FIELDS = "lang_pred string, score double, entropy double, rejected boolean"


def fit(docs: DataFrame, per_language: int = 800, slack: float = 1.3) -> LanguageModels | None:
    """Models of the languages named in ``lang``, from at most ``per_language`` documents of each.

    A quarter of these documents sets the rejection limits instead: ``slack`` times the
    cross-entropy that 99 of 100 of them stay below. Null languages and texts teach
    nothing; without any labelled text there is no model.
    """
    picked = F.broadcast(sampled_ids(docs, "lang", per_language).select("doc_id"))
    sample = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL").join(picked, "doc_id")
    tuning = F.xxhash64("doc_id", F.lit("limits")) % 4 == 0
    rows = (sample.where(~tuning)
            .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
            .groupBy("lang", "word").count().orderBy("lang", "word").toArrow())
    if not rows.num_rows:
        return None
    languages, language = np.unique(rows.column("lang").to_numpy().astype(str), return_inverse=True)
    words, word = np.unique(rows.column("word").to_numpy().astype(str), return_inverse=True)
    counts = np.zeros((len(words), len(languages)))
    counts[word, language] = rows.column("count").to_numpy()
    models = LanguageModels(languages.tolist(), words.tolist(), counts)
    limits = (identify(sample.where(tuning), models, ["lang"]).where("lang = lang_pred")
              .groupBy("lang").agg(F.percentile("entropy", F.lit(0.99)).alias("entropy")).collect())
    for row in limits:
        models.limits[languages.tolist().index(row["lang"])] = slack * row["entropy"]
    return models


def identify(docs: DataFrame, models: LanguageModels | None, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``entropy`` and ``rejected`` to each row.

    A null text, or one without a letter, is ``und`` with score 0, and rejected. So is
    every text when there is no model.
    """
    if models is None:
        names = docs.columns if keep is None else keep
        return docs.select(*[c for c in names if c.lower() not in ("lang_pred", "score", "entropy", "rejected")],
                           F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(0.0).alias("entropy"), F.lit(True).alias("rejected"))
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return annotate(docs, lambda: shared.value.identifier(), FIELDS, keep)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    models = fit(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, models, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
