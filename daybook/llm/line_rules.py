"""Line-first cleaning: drop lines that aren't prose, then documents that lose too much text.

Every line is judged alone by its punctuation, by signs of navigation and by phrases of
boilerplate. Counts of symbols and repetition over the whole text come beside that.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
# Phrases of page furniture, in lower case.
BOILERPLATE = ("all rights reserved", "cookie policy", "accept cookies", "privacy policy", "terms of use",
               "terms of service", "click here", "sign up for", "subscribe to our", "enable javascript",
               "share this", "follow us on", "lorem ipsum", "powered by")
NAVIGATION = r"(?i)^\W*(home|menu|login|log in|sign in|search|next|previous|back to top|skip to content|read more)\b"

SEPARATORS = r"\s[|/>»›·•-]\s"
CLOSED = r"""[.!?:;,"')\]…。！？：；，、”’»」』]\s*$"""


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def repeated_words(docs: DataFrame, words: str) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of three words that occur twice or more in the row.

    Windows are compared by 64-bit hashes, and sorted, so that equal ones are neighbours.
    """
    size = F.size(words)
    word = lambda k: F.get(F.col(words), k)
    docs = docs.withColumn("_windows", F.when(size > 3, F.transform(
        F.sequence(F.lit(0), size - 3), lambda k: F.xxhash64(word(k), word(k + 1), word(k + 2)))))
    docs = docs.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, k: F.struct(h.alias("h"), k.alias("k"))))))
    same = lambda x, k: F.coalesce(F.get(F.col("_sorted"), k)["h"] == x["h"], F.lit(False))
    docs = docs.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["k"])))
    count = F.aggregate("_starts", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda done, k: F.struct(
        k.alias("last"), (done["n"] + F.least(F.lit(3), k - done["last"])).alias("n")))["n"]
    return docs.withColumn("n_repeat_words", F.coalesce(count, F.lit(0)).cast("long")).drop(
        "_windows", "_sorted", "_starts")


def is_prose(line: Column) -> Column:
    """False for lines of navigation, boilerplate or loose labels.

    The first word alone makes no navigation: such a line also is short or has separators,
    and no punctuation closes it.
    """
    size = F.length(line)
    marks = F.regexp_count(line, F.lit(SYMBOLS))
    is_open = ~line.rlike(CLOSED)
    label = is_open & ~line.rlike(r"(\S+\s+){4}\S")
    menu = is_open & line.rlike(NAVIGATION) & (~line.rlike(r"(\S+\s+){7}\S") | line.rlike(SEPARATORS))
    return ~(label | menu | F.lower(line).rlike("|".join(BOILERPLATE)) | (marks * 10 > size))


def clean(docs: DataFrame, most_lost: float = 0.5, text: str = "text") -> DataFrame:
    """Add ``clean_text``, the lines that pass, and ``kept``, whether enough of the text is left.

    Lines without a word neither count nor go. A null or blank text isn't kept.
    """
    lines = F.split(text, "\n", -1)
    docs = docs.withColumn("_lines", F.filter(lines, lambda x: ~x.rlike(f"[^{SPACE[1:-1]}]") | is_prose(x)))
    total = F.length(F.regexp_replace(text, SPACE, ""))
    left = F.length(F.regexp_replace("clean_text", SPACE, ""))
    docs = docs.withColumn("clean_text", F.array_join("_lines", "\n")).drop("_lines")
    return docs.withColumn("kept", F.coalesce((total > 0) & (left >= (1 - most_lost) * total), F.lit(False)))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's words, symbols and repetition, and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = clean(docs).drop("clean_text").withColumn("words", words_of(F.col("text")))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(f"[^{SPACE[1:-1]}]"))
    docs = repeated_words(docs.withColumn("lines", lines), "words")
    count = F.size("words").cast("long")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return docs.select(
        "doc_id", count.alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", "kept").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))
