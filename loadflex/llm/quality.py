"""Quality rules: plain text statistics, and likeness to a trusted part of the corpus.

Each word gives two n-grams, itself and its last three characters, which are hashed into a
fixed number of buckets.  Two multinomials over the buckets are counted, one on trusted
documents and one on the whole corpus.  A document's score is the log-likelihood ratio
between them per n-gram: about zero for texts like the trusted ones, and well below for
texts that hold what those lack.  Every document whose score reaches a fixed threshold is
kept, so the same document always meets the same verdict.

All work is done by DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadflex.sources.tables import table_path

from .corpus import BLANKS, read_documents, texts_of

BUCKETS = 1 << 14
#: Counts added to each bucket of the trusted multinomial, dealt out like the whole corpus.
PRIOR = 1.0
#: Documents below this log-likelihood ratio per n-gram, in nats, are rejected.
THRESHOLD = -0.5
#: At most so many trusted documents are counted, chosen by a hash of their ids.
TRUSTED_ROWS = 100_000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = "#*$%&|<>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, f"[{BLANKS}]+"), lambda w: w != "")


def buckets(words: Column) -> Column:
    """The buckets of the words' n-grams; endings have their own half of the numbers."""
    bucket = lambda gram: F.pmod(F.xxhash64(gram), F.lit(BUCKETS)).cast("int")
    return F.concat(F.transform(words, bucket), F.transform(words, lambda w: bucket(F.right(w, F.lit(3))) + BUCKETS))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text."""
    def covered(windows: Column) -> Column:
        def doubled(ordered: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

        starts = let(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), doubled)
        reach = let(starts, lambda s: F.transform(s, lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            F.aggregate(reach, F.lit(0), lambda total, n: total + n))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW))))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(let(hashes, covered))


def bucket_ratios(texts: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of the trusted to the whole corpus' share of each bucket.

    The driver gets two counts a bucket.  Without any trusted document all ratios are 0.
    """
    # Bounded by TRUSTED_ROWS, so it can be sent to every executor.
    sample = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TRUSTED_ROWS).withColumn("trusted", F.lit(1))
    counts = (texts.join(F.broadcast(sample), "doc_id", "left")
              .select("trusted", F.explode(let(words_of(F.col("text")), buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("whole"), F.count("trusted").alias("trusted")).collect())
    whole, liked = [0] * 2 * BUCKETS, [0] * 2 * BUCKETS
    for row in counts:
        whole[row["bucket"]], liked[row["bucket"]] = row["whole"], row["trusted"]
    words, trusted_words = sum(whole) / 2, sum(liked) / 2
    if not trusted_words:
        return [0.0] * 2 * BUCKETS
    prior = PRIOR * BUCKETS
    return [math.log((t + prior * n / words) / (trusted_words + prior) * words / n) if n else 0.0
            for n, t in zip(whole, liked)]


def verdict(text: Column, ratios: list[float], threshold: float) -> Column:
    """A struct of a text's statistics, its likeness to trusted documents, and whether to keep it."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def from_words(words: Column) -> Column:
        ratio = F.aggregate(buckets(words), F.lit(0.0), lambda total, b: total + F.get(table, b))
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        repeated_words(words).cast("long").alias("n_repeat_words"),
                        F.coalesce(ratio / (2 * F.nullif(F.size(words), F.lit(0))), F.lit(0.0)).alias("likeness"))

    def judged(facts: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
        failed = (facts["n_words"] < MIN_WORDS) | (100 * facts["n_repeat_words"] > MAX_REPEAT_PERCENT * facts["n_words"])
        return F.struct(
            facts["n_words"].alias("n_words"), facts["word_chars"].alias("word_chars"),
            (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            facts["n_repeat_words"].alias("n_repeat_words"), facts["likeness"].alias("likeness"), failed.alias("base_failed"),
            (~failed & (facts["likeness"] >= threshold)).alias("kept"))

    return let(let(words_of(text), from_words), judged)


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict for every text of ``docs``.

    ``trusted`` has the ids of documents to take as an example in ``doc_id``; it may be
    empty, and then only the plain rules reject.  A null or empty text has no words and
    fails them.  Repeated rows and null ids are kept; other columns are not read.
    """
    texts = texts_of(docs, id_col, text_col)
    return texts.select("doc_id", verdict(F.col("text"), bucket_ratios(texts, trusted), threshold).alias("verdict")).select("doc_id", "verdict.*")


def good_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    ratios = bucket_ratios(texts_of(docs, id_col, text_col), trusted)
    return docs.where(verdict(F.coalesce(F.col(text_col), F.lit("")), ratios, threshold)["kept"])


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that people labelled as good."""
    return spark.read.parquet(table_path(tables_dir, "labels")).where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics, likeness to the documents labelled as good, and verdict for every document."""
    return judge_quality(read_documents(spark, tables_dir), trusted_documents(spark, tables_dir))
