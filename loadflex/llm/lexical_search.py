"""The best documents for each of a set of queries by shared words, exactly and over all documents.

A score depends only on how often a document holds each word of the queries, and on its length
class ``m``.  Documents are therefore first reduced to the queries' vocabulary: a bag of word
numbers and counts.  Documents with the same bag and the same ``m`` form a class, found by
grouping on a hash and then on the bag itself.  Each class is scored once, whatever the number
of its members, so a page copied a million times costs one score.  Only the members of classes
that reach a result are looked up again, in ascending order of their ids.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadflex.sources.tables import table_path

from .corpus import read_documents, stored

#: Results for each query.
TOP = 20
#: Percent of a document's weight that follows its length.
LENGTH_PERCENT = 25
#: Queries that are scored together; their vocabulary is held by every task.
BLOCK_QUERIES = 500
#: Classes that a task scores at a time, and the cells of their matrix of words.
CELLS = 1 << 22

#: Bytes of UTF-8 texts: letters, digits and all beyond ASCII stay, A-Z in lower case; others part words.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class Queries:
    """The vocabulary of a block of queries, and how often each query holds each word."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        self.ids = [i for i, _ in rows]
        counts = [Counter(terms(text)) for _, text in rows]
        self.words = {w: i for i, w in enumerate(sorted(set().union(*counts)))}
        self.repeats = np.zeros((len(self.words), len(rows)))
        for query, held in enumerate(counts):
            for word, n in held.items():
                self.repeats[self.words[word], query] = n


def bags(docs: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, bag) of every document with a term: its terms with repeats, and its bag, the
    numbers and counts of its vocabulary words as pairs of unsigned 32-bit integers."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("bag", pa.binary())])

    def bag(found: list[bytes]) -> bytes:
        counts = Counter(map(words.get, found))
        counts.pop(None, None)
        return np.array(sorted(counts.items()), "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [(i, len(t), bag(t)) for i, t in zip(part["doc_id"].to_pylist(), map(terms, part["text"].to_pylist())) if t]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 3, schema)], schema=schema)

    return docs.mapInArrow(run, "doc_id long, n long, bag binary")


def document_frequencies(found: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` vocabulary words; every task adds up its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch["bag"].to_pylist()), "<u4")[::2]
            total += np.bincount(held, minlength=size)
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[word])], ["word", "df"])

    df = np.zeros(size, np.int64)
    for word, n in found.select("bag").mapInArrow(run, "word long, df long").groupBy("word").agg(F.sum("df")).collect():
        df[word] = n
    return df


def scores(bag_list: list[bytes], m: np.ndarray, weights: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Scores of each bag for each query.

    Terms' shares are worked out in 64-bit integers.  Their sums are far below 2**53, so the
    matrix product in doubles is exact.
    """
    row = np.repeat(np.arange(len(bag_list)), [len(b) // 8 for b in bag_list])
    word, tf = np.frombuffer(b"".join(bag_list), "<u4").astype(np.int64).reshape(-1, 2).T
    shares = np.zeros((len(bag_list), len(weights)))
    shares[row, word] = weights[word] * (1_000_000_000 * tf // (1000 * tf + 12 * m[row]))
    return shares @ repeats


def best_classes(classes: DataFrame, weights: np.ndarray, queries: Queries, top: int) -> DataFrame:
    """Each query's ``top`` classes by score, then by smallest id; every task picks its own first."""
    step = max(1, CELLS // max(1, len(weights)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in queries.ids]
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                bag_list, m, first = part["bag"].to_pylist(), part["m"].to_numpy(), part["first_id"].to_numpy()
                found = scores(bag_list, m, weights, queries.repeats)
                for query, held in enumerate(best):
                    score = found[:, query]
                    lowest = held[-1][0] if len(held) == top else 1
                    rows = np.flatnonzero(score >= lowest)
                    rows = rows[np.lexsort((first[rows], -score[rows]))[:top]]
                    held += [(int(score[r]), int(first[r]), int(m[r]), bag_list[r]) for r in rows]
                    held.sort(key=lambda c: (-c[0], c[1]))
                    del held[top:]
        rows = [(item, *c) for item, held in zip(queries.ids, best) for c in held]
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.binary()])],
                                         ["item_id", "score", "first_id", "m", "bag"])

    found = classes.select("first_id", "m", "bag").mapInArrow(run, "item_id long, score long, first_id long, m long, bag binary")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "first_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top).drop("place")


def search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    found = stored(bags(docs, queries.words), "search-bags")
    documents, length = found.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = document_frequencies(found, len(queries.words))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    m = F.lit(100 - LENGTH_PERCENT) + F.expr(f"({LENGTH_PERCENT} * n * {documents}L) div {max(length, 1)}L")
    members = found.where(F.length("bag") > 0).select("doc_id", m.alias("m"), "bag", F.xxhash64("bag").alias("hash"))
    classes = members.groupBy("hash", "m", "bag").agg(F.min("doc_id").alias("first_id"))
    best = stored(best_classes(classes, weights, queries, top), "search-classes")
    # A query's results lie within its best classes and, of each, within the smallest ids.
    chosen = F.broadcast(best.select(F.xxhash64("bag").alias("hash"), "m", "bag").distinct())
    by_id = Window.partitionBy("hash", "m", "bag").orderBy("doc_id")
    copies = members.join(chosen, ["hash", "m", "bag"], "left_semi").withColumn("copy", F.row_number().over(by_id))
    hits = best.join(copies.where(F.col("copy") <= top), ["m", "bag"])
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = hits.select("item_id", F.row_number().over(by_score).alias("rank"), "doc_id", "score")
    return ranked.where(F.col("rank") <= top)


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, block: int = BLOCK_QUERIES,
           id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``top`` documents of each query, equal scores by ascending id.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case.
    A rare term weighs more, and repeats of a term in a document count less and less, the less
    so the longer the document is.  Only documents that share a term with a query are returned, so
    a query may have fewer results, or none where its text is null, empty or unmatched.  Null
    texts have no terms.  Queries are read in blocks of ``block``; ids of queries should be unique,
    ids of documents may repeat, and each row then takes a rank of its own.  Other columns are not
    read.  Empty tables give an empty result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id), F.coalesce(F.col(query_text), F.lit("")).cast("binary"))
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rows = []
    for row in asked.toLocalIterator():
        rows.append((row[0], bytes(row[1])))
        if len(rows) == block:
            result, rows = result.union(search_block(docs, Queries(rows), top)), []
    return result.union(search_block(docs, Queries(rows), top)) if rows else result


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents most like each benchmark item, to see what a model may have learned it from."""
    return search(read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
