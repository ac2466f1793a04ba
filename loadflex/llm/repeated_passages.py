"""Removal of every passage that occurs more than once in a corpus.

A byte goes if it lies in a string of a given length that also starts anywhere else.  Sorting
all suffixes of the corpus would show those strings side by side.  As in induced sorting,
only a sample of the suffixes is sorted, and what holds for the others follows from it.

The sample is chosen by content: of the short grams within a string, the one with the
smallest hash is its anchor, so equal strings have equal anchors at equal places.
Neighbouring starts that share an anchor form a run.  Runs are sorted and grouped by Spark,
which spills to disk what memory doesn't hold:

* Where two runs are equal throughout, all their starts repeat.
* Where runs share an anchor but differ, one of each kind is split into shorter runs, whose
  anchor is all that their strings have in common, and these are treated in the same way,
  down to single starts.
* All other starts are unique.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import map_texts, read_documents, stored, texts_of

LENGTH = 200
GRAM = 48
#: Bytes that are hashed together; longer texts are taken in parts.
BLOCK = 1 << 20
#: A table of places is sent to all workers up to so many bytes, and joined by a shuffle beyond.
SENT_BYTES = 48 << 20
RUN = "key long, first long, n int, centre long, anchor long, content long"
#: An odd multiplier and a random number for each byte value make the rolling hash.
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, "uint64")


class RollingHash:
    """Hashes of any parts of a block of bytes, from sums over the whole block."""

    def __init__(self, size: int):
        self.powers = np.cumprod(np.full(size, BASE, "uint64"))
        self.inverse = np.cumprod(np.full(size, pow(BASE, -1, 1 << 64), "uint64"))

    def load(self, block: np.ndarray) -> None:
        if len(block) > len(self.powers):
            self.__init__(len(block))
        self.sums = np.zeros(len(block) + 1, "uint64")
        np.cumsum(BYTE_VALUES[block] * self.powers[:len(block)], out=self.sums[1:])

    def __call__(self, first: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[first]) * self.inverse[first]
        return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def blocks(texts: list[bytes], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in a row, cut where they are long so that each start lies in one part.

    Yields the bytes and, for each part, its text's number, its place there and here, and its size.
    """
    parts, size = [], 0
    for n, text in enumerate(texts):
        for at in range(0, max(0, len(text) - length + 1), BLOCK):
            part = text[at:at + BLOCK + length - 1]
            parts.append((part, n, at, size, len(part)))
            size += len(part)
            if size >= BLOCK:
                yield b"".join(p[0] for p in parts), *np.array([p[1:] for p in parts]).T
                parts, size = [], 0
    if parts:
        yield b"".join(p[0] for p in parts), *np.array([p[1:] for p in parts]).T


def find_runs(texts: list[bytes], length: int, gram: int, rolling: RollingHash) -> Iterator[tuple[np.ndarray, ...]]:
    """(text number, first start, starts, place of the anchor, its hash, hash of all the run's bytes) of every run."""
    for data, number, there, here, sizes in blocks(texts, length):
        block = np.frombuffer(data, "uint8")
        rolling.load(block)
        grams = rolling(slice(0, len(block) - gram + 1), slice(gram, len(block) + 1))
        # The smallest hash within each string, with its place in the lower half; ties go to the first.
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype="uint64")
        wide, window = 1, length - gram + 1
        while wide < window:
            step = min(wide, window - wide)
            least = np.minimum(least[:-step], least[step:])
            wide += step
        anchor = (least & np.uint64(0xFFFFFFFF)).astype("int64")
        inside = np.zeros(len(anchor) + 2, "int8")
        np.add.at(inside, here + 1, 1)
        np.add.at(inside, here + sizes - length + 2, -1)
        inside = np.cumsum(inside, dtype="int8")[1:-1] > 0
        changes = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        edges = np.unique(np.concatenate([[0], changes, here, here + sizes - length + 1]))
        edges = edges[edges <= len(anchor)]
        first, end = edges[:-1] if edges[-1] == len(anchor) else edges, np.append(edges[1:], len(anchor))[:len(edges)]
        end = end[:len(first)]
        first, end = first[inside[first]], end[inside[first]]
        part = np.searchsorted(here, first, "right") - 1
        shift = there[part] - here[part]
        yield (number[part], first + shift, end - first, anchor[first] + shift, grams[anchor[first]].view("int64"),
               rolling(first, end + length - 1).view("int64"))


def with_places(texts: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """``texts`` with the lists of ``places``, a stored table, joined by the texts' hash."""
    size = places.agg(F.coalesce(F.sum(F.size("places") * 32 + 64), F.lit(0))).first()[0]
    keyed = texts.withColumn("key", F.xxhash64("text"))
    return keyed.join(F.broadcast(places) if size <= SENT_BYTES else places.hint("shuffle_hash"), "key", how)


def split_runs(texts: DataFrame, runs: DataFrame, length: int, starts: int) -> DataFrame:
    """``runs`` cut into runs of up to ``starts`` starts, at fixed distances from their anchors."""
    places = stored(runs.groupBy("key").agg(F.collect_list(F.struct("first", "n", "centre")).alias("places")), "places")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash(4 * length)

        def pieces(key: int, data: np.ndarray, first: int, n: int, centre: int) -> tuple[np.ndarray, ...]:
            # Cell c has the starts from centre - (c + 1) * starts + 1 to centre - c * starts.
            cells = np.arange((centre - first) // starts, (centre - first - n + 1) // starts - 1, -1)
            lowest, highest = centre - (cells + 1) * starts + 1, centre - cells * starts
            begin, end = np.maximum(lowest, first), np.minimum(highest, first + n - 1) + 1
            rolling.load(data[first:first + n + length - 1])
            core = rolling(np.clip(highest - first, 0, None), lowest - first + length) if starts > 1 else None
            content = rolling(begin - first, end - first + length - 1)
            return np.full(len(cells), key), begin, end - begin, np.full(len(cells), centre), content if core is None else core, content

        for batch in batches:
            rows: list[tuple] = []
            for key, text, places in zip(batch["key"].to_pylist(), batch["text"].to_pylist(), batch["places"].to_pylist()):
                data = np.frombuffer(text.encode(), "uint8")
                rows += [pieces(key, data, *place.values()) for place in places]
                if len(rows) > 2000:
                    yield run_batch(rows)
                    rows = []
            if rows:
                yield run_batch(rows)

    return with_places(texts.select("text"), places, "inner").select("key", "text", "places").mapInArrow(split, RUN)


def run_batch(rows: list[tuple]) -> pa.RecordBatch:
    key, first, n, centre, anchor, content = (np.concatenate(c) for c in zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (
        key, first, n.astype("int32"), centre, anchor.view("int64"), content.view("int64"))],
        ["key", "first", "n", "centre", "anchor", "content"])


def repeated_starts(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """(key, first, n): ranges of starts whose strings repeat, by the hash of their text."""
    def find():
        rolling = RollingHash(BLOCK + length)

        def apply(keys, texts):
            keys, found = np.array(keys, "int64"), list(find_runs([t.encode() for t in texts], length, gram, rolling))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, "int64")] * 6
            return dict(zip(("key", "first", "n", "centre", "anchor", "content"), [keys[columns[0]], *columns[1:]]))
        return apply

    runs = map_texts(texts.select(F.xxhash64("text").alias("doc_id"), "text"), RUN, find)
    found = []
    for starts in (length // 12 + 1, 1, 0):  # in a run after each split; its strings have to overlap
        runs = stored(runs, "runs")
        shared = runs.groupBy("anchor").count().where("count > 1").select("anchor")
        runs = stored(runs.join(shared, "anchor", "left_semi"), "shared_runs")
        contents = stored(runs.groupBy("anchor", "content").agg(
            F.count("*").alias("times"), F.min(F.struct("key", "first", "n", "centre")).alias("one")), "contents")
        equal = contents.where("times > 1").select("anchor", "content")
        found.append(runs.join(equal, ["anchor", "content"], "left_semi").select("key", "first", "n"))
        if starts:
            differ = contents.groupBy("anchor").count().where("count > 1").select("anchor")
            runs = split_runs(texts, contents.join(differ, "anchor", "left_semi").select("one.*"), length, starts)
    return found[0].union(found[1]).union(found[2])


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every text; ``kept`` has the bytes that stay.

    Texts are taken as UTF-8, and strings never cross them.  A null or empty text, and any
    shorter than ``length``, stays whole.  Repeated rows count as occurrences of each other;
    null ids are kept; other columns are not read.
    """
    texts = texts_of(docs, id_col, text_col)
    places = stored(repeated_starts(texts, length, gram).groupBy("key").agg(
        F.collect_set(F.struct("first", "n")).alias("places")), "places")
    joined = with_places(texts, places, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = []
            for text, ranges in zip(batch["text"], batch["places"]):
                data, at, spans, kept = text.as_py().encode(), 0, 0, []
                for first, n in sorted((r["first"], r["n"]) for r in ranges.as_py() or ()):
                    if first > at or not spans:
                        kept.append(data[at:first])
                        spans += 1
                    at = max(at, first + n + length - 1)
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), spans, kept))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in zip(*rows))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.select("doc_id", "text", "places").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
