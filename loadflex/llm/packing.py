"""Packing of tokenized documents into training sequences of a fixed capacity.

How full sequences get depends only on how many pieces there are of each length, and there
are at most as many lengths as a sequence has tokens.  So the packing is planned on that
histogram, whatever the size of the corpus, as runs of equal lengths that go to runs of
sequences; then every piece finds its place by its length and its rank among the pieces of
that length.

The plan treats pieces above a third of the capacity first: at most two of them fit into a
sequence, so each is matched greedily with the longest partner that fits.  Shorter pieces
then go, longest first, into the tightest gap that takes them, and open a sequence only
where no gap does.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import map_texts, read_documents, stored, texts_of
from .encoding import PieceEncoder, packed, tokenizer_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
CAPACITY = 4096
#: Pieces that one task ranks together.
SHARD_ROWS = 20_000


class Run(NamedTuple):
    """Pieces of one length from rank ``first`` on: ``each`` to a sequence, from ``offset`` there."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


class Plan:
    """Runs for a histogram of lengths, and the number of sequences they take."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(histogram)
        self.placed = dict.fromkeys(histogram, 0)
        self.runs: list[Run] = []
        self.sequences = 0
        self.gaps: list[int] = []  # sorted sizes of gaps, each with its runs of sequences in by_gap
        self.by_gap: dict[int, list[tuple[int, int]]] = {}
        large = sorted(n for n in histogram if 3 * n > capacity)
        self._match(large)
        for length in sorted(set(histogram) - set(large), reverse=True):
            self._fit(length)

    def _place(self, length: int, count: int, each: int, sequence: int, offset: int) -> None:
        self.runs.append(Run(length, self.placed[length], each, sequence, offset))
        self.placed[length] += count
        self.left[length] -= count

    def _open(self, gap: int, sequence: int, count: int) -> None:
        """Note that ``count`` sequences from ``sequence`` on have ``gap`` tokens left."""
        if gap and count:
            if gap not in self.by_gap:
                insort(self.gaps, gap)
            self.by_gap.setdefault(gap, []).append((sequence, count))

    def _match(self, large: list[int]) -> None:
        while large:
            length = large[-1]
            fits = bisect_right(large, self.capacity - length)
            partner = large[fits - 1] if fits else 0
            if partner == length and self.left[length] == 1:
                partner = large[fits - 2] if fits > 1 else 0
            count = self.left[length] // 2 if partner == length else min(self.left[length], self.left.get(partner, 1 << 62))
            self._place(length, count, 1, self.sequences, 0)
            if partner:
                self._place(partner, count, 1, self.sequences, length)
            self._open(self.capacity - length - partner, self.sequences, count)
            self.sequences += count
            for n in {length, partner} - {0}:
                if not self.left[n]:
                    large.remove(n)

    def _fit(self, length: int) -> None:
        while left := self.left[length]:
            at = bisect_left(self.gaps, length)
            if at == len(self.gaps):
                count = -(-left // (self.capacity // length))
                self._open(self.capacity, self.sequences, count)
                self.sequences += count
                continue
            gap = self.gaps[at]
            sequence, count = self.by_gap[gap].pop()
            if not self.by_gap[gap]:
                del self.by_gap[gap], self.gaps[at]
            each = min(gap // length, left)
            used = min(count, left // each)
            self._place(length, used * each, each, sequence, self.capacity - gap)
            self._open(gap - each * length, sequence, used)
            self._open(gap, sequence + used, count - used)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's tokens and ``end_id``, in pieces.

    Only documents longer than ``capacity`` are cut.  ``ids`` holds little-endian unsigned
    32-bit integers.  A null or empty text gives one piece, the end alone; repeated rows and
    null ids are kept; other columns are not read.
    """
    end, step = packed([end_id]), 4 * capacity

    def start():
        encoder = PieceEncoder(tokenizer)

        def apply(ids, texts):
            rows = [(doc, i, tokens[at:at + step]) for doc, text in zip(ids, texts)
                    for tokens in [encoder.encode(text) + end] for i, at in enumerate(range(0, len(tokens), step))]
            return {"doc_id": [r[0] for r in rows], "piece": [r[1] for r in rows],
                    "start": [r[1] * capacity for r in rows], "length": [len(r[2]) // 4 for r in rows],
                    "ids": [r[2] for r in rows]}
        return apply

    return map_texts(texts_of(docs, id_col, text_col),
                     "doc_id long, piece int, start long, length long, ids binary", start)


def pack(pieces: DataFrame, capacity: int, order: list[str], length_col: str = "length") -> DataFrame:
    """``pieces`` with the columns (sequence_id, offset): the place of each piece.

    Lengths lie between 1 and ``capacity``.  ``pieces`` is read three times, so pass a stored
    table.  ``order`` names columns that tell pieces apart; pieces equal in them take
    neighbouring places in any order.  An empty table stays empty.  The driver gets the
    histogram of lengths only, and the plan made from it is bounded by the capacity.
    """
    length = F.col(length_col)
    histogram = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    shards = sum(histogram.values()) // SHARD_ROWS + 1
    runs = sorted(Plan(histogram, capacity).runs)
    table = np.array(runs or [(0, 0, 1, 0, 0)], "int64").T
    keys = (table[0] << 48) + table[1]

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (lengths.to_numpy() << 48) + ranks.to_numpy(), "right") - 1
        _, first, each, sequence, offset = table[:, at]
        row, column = np.divmod(ranks.to_numpy() - first, each)
        return pd.DataFrame({"sequence_id": sequence + row, "offset": offset + column * lengths.to_numpy()})

    # A length that many pieces share is ranked in several shards, each from where the last ended.
    shard = F.pmod(F.xxhash64(*order), F.lit(shards))
    sharded = pieces.withColumns({"_length": length, "_shard": shard})
    before = sharded.groupBy("_length", "_shard").count().select("_length", "_shard", F.coalesce(F.sum("count").over(
        Window.partitionBy("_length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_length", "_shard").orderBy(*order)) - 1
    placed = (sharded.withColumn("_rank", rank).join(before, ["_length", "_shard"])
              .withColumn("_place", place("_length", F.col("_rank") + F.col("_before"))))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    pieces = cut_documents(docs, tokenizer, end_id, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "pieces"), capacity, ["doc_id", "piece"])


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_documents(spark, tables_dir), tokenizer_path(TOKENIZER))
