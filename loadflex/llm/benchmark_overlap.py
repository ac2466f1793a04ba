"""Documents that hold test items of a benchmark, with a few changes or none.

An item may be found with a number of errors in proportion to its length.  It is split into
one piece more than that, so wherever it occurs, at least one piece occurs unchanged.  One
pass over a text finds all pieces of all items, and each place they point to is then checked
with Myers' bit-parallel edit distance.

Texts are compared without case, punctuation and differences in white space.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadflex.sources.tables import table_path

from .corpus import map_texts, read_documents, texts_of

#: One error is allowed for so many bytes of an item.
BYTES_PER_ERROR = 16
#: Items are searched in blocks of about so many bytes, which bounds what a task holds.
BLOCK_BYTES = 4 << 20
PUNCTUATION = string.punctuation.encode()


def plain(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(None, PUNCTUATION).split())


def pieces(item: bytes, errors: int) -> Iterator[tuple[int, bytes]]:
    """``errors`` + 1 pieces of the item, each with its offset."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return ((a, item[a:b]) for a, b in zip(cuts, cuts[1:]))


def least_distance(item: bytes, text: bytes) -> int:
    """The edit distance between the item and the part of the text most like it."""
    places: dict[int, int] = defaultdict(int)
    for i, byte in enumerate(item):
        places[byte] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, score = full, 0, len(item)
    best = score
    for byte in text:
        same = places.get(byte, 0)
        x = same | less
        diagonal = ((((x & more) + more) ^ more) | x) & full
        up = less | (full & ~(diagonal | more))
        down = more & diagonal
        score += bool(up & last) - bool(down & last)
        best = min(best, score)
        up, down = (up << 1) & full, (down << 1) & full
        more, less = down | (full & ~(diagonal | up)), up & diagonal
    return best


class ItemFinder:
    """Finds items, given as (id, plain text), in plain texts."""

    def __init__(self, items: list[tuple[int, bytes]], bytes_per_error: int):
        import ahocorasick

        self.items = [(item_id, item, len(item) // bytes_per_error) for item_id, item in items]
        found: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, item, errors) in enumerate(self.items):
            for offset, piece in pieces(item, errors):
                found[piece].append((n, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in found.items():
            self.automaton.add_word(piece.decode("latin-1"), (len(piece), owners))
        self.automaton.make_automaton()

    def find(self, text: bytes) -> list[tuple[int, int]]:
        """(item id, distance) of each item that the text holds."""
        places: dict[int, set[int]] = defaultdict(set)
        for end, (size, owners) in self.automaton.iter(text.decode("latin-1")):
            for n, offset in owners:
                places[n].add(end + 1 - size - offset)
        found = []
        for n, starts in places.items():
            item_id, item, errors = self.items[n]
            best, until = errors + 1, None
            for start in sorted(starts):
                if until is None or start > until:  # places this near share a region
                    region = text[max(0, start - errors):start + len(item) + 2 * errors]
                    best, until = min(best, 0 if item in region else least_distance(item, region)), start + errors
                if not best:
                    break
            if best <= errors:
                found.append((item_id, best))
        return found


def blocks_of(items: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """Items as (id, plain text), in lists of about BLOCK_BYTES; those without text are left out."""
    block, size = [], 0
    for row in items.where("text is not null").select("item_id", "text").toLocalIterator():
        if item := plain(row["text"]):
            block.append((row["item_id"], item))
            size += len(item)
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_items(docs: DataFrame, items: DataFrame, bytes_per_error: int = BYTES_PER_ERROR,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, distance) for each document and each item of ``items`` that it holds.

    ``distance`` counts the errors.  Items (item_id, text) without any letter or digit match
    nothing, nor do null and empty texts.  Repeated documents and items give a row each.
    Items are read in blocks, each searched in all documents.
    """
    texts, schema = texts_of(docs, id_col, text_col), "doc_id long, item_id long, distance int"

    def search(block: list[tuple[int, bytes]]) -> DataFrame:
        def start():
            finder = ItemFinder(block, bytes_per_error)

            def apply(ids, texts):
                rows = [(doc, *hit) for doc, text in zip(ids, texts) for hit in finder.find(plain(text))]
                return {name: [r[i] for r in rows] for i, name in enumerate(("doc_id", "item_id", "distance"))}
            return apply

        return map_texts(texts, schema, start)

    found = docs.sparkSession.createDataFrame([], schema)
    for block in blocks_of(items):
        found = found.union(search(block))
    return found


def holds_any(block: list[tuple[int, bytes]], bytes_per_error: int):
    """A function of a text column: whether it holds any item of the block."""
    @F.pandas_udf("boolean")
    def holds(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(block, bytes_per_error)
        for batch in texts:
            yield batch.map(lambda t: bool(finder.find(plain(t)))).astype(bool)

    return holds


def without_items(docs: DataFrame, items: DataFrame, bytes_per_error: int = BYTES_PER_ERROR, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold none of ``items``, with all their columns."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    for block in blocks_of(items):
        docs = docs.where(~holds_any(block, bytes_per_error)(text))
    return docs


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds an item of the table ``benchmark``, with the item."""
    return find_items(read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
