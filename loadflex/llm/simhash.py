"""Near-duplicate documents by SimHash, found with vantage-point trees.

A document's fingerprint has 64 bits, each set where most of its word shingles' hashes have
it set.  Documents whose fingerprints differ in few bits are linked, and links join into
groups.

Fingerprints are dealt into the leaves of a vantage-point tree: each node keeps those within
a radius of its vantage point on one side and the rest on the other.  By the triangle
inequality, a pair within the wanted distance can lie on both sides only where the inner
fingerprint is close to the boundary, so just those are copied outward.  Every close pair
then meets in some leaf, and each leaf is searched on its own, by smaller trees of the same
kind where it is large.  A leaf returns the groups it finds, never its pairs.
"""

from __future__ import annotations

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components, local_components
from .corpus import map_texts, read_documents, stored, texts_of

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints that the driver builds the tree from; their number bounds the tree.
SAMPLE_ROWS = 50_000
LEAF_ROWS = 1000
LEAST_SAMPLED = 8


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the text's word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # on bytes both steps know ASCII only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8")
    votes = np.zeros(64, "int64")
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype="uint32")
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, bits): the fingerprint of every text as a signed integer."""
    def start():
        return lambda ids, texts: {"doc_id": ids, "bits": np.array(
            [fingerprint(t, shingle_words) for t in texts], "uint64").view("int64")}

    return map_texts(texts_of(docs, id_col, text_col), "doc_id long, bits long", start)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


class Node(NamedTuple):
    """Fingerprints within ``radius`` of ``point`` go to ``inner``; leaves are numbers."""

    point: np.uint64
    radius: int
    inner: "Node | int"
    outer: "Node | int"


def boundary(points: np.ndarray, tries: int = 8) -> tuple[np.uint64, int, np.ndarray]:
    """A vantage point among ``points``, the median distance from it, and all distances.

    Of a few candidates, the one whose distances vary most leaves the fewest near the boundary.
    """
    some = points[np.linspace(0, len(points) - 1, 2000).astype(int)] if len(points) > 2000 else points
    point = max(some[np.linspace(0, len(some) - 1, tries).astype(int)], key=lambda p: distance(some, p).var())
    far = distance(points, point)
    return point, int(np.median(far)), far


def build_tree(sample: np.ndarray, rows: int) -> Node | int:
    """A tree whose leaves each take about LEAF_ROWS of ``rows`` fingerprints like those in ``sample``."""
    leaves = iter(range(1 << 62))

    def grow(points: np.ndarray, rows: float) -> Node | int:
        if rows <= LEAF_ROWS or len(points) < LEAST_SAMPLED:
            return next(leaves)
        point, radius, far = boundary(points)
        inner = far <= radius
        if inner.all():
            return next(leaves)
        share = inner.mean()
        return Node(point, radius, grow(points[inner], rows * share), grow(points[~inner], rows * (1 - share)))

    return grow(sample, rows)


def deal(node: Node | int, points: np.ndarray, at: np.ndarray, max_bits: int):
    """(leaf, positions) of the fingerprints that have to be searched in each leaf."""
    if not len(at):
        return
    if not isinstance(node, Node):
        yield node, at
        return
    far = distance(points[at], node.point).astype(int)
    yield from deal(node.inner, points, at[far <= node.radius], max_bits)
    yield from deal(node.outer, points, at[far > node.radius - max_bits], max_bits)


def close_pairs(points: np.ndarray, at: np.ndarray, max_bits: int):
    """Pairs of positions that connect all fingerprints within ``max_bits`` of each other."""
    if len(at) > 2 * LEAF_ROWS:
        _, radius, far = boundary(points[at])
        inner, outer = far <= radius, far.astype(int) > radius - max_bits
        if max(inner.sum(), outer.sum()) < 0.9 * len(at):
            yield from close_pairs(points, at[inner], max_bits)
            yield from close_pairs(points, at[outer], max_bits)
            return
    for first in range(0, len(at), LEAF_ROWS):
        block = at[first:first + LEAF_ROWS]
        for other in range(first, len(at), LEAF_ROWS):
            a, b = np.nonzero(distance(points[block][:, None], points[at[other:other + LEAF_ROWS]][None, :]) <= max_bits)
            yield block[a], at[other + b]


def link_fingerprints(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): nodes that lie in one group, enough of them to connect every group.

    ``points`` has distinct fingerprints in ``bits``, each with its ``node``; it is read three times.
    """
    rows = points.count()
    sample = [r[0] for r in points.select("bits").orderBy(F.xxhash64("bits")).limit(SAMPLE_ROWS).collect()]
    tree = build_tree(np.array(sample, "int64").view("uint64"), rows)

    def spread(batches):
        for batch in batches:
            bits = batch["bits"].to_numpy().view("uint64")
            for leaf, at in deal(tree, bits, np.arange(len(bits)), max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), leaf)), batch["node"].take(at), batch["bits"].take(at)],
                                                 ["leaf", "node", "bits"])

    def search(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("node")
        nodes, bits = leaf["node"].to_numpy(), leaf["bits"].to_numpy().view("uint64")
        pairs = list(close_pairs(bits, np.arange(len(bits)), max_bits))
        label = local_components(len(bits), *(np.concatenate(side) for side in zip(*pairs)))
        linked = label != np.arange(len(label))
        return pa.table({"a": nodes[linked], "b": nodes[label[linked]]})

    return (points.select("node", "bits").mapInArrow(spread, "leaf long, node long, bits long")
            .groupBy("leaf").applyInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, bits, component_id) for every text of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, the text's own
    included.  Null, empty and blank texts have fingerprint 0 and are linked like others.
    Rows without an id count only as members of an equal fingerprint's group, and have a
    null group where no row with an id shares it.  Repeated rows are kept; other columns are
    not read.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    points = stored(prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")), "points")
    roots = connected_components(link_fingerprints(points, max_bits))
    groups = points.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "bits", "left").select("doc_id", "bits", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of each group of near duplicates, with all their columns.

    Rows that share id and text count as one.  Rows without an id stay, one for each text.
    """
    first = near_duplicates(docs, shingle_words, max_bits, id_col, text_col).where("doc_id = component_id")
    first = first.select(F.col("doc_id").alias(id_col)).distinct()
    named = docs.where(F.col(id_col).isNotNull()).join(first, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return named.unionByName(docs.where(F.col(id_col).isNull()).dropDuplicates([text_col]))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and the group of near duplicates of every document."""
    return near_duplicates(read_documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
