"""Where the tokens of two tokenizers end together, and how they map to each other.

The tokens of a text end at rising byte offsets, for either tokenizer.  A batch of texts, laid
end to end, thus gives two sorted lists of ends, and aligning them is a merge.  Searches along
diagonals cut the merge into pieces of equal work, whatever the lengths of the texts: the d-th
step of the merge has taken i ends of one list and d - i of the other, and a binary search
finds i.  Each piece finds the ends that both lists share within it on its own; the groups of
tokens between shared ends are then stitched together over the borders of pieces.

Counts of linked tokens over the whole corpus come back to the documents through blocks of
texts, each with its own list of distinct pairs: the pairs of a block are joined with the
counts, not every link.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_documents, stored, texts_of
from .encoding import PieceEncoder, tokenizer_path

#: Byte-level vocabulary (A) and vocabulary of pieces with byte fallback (B).
TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
#: Ends that one piece of a merge takes, from both lists together.
PIECE_ENDS = 1 << 14
#: Characters of the texts that are merged and counted together, if each is shorter.
BLOCK_CHARS = 1 << 20
#: Distinct parts of texts whose ids a task remembers, for each tokenizer.
REMEMBERED = 250_000
#: Parts of a text that start with blanks, or with the sign that stands for them in the model.
BLANK_PART = re.compile("[ ▁]+[^ ▁]*")


def packed(ids: list[int]) -> bytes:
    """Ids as unsigned 32-bit integers; for the few ids of a word, quicker than through numpy."""
    return array("I", ids).tobytes()


class ByteTokens:
    """Ids and token bytes of a byte-level tokenizer; special strings are ordinary text to it.

    Without a normalizer, such a tokenizer keeps every byte of a text.
    """

    def __init__(self, path: str):
        self.encoder = PieceEncoder(path, packed, REMEMBERED, special_as_text=True)
        if self.encoder.tokenizer.normalizer:
            raise ValueError(f"the tokenizer in {path} changes texts")
        value = {chr(symbol): byte for byte, symbol in self.encoder.symbols.items()}
        vocabulary = self.encoder.tokenizer.get_vocab(with_added_tokens=False)
        self.bytes = [b""] * (1 + max(self.encoder.tokenizer.get_vocab().values()))
        for entry, i in vocabulary.items():
            self.bytes[i] = bytes(value[c] for c in entry) if all(c in value for c in entry) else entry.encode()

    def encode(self, text: str) -> bytes:
        return self.encoder.encode(" " + text)


class PieceTokens:
    """Ids and token bytes of a sentencepiece model, which puts a blank before the text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]
        # Where a piece holds a blank after another character, only whole texts can be encoded.
        self.apart = "▁" in pieces and not any(re.search("[^▁]▁", p) for p in pieces)
        self.blank = [pieces.index("▁")] if self.apart else []
        self.parts: dict[str, bytes | None] = {}

    def learn(self, parts: list[str]) -> None:
        """Remember the packed ids of parts with their first blank, or None where they change the part.

        The model adds the first blank itself, but not to an empty text.
        """
        for part, ids in zip(parts, self.model.encode([p[1:] for p in parts], num_threads=1)):
            ids = ids or self.blank
            same = b"".join(map(self.bytes.__getitem__, ids)) == part.encode()
            self.parts[part] = packed(ids) if same else None

    def encode(self, texts: list[str]) -> list[bytes | None]:
        """Packed ids of each text, or None if their bytes are not those of the text after a blank."""
        parts = [BLANK_PART.findall(" " + t) if self.apart else [" " + t] for t in texts]
        if len(self.parts) > REMEMBERED:
            self.parts.clear()
        self.learn(list(set().union(*parts) - self.parts.keys()))
        found = [list(map(self.parts.__getitem__, p)) for p in parts]
        return [None if None in f else b"".join(f) for f in found]


def merge_pieces(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Borders (i, j) that cut the merge of two rising lists into pieces of ``work`` steps.

    All diagonals are searched at once.  Of two equal ends, that of ``a`` is taken first; a
    border between them moves behind the second, so that a piece never misses its partner.
    """
    steps = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        taken = np.zeros(len(steps), bool)
        taken[open_] = a[middle[open_]] <= b[(steps - middle - 1)[open_]]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    i, j = low, steps - low
    split = (i > 0) & (j < len(b))
    split[split] = a[i[split] - 1] == b[j[split]]
    return i, j + split


def shared_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Places in both lists of the ends that they share, found piece by piece."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    i, j = merge_pieces(a, b, work)
    found = []
    for a0, a1, b0, b1 in zip(i[:-1], i[1:], j[:-1], j[1:]):
        if a0 < a1 and b0 < b1:
            place = np.searchsorted(b[b0:b1], a[a0:a1])
            hit = np.flatnonzero(b[np.minimum(b0 + place, b1 - 1)] == a[a0:a1])
            found.append((a0 + hit, b0 + place[hit]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


class Aligner:
    """Aligns the tokens of a block of texts."""

    def __init__(self, a_path: str, b_path: str, work: int = PIECE_ENDS):
        self.sides, self.work = (ByteTokens(a_path), PieceTokens(b_path)), work
        self.sizes = [np.array([len(t) for t in side.bytes]) for side in self.sides]
        # Ids as text, followed by what ends a token: within its side, or as the last of A or of B.
        self.texts = [[f"{i}{end}" for end in ("," + last) for i in range(len(side.bytes))]
                      for side, last in zip(self.sides, "|;")]

    def tokens(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Packed ids of both tokenizers, or none where a text is empty or its bytes are changed."""
        return [(self.sides[0].encode(text), pieces) if text and pieces is not None else (b"", b"")
                for text, pieces in zip(texts, self.sides[1].encode(texts))]

    def align(self, texts: list[str]) -> dict:
        """Per text n_a, n_b, n_groups and groups_sha256; per link, in order, its two ids."""
        found = self.tokens(texts)
        ids = [np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in zip(*found)]
        counts = [np.array([len(f) // 4 for f in side]) for side in zip(*found)]
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        shared = shared_ends(*ends, self.work)
        text_of = np.repeat(np.arange(len(texts)), counts[0])[shared[0]]
        groups = np.bincount(text_of, minlength=len(texts))
        hashes = self.hashes(ids, shared, groups)
        return {"n_a": counts[0], "n_b": counts[1], "n_groups": groups, "groups_sha256": hashes,
                "a": ids[0][shared[0]], "b": ids[1][shared[1]]}

    def hashes(self, ids: list[np.ndarray], shared: tuple, groups: np.ndarray) -> list[str]:
        last = [np.zeros(len(i), np.int64) for i in ids]
        for end, place in zip(last, shared):
            end[place] = 1
        # A token stands behind those of its own side, and of the other side in earlier groups or,
        # for B, in its own group as well.
        group = [np.cumsum(end) - end for end in last]
        before = [np.insert(place + 1, 0, 0) for place in shared]
        order = np.arange(len(ids[0])) + before[1][group[0]], np.arange(len(ids[1])) + before[0][group[1] + 1]
        written = np.empty(len(ids[0]) + len(ids[1]), object)
        for i, end, place, texts in zip(ids, last, order, self.texts):
            written[place] = [texts[k] for k in (i + end * (len(texts) // 2)).tolist()]
        stops = np.insert(np.cumsum(groups), 0, 0)
        stops = (before[0] + before[1])[stops]
        return [hashlib.sha256("".join(written[a:b].tolist())[:-1].encode()).hexdigest() if a < b else ""
                for a, b in zip(stops[:-1], stops[1:])]


def blocks_of(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of consecutive rows, cut into blocks of about ``chars`` characters."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            for i, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                if size + len(text) > chars and ids:
                    yield ids, texts
                    ids, texts, size = [], [], 0
                ids.append(i)
                texts.append(text)
                size += len(text)
    if ids:
        yield ids, texts


ALIGNED = """block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, link binary,
    pair array<long>, times array<long>"""


def aligned_texts(docs: DataFrame, a_path: str, b_path: str, chars: int = BLOCK_CHARS) -> DataFrame:
    """Aligned texts in blocks.  The first text of a block carries the block's distinct pairs of
    linked ids (``pair``, A's id in the upper 32 bits) and their links (``times``); ``link`` has, for
    every link of a text, the place of its pair among them."""
    from pyspark.sql.pandas.types import to_arrow_schema

    wanted = to_arrow_schema(docs.sparkSession.createDataFrame([], ALIGNED).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path)
        for number, (ids, texts) in enumerate(blocks_of(batches, chars)):
            found = aligner.align(texts)
            pair, link, times = np.unique(found["a"] << 32 | found["b"], return_inverse=True, return_counts=True)
            links, rest = np.split(link.astype("<u4"), np.cumsum(found["n_groups"])[:-1]), [None] * (len(ids) - 1)
            row = {**found, "doc_id": ids, "block": [TaskContext.get().partitionId() << 32 | number] * len(ids),
                   "link": [part.tobytes() for part in links], "pair": [pair, *rest], "times": [times, *rest]}
            yield pa.RecordBatch.from_arrays([pa.array(row[f.name], f.type) for f in wanted], schema=wanted)

    return docs.mapInArrow(run, ALIGNED)


SCORED = """doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,
    groups_sha256 string"""


def sum_links(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sums over the links of each text of a block, from the corpus-wide counts of the block's pairs."""
    order = np.argsort(pairs["place"].to_numpy())
    count, best = pairs["count"].to_numpy()[order], pairs["best"].to_numpy()[order]
    links = [np.frombuffer(link, "<u4") for link in texts["link"].to_pylist()]
    columns = {"n_links": [len(x) for x in links], "n_best": [int(best[x].sum()) for x in links],
               "count_sum": [int(count[x].sum()) for x in links]}
    names = [part.split()[0] for part in SCORED.split(",")]
    return pa.table([pa.array(columns[n], pa.int64()) if n in columns else texts[n] for n in names], names)


def align(docs: DataFrame, a_path: str, b_path: str, chars: int = BLOCK_CHARS,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of tokenizer A (a byte-level ``tokenizers`` file) and B (a ``sentencepiece``
    model) align in each text of ``docs``, both read with a blank before the text.

    Returns per row doc_id, the numbers of tokens n_a and n_b, n_groups (runs of tokens between
    offsets where both end), n_links (pairs of tokens that end together), n_best (links to the A
    token that is linked most often with their B token in the whole corpus, ties included),
    count_sum (how often each link's pair is linked in the corpus, summed up) and groups_sha256
    (hash of the groups' ids).

    A text that is null or empty, or that either tokenizer does not keep byte by byte, has no
    tokens: its numbers are 0 and its hash is ''.  Repeated rows and null ids are kept; other
    columns are not read.  An empty table gives an empty result.
    """
    texts = stored(aligned_texts(texts_of(docs, id_col, text_col), a_path, b_path, chars), "aligned-texts")
    pairs = texts.select("block", F.posexplode(F.arrays_zip("pair", "times")).alias("place", "p"))
    counts = stored(pairs.groupBy(F.col("p.pair").alias("pair")).agg(F.sum("p.times").alias("count")), "pair-counts")
    counts = counts.withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    judged = counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    known = pairs.select(F.col("block").alias("of"), "place", F.col("p.pair").alias("pair")).join(judged, "pair").drop("pair")
    return texts.drop("pair", "times").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(sum_links, SCORED)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the ids of one tokenizer can stand for the other's in every document."""
    return align(read_documents(spark, tables_dir), *map(tokenizer_path, TOKENIZERS))
