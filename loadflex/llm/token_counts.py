"""Token counts of whole texts by a transducer that is compiled from a tokenizer.

The machine reads a text piece by piece.  Between pieces it is in its start state; the path
of a piece leads back there, and its last transition carries the number of tokens that the
piece emits.  Paths are compiled from the tokenizer when a piece is first met, so the
machine grows only by what the corpus holds.

A long text is read in chunks, each on its own, whatever state the machine is in where the
chunk begins.  What a chunk does to any state is its state map: the characters up to the
first place where the machine is surely in its start state, the tokens emitted from there to
the last such place, and the characters after it.  State maps compose associatively, so the
chunks' maps are combined pairwise, as in a parallel prefix scan.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import map_texts, read_documents, texts_of
from .encoding import PieceEncoder, tokenizer_path

TOKENIZER = "word_bpe_49k.json"
CONTEXT_LENGTH = 2048
CHUNK_CHARS = 1 << 16

#: A visible character before white space: the machine is in its start state after it.
RESET = re.compile(r"[\S\x1c-\x1f](?=[^\S\x1c-\x1f])")
LAST_RESET = re.compile(r".*[\S\x1c-\x1f](?=[^\S\x1c-\x1f])", re.DOTALL)


class StateMap(NamedTuple):
    """What a chunk does to any state; ``emitted`` is None where no reset lies within."""

    head: str
    emitted: int | None = None
    tail: str = ""


class Transducer:
    """Counts tokens; ``chunk_chars`` is the length of the chunks that long texts are cut into."""

    def __init__(self, path: str, chunk_chars: int = CHUNK_CHARS):
        self.encoder = PieceEncoder(path, keep=len)
        self.chunk_chars = chunk_chars

    def emitted(self, text: str) -> int:
        """Tokens emitted from start state to start state."""
        pieces, paths = self.encoder.cut(text)
        return sum(map(paths.__getitem__, pieces))

    def state_map(self, chunk: str) -> StateMap:
        first = RESET.search(chunk)
        if not first:
            return StateMap(chunk)
        last = LAST_RESET.match(chunk).end()
        return StateMap(chunk[:first.end()], self.emitted(chunk[first.end():last]), chunk[last:])

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        """The map of ``a``'s text followed by ``b``'s."""
        if a.emitted is None:
            return StateMap(a.head + b.head, b.emitted, b.tail)
        if b.emitted is None:
            return StateMap(a.head, a.emitted, a.tail + b.head)
        return StateMap(a.head, a.emitted + self.emitted(a.tail + b.head) + b.emitted, b.tail)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk_chars:
            return self.emitted(text)
        maps = [self.state_map(text[at:at + self.chunk_chars]) for at in range(0, len(text), self.chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, emitted, tail = maps[0]
        return self.emitted(head) + (emitted or 0) + self.emitted(tail)


def count_tokens(docs: DataFrame, tokenizer: str, chunk_chars: int = CHUNK_CHARS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every text of ``docs``.

    ``tokenizer`` is the path of a ``tokenizers`` file that every worker can read.  Counts
    equal the library's for the whole text, special strings inside it included.  A null or
    empty text has 0 bytes and 0 tokens; repeated rows and null ids are kept as they are;
    other columns are not read.  Nothing is shuffled.
    """
    def start():
        machine = Transducer(tokenizer, chunk_chars)
        return lambda ids, texts: {"doc_id": ids, "n_bytes": [len(t.encode()) for t in texts],
                                   "n_tokens": [machine.count(t) for t in texts]}

    return map_texts(texts_of(docs, id_col, text_col), "doc_id long, n_bytes long, n_tokens long", start)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds the model's context."""
    counts = count_tokens(read_documents(spark, tables_dir), tokenizer_path(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LENGTH)
