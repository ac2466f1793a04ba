"""Exact token ids of whole texts, with every word encoded once and then looked up.

A tokenizer of the ``tokenizers`` library splits a text into short pieces and merges
symbols within each piece only.  Most pieces recur, so a task encodes each one once and
looks it up from then on.  Texts of Latin letters, digits and ASCII signs are split here by
the tokenizer's own pattern.  Any other text is cut where white space follows a visible
character, which no piece ever spans, and the library splits and encodes the parts.  Both
ways give the ids that the library gives for the whole text.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

#: Characters beyond ASCII whose normal form and classes are the same in every Unicode version, and
#: whose small letters are among them; some African capitals have theirs further on.
LATIN = "".join(c for c in map(chr, range(0xA0, 0x250)) if max(c.lower()) < "\u0250")
PLAIN = re.compile(rf"[\t\n\r\x20-\x7e{LATIN}]*")
#: Parts of any text: white space with the visible characters after it.  The four ASCII
#: separators (1C-1F) count as visible here, as they do for the tokenizers.
PART = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
#: Letters and numbers among the characters of plain texts.
L, N = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾"
#: How tokenizers split plain texts, by the pattern that their file names (none: the
#: byte-level default).  Letters come first here, being the most frequent.
SPLITS = {
    None: rf" ?[{L}]+|'(?:[stmd]|re|ve|ll)| ?[{N}]+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+":
        rf"[{L}]+|'(?:[stmd]|re|ve|ll)|[{N}]|[^\s{L}{N}]+",
}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[int, int]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


class Memory(dict):
    """What is kept of each piece's ids; a missing piece is encoded first."""

    def __init__(self, encode, keep):
        super().__init__()
        self.encode, self.keep = encode, keep

    def __missing__(self, piece: str):
        self[piece] = kept = self.keep(self.encode(piece))
        return kept


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceEncoder:
    """Encodes texts with the tokenizer in the file ``path``.

    ``keep`` makes what is remembered of a piece from its ids: ``packed`` bytes, or ``len``
    where only counts matter.  A memory starts afresh once it holds more than
    ``remembered`` pieces.  With ``special_as_text``, special strings inside texts are
    ordinary text.
    """

    def __init__(self, path: str, keep=packed, remembered: int = 600_000, special_as_text: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        self.remembered = remembered
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        steps = parts["pre_tokenizer"].get("pretokenizers", [parts["pre_tokenizer"]])
        pattern = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), None)
        self.split = re.compile(SPLITS[pattern]).findall if pattern in SPLITS else None
        self.lowers = "Lowercase" in json.dumps(parts["normalizer"])
        self.special = [] if special_as_text else [t["content"] for t in parts["added_tokens"]]
        self.symbols = byte_symbols()
        self.pieces, self.parts = Memory(self._piece, keep), Memory(self._part, keep)

    def _piece(self, piece: str) -> list[int]:
        symbols = piece.encode().decode("latin-1").translate(self.symbols)
        return [t.id for t in self.tokenizer.model.tokenize(symbols)]

    def _part(self, part: str) -> list[int]:
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def cut(self, text: str) -> tuple[list[str], Memory]:
        """The text's pieces, and the memory that has their ids."""
        if self.split and PLAIN.fullmatch(text) and not any(s in text for s in self.special):
            found = self.split(text.lower() if self.lowers else text), self.pieces
        else:
            found = PART.findall(text), self.parts
        if len(found[1]) > self.remembered:
            found[1].clear()
        return found

    def encode(self, text: str) -> bytes:
        """Packed ids of the whole text."""
        pieces, memory = self.cut(text)
        return b"".join(map(memory.__getitem__, pieces))


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> PieceEncoder:
    """An encoder that the tasks of a worker process share, one after another, with all that it remembers."""
    return PieceEncoder(path)
