"""Aligned tokens against the libraries' own tokens and a plain merge."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from loadflex.llm.encoding import byte_symbols, tokenizer_path
from loadflex.llm.token_alignment import TOKENIZERS, PieceTokens, align, merge_pieces, shared_ends

A_PATH, B_PATH = map(tokenizer_path, TOKENIZERS)


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(A_PATH)
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=B_PATH)


def plain_tokens(text, libraries):
    """(id, bytes) lists of both tokenizers, or two empty ones."""
    a, b = libraries
    values = {chr(s): v for v, s in byte_symbols().items()}
    found = a.encode(" " + (text or ""), add_special_tokens=False)
    left = [(i, bytes(values[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text or "")]
    right = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    wanted = (" " + (text or "")).encode()
    if not text or any(b"".join(t for _, t in side) != wanted for side in (left, right)):
        return [], []
    return left, right


def plain_groups(left, right):
    groups, a, b, ends = [], [], [], [0, 0]
    left, right = list(left), list(right)
    while left or right:
        side, tokens, ids = (0, left, a) if ends[0] <= ends[1] else (1, right, b)
        i, token = tokens.pop(0)
        ids.append(i)
        ends[side] += len(token)
        if ends[0] == ends[1]:
            groups.append((a, b))
            a, b = [], []
    return groups


def expected(rows, libraries):
    found = [(i, *plain_tokens(text, libraries)) for i, text in rows]
    found = [(i, left, right, plain_groups(left, right)) for i, left, right in found]
    counts = Counter((a[-1], b[-1]) for *_, groups in found for a, b in groups)
    most = defaultdict(int)
    for (a, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, left, right, groups in found:
        links = [(counts[a[-1], b[-1]], most[b[-1]]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (i, len(left), len(right), len(groups), len(links), sum(n == m for n, m in links), sum(n for n, _ in links),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_alignment_equals_a_plain_merge(spark, libraries):
    draw = random.Random(5)
    words = ["The", "unbelievable", "cats", "  ", "\n", "été", "日本語", "don't", "1234", "▁", "<|endoftext|>", "<s>", "🙂", "ab\x00", "ǅ"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(120)]
    texts += [None, "", " ", "   ", "a", " a", "a ", texts[0], "word " * 20_000, "x" * 20_000]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1, "b", 2) for i, t in rows], "doc_id long, text string, n_a long, pair string, block long").repartition(3)
    for chars in (1 << 21, 300):
        assert Counter(map(tuple, align(docs, A_PATH, B_PATH, chars).collect())) == Counter(expected(rows, libraries))
    assert align(docs.limit(0), A_PATH, B_PATH).collect() == []


def test_merge_pieces_share_the_work():
    draw = np.random.default_rng(1)
    for _ in range(300):
        a, b = (np.unique(draw.integers(0, 400, draw.integers(1, 200))) for _ in range(2))
        work = int(draw.integers(1, 50))
        i, j = merge_pieces(a, b, work)
        assert (np.diff(i + j) <= work + 1).all() and i[0] == j[0] == 0 and (i[-1], j[-1]) == (len(a), len(b))
        left, right = shared_ends(a, b, work)
        assert a[left].tolist() == b[right].tolist() == np.intersect1d(a, b).tolist()


def test_parts_are_encoded_like_whole_texts(libraries):
    draw, tokens = random.Random(2), PieceTokens(B_PATH)
    for _ in range(3000):
        text = "".join(draw.choices("ab  T\n\té1▁<s>.日́", k=draw.randint(1, 40)))
        ids, = tokens.encode([text])
        assert ids is None if "▁" in text else np.frombuffer(ids, "<u4").tolist() == libraries[1].encode(text)
