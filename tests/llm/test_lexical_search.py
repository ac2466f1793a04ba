"""Ranked search against a plain scoring of every document for every query."""

import math
import random
import re
from collections import Counter

from loadflex.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, queries, top):
    bags = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    count, length = len(bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    for item, text in queries:
        scored = []
        for doc, bag in bags:
            m = 75 + 25 * sum(bag.values()) * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scored)[:top], 1):
            yield item, rank, doc, -score


def test_results_equal_a_plain_scoring(spark):
    draw = random.Random(7)
    words = ["The", "the", "cat", "Sat_on", "été", "Été", "a-b", "12", "日本", "x\x7fy", "{", "don't", "rare1", "rare2", "Ǆ"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(150)]
    texts += [texts[3]] * 40 + [" ".join(reversed(texts[3].split()))] * 5 + [None, "", "  ,;", "the " * 30_000, "cat\x00cat"]
    docs = [(i, t) for i, t in enumerate(texts)]
    draw.shuffle(docs)
    docs += docs[:3]
    queries = [(1, texts[3]), (2, "the cat the CAT rare1"), (3, None), (4, "nowhere"), (5, ""), (9, "été 12 12 12"), (7, texts[3])]
    table = spark.createDataFrame([(i, t, 1, 2, b"3") for i, t in docs], "doc_id long, text string, m long, score long, bag binary").repartition(4)
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, doc_id long")
    for top, block in ((20, 500), (3, 2)):
        got = sorted(map(tuple, search(table, asked, top, block).collect()))
        assert got == sorted(plain(docs, queries, top))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), queries).collect() == []
    assert search(docs, queries.limit(0)).collect() == []
    assert search(docs, queries.where("false")).schema.simpleString() == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
