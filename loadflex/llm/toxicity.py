"""Toxicity scores from a learned lexicon that is matched despite misspellings.

Terms come from labelled documents: words, and word stems that any ending may follow, which
are found far more often in toxic ones than in others.  Documents count once for all those
where a word first stands between the same two words, so neither a long text nor its many
copies make a term alone.

The terms form a trie, and a word is run through it together with a Levenshtein automaton
for one error.  Words that resemble a term but occur in harmless documents are left out.
Each match is weighed by the words around it, as they were seen around matches in toxic and
in other documents; a match within quotation marks speaks less.  The weights' sum and their
density in the text give the document's probability, by a logistic regression.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadflex.sources.tables import table_path

from .corpus import map_texts, read_documents, stored, texts_of

#: Labelled documents of each class that the model is learned from, chosen by a hash of their ids.
SAMPLE_ROWS = 2000
MAX_TERMS = 2000
#: Lengths of the stems that are tried.
STEMS = (5, 6, 7)
#: How much likelier two shares of documents are than one, and by how much they differ; both logarithms.
MIN_EVIDENCE, MIN_LOG_ODDS = 10.0, 1.0
#: Shorter terms are matched exactly.
FUZZY_LENGTH = 5
WINDOW = 4
QUOTED = -2.0
EDGES = string.punctuation + "«»“”„‘’…"
QUOTES = "\"“”„«»"
REMEMBERED = 500_000


class Trie:
    """Terms by letter; one that ends in ``*`` is a stem, which any letters may follow.

    ``find`` gives the longest stem of a word, or else the term that differs from the word by
    at most one insertion, deletion or change.
    """

    def __init__(self, terms):
        self.root: dict = {}
        for term in terms:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term

    def find(self, word: str) -> str | None:
        node, stem = self.root, None
        for letter in word:
            node = node.get(letter)
            if node is None:
                break
            stem = node["*"][""] if "*" in node else stem
        if stem:
            return stem
        size = len(word)
        # A state (node, i, errors): the trie's path matches the word's first i letters.
        states, close = [(self.root, 0, 0)], []
        while states:
            node, i, errors = states.pop()
            if i == size and "" in node:
                if not errors:
                    return node[""]
                close.append(node[""])
            if i < size and word[i] in node:
                states.append((node[word[i]], i + 1, errors))
            if not errors:
                if i < size:
                    states.append((node, i + 1, 1))
                for letter, below in node.items():
                    if letter and letter != "*":
                        states.append((below, i, 1))
                        if i < size and letter != word[i]:
                            states.append((below, i + 1, 1))
        return min((t for t in close if len(t) >= FUZZY_LENGTH), default=None)


def words_of(text: str) -> list[str]:
    return text.lower().split()


class Matcher:
    """Finds terms among a text's words; ``harmless`` words never match."""

    def __init__(self, terms, harmless=frozenset()):
        self.trie, self.harmless, self.known = Trie(terms), harmless, {}

    def term(self, raw: str) -> str | None:
        if raw not in self.known:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            word = raw.strip(EDGES)
            self.known[raw] = None if word in self.harmless else self.trie.find(word)
        return self.known[raw]

    def matches(self, text: str):
        """The number of words, and (term, word, surrounding words, whether quoted) of each match."""
        words, found = words_of(text), []
        quotes = any(q in text for q in QUOTES)
        marks = at = 0
        for i, term in [(i, term) for i, term in enumerate(map(self.term, words)) if term]:
            if quotes:
                marks += sum(w.count(q) for w in words[at:i] for q in QUOTES)
            at = i
            around = [w.strip(EDGES) for w in words[max(0, i - WINDOW):i] + words[i + 1:i + 1 + WINDOW]]
            found.append((term, words[i].strip(EDGES), around, marks % 2 == 1 or words[i][0] in QUOTES))
        return len(words), found


class Model(NamedTuple):
    """Log odds of terms and of the words around them, words that never match, and the regression."""

    terms: dict[str, float]
    around: dict[str, float]
    harmless: frozenset
    regression: tuple[float, float, float]

    def features(self, n_words: int, matches) -> tuple[float, float, float]:
        total = sum(self.terms[term] / (1 + math.exp(-2 - sum(self.around.get(w, 0.0) for w in around) - QUOTED * quoted))
                    for term, word, around, quoted in matches if word not in self.harmless)
        return 1.0, math.log1p(total), math.log1p(100 * total / (n_words + 20))

    def probability(self, features) -> float:
        logit = sum(a * b for a, b in zip(self.regression, features))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, logit))))


def regress(features: np.ndarray, classes: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a logistic regression whose first feature is the constant."""
    weights, penalty = np.zeros(features.shape[1]), ridge * np.eye(features.shape[1])
    penalty[0, 0] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - classes) + penalty @ weights
        weights = weights - np.linalg.solve((features.T * (p * (1 - p))) @ features + penalty, slope)
    return weights


def choose_terms(counts: DataFrame, n_toxic: int, n_other: int) -> dict[str, float]:
    """Log odds of the words and stems of ``counts`` (word, toxic, other) that tell the classes apart."""
    a, b = F.col("toxic"), F.col("other")
    both = (a + b) / (n_toxic + n_other)

    def likelihood(hits, of, share):
        some = F.when(hits > 0, hits * F.log(hits / of / share)).otherwise(0)
        return some + F.when(hits < of, (of - hits) * F.log((1 - hits / of) / (1 - share))).otherwise(0)

    odds = F.log((a + 0.5) / (n_toxic + 1)) - F.log((b + 0.5) / (n_other + 1))
    rows = (counts.withColumns({"odds": odds, "evidence": likelihood(a, n_toxic, both) + likelihood(b, n_other, both)})
            .where((F.col("odds") >= MIN_LOG_ODDS) & (F.col("evidence") >= MIN_EVIDENCE))
            .orderBy(F.desc("evidence"), F.endswith("word", F.lit("*")), F.desc(F.length("word")), "word").limit(MAX_TERMS).collect())
    terms: dict[str, float] = {}
    for row in rows:  # a stem stands for all that begins with it, unless a part of that came first
        stem = row["word"].removesuffix("*")
        if not any(stem.startswith(t.removesuffix("*")) or t.startswith(stem) for t in terms):
            terms[row["word"]] = row["odds"]
    return terms


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``labels`` (doc_id, toxic 0/1); rows without a label or a document are passed over.

    At most SAMPLE_ROWS documents of each class are read.  Where a class is missing, the
    model has no terms and gives every text the same score.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    sizes = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    prior = math.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5))

    def some(toxic: int) -> DataFrame:
        return known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_ROWS)

    # Bounded by twice SAMPLE_ROWS, so it can be sent to every executor.
    chosen = F.broadcast(some(0).union(some(1)))
    sample = stored(texts_of(docs).join(chosen, "doc_id").select(F.col("toxic").cast("long").alias("doc_id"), "text").distinct(), "labelled")
    sizes = {r[0]: r[1] for r in sample.groupBy("doc_id").count().collect()}
    if len(sizes) < 2:
        return Model({}, {}, frozenset(), (prior, 0.0, 0.0))

    def surroundings():
        def apply(classes, texts):
            seen = set()
            for toxic, text in zip(classes, texts):
                words, first = ["", *words_of(text), ""], {}
                for before, word, after in zip(words, words[1:], words[2:]):
                    word = word.strip(EDGES)
                    for term in (word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)):
                        first.setdefault(term, f"{before} {after}")
                seen.update((toxic, *item) for item in first.items())
            return {name: [s[i] for s in seen] for i, name in enumerate(("toxic", "word", "around"))}
        return apply

    counts = (map_texts(sample, "toxic long, word string, around string", surroundings)
              .where("word != ''").select("toxic", "word", F.xxhash64("around").alias("around")).distinct()
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")))
    terms = choose_terms(counts, sizes[1], sizes[0])

    def matches():
        matcher = Matcher(terms)

        def apply(classes, texts):
            found = [matcher.matches(t) for t in texts]
            return {"toxic": classes, "n_words": [n for n, _ in found], "matches": [
                [dict(zip(("term", "word", "around", "quoted"), m)) for m in f] for _, f in found]}
        return apply

    # A row for each document of the sample.
    rows = map_texts(sample, "toxic long, n_words long, matches array<struct<term: string, word: string, "
                             "around: array<string>, quoted: boolean>>", matches).collect()
    around, hits, inexact = (Counter(), Counter()), Counter(), (Counter(), Counter())
    for row in rows:
        for match in row["matches"]:
            hits[row["toxic"]] += 1
            around[row["toxic"]].update(set(match["around"]))
            if match["term"] != match["word"] and not match["term"].endswith("*"):
                inexact[row["toxic"]][match["word"]] += 1
    words = [w for w in around[0] | around[1] if around[0][w] + around[1][w] >= 20] if hits[0] >= 100 else []
    context = {w: max(-2.0, min(2.0, math.log((around[1][w] + 5) / (hits[1] + 5)) - math.log((around[0][w] + 5) / (hits[0] + 5)))) for w in words}
    model = Model(terms, context, frozenset(w for w in inexact[0] if inexact[0][w] >= inexact[1][w]), (0.0, 0.0, 0.0))
    weights = regress(np.array([model.features(r["n_words"], r["matches"]) for r in rows]), np.array([r["toxic"] for r in rows]))
    weights[0] += prior - math.log(sizes[1] / sizes[0])  # the sample holds more toxic documents than the corpus
    return model._replace(regression=tuple(map(float, weights)))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every text.

    Null and empty texts have the score of a text without matches.  Repeated rows and null
    ids are kept; other columns are not read.
    """
    def start():
        matcher = Matcher(model.terms, model.harmless)
        return lambda ids, texts: {"doc_id": ids, "score": [
            model.probability(model.features(*matcher.matches(t))) for t in texts]}

    return map_texts(texts_of(docs, id_col, text_col), "doc_id long, score double", start)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, chosen by id, is held out of the fit."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out)
    scores = score_toxicity(docs, fit(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
