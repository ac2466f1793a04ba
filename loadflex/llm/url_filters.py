"""Allow and block rules for urls, looked up in cascades of Bloom filters.

A rule names a host and the start of a path; it fits that host and all its subdomains, and the
longest fitting rule decides.  For every url only a few keys can be rules: the ends of its
host, joined with the starts of its path.  All such keys of the corpus are the universe that
lookups can ask for, so membership can be made exact for it without a join.

The first filter of a cascade holds the listed keys.  The second holds the keys of the universe
that the first one takes for listed, the third the listed keys that the second one takes for
these, and so on, until a filter makes no mistake.  The first filter's error rate follows the
sizes of list and universe, so that about as many keys pass by mistake as are listed: what
reaches the Spark driver, and the filters themselves, are bounded by the list, not by the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadflex.sources.tables import table_path

ALLOW, BLOCK = "allow", "block"
#: Seed of Spark's xxhash64.
SEED = 42
WORD_BITS = 64


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path


#: What the page filter allows and blocks: English pages of one domain but for its main host,
#: and two languages of another top-level domain.
PAGE_RULES = (Rule(ALLOW, "com", "/"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"),
              Rule(BLOCK, "net", "/es/"), Rule(BLOCK, "net", "/fr/"))


class BloomFilter:
    """Keys of one cascade level; ``level`` is part of what is hashed, so that two keys that look
    alike to one level are told apart by another."""

    def __init__(self, keys: Collection[str], error_rate: float, level: int):
        self.level = level
        self.probes = max(1, round(-math.log2(error_rate)))
        self.bits = max(WORD_BITS, math.ceil(len(keys) * self.probes / math.log(2)))
        words = np.zeros(-(-self.bits // WORD_BITS), np.uint64)
        for key in keys:
            for place in self.places(key):
                words[place // WORD_BITS] |= np.uint64(1 << place % WORD_BITS)
        self.words = words.view(np.int64)

    def places(self, key: str) -> list[int]:
        value = xxhash.xxh64_intdigest(f"{self.level} {key}".encode(), SEED)
        return [((value >> 32) + i * (value & 0xFFFFFFFF)) % self.bits for i in range(self.probes)]

    def __contains__(self, key: str) -> bool:
        return all(int(self.words[p // WORD_BITS]) >> p % WORD_BITS & 1 for p in self.places(key))

    def contains(self, key: Column) -> Column:
        """The same test as an expression over a column of keys."""
        words = F.lit(self.words)

        def probe(value: Column) -> Column:
            first, step = F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF))
            found = F.lit(True)
            for i in range(self.probes):
                place = (first + step * F.lit(i)) % F.lit(self.bits)
                word = F.get(words, F.floor(place / F.lit(WORD_BITS)).cast("int"))
                found = found & (F.call_function("getbit", word, (place % F.lit(WORD_BITS)).cast("int")) == 1)
            return found

        # An array of one hash lets all probes share it.
        return F.exists(F.array(F.xxhash64(F.concat(F.lit(f"{self.level} "), key))), probe)


class Cascade:
    """Exact membership of ``listed`` for all keys of ``universe``, a column ``key`` with repeats."""

    def __init__(self, listed: Collection[str], universe: DataFrame):
        self.levels: list[BloomFilter] = []
        listed = set(listed)
        if not listed:
            return
        size = universe.agg(F.approx_count_distinct("key")).first()[0]
        self.levels.append(BloomFilter(listed, min(0.5, len(listed) / max(size, 1)), 1))
        passed = {r[0] for r in universe.where(self.levels[0].contains(F.col("key"))).distinct().toLocalIterator()}
        held, mistaken = listed, passed - listed
        while mistaken:
            self.levels.append(BloomFilter(mistaken, 0.5, len(self.levels) + 1))
            held, mistaken = mistaken, {k for k in held if k in self.levels[-1]}

    def contains(self, key: Column) -> Column:
        found = None
        for level in reversed(self.levels):
            found = level.contains(key) if found is None else level.contains(key) & ~found
        return F.lit(False) if found is None else found


def url_parts(url: Column) -> dict[str, Column]:
    """``host``, from the first ``://`` on and with A-Z lower-cased, and ``path``, up to ``?`` or
    ``#``; both are empty where there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.coalesce(url, F.lit(""))
    return {"host": F.translate(F.regexp_extract(text, pattern, 1), capitals, capitals.lower()),
            "path": F.regexp_extract(text, pattern, 2)}


def rule_keys(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The keys under which a rule can fit, longest first: ends of the host with as many labels,
    and starts of the path as long, as some rule has."""
    labels = sorted({r.host.count(".") + 1 for r in rules}, reverse=True)
    lengths = sorted({len(r.path) for r in rules}, reverse=True)
    parts = F.split(host, r"\.")
    keys = [F.when((F.size(parts) >= n) & (F.length(path) >= m),
                   F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, m)))
            for n in labels for m in lengths]
    ranked = F.transform(F.array_compact(F.array(*keys)), lambda k: F.struct(F.length(k).alias("n"), k.alias("key")))
    return F.transform(F.sort_array(ranked, asc=False), lambda k: k["key"])


def judge_urls(pages: DataFrame, rules: Sequence[Rule], unlisted: str = ALLOW, url_col: str = "url") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict of each url.

    ``rule`` is the longest rule that fits, written as host and path, and null where none does;
    such a url is not listed and gets the verdict ``unlisted``.  A null url, or one without
    ``://``, has an empty host and path.  Rows are kept as they are, repeated ones too; columns of
    ``pages`` with the names of the new ones are replaced.  An empty table gives an empty result.
    The url column is read three times, and nothing but distinct keys mistaken for rules is
    shuffled.
    """
    pages = pages.withColumns(url_parts(F.col(url_col)))
    keys = rule_keys(F.col("host"), F.col("path"), rules)
    universe = pages.select(F.explode(keys).alias("key"))
    listed = {v: Cascade({r.key for r in rules if r.verdict == v}, universe) for v in (BLOCK, ALLOW)}
    fitting = F.filter(F.transform(keys, lambda k: F.struct(
        k.alias("rule"), F.when(listed[BLOCK].contains(k), BLOCK).when(listed[ALLOW].contains(k), ALLOW).alias("verdict"))),
        lambda k: k["verdict"].isNotNull())
    judged = pages.withColumn("rule", F.get(fitting, F.lit(0)))
    return judged.withColumns({"rule": F.col("rule.rule"), "verdict": F.coalesce("rule.verdict", F.lit(unlisted))})


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl may use each page, by the host and path of its url."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
