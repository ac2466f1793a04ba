"""Url rules against a plain lookup of every rule."""

import random
import re

from pyspark.sql import functions as F

from loadflex.llm.url_filters import PAGE_RULES, BloomFilter, Cascade, Rule, judge_urls


def plain(url, rules):
    found = re.match(r"[\s\S]*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
    path = found[2] if found else ""
    fits = [r for r in rules if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.key), default=None)
    return host, path, best and best.key, best.verdict if best else "allow"


def test_verdicts_equal_a_plain_lookup(spark):
    draw = random.Random(4)
    hosts = ["com", "example.com", "WWW.Example.com", "badexample.com", "a.net", "net", "x.org", "", "É.net", "a..com"]
    paths = ["", "/", "/en/", "/en", "/es/1?x=/fr/", "/fr/#top", "/fr/a\nb", "?q", "/EN/", "/en/" + "x" * 5000]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "://", "a\n://net/es/", "x://net/://com/"]
    rows = [(i, u, "host", "rule", 1) for i, u in enumerate([*urls, *draw.sample(urls, 20)])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string, key long").repartition(3)
    longer = [*PAGE_RULES, *(Rule("block", f"h{i}.org", "/p" * (i % 3)) for i in range(200)), Rule("allow", "a.net", "/en")]
    for rules in (PAGE_RULES, longer, []):
        got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
        assert got == {i: plain(u, rules) for i, u, *_ in rows}
    assert judge_urls(pages.limit(0), PAGE_RULES).collect() == []


def test_cascade_is_exact_for_its_universe(spark):
    listed = {f"key {i}" for i in range(0, 3000, 7)} | {"not in the universe"}
    universe = spark.range(3000).select(F.concat(F.lit("key "), F.col("id")).alias("key"))
    cascade = Cascade(listed, universe.union(universe))
    assert len(cascade.levels) > 2
    found = {r[0] for r in universe.where(cascade.contains(F.col("key"))).collect()}
    assert found == listed - {"not in the universe"}


def test_filter_probes_alike_in_python_and_spark(spark):
    held = BloomFilter({f"é{i}" for i in range(100)}, 0.3, 2)
    keys = spark.range(2000).select(F.concat(F.lit("é"), F.col("id")).alias("key"))
    rows = keys.select("key", held.contains(F.col("key"))).collect()
    assert all(there == (key in held) for key, there in rows)
    assert 100 < sum(there for _, there in rows) < 1300
