"""Log probabilities of texts under a smoothed bigram model of the corpus.

The model knows the exact count of every word, and a count of every bigram that is rounded to
a power of two.  Seen and unseen bigrams share a word's followers by Witten-Bell smoothing:
what it takes from the seen ones is dealt out by the words' own frequencies.  A text's score
is therefore a sum over its words, plus a gain for each bigram that was seen.

Bigrams are dealt into shards by their hash.  The task that counts a shard's bigrams also puts
them into a log-frequency Bloom filter, which gets each once for every power of two up to its
count, and finds a count by probing for one power after another until one is missing.  Only the
filters and a few sums for each word are kept.  No filter grows with the corpus, only their number.

Every worker gets one more filter, with the bigrams that make up at least a millionth of the
corpus each, so there are at most a million of them.  It answers most probes where the text is.
The others are packed and sent to the filters of their shards.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import map_texts, read_documents, stored, texts_of

#: Words whose counts every worker holds, at most.
COMMON_WORDS = 1_000_000
#: A bigram's count goes to every worker if so many times the count reach that of all words.
COMMON_PAIRS = 1_000_000
#: Characters of learned text for each shard of the bigrams.
SHARD_CHARS = 8_000_000
#: Bits of a filter for each of its entries, and probes for each.
BITS, PROBES = 12, 8
#: Stands for the end of a text, which counts as a word; no word holds a line break.
END = b"\n"
#: Follows all hashes in a sorted array, so that every search ends within it.
LAST = np.iinfo("int64").max


def hashes_of(text: str) -> np.ndarray:
    """Hashes of the text's words, A-Z in lower case, and of its end."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # on bytes both steps know ASCII only
    words.append(END)
    return np.fromiter(map(xxh64_intdigest, words), "uint64", len(words)).view("int64")


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words in a row, and where each text ends."""
    each = [hashes_of(t) for t in texts]
    return np.concatenate(each), np.cumsum([len(h) for h in each])


def preceding(words: np.ndarray) -> np.ndarray:
    """The word before each; a text begins as if after another's end, which is also the last word here."""
    return np.roll(words, 1)


def pairs_of(before: np.ndarray, after: np.ndarray, shards: int) -> np.ndarray:
    """Keys of bigrams: the shard, then 32 bits of hash, which tell a shard's bigrams apart.

    Two bigrams of a shard share a key less often than a filter takes one for another.
    """
    mixed = before.view("uint64") * np.uint64(0x9E3779B97F4A7C15) + after.view("uint64")
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    shard = (mixed & np.uint64(0xFFFFFFFF)) % np.uint64(shards)
    return (shard << np.uint64(32) | mixed >> np.uint64(32)).view("int64")


def by_shard(keys: np.ndarray, *columns: np.ndarray) -> dict[int, list[bytes]]:
    """Each shard's part of the columns, in their order."""
    shard = keys >> 32
    order = np.argsort(shard, kind="stable")
    found, starts = np.unique(shard[order], return_index=True)
    parts = [np.split(c[order], starts[1:]) for c in columns]
    return {s: [p[i].tobytes() for p in parts] for i, s in enumerate(found.tolist())}


def unpacked(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


class BigramFilter:
    """A log-frequency Bloom filter for counts of bigrams."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        levels = self.level(counts)
        self.bits = np.zeros(max(8, int(levels.sum()) * BITS // 8 + 1), "uint8")
        for level in range(1, int(levels.max(initial=0)) + 1):
            place, step = self._places(pairs[levels >= level], level)
            for probe in range(PROBES):
                at = (place + np.uint64(probe) * step) % np.uint64(8 * len(self.bits))
                np.bitwise_or.at(self.bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype("uint8"))

    @classmethod
    def of(cls, bits: bytes) -> BigramFilter:
        """The filter that has these bits."""
        made = cls(np.zeros(0, "int64"), np.zeros(0, "int64"))
        made.bits = np.frombuffer(bits, "uint8")
        return made

    @staticmethod
    def level(counts: np.ndarray) -> np.ndarray:
        """1 for a count of 1, and one more for each doubling."""
        return np.frexp(counts.astype("float64"))[1]

    @staticmethod
    def count(levels: np.ndarray) -> np.ndarray:
        """The mean of the counts that have a level; 0 for level 0."""
        return np.where(levels > 0, (1.5 * 2.0 ** levels - 1) / 2, 0.0)

    def _places(self, pairs: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """A pair's first place, and the step to each next one; both grow beyond the filter's size."""
        mixed = (pairs.astype("uint64") * np.uint64(64) + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed >> np.uint64(32), (mixed & np.uint64(0xFFFFFFFF)) | np.uint64(1)

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """The level of each pair's count, by probing upward until a level is missing."""
        found, left, level, size = np.zeros(len(pairs), "int64"), np.arange(len(pairs)), 1, np.uint64(8 * len(self.bits))
        while len(left):
            place, step = self._places(pairs[left], level)
            for _ in range(PROBES):
                at = place % size
                hit = np.flatnonzero(self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype("uint8") & 1)
                left, place, step = left[hit], place[hit] + step[hit], step[hit]
            found[left] = level
            level += 1
        return found


class Model(NamedTuple):
    """Arrays of the common words, sorted by hash, and tables of all.

    ``counts`` has (word, n, followers, total): how often a word was seen, how many distinct
    words followed it, and how often any did by the rounded counts.  ``filters`` has the
    bits of each shard's filter.
    """

    words: np.ndarray
    word_counts: np.ndarray
    followers: np.ndarray
    totals: np.ndarray
    frequent: BigramFilter
    tokens: int
    distinct: int
    shards: int
    counts: DataFrame
    filters: DataFrame


def find(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's place in a sorted array that ends with LAST, and whether it is there."""
    at = np.searchsorted(known, hashes)
    return at, known[at] == hashes


def level_of(count: str) -> Column:
    """As BigramFilter.level: the number of binary digits."""
    return F.length(F.bin(count))


def most_frequent(table: DataFrame, most: int) -> int:
    """The least power of two that at most ``most`` rows of the table reach with their count ``n``."""
    least = 1 << 62
    for row in table.groupBy(level_of("n").alias("level")).count().orderBy(F.desc("level")).collect():
        most -= row["count"]
        if most < 0:
            break
        least = 1 << (row["level"] - 1)
    return least


def characters(texts: DataFrame) -> int:
    return texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]


#: What counting a shard returns: rows with its filter's bits, with frequent bigrams, and with sums for each word.
COUNTED = pa.schema([("shard", pa.int64()), ("bits", pa.binary()), ("pair", pa.int64()), ("word", pa.int64()),
                     ("n", pa.int64()), ("followers", pa.int64()), ("total", pa.float64())])


def count_shard(batches: pa.Table, least: int) -> pa.Table:
    """A shard's filter, its bigrams seen ``least`` times, and sums for the words that come first in them."""
    shard = batches["shard"][0].as_py()
    # Large arrays are dropped as soon as they have been used: a shard is counted in memory.
    words, at = np.unique(unpacked(batches["before"], "<i8"), return_inverse=True)
    at, n = at.astype("int32"), unpacked(batches["n"], "<u4")
    total = np.bincount(at, n, len(words))
    pair = unpacked(batches["pair"], "<u4")
    order = np.argsort(pair)
    pair, n = pair[order], n[order]
    starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    pairs, seen, first = pair[starts], np.add.reduceat(n, starts, dtype="int64"), at[order[starts]]
    del at, n, pair, order, starts
    high = seen >= least
    keys = pairs.astype("int64") | shard << 32
    held = BigramFilter(pairs.astype("int64"), seen)
    rounded = held.count(held.level(seen))
    sums = [total, np.bincount(first, minlength=len(words)), np.bincount(first, rounded, len(words))]
    parts = [{"shard": [shard], "bits": [held.bits.tobytes()]}, {"pair": keys[high], "n": seen[high]},
             {"word": words, "n": sums[0].astype("int64"), "followers": sums[1], "total": sums[2]}]
    return pa.concat_tables([pa.table({c: pa.array(v, COUNTED.field(c).type) for c, v in p.items()}) for p in parts],
                            promote_options="default").select(COUNTED.names).cast(COUNTED)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Count all words and bigrams of ``docs``; null texts count as empty ones."""
    texts = texts_of(docs, id_col, text_col)
    chars = characters(texts)
    shards = 1 + chars // SHARD_CHARS

    def pairs():
        def apply(ids, texts):
            after = joined(texts)[0]
            before = preceding(after)
            found = pairs_of(before, after, shards)
            # Bigrams that share a key stay apart here, as each word's count is the sum of its own.
            order = np.lexsort((found, before))  # equal words in a row compress well
            found, before = found[order], before[order]
            first = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (before[1:] != before[:-1])))
            n = np.diff(np.append(first, len(found)))
            parts = by_shard(found[first], before[first], found[first].astype("uint32"), n.astype("uint32"))
            return {"shard": list(parts), **{c: [p[i] for p in parts.values()] for i, c in enumerate(("before", "pair", "n"))}}
        return apply

    tokens = map_texts(texts, "shard long, before binary, pair binary, n binary", pairs)
    # Spares most bigrams the way: those seen less often hardly make up the share asked for below.
    least = chars // (8 * max(COMMON_PAIRS, 1))
    counted = stored(tokens.groupBy("shard").applyInArrow(
        lambda batches: count_shard(batches, least),
        "shard long, bits binary, pair long, word long, n long, followers long, total double"), "bigrams")
    # Each word, and each end, comes before exactly one other.  Bigrams that share a key count as one
    # follower, of one of their words.
    counts = stored(counted.where("word is not null").groupBy("word").agg(
        F.sum("n").alias("n"), F.greatest(F.sum("followers"), F.lit(1)).alias("followers"), F.sum("total").alias("total")), "words")
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    common = counts.where(F.col("n") >= most_frequent(counts, COMMON_WORDS)).toArrow().to_pandas().sort_values("word")
    frequent = counted.where(F.col("pair").isNotNull() & (F.col("n") * COMMON_PAIRS >= total)).select("pair", "n").toArrow()
    return Model(np.append(common["word"].to_numpy("int64"), LAST), *(np.append(common[c].to_numpy("float64"), 0) for c in ("n", "followers", "total")),
                 BigramFilter(frequent["pair"].to_numpy(), frequent["n"].to_numpy()), total, distinct, shards,
                 counts, counted.where("bits is not null").select("shard", "bits"))


def filter_of(shard: pa.Table) -> BigramFilter:
    return BigramFilter.of(shard["bits"][0].as_py() if shard.num_rows else bytes(8))


def answer(rows: pa.Table, shard: pa.Table) -> pa.Table:
    """Replaces the questions of a shard by their gains, summed for each text; other rows pass."""
    held, gains, texts = filter_of(shard), [], []
    for text, pair, chance in zip(*(rows[c].to_pylist() for c in ("texts", "pairs", "numbers"))):
        if text is not None:
            text, pair, chance = np.frombuffer(text, "<u2"), np.frombuffer(pair, "<u4").astype("int64"), np.frombuffer(chance, "<f4")
            found, at = np.unique(text, return_inverse=True)
            gain = np.log10(1 + held.count(held.levels(pair)) / chance)
            texts.append(found.tobytes())
            gains.append(np.bincount(at, gain, len(found)).astype("<f4").tobytes())
        else:
            texts.append(None)
            gains.append(None)
    names = [c for c in rows.column_names if c in ANSWERED]
    given = {"texts": pa.array(texts, pa.binary()), "numbers": pa.array(gains, pa.binary())}
    return pa.table({c: given.get(c, rows[c]) for c in names})


def answer_rare(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """The gains of single questions."""
    held = filter_of(shard)
    seen = held.count(held.levels(questions["pair"].to_numpy() & 0xFFFFFFFF))
    return pa.table({"row": questions["row"], "gain": np.log10(1 + seen / questions["chance"].to_numpy())})


def add_gains(batch: pa.Table) -> pa.Table:
    """A batch's texts, their scores raised by the gains from all shards."""
    texts, answers = (batch.filter(f(batch["texts"])) for f in (pc.is_null, pc.is_valid))
    place = texts["row"].to_numpy() - texts["batch"].to_numpy()
    gains = np.bincount(unpacked(answers["texts"], "<u2"), unpacked(answers["numbers"], "<f4"), int(place.max(initial=0)) + 1)
    return pa.table({**{c: texts[c] for c in SCORES[:-1]}, "score": texts["score"].to_numpy() + gains[place]})


#: Columns of scored texts, and of the rows that come back from the shards.
SCORES = ["row", "doc_id", "n_tokens", "n_known", "base_score", "score"]
SCORES_TYPE = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double"
RARE_TYPE = "rare array<struct<pair: long, chance: double, before: long, after: long>>"
ANSWERED = ["batch", "texts", "numbers", *SCORES, "rare"]


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every text.

    ``score`` is the text's log10 probability under the model, and ``base_score`` that under
    word counts alone, each with one added.  Null and empty texts consist of their end.
    Repeated rows and null ids are kept; other columns are not read.
    """
    texts, all_counts, shards = texts_of(docs, id_col, text_col), float(model.tokens + model.distinct + 1), model.shards
    # More text than was learned from asks copies of the filters.
    copies = 1 + characters(texts) // (2 * shards * SHARD_CHARS)
    shared = docs.sparkSession.sparkContext.broadcast(model._replace(counts=None, filters=None))

    def start():
        model, done, task = shared.value, 0, TaskContext.get().partitionId() << 33
        base_scores = np.log10((model.word_counts + 1) / all_counts)
        unseen = np.log10(np.maximum(model.followers, 1) / np.maximum(model.followers + model.totals, 1))

        def apply(ids, texts):
            nonlocal done
            hashes, ends = joined(texts)
            starts = np.concatenate([[0], ends[:-1]])
            batch = task + done
            done += len(ids)
            at, common = find(model.words, hashes)
            base = np.where(common, base_scores[at], 0.0)
            score = base + np.where(common, unseen[at], 0.0)
            # Chances lack the parts of rare words.
            before, after_rare, before_rare = preceding(hashes), ~common, preceding(~common)
            chance = np.where(common, (model.word_counts[at] + 1) / all_counts, 1.0) * preceding(np.where(common, model.followers[at], 1.0))
            pairs = pairs_of(before, hashes, shards)
            rare = after_rare | before_rare
            usual = np.flatnonzero(~rare)
            distinct, same = np.unique(pairs[usual], return_inverse=True)
            levels = model.frequent.levels(distinct)[same]
            score[usual] += np.log10(1 + model.frequent.count(levels) / chance[usual])

            of = np.repeat(np.arange(len(ids)), ends - starts)
            open_ = usual[levels == 0]
            questions = by_shard(pairs[open_], of[open_].astype("<u2"), pairs[open_].astype("<u4"), chance[open_].astype("<f4"))
            unusual = [[] for _ in ids]
            for i in np.flatnonzero(rare).tolist():
                unusual[of[i]].append({"pair": pairs[i], "chance": chance[i], "before": before[i] if before_rare[i] else None,
                                       "after": hashes[i] if after_rare[i] else None})
            texts_only = {"row": batch + np.arange(len(ids)), "doc_id": ids, "n_tokens": ends - starts,
                          "n_known": np.add.reduceat(common.astype("int64"), starts), "base_score": np.add.reduceat(base, starts),
                          "score": np.add.reduceat(score, starts), "rare": unusual}
            none = [None] * len(questions)
            return {"shard": [*questions, *(np.arange(len(ids)) % shards)], "copy": [batch // 1000 % copies] * (len(questions) + len(ids)),
                    "batch": [batch] * (len(questions) + len(ids)),
                    **{c: [*(q[i] for q in questions.values()), *[None] * len(ids)] for i, c in enumerate(("texts", "pairs", "numbers"))},
                    **{c: [*none, *v] for c, v in texts_only.items()}}
        return apply

    filters = model.filters.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    asked = map_texts(texts, f"shard long, copy long, batch long, texts binary, pairs binary, numbers binary, {SCORES_TYPE}, {RARE_TYPE}", start)
    answered = stored(asked.groupBy("shard", "copy").cogroup(filters.groupBy("shard", "copy")).applyInArrow(
        answer, f"batch long, texts binary, numbers binary, {SCORES_TYPE}, {RARE_TYPE}"), "answers")
    scored = answered.drop("rare").groupBy("batch").applyInArrow(add_gains, SCORES_TYPE)

    rare = answered.select("row", F.inline("rare"))
    share = (F.coalesce("n", F.lit(0)) + 1) / all_counts
    after = rare.where("after is not null").join(model.counts.withColumnRenamed("word", "after"), "after", "left")
    words = after.select("row", F.col("n").isNotNull().cast("long").alias("known"), F.log10(share).alias("base"),
                         (F.log10(share) + F.coalesce(F.log10(F.col("followers") / (F.col("followers") + F.col("total"))), F.lit(0.0))).alias("gain"))
    # A bigram with an unknown word was never seen, so the joins may drop it.
    columns = ["row", "pair", "before", "chance"]
    pairs = after.where("n is not null").withColumn("chance", F.col("chance") * share).select(*columns).union(
        rare.where("after is null").select(*columns))
    pairs = (pairs.where("before is not null").join(model.counts.withColumnRenamed("word", "before"), "before")
             .withColumn("chance", F.col("chance") * F.col("followers")).select(*columns)
             .union(pairs.where("before is null"))
             .select("row", "pair", "chance", F.shiftright("pair", 32).alias("shard"), F.pmod("row", F.lit(copies)).cast("long").alias("copy")))
    gains = pairs.groupBy("shard", "copy").cogroup(filters.groupBy("shard", "copy")).applyInArrow(answer_rare, "row long, gain double")
    rest = (words.union(gains.select("row", F.lit(0).cast("long"), F.lit(0.0), "gain"))
            .groupBy("row").agg(*(F.sum(c).alias(c) for c in ("known", "base", "gain"))))
    return scored.join(rest, "row", "left").select("doc_id", "n_tokens", *(
        (F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_known", "known"), ("base_score", "base"), ("score", "gain"))))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by id, is held out of the counts."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
