"""Each text operator against a brute-force version, an exact round trip or held-out accuracy."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadflex.llm import (benchmark_overlap, language_model, packing, personal_data, quality, repeated_passages, simhash,
                          token_counts, token_files, toxicity)
from loadflex.llm.components import connected_components
from loadflex.llm.encoding import PieceEncoder, shared_encoder, tokenizer_path
from tests.conftest import data_root

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, length long, piece string, start string, bits string, key long, word string, n long"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with nulls, repeats, a long one, and columns named like the operators' own."""
    draw = random.Random(3)
    words = ["The", "cat", "sat", "on", "été", "a", "mat.", "über", "don't", "12", "日本"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", None, "", " \n\t", "<|endoftext|> x", "x" * 5000, " ".join(draw.choices(words, k=9000))]
    rows = [(i, t, 1, "a", "b", "c", 2, "d", 3) for i, t in enumerate(texts)] + [(0, texts[0], 1, "a", "b", "c", 2, "d", 3), (None, "no id", 1, "a", "b", "c", 2, "d", 3)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return [(r[0], r[1] or "") for r in docs.select("doc_id", "text").collect()]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def same(rows, expected):
    assert Counter(map(tuple, rows)) == Counter(expected)


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
def test_encoder_equals_the_library(name):
    encoder, draw = PieceEncoder(tokenizer_path(name)), random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices("aB 's\n\t é12.!\x1c日́<|Σ", k=draw.randint(0, 50))) + draw.choice(["", " <|endoftext|> b"])
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
def test_encoder_equals_the_library_for_every_latin_character(name):
    encoder = PieceEncoder(tokenizer_path(name))
    for c in map(chr, range(1, 0x2B0)):
        for text in (f"oa{c}", f"ab{c}cd {c}{c} 1{c}.", c):
            ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text


def test_token_counts(docs, texts):
    path = tokenizer_path(token_counts.TOKENIZER)
    library = PieceEncoder(path).tokenizer
    same(token_counts.count_tokens(docs, path, chunk_chars=11).collect(),
         [(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts])


def test_packing(docs, texts):
    path, capacity = tokenizer_path(packing.TOKENIZER), 64
    encoder = PieceEncoder(path)
    pieces = packing.cut_documents(docs, path, 1, capacity).cache()
    placed = packing.pack(pieces, capacity, ["doc_id", "piece"]).collect()
    whole = Counter()
    for row in pieces.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("piece", "ids")))).where("doc_id > 0").collect():
        whole[row[0], b"".join(bytes(p["ids"]) for p in row[1])] += 1
    assert whole == Counter((i, encoder.encode(t) + b"\1\0\0\0") for i, t in texts if i)
    sequences = defaultdict(list)
    for row in placed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= 1.02 * sum(r["length"] for r in placed) / capacity + 1


def test_plan_places_every_piece_once():
    draw = random.Random(2)
    for capacity in (10, 97, 4096):
        histogram = {draw.randint(1, capacity): draw.randint(1, 300) for _ in range(50)}
        plan = packing.Plan(histogram, capacity)
        assert plan.placed == histogram and not any(plan.left.values())


def test_token_files(spark, docs, texts, tmp_path):
    path = tokenizer_path(token_files.TOKENIZER)
    token_files.write_tokens(docs, str(tmp_path / "tokens"), path)
    stored = token_files.read_tokens(spark, str(tmp_path / "tokens"))
    encoder = PieceEncoder(path)
    expected = [(i, encoder.encode(t) + b"\0\0\0\0") for i, t in texts]
    same(((r[0], np.array(r[1], "<u4").tobytes()) for r in stored.select("doc_id", "ids").collect()), expected)
    rows = sorted(token_files.corpus_positions(stored).collect(), key=lambda r: r["start"])
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    assert [r["doc_id"] or -1 for r in rows] == sorted(r["doc_id"] or -1 for r in rows)
    same(((r["doc_id"], r["ids_crc32"]) for r in rows), [(i, zlib.crc32(b)) for i, b in expected])


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              for d in [re.sub("[^0-9]", "", m[0])] if 12 <= len(d) <= 19 and personal_data.luhn(d)]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_plain_personal_data():
    draw = random.Random(1)
    for letters in ("a1@.- ", "0123456789.+ -()", "ab@..1 2", "12.. "):
        for _ in range(5000):
            text = "".join(draw.choices(letters, k=draw.randrange(45)))
            assert [tuple(s) for s in personal_data.plain_spans(text)] == plain_spans(text)


@pytest.mark.parametrize("text, masked", [  # made-up identifiers
    ("mail jane.doe (at) mail dot example dot org now", "mail <email> now"),
    ("jоhn@exаmple.com", "<email>"),
    ("ip 10 dot 1 dot 2 dot 3", "ip <ip>"),
    ("ip one nine two dot one six eight dot one dot one now", "ip <ip> now"),
    ("one two dogs", "one two dogs"),
    ("call plus four nine one seven two 555 01 99 now", "call <phone> now"),
    ("４１１１ 1111 1111 1111", "<card>"),
    ("look at example.com, at one dot", "look at example.com, at one dot"),
])
def test_disguised_personal_data(text, masked):
    assert personal_data.mask(text, personal_data.characters()) == masked


def test_masking_keeps_rows_and_columns(docs):
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    same(masked.collect(), map(tuple, docs.collect()))


def statistics(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text), len(lines) - len(set(lines)), len(covered))


def test_quality(spark, docs, texts):
    rows = quality.judge_quality(docs, docs.select("doc_id").where("doc_id < 30")).collect()
    same((tuple(r)[:6] for r in rows), [(i, *statistics(t)) for i, t in texts])
    assert all(r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"]) for r in rows)
    kept = quality.good_documents(docs, docs.select("doc_id").where("doc_id < 30"))
    assert kept.columns == docs.columns and kept.count() == sum(r["kept"] for r in rows)
    assert quality.judge_quality(docs.limit(0), docs.select("doc_id").limit(0)).count() == 0


def test_quality_keeps_good_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    rows = quality.document_quality(spark, sf01).where("not base_failed").join(labels, "doc_id").select("quality", "kept").collect()
    assert all(r["kept"] for r in rows if r["quality"] == 1)
    assert sum(not r["kept"] for r in rows if r["quality"] == 0) > 0.8 * sum(r["quality"] == 0 for r in rows)


def fingerprint(text):
    import xxhash

    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_ROWS", 8)
    rows = simhash.near_duplicates(docs).where("doc_id is not null").collect()
    prints = {i: fingerprint(t) for i, t in texts if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    same(((r["doc_id"], r["bits"] % (1 << 64), r["component_id"]) for r in rows), [(i, prints[i], group[i]) for i, _ in texts if i is not None])
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.where("doc_id is not null").count() == len(set(group.values()))


def test_trees_lose_no_close_pair():
    draw = np.random.default_rng(4)
    points = np.unique(np.concatenate([c ^ (np.uint64(1) << draw.integers(0, 64, 300, "uint64")) for c in draw.integers(0, 1 << 64, 20, "uint64")]))
    tree = simhash.build_tree(points, 100 * len(points))
    leaves = [set(at.tolist()) for _, at in simhash.deal(tree, points, np.arange(len(points)), 2)]
    assert len(leaves) > 10
    for a, b in zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 2)):
        assert any(a in leaf and b in leaf for leaf in leaves)


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 50), (100, 60), (7, 7), (60, 50)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    same(found, [(i, 0) for i in range(1, 41)] + [(60, 50), (100, 50)])


def test_repeated_passages(spark):
    draw = random.Random(5)
    for length, gram, letters in ((12, 4, "ab"), (12, 4, "abcdé"), (20, 5, "a")):
        parts = ["".join(draw.choices(letters, k=draw.randint(5, 40))) for _ in range(60)]
        texts = ["".join(draw.choices(parts, k=draw.randint(0, 4))) + "".join(draw.choices(letters + "xyz", k=20)) for _ in range(120)] + ["", None]
        data = [(t or "").encode() for t in texts]
        times = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
        expected = []
        for n, text in enumerate(data):
            gone = {i + k for i in range(len(text) - length + 1) if times[text[i:i + length]] > 1 for k in range(length)}
            expected.append((n, len(text), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(text) if i not in gone)))
        found = repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length, gram).collect()
        same(((*r[:4], bytes(r[4])) for r in map(tuple, found)), expected)


def test_edit_distance():
    draw = random.Random(3)
    for _ in range(500):
        item, text = (bytes(draw.choices(b"abc", k=draw.randint(low, 20))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item):
            new = [i + 1]
            for j, b in enumerate(text):
                new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
            row = new
        assert benchmark_overlap.least_distance(item, text) == min(row)


def test_benchmark_items(spark, docs):
    item = "Which of these five planets is the largest one, and how many moons were known to circle it in 1990?"
    texts = [f"Intro. {item} More.", item.upper().replace("LARGEST", "LARGST"), item[:50], "nothing", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "?!")], "item_id long, text string")
    same(benchmark_overlap.find_items(rows, items).collect(), [(0, 7, 0), (1, 7, 1)])
    assert {r[0] for r in benchmark_overlap.without_items(rows, items).collect()} == {2, 3, 4, 5}
    assert benchmark_overlap.find_items(docs, items.limit(0)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    tables = f"{data_root()}/sf0.1"  # smaller tables hold out a handful of toxic documents only
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect()
    toxic, other = ([r["score"] for r in rows if r["toxic"] == c] for c in (1, 0))
    assert np.mean([a > b for a in toxic for b in other]) > 0.8
    assert np.mean([s >= 0.5 for s in other]) < 0.02


def test_misspelled_terms():
    trie = toxicity.Trie(["idiot", "scum", "stupi*"])
    words = ["idiot", "id1ot", "idot", "idioot", "scum", "scam", "stupidly", "idea", ""]
    assert [trie.find(w) for w in words] == ["idiot"] * 4 + ["scum", None, "stupi*", None, None]


def test_toxicity_without_labels(docs):
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "cast(null as int) as toxic"))
    assert {r["score"] for r in toxicity.score_toxicity(docs, model).collect()} == {0.5}


def test_language_model(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 5)
    words = [(i, [*WORD.findall(lower(t)), "\n"]) for i, t in texts]
    train = [w for i, w in words if i is not None and i % 3]
    counts = Counter(w for ws in train for w in ws)
    total = sum(counts.values()) + len(counts) + 1
    model = language_model.fit(docs.where("doc_id % 3 != 0"))
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))
    rows = language_model.score_texts(docs, model).collect()
    same(((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in rows),
         [(i, len(ws), sum(w in counts for w in ws), round(sum(math.log10((counts[w] + 1) / total) for w in ws), 6)) for i, ws in words])
    assert all(r["score"] < 0 for r in rows)


def test_language_model_counts_words_whose_bigrams_share_a_key(spark):
    # A made-up text of so many different bigrams that some of their 32-bit keys are equal.
    text = " ".join(f"w{i}" for i in range(400_000))
    model = language_model.fit(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert (model.tokens, model.distinct) == (400_001, 400_001)
    assert model.counts.where("n <> 1").count() == 0


@pytest.mark.parametrize("common", [(5, 10), (200_000, 0), (200_000, 1_000_000)])
def test_language_model_counts_bigrams_of_all_words(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common[0])
    monkeypatch.setattr(language_model, "COMMON_PAIRS", common[1])
    monkeypatch.setattr(language_model, "SHARD_CHARS", 5000)
    # Made-up texts of 3000 words that are all as frequent; each is followed by the next one.
    train = [" ".join(f"w{j % 3000}" for j in range(i, i + 50)) for i in range(0, 3000, 10)]
    asked = [f"w{i} w{i + step}" for i in range(0, 2900, 29) for step in (1, 7)] + ["w1 new w2", ""]
    model = language_model.fit(spark.createDataFrame(list(enumerate(train)), "doc_id long, text string"))
    rows = language_model.score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()

    words = [[*t.split(), "\n"] for t in train]
    seen = Counter(pair for ws in words for pair in zip(["\n", *ws], ws))
    counts, followers, totals = Counter(w for ws in words for w in ws), Counter(), Counter()
    for (before, _), n in seen.items():
        seen[before, _] = (1.5 * 2 ** n.bit_length() - 1) / 2
        followers[before] += 1
        totals[before] += seen[before, _]

    def log_probability(text):
        ws, total = [*text.split(), "\n"], sum(counts.values()) + len(counts) + 1
        return sum(math.log10((seen[b, a] + max(followers[b], 1) * (counts[a] + 1) / total) / (totals[b] + max(followers[b], 1)))
                   for b, a in zip(["\n", *ws], ws))

    assert len(rows) == len(asked)
    wrong = [r for r in rows if abs(r["score"] - log_probability(asked[r["doc_id"]])) > 1e-6]
    assert len(wrong) <= 0.05 * len(rows)  # a Bloom filter takes a few unseen bigrams for seen ones
    scores = {r["doc_id"]: r["score"] for r in rows}
    assert np.mean([scores[i] > scores[i + 1] + 1 for i in range(0, 200, 2)]) > 0.95


def test_bigram_filter_holds_every_count():
    draw = np.random.default_rng(1)
    pairs, counts = np.unique(draw.integers(0, 1 << 20, 5000)), draw.integers(1, 5000, 5000)
    counts = counts[:len(pairs)]
    held = language_model.BigramFilter(pairs, counts)
    levels = held.levels(pairs)
    assert (levels >= held.level(counts)).all() and np.mean(levels > held.level(counts)) < 0.02
    assert np.mean(held.levels(np.arange(1 << 21, (1 << 21) + 5000)) > 0) < 0.02


def test_counting_a_shard_of_bigrams_takes_little_memory():
    import tracemalloc

    import pyarrow as pa

    n = language_model.SHARD_CHARS // 6  # words in a shard's share of the text
    drawn = np.random.default_rng(1)
    parts = [drawn.integers(0, 50_000, n).astype("<i8"), drawn.integers(0, 400_000, n).astype("<u4"), np.ones(n, "<u4")]
    shard = pa.table({"shard": [0], **{c: [p.tobytes()] for c, p in zip(("before", "pair", "n"), parts)}})
    tracemalloc.start()
    counted = language_model.count_shard(shard, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    seen = dict(zip(*(counted.filter(counted["pair"].is_valid())[c].to_pylist() for c in ("pair", "n"))))
    assert seen == dict(zip(*(c.tolist() for c in np.unique(parts[1], return_counts=True))))
    assert peak < 200e6


def test_tasks_of_a_process_share_what_an_encoder_remembers():
    path, text = tokenizer_path("byte_bpe_50k.json"), "Pieces are encoded once, then looked up."
    ids = shared_encoder(path).encode(text)
    assert ids == PieceEncoder(path).encode(text)
    assert shared_encoder(path).pieces[" encoded"] in ids and len(shared_encoder(path).pieces) >= 8
