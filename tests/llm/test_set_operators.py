"""Neighbours, near duplicates, mixing and packing, held against brute force and exact round trips."""

import json
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lineworks import session
from lineworks.llm import jaccard, mixing, neighbours, packing
from lineworks.llm.batches import text_slices, texts_of
from lineworks.llm.shingles import text_shingles


def test_near_duplicates_match_all_pairs(spark):
    chance = random.Random(1)
    texts = [None, "", "a b", "A  b", "one"]
    for _ in range(12):
        base = [str(chance.randrange(10**6)) for _ in range(chance.choice([5, 40, 120]))]
        for edits in (0, 0, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[chance.randrange(len(copy))] = str(chance.randrange(10**6))
            texts.append(" ".join(copy))
    texts = [t and (t if i % 5 else t + " shared passage that very many texts hold in full length") for i, t in enumerate(texts)]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("node", F.lit("own"))
    found = jaccard.similar_groups(docs.union(docs.where("doc_id = 9"))).distinct().orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, len(sets[i]), least[i]) for i in range(len(texts))]
    assert jaccard.similar_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_slices_of_a_batch_have_the_same_shingles(kind):
    texts = [f"Some Text NUMBER {i} with words of its own {i * 7}" for i in range(300)]
    batch = pa.record_batch({"text": pa.array(texts, kind)})
    whole = text_shingles(texts_of(batch))[1]
    parts = [text_shingles(texts_of(part))[1] for part in text_slices(iter([batch]), limit=2_000)]
    assert len(parts) > 5 and (np.concatenate(parts) == whole).all()


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, "a text without an id"), (None, "another text without an id"), (None, None), (4, "the same text"), (4, "the same text"),
            (3, "The same  text"), (None, "the same text"), (5, "one id for two texts"), (5, "two texts with one id")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.one_of_each_group(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [*rows[:3], rows[5], *rows[7:]]))


def test_nearest_neighbours_are_exact_in_few_leaves_and_mostly_found_in_many(spark):
    random_numbers = np.random.default_rng(2)
    vectors = (random_numbers.normal(size=(3000, 8)) + random_numbers.integers(0, 5, (3000, 1)) * 4).astype("float32")
    vectors[100:400] = vectors[100]  # made-up copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5100, [0.0] * 8), (5200, [float("nan")] * 8), (5300, [None] * 8), (5400, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asks = F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False))
    points = vectors.astype("float64")
    for leaf_rows, least in ((5000, 1.0), (60, 0.9)):
        found = defaultdict(list)
        for r in neighbours.nearest_neighbours(table, asks, leaf_rows=leaf_rows).orderBy("query_id", "rank").collect():
            found[r.query_id].append((r.vec_id, r.score))
            assert r.rank == len(found[r.query_id])
        assert sorted(found) == list(range(0, 3000, 100))
        hits = 0
        for query, got in found.items():
            distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
            distance[query] = np.inf
            hits += len({i for i, _ in got} & set(np.lexsort((np.arange(3000), distance))[:10].tolist()))
            assert all(abs(distance[i] - score) < 1e-12 for i, score in got) and len(got) == 10
        assert hits >= least * 300
    few = table.where("vec_id in (0, 1, 2)")
    assert neighbours.nearest_neighbours(few, asks).count() == 2
    assert neighbours.nearest_neighbours(table.limit(0), asks).count() == 0


def test_flow_repeats_as_little_as_possible():
    assert mixing.route({("a", "b"): 10, ("a",): 10}, {"a": 10, "b": 10}, most=3) == {("a", "b"): 10, ("a",): 10}
    assert mixing.route({("a",): 4}, {"a": 100}, most=3) == {("a",): 12}


def test_targets_stop_at_three_times_a_source():
    targets = mixing.source_targets({"a": 10, "b": 1000, "c": 90}, {"a": 1, "b": 2, "c": 3})
    assert targets["a"] == 30 and targets["c"] == 270 and targets["b"] == pytest.approx(800)


def test_every_full_window_holds_the_mix(spark):
    """One long document a source, so that whole documents would fill many windows in a row."""
    words = {"a": 12_000, "b": 6_000, "c": 2_000}
    docs = spark.createDataFrame([(i, "word " * n, source) for i, (source, n) in enumerate(words.items())], "doc_id long, text string, source string")
    windows = defaultdict(lambda: dict.fromkeys(words, 0))
    for p in packing.pack(docs, spec(), 1, window=1024).collect():
        windows[p.sequence_id][p.source] += p.length
    full = [w for w in windows.values() if sum(w.values()) == 1024]
    assert len(full) == 19
    for window in full:
        assert all(abs(window[source] - 1024 * n / 20_000) <= 256 for source, n in words.items())


def test_mix_comes_near_its_targets(spark):
    chance = random.Random(3)
    rows = [(i, [chance.choice(["a", "b", "c", None])], chance.randrange(200)) for i in range(3000)]
    rows += [(9000, ["a", "b"], 500), (9001, [], 5), (None, ["c"], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long").withColumn("bin", F.lit(1))
    runs = [sorted(map(str, mixing.mix(d, lambda s: range(1, len(s) + 1)).collect())) for d in (docs, docs.repartition(5))]
    assert runs[0] == runs[1] and len(runs[0]) == len(rows)
    found = mixing.mix(docs, lambda s: range(1, len(s) + 1)).where("size(sources) = 1 and doc_id < 9000").collect()
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 3
        taken[r.sources[0]] += r.copies * r["size"]
        target[r.sources[0]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1600 for s in target)
    assert mixing.mix(docs.limit(0), lambda s: range(len(s))).count() == 0


def spec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


# Made-up texts with characters that tokenizers treat in special ways.
TEXTS = [None, "", "Hello, WORLD's 42 don't!!", "é e\u0301 ﬁ Σας ΣΑΣ İx", "a\u00a0b\u2003c\x0bd\x1ce", "日本 text 😀😀", "x" * 3000, "many words " * 4000, "ÀÉ ß×÷ 'S",
         "one <|endoftext|> two", "a<|startoftext|>b.<|endoftext|><|ENDOFTEXT|> <|endoftext |>"]


def test_long_texts_are_read_in_small_batches(spark):
    name = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(name)
    try:
        for given, kept in ((4096, 256), (100, 100)):
            spark.conf.set(name, given)
            session.bound_scan_batches(spark)
            assert int(spark.conf.get(name)) == kept
    finally:
        spark.conf.set(name, before)


def test_mixing_sends_its_small_tables_without_python_workers(spark, monkeypatch):
    docs = spark.createDataFrame([(i, ["a", None] if i % 3 else ["b"], 10 + i) for i in range(60)], "doc_id long, sources array<string>, size long")

    def refused(*args, **kwargs):
        raise AssertionError("Python rows went to the executors")

    monkeypatch.setattr(type(spark.sparkContext), "parallelize", refused)
    assert mixing.mix(docs, lambda s: [1, 2, 3]).where("copies > 0").count() > 0


def test_stages_hand_python_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        docs = spark.createDataFrame([(1, "one two", "en", "a", 7)], "doc_id long, text string, lang string, source string, n_chars int")
        corpus_pipeline.training_sequences(spark, docs, "")
        found = spark.range(5000, numPartitions=1).mapInArrow(sizes, "n long").collect()
        assert sum(r.n for r in found) == 5000 and max(r.n for r in found) <= 1000
    finally:
        spark.conf.set(name, before)


@pytest.mark.parametrize("by_word", [True, False])
def test_packed_pieces_give_back_every_document(spark, by_word):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(spec())
    content = spec() if by_word else json.dumps(json.loads(spec()) | {"post_processor": None}).replace("[\\\\p{N}]|", "[\\\\p{N}]|(?!)|")
    rows = [(i, text, f"s{i % 3}" if i % 4 else None) for i, text in enumerate(TEXTS * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n", F.lit("own"))
    pieces = packing.pack(docs, content, 1, window=256, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text, _ in rows:
        ids = b"".join(p.ids for p in sorted(by_doc[i], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256 and at & (at - 1) == 0
    assert packing.pack(docs.limit(0), spec(), 1).count() == 0


@pytest.mark.parametrize("remembered", [2, 1 << 18])
def test_units_met_before_are_not_encoded_again(monkeypatch, remembered):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "REMEMBERED", remembered)
    whole, encoder = Tokenizer.from_str(spec()), packing.Encoder(spec())
    for texts in (TEXTS[1:], ["one two", "two, one"], ["Two ONE", "one,two"]):
        if remembered > 2 and len(texts) == 2:
            encoder.ascii = encoder.simple = encoder.whole = None  # all units are known by now
        ids, starts = encoder.encode(pa.array([*texts, "one two ,"], pa.large_string()))
        expected = [whole.encode(text, add_special_tokens=False).ids for text in [*texts, "one two ,"]]
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == expected


def test_sending_keeps_the_mix_steady():
    chance = np.random.default_rng(4)
    source, n = chance.choice(3, 3000, p=[0.6, 0.3, 0.1]), chance.integers(1, 100, 3000)
    share = np.bincount(source, n) / n.sum()
    order = packing.send_order(source, n, np.zeros(3), share, 256)
    assert sorted(order.tolist()) == list(range(3000))
    for queue in range(3):
        sent = np.cumsum(n[order] * (source[order] == queue))
        assert np.abs(sent - share[queue] * np.cumsum(n[order])).max() < 100 + 2 * 256


def test_mix_takes_large_documents_and_few_copies_of_empty_ones(spark):
    rows = [(1, ["a"], 100_000)] + [(i, ["b"], 100) for i in range(10, 1010)] + [(i, ["c"], i % 2) for i in range(2000, 2040)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    for name in ("pattern", "rest", "last_bin", "open", "_pattern"):  # made-up columns with names used inside
        docs = docs.withColumn(name, F.lit("own"))
    found = mixing.mix(docs, lambda s: [99_966, 100_034, 1_000]).collect()
    assert {r.rest for r in found} == {"own"} and max(r.copies for r in found) == 3
    assert [r.copies for r in found if r.doc_id == 1] == [1]
    assert sum(r.copies * r["size"] for r in found if r.doc_id >= 2000) == 60
