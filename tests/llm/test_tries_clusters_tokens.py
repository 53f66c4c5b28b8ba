"""Integer k-means, the conversation trie and byte-level BPE, held against brute force and exact round trips."""

import base64
import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineworks.llm import bytepairs, centroids, conversations


def plain_clusters(vectors: dict[int, list[float]], k: int, rounds: int) -> dict[int, tuple]:
    ids = sorted(vectors, key=lambda i: hashlib.sha256(b"2:%d" % i).hexdigest())
    whole = {i: [int(np.floor(256 * float(x))) for x in vectors[i]] for i in ids}
    centres = [whole[i] for i in ids[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in whole.values():
            members[near(v)[1]].append(v)
        centres = [[sum(x) // len(members[i]) for x in zip(*members[i])] if members[i] else c for i, c in enumerate(centres)]
    found = {i: near(v) for i, v in whole.items()}
    inertia = defaultdict(int)
    for distance, number in found.values():
        inertia[number] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (n, d, inertia[n], sum(inertia.values()), digests[n]) for i, (d, n) in found.items()}


@pytest.mark.parametrize("leading", [1, 3, 6])
def test_clusters_equal_plain_integer_k_means(spark, leading):
    chance = np.random.default_rng(3)
    vectors = (chance.normal(size=(400, 6)) + chance.integers(0, 4, (400, 1))).astype("float32")
    vectors[50:150] = vectors[50]  # made-up copies, so that centroids tie and some stay empty
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0] * 5), (902, [float("nan")] * 6), (903, [None] * 6), (904, [float("inf")] * 6), (905, [1e30] * 6), (906, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("place", F.lit("own")).repartition(5)
    found = centroids.cluster(table, k=9, rounds=3, dimensions=6, leading=leading).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == plain_clusters({i: v for i, v in rows}, 9, 3)
    assert len(found) == len(rows)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, -0.5]), (2, [0.5, -0.5])], "vec_id long, embedding array<double>")
    found = centroids.cluster(table, dimensions=2).collect()
    assert sorted(tuple(r)[:5] for r in found) == [(1, 0, 0, 0, 0), (2, 0, 0, 0, 0)]
    assert centroids.cluster(table.limit(0), dimensions=2).count() == 0


def plain_trie(lists: dict[int, list[tuple]]) -> set[tuple]:
    members = defaultdict(set)
    for conv, turns in lists.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    rows = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        ends = sorted(c for c in convs if len(lists[c]) == len(prefix))
        rows.add((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), sum(len(p) == len(prefix) + 1 for p in below),
            sum(not any(len(q) > len(p) and q[: len(p)] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("deep_turns", [0, 30, 10_000])
def test_trie_equals_plain_prefixes(spark, deep_turns):
    chance = random.Random(5)
    lists = {i: [(chance.choice(["user", "assistant"]), chance.choice(["hé", "oui", ""])) for _ in range(chance.randrange(5))] for i in range(60)}
    lists[60] = lists[61] = [("user", "made-up turn")] * 25
    lists[62] = lists[60][:20] + [("user", "another end")]
    rows = [(c, None if i == 0 else i, role, text or None, "own") for c, turns in lists.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", "")], "conv_id long, turn long, role string, text string, path string").repartition(5)
    given = conversations.turn_lists(table)
    silent = spark.createDataFrame([(c,) for c, turns in lists.items() if not turns], "conv_id long").select("conv_id", F.array().cast(given.schema["turns"].dataType).alias("turns"))
    found = [tuple(r) for r in conversations.prefix_trie(given.union(silent), deep_turns).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(lists)
    assert conversations.prefix_trie(given.limit(0)).count() == 0


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark, rank_file, monkeypatch):
    import tiktoken

    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=bytepairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [
        None, "", " ", "\n\n  x", "a" * 2_000, "日本語のテキスト" * 60, "é\u0085 \x1c 　x", "<|endoftext|> it's I'LL 12²½ 😀👩‍👩‍👧",
        "  lead  trail  \t\n ", "\x00\x1f", "Привет, мир! Γειά σου κόσμε", "same words, same words", "same words, same words", "long text with words " * 4_000,
    ]
    vocabulary = bytepairs.read_vocabulary(rank_file)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ids string").coalesce(2)
    for portion in (bytepairs.PORTION, 50):  # also with borders inside the texts
        monkeypatch.setattr(bytepairs, "PORTION", portion)
        found = bytepairs.decode(bytepairs.encode(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
        assert [r.ids for r in found] == [plain.encode_ordinary(t or "") for t in texts]
        assert [bytes(r.decoded).decode() for r in found] == [t or "" for t in texts]
    assert bytepairs.decode(bytepairs.encode(docs.limit(0), vocabulary), vocabulary).count() == 0
