"""Operators on small hand-built inputs, checked against hand-worked or brute-force results."""

import contextlib
import io
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lineworks.operators import aggregates, baskets, graph, joins, ranking, sets, sketches
from lineworks.session import spread_text


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def values(df, col="value"):
    return sorted(r[col] for r in df.collect())


def test_set_operations(spark):
    left, right = lines(spark, list("abbcc")), lines(spark, list("acd"))
    assert values(sets.union_distinct(left, right)) == list("abcd")
    assert values(sets.union_all(left, right)) == list("aabbcccd")
    assert values(sets.intersect(left, right)) == list("ac")
    assert values(sets.occurs_exactly(left, right, times=2)) == list("ab")


def test_present_in_all(spark):
    df = spark.createDataFrame(
        [("f1", "a"), ("f1", "b"), ("f2", "a"), ("f2", "a"), ("f3", "a"), ("f3", "b "), ("f2", "b")],
        "src string, value string")
    assert values(sets.present_in_all(df, "value", "src")) == ["a"]


def test_join_inner_fixture(spark):
    # Made-up rows for the test.
    kv = "key string, value string"
    left = spark.createDataFrame([("1", "ann"), ("2", "bo,x"), ("2", "cy"), ("3", ""), ("4", "di"), (None, "n")], kv)
    right = spark.createDataFrame([("2", "p"), ("2", "q"), ("3", "r"), ("5", "s"), (None, "m")], kv)
    got = sorted(tuple(r) for r in joins.join_inner(left, right).collect())
    assert got == [("2", "bo,x,p"), ("2", "bo,x,q"), ("2", "cy,p"), ("2", "cy,q"), ("3", ",r")]


def test_success_rate_and_shares(spark):
    # Made-up rows for the test.
    rows = [("Publishing", "Fiction", "US", "successful"), ("Publishing", "Fiction", "US", "successful"),
            ("Publishing", "Poetry", "GB", "successful"), ("Publishing", "Zines", "GB", "successful"),
            ("Music", "Rock", "US", "failed"), ("Music", "Rock", "DE", "failed"),
            ("Music", "Jazz", "GB", "successful"), ("Music", "Jazz", "FR", "canceled")]
    df = spark.createDataFrame(rows, "main_category string, category string, country string, state string")
    rate = {r["country"]: (r["succ"], r["ttl"], r["percentage"])
            for r in aggregates.success_rate(df, "country").collect()}
    assert rate == {"GB": (3, 3, 1.0), "US": (2, 3, 0.67), "DE": (0, 1, 0.0)}
    shares = aggregates.value_counts(df.where("state = 'successful'"), ["main_category", "category"])
    ranked = ranking.top_n_per_group(ranking.share_of_parent(shares, "main_category"), "main_category",
                                       "percentage", 2)
    got = sorted((r["category"], r["percentage"], r["rank"]) for r in ranked.collect())
    assert got == [("Fiction", 0.5, 1), ("Jazz", 1.0, 1), ("Poetry", 0.25, 2), ("Zines", 0.25, 2)]
    top = ranking.top_k_by_count(df, "country", 1).collect()
    assert [(r["country"], r["count"]) for r in top] == [("GB", 3)]


def test_rounded_ratio_half_up(spark):
    df = spark.createDataFrame([(29, 200), (1, 3), (2, 3), (1, 8), (0, 5)], "a long, b long")
    got = [r[0] for r in df.select(aggregates.rounded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.15, 0.33, 0.67, 0.13, 0.0]


def test_latest_and_earliest_by(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), ("a", 2, "w")], "k string, t int, v string")
    assert sorted(tuple(r) for r in aggregates.latest_by(df, "k", ["t"]).collect()) == [("a", 3, "y"), ("b", 2, "z")]
    assert sorted(tuple(r) for r in aggregates.earliest_by(df, "k", ["t"]).collect()) == [("a", 1, "x"), ("b", 2, "z")]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_secondary_sort_matches_row_number(spark, partitions):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = 7 if rng.random() < 0.4 else rng.randint(1, 40)  # key 7 is hot
        if rng.random() < 0.02:
            key = None
        rows.append((key, rng.randint(0, 50), i % 997, rng.randint(0, 3)))
    rows += rows[:50]  # exact copies
    df = spark.createDataFrame(rows, "k long, t int, e int, r int")
    got = ranking.secondary_sort(df, "k", ["t", "e", "r"], partitions=partitions)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("t", "e", "r")))
    cols = ["k", "seq", "t", "e", "r"]
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == Counter(
        tuple(r) for r in want.select(*cols).collect())


def brute_pairs(lines, window=3):
    counts = Counter()
    for words in lines:
        for i, j in itertools.permutations(range(len(words)), 2):
            if abs(i - j) <= window:
                counts[(words[i], words[j])] += 1
    return counts


@pytest.mark.parametrize("block", [2, 5, 4096])
def test_pair_counts_against_brute_force(spark, block):
    rng = random.Random(11)
    rows = [(b, rng.choice("abcdefghij")) for b in range(60) for _ in range(rng.randint(0, 9))]
    rows += [(999, c) for c in "abcdefghijklmnop"]  # one large basket, split when block is small
    rows += [(5, None)]
    df = spark.createDataFrame(rows, "basket long, item string")
    got = {(r["item"], r["other"]): r["n"] for r in baskets.also_bought(df, "basket", "item", block).collect()}
    per = defaultdict(set)
    for b, i in rows:
        if i is not None:
            per[b].add(i)
    want = Counter()
    for items in per.values():
        for a, c in itertools.permutations(sorted(items), 2):
            want[(a, c)] += 1
    assert got == dict(want)


def test_bfs_fixture(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 4), (3, 4), (4, 1), (5, 6), (4, 4), (1, 2)], "src long, dst long")
    start = spark.createDataFrame([(1,)], "node long")
    got = {r["node"]: r["distance"] for r in graph.bfs(edges, start).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 2}
    near = {r["node"]: r["distance"] for r in graph.bfs(edges, start, max_depth=1).collect()}
    assert near == {1: 0, 2: 1, 3: 1}
    lonely = spark.createDataFrame([(9,)], "node long")
    assert [tuple(r) for r in graph.bfs(edges, lonely).collect()] == [(9, 0)]


def tree(spark):
    rows = [("root", None, False), ("x", "root", False), ("y", "root", None), ("x1", "x", True), ("x2", "x", False),
            ("y1", "y", False), ("orphan", "missing", True), ("o1", "orphan", False),
            ("c1", "c2", False), ("c2", "c1", True), ("c3", "c1", False)]
    return spark.createDataFrame(rows, "node string, parent string, available boolean")


def test_tree_operators(spark):
    nodes = tree(spark)
    avail = {r["node"]: r["available"] for r in graph.propagate_availability(nodes).collect()}
    assert avail == {"root": True, "x": True, "y": False, "x1": True, "x2": False, "y1": False, "orphan": True,
                     "o1": False, "c1": True, "c2": True, "c3": False}
    depth = {r["node"]: r["depth"] for r in graph.tree_depth(nodes).collect()}
    assert depth == {"root": 0, "x": 1, "y": 1, "x1": 2, "x2": 2, "y1": 2, "orphan": None, "o1": None,
                     "c1": None, "c2": None, "c3": None}
    sub = {r["node"]: (r["n_below"], r["n_available_below"]) for r in graph.subtree_counts(nodes).collect()}
    assert sub == {"root": (5, 1), "x": (2, 1), "y": (1, 0), "x1": (0, 0), "x2": (0, 0), "y1": (0, 0),
                   "orphan": (1, 0), "o1": (0, 0), "c1": (2, 1), "c2": (2, 0), "c3": (0, 0)}


def test_deep_chain_depth(spark):
    rows = [("n0", None, False)] + [(f"n{i}", f"n{i - 1}", i == 300) for i in range(1, 301)]
    nodes = spark.createDataFrame(rows, "node string, parent string, available boolean")
    depth = {r["node"]: r["depth"] for r in graph.tree_depth(nodes).collect()}
    assert depth == {f"n{i}": i for i in range(301)}
    assert all(r["available"] for r in graph.propagate_availability(nodes).collect())


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(5)
    items = [f"t{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(40000)]
    df = spark.createDataFrame([(i,) for i in items], "term string").repartition(6)
    counters = 50
    est = {r["item"]: r["est_count"] for r in sketches.heavy_hitters(df, "term", counters).collect()}
    true = Counter(items)
    bound = len(items) / (counters + 1)
    for term, c in true.items():
        e = est.get(term, 0)
        assert e <= c and c - e <= bound
        if c > bound:
            assert term in est


def test_approx_distinct_bounds(spark):
    rng = random.Random(9)
    rows = [(f"k{k}", f"c{rng.randint(0, size * 3)}") for k, size in enumerate([1, 5, 50, 500, 5000])
            for _ in range(size)]
    df = spark.createDataFrame(rows, "k string, c string")
    exact = {r["k"]: r["n"] for r in df.groupBy("k").agg(F.count_distinct("c").alias("n")).collect()}
    est = {r["k"]: r["n_distinct"] for r in sketches.approx_distinct(df, "k", "c").collect()}
    assert set(est) == set(exact)
    for k, c in exact.items():
        assert abs(est[k] - c) <= max(2, 0.05 * c)


def test_relational_helpers(spark):
    # Made-up rows for the test.
    from lineworks.operators import relational

    df = spark.createDataFrame([("a,b,c", '{"year":1901}', "2015-01-02", "12.5", "7"),
                                ("a,b", '{"year": 1999}', "bad", "x", "7.0")],
                               "line string, rec string, d string, g string, n string")
    assert relational.validate_field_count(df, "line", 3).count() == 1
    assert [r["rec"] for r in relational.filter_embedded_year(df, "rec").collect()] == ['{"year":1901}']
    typed = relational.cast_columns(df, {"d_date": ("d", "date"), "g_num": ("g", "double"), "n_int": ("n", "int")})
    assert typed.columns == ["line", "rec", "d_date", "g_num", "n_int"]
    got = [(str(r["d_date"]), r["g_num"], r["n_int"]) for r in typed.collect()]
    assert got == [("2015-01-02", 12.5, 7), ("None", None, None)]
    flagged = relational.add_flag(df, "ok", F.col("g") == "12.5").select("ok").collect()
    assert [r["ok"] for r in flagged] == [1, 0]
    assert [r["n"] for r in relational.sort_by_key(df, ["n"]).collect()] == ["7", "7.0"]


def test_heavy_hitters_keep_terms_when_all_are_rare(spark):
    df = spark.range(5000, numPartitions=1).select(F.col("id").cast("string").alias("term"))
    found = sketches.heavy_hitters(df, "term", counters=100).collect()
    assert len(found) >= 100 and all(0 <= r["est_count"] <= 1 for r in found)


def test_approximate_distinct_counts_the_empty_string(spark):
    df = spark.createDataFrame([("a", ""), ("a", None), ("b", None)], "k string, e string")
    assert {r["k"]: r["n_distinct"] for r in sketches.approx_distinct(df, "k", "e").collect()} == {"a": 1, "b": 0}


def test_lift_of_very_common_items(spark):
    df = spark.createDataFrame([(["a", "b"],), (["a", "b", "b", None],), (["c"],), ([],), (None,)], "items array<string>")
    rules = {(r["item"], r["other"]): r for r in baskets.association_rules(df, "items").collect()}
    assert set(rules) == {("a", "b"), ("b", "a")}
    assert rules["a", "b"]["n"] == 2 and rules["a", "b"]["lift"] == 1.5


def test_pairs_in_rows_match_at_every_block_size(spark):
    df = spark.createDataFrame([([str(i % 7), str(i % 5), str(i % 3), "x"],) for i in range(60)], "items array<string>")
    results = [sorted(map(tuple, baskets.pairs_in_rows(df, "items", block).collect())) for block in (1, 2, 3, 1024)]
    assert results[0] == results[1] == results[2] == results[3] and len(results[0]) > 0


def test_long_chain_of_nodes(spark):
    # A chain of 3,000 nodes; its far end alone is available.  Beside it a loop and a broken chain.
    rows = [(str(i), str(i - 1) if i else None, i == 2999) for i in range(3000)]
    rows += [("p", "q", None), ("q", "p", True), ("r", "q", False), ("s", "nowhere", False)]
    df = spark.createDataFrame(rows, "node string, parent string, available boolean")
    depth = {r["node"]: r["depth"] for r in graph.tree_depth(df).collect()}
    assert depth == {str(i): i for i in range(3000)} | dict.fromkeys("pqrs")
    found = {r["node"]: r["available"] for r in graph.propagate_availability(df).collect()}
    assert found == {str(i): True for i in range(3000)} | {"p": True, "q": True, "r": False, "s": False}


def test_bfs_from_a_list_of_sources(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "src long, dst long")
    got = {r["node"]: r["distance"] for r in graph.bfs(edges, [1, 7]).collect()}
    assert got == {1: 0, 7: 0, 2: 1, 8: 1, 3: 2}


def test_links_are_followed_without_a_broadcast(spark):
    edges = spark.range(100).selectExpr("id AS src", "(id + 1) % 100 AS dst")
    followed = graph.follow(spark.range(50).withColumnRenamed("id", "node"), graph.stored_links(edges, "src", "dst"))
    assert "Broadcast" not in plan_text(followed)
    assert sorted((r["_s"], r["_d"]) for r in followed.collect()) == [(n, n + 1) for n in range(50)]


def test_text_is_dealt_out_by_its_length(spark):
    df = spark.range(0, 1000, 1, 1).select(F.repeat(F.lit("word "), 20).alias("value"))  # 100 characters each
    parts = spread_text(df, "value", 2000).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 50 and all(r["count"] <= 30 for r in parts) and sum(r["count"] for r in parts) == 1000
