"""Jobs on exports, links and visits, held against results worked out by hand or by a direct solution."""

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineworks.operators import graph
from lineworks.plans import baskets, campaign_tables, sales, visitors, visits
from lineworks.sources.files import name_fields, read_delimited
from tests.test_jobs import plan_text


def test_files_name_their_own_columns(spark):
    files = {
        "a.csv": ["id,title,goal", '1,"x, y",5', "2,b,", "id,title,goal", "3,b", "4,b,7\r"],
        "b.tsv": ["goal\tid\textra\tid", "9\t5\tmore, text\tsecond", "9|5"],
        "c.psv": ["id|state|goal\r", "6||"],
        "d.csv": [],
    }
    rows = [(i, name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    rows += [(77, "a.csv", 1, "8,another first line,1"), (78, "no_header.csv", 2, "1,2,3")]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    found = {r.id: tuple(r) for r in name_fields(lines, ["id", "title", "goal"]).collect()}
    assert found == {
        "2": (2, "a.csv", "2", "b", "", {}), "4": (5, "a.csv", "4", "b", "7", {}), "8": (77, "a.csv", "8", "another first line", "1", {}),
        "5": (1, "b.tsv", "5", None, "9", {"extra": "more, text"}), "6": (1, "c.psv", "6", None, "", {"state": ""}),
    }


def test_delimited_files_with_header_and_separator(spark, scratch):
    path = os.path.join(scratch, "export.txt")
    with open(path, "w", encoding="utf-8") as file:
        file.write('id|name\n1|a\n2|"b|c"\nid|name\n3\n')
    assert [r.asDict() for r in read_delimited(spark, path, sep="|").collect()] == [{"id": "1", "name": "a"}]
    assert [tuple(r) for r in read_delimited(spark, path, sep="|", quoted=True).collect()] == [("1", "a"), ("2", "b|c")]
    open(os.path.join(scratch, "empty.txt"), "w").close()
    with pytest.raises(ValueError, match="no header"):
        read_delimited(spark, os.path.join(scratch, "empty.txt"))


def test_pagerank_equals_a_direct_solution(spark):
    chance = np.random.default_rng(4)
    pairs = [(int(a), int(b)) for a, b in chance.integers(0, 40, (120, 2))] + [(i, 0) for i in range(60)] + [(70, 70), (1, 2), (1, 2)]
    n_of = {node: i for i, node in enumerate(sorted({x for p in pairs for x in p}))}
    n, passed = len(n_of), np.zeros((len(n_of), len(n_of)))
    for a, b in {p for p in pairs if p[0] != p[1]}:
        passed[n_of[b], n_of[a]] = 1
    outward = passed.sum(axis=0)
    passed = np.where(outward > 0, passed / np.maximum(outward, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    found = {r["node"]: r["rank"] for r in graph.pagerank(spark.createDataFrame(pairs, "src long, dst long")).collect()}
    assert set(found) == set(n_of) and abs(sum(found.values()) - 1) < 1e-9
    assert all(abs(found[node] / exact[i] - 1) < 1e-3 for node, i in n_of.items())
    assert graph.pagerank(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_links_are_followed_without_being_shuffled(spark):
    edges = spark.range(5_000).select((F.col("id") % 50).alias("src"), (F.col("id") * 7 % 900).alias("dst"))
    links = graph.stored_links(edges, "src", "dst")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(graph.follow(spark.range(50).withColumnRenamed("id", "node"), links))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and plan.count(" Exchange (") == 1  # of the nodes
    assert not spark.sql("SHOW TABLES").where("tableName like 'bucketed%'").count()


def test_subtrees_of_chains_and_cycles(spark):
    parents = {i: i - 1 if i else None for i in range(40)} | {100: 102, 101: 100, 102: 101, 103: 100, 104: 103, 105: 999, 106: 106, 107: 106}
    rows = [(i, up, i % 2 == 0 if i % 3 else None) for i, up in parents.items()]
    found = {r[0]: tuple(r)[1:] for r in graph.subtree_counts(spark.createDataFrame(rows, "node long, parent long, available boolean")).collect()}
    free = {i for i, _, flag in rows if flag}
    for node in parents:
        below = set()
        for start in parents:
            seen, at = set(), parents[start]
            while at in parents and at not in seen:
                seen.add(at)
                at = parents[at]
            if node in seen and start != node:
                below.add(start)
        assert found[node] == (len(below), len(below & free)), node


def at(day: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2025, 1, day, hour)


EVENT = "event_id long, user_id long, ts timestamp_ntz, received_at timestamp_ntz, event_type string, item string, session_id string, value double, props string"


def events(spark, rows):
    """Rows of user, time, type, and optionally item, value and props; ids follow the order."""
    full = [(i, r[0], r[1], at(30), r[2], *(list(r[3:4]) or [None]), "s", *(list(r[4:6]) + [None] * (2 - len(r[4:6])))) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, EVENT)


def test_funnel_takes_stages_in_time_order(spark):
    feed = events(spark, [
        (1, at(1), "VIEW"), (1, at(1), "click"), (1, at(3), "add_to_cart"), (1, at(2), "purchase"), (1, at(4), "Purchase"),
        (2, at(2), "click"), (2, at(3), "view"), (2, at(4), "purchase"), (3, at(1), "purchase"), (None, at(1), "view"),
        (4, at(1), "view"), (4, at(5), "view"), (4, at(2), "click"), (4, at(1, 5), "add_to_cart"),
    ])
    reached = [sorted(r["user_id"] for r in part.collect()) for part in visitors.funnel(feed.union(feed))]
    assert reached == [[1, 2, 4], [1, 4], [1], [1]]


def test_purchases_are_loaded_once(spark, scratch):
    rows = [(1, at(1, 23), "purchase", "a", 2.0), (2, at(1), "PURCHASE", "a", 3.0), (None, at(2), "purchase", "a", 1.0), (1, at(1), "view", "a", 9.0),
            (1, at(1), "purchase", None, 1.0), (1, at(1), "purchase", "a", None), (1, at(1), "purchase", "a", float("nan")), (1, at(1), "purchase", "a", float("inf"))]
    feed = events(spark, rows)
    again = feed.withColumn("received_at", F.lit(at(31))).withColumn("value", F.lit(100.0))
    for batch in (feed.limit(0), feed.union(again), feed):
        sales.load_purchases(batch, scratch)
        accepted = spark.read.schema(sales.PURCHASES).parquet(f"{scratch}/accepted")
    assert sorted(map(tuple, sales.daily_sales(accepted).collect())) == [
        (datetime.date(2025, 1, 1), "a", 2, 5.0, 2), (datetime.date(2025, 1, 2), "a", 1, 1.0, 0)]
    rejected = spark.read.parquet(f"{scratch}/rejected").orderBy("event_id").select("event_id", "reason").collect()
    assert [tuple(r) for r in rejected] == [(4, "no item"), (5, "no value"), (6, "value is not finite"), (7, "value is not finite")]


def test_purchases_are_credited_to_the_last_referrer(spark):
    feed = events(spark, [
        (1, at(1), "view", None, None, '{"ref": "mail"}'), (1, at(3), "view", None, None, '{"ref": 5}'), (1, at(4), "purchase", "a", 2.0),
        (1, at(5), "purchase", "a", 3.0), (1, at(5), "search", None, None, '{"ref": "ad"}'), (1, at(6), "view", None, None, '{"ref": "late"}'),
        (None, at(7), "purchase", "a", 4.0, '{"ref": "ad"}'), (2, at(1), "purchase", "a", 5.0, '["ref"]'), (2, at(2), "view", None, None, '{"ref": "late"}'),
        (3, at(1), "purchase", "a", 1.0, "not json"),
    ])
    bought = F.when(F.col("event_type") == "purchase", 1).otherwise(0).cast("long").alias("n")
    found = sales.credited(feed.select("event_id", "user_id", "ts", sales.referrer(F.col("props")).alias("ref"), bought, "value"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {"mail": (1, 2.0), "ad": (2, 7.0), None: (2, 6.0)}


def test_recommendations_are_ranked_and_new(spark):
    owned = spark.createDataFrame([("x", "a"), ("x", "b"), ("y", "c"), ("z", "none")], "customer string, product string")
    near = spark.createDataFrame([("a", "b", 9), ("a", "c", 2), ("b", "c", 1), ("b", "d", 3), ("b", "e", 1), ("c", "a", 4)], "item string, other string, n long")
    found = sorted(map(tuple, baskets.recommendations(owned, near, 2).collect()))
    assert found == [("x", "c", 3, 1), ("x", "d", 3, 2), ("y", "a", 4, 1)]


def test_event_files_are_sorted_throughout(spark, sf0001):
    rows = visits.user_event_files(spark, sf0001, rows_per_file=200).collect()
    known = spark.read.parquet(f"{sf0001}/visit_events.parquet").where("user_id is not null").count()
    order = [(r.user_id, r.ts, r.event_id, r.received_at) for r in sorted(rows, key=lambda r: (r.user_id, r.seq))]
    files = [r.file_no for r in sorted(rows, key=lambda r: (r.user_id, r.seq))]
    assert len(rows) == known and order == sorted(order) and files == sorted(files)
    assert sorted(set(files)) == list(range(1, max(files) + 1)) and max(files) > known // 400
    last = {r.user_id: r.seq for r in sorted(rows, key=lambda r: r.seq)}
    assert sum(last.values()) == known


def test_history_is_the_same_merged_at_once_or_export_by_export(spark, sf001):
    rows = campaign_tables.campaigns(spark, sf001, carry=("line_id", "file_name", "line_no"))
    whole = sorted(map(str, campaign_tables.merge_history(None, rows).collect()))
    history = None
    exports = sorted(r[0] for r in rows.select("file_name").distinct().collect())
    half = len(exports) // 2
    for part in (exports[:half], exports[half:], exports[: half + 1]):  # the last merge repeats what is known
        merged = campaign_tables.merge_history(history, rows.where(F.col("file_name").isin(part)))
        history = spark.createDataFrame(merged.collect(), merged.schema)
    assert sorted(map(str, history.collect())) == whole
