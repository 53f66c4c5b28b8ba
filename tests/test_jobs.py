"""Jobs that write files, ordered reports, plan shapes and invariants."""

import contextlib
import glob
import io
import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lineworks.plans import archive, baskets, campaigns, keyed, success_model, visits
from tests.helpers import duck_connection


def text_lines_of(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_year_selection_writes_text_and_refuses_existing(spark, sf001, scratch):
    out = os.path.join(scratch, "years")
    archive.write_year_selection(spark, sf001, out)
    want = [r["line"] for r in archive.year_selection(spark, sf001).collect()]
    assert Counter(text_lines_of(out)) == Counter(want)
    with pytest.raises(AnalysisException):
        archive.write_year_selection(spark, sf001, out)


def test_two_stage_distinct_count_job(spark, sf001, scratch):
    out = os.path.join(scratch, "dc")
    baskets.write_distinct_customers_per_product(spark, sf001, out)
    counts = dict(line.split("\t") for line in text_lines_of(os.path.join(out, "counts")))
    want = {r["product"]: str(r["n_distinct"]) for r in baskets.distinct_customers_per_product(spark, sf001).collect()}
    assert counts == want


def test_ordered_reports(spark, sf001):
    rows = campaigns.state_distribution(spark, sf001).collect()
    keys = [(-r["count"], r["state"]) for r in rows]
    assert keys == sorted(keys)
    rates = [r["percentage"] for r in campaigns.success_rate_by_country(spark, sf001).collect()]
    assert rates == sorted(rates, reverse=True)
    top = campaigns.top_launch_countries(spark, sf001).collect()
    assert [(-r["count"], r["country"]) for r in top] == sorted((-r["count"], r["country"]) for r in top)


def test_rejected_lines_account_for_every_line(spark, sf001):
    total = spark.read.parquet(f"{sf001}/campaign_lines.parquet").count()
    kept = campaigns.campaign_ingest(spark, sf001).count()
    rejected = campaigns.campaign_rejected_lines(spark, sf001).count()
    header = duck_connection(sf001).execute(
        "SELECT count(*) FROM campaign_lines WHERE regexp_replace(line, '\\r$', '') = '"
        + campaigns.CAMPAIGN_HEADER + "'").fetchone()[0]
    assert kept + rejected + header == total


def test_snapshot_merge_is_idempotent_and_later_wins(spark, sf001, scratch):
    first = campaigns.write_campaign_snapshot(spark, sf001, None, os.path.join(scratch, "v1"))
    again = campaigns.write_campaign_snapshot(spark, sf001, os.path.join(scratch, "v1"), os.path.join(scratch, "v2"))
    a = Counter(tuple(r) for r in first.collect())
    b = Counter(tuple(r) for r in again.collect())
    assert a == b
    latest = {r["ID"]: r["file_name"] for r in first.collect()}
    typed = campaigns.campaigns(spark, sf001, carry=("line_id", "file_name"))
    newest = {r["ID"]: r["f"] for r in typed.groupBy("ID").agg(F.max("file_name").alias("f")).collect()}
    assert latest == newest


def test_bucketed_join_has_no_exchange(spark, sf001, scratch):
    df = keyed.bucketed_keyed_join(spark, sf001, os.path.join(scratch, "buckets"))
    assert "Exchange" not in plan_text(df)
    assert Counter(tuple(r) for r in df.collect()) == Counter(tuple(r) for r in keyed.keyed_inner_join(spark, sf001).collect())


def test_selection_filter_runs_inside_the_scan_stage(spark, sf001):
    plan = plan_text(archive.year_selection(spark, sf001))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(Counter(tuple(r) for r in visits.user_event_sequence(spark, sf001).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_approx_distinct_customers_within_bounds(spark, sf001):
    exact = {r["product"]: r["n_distinct"] for r in baskets.distinct_customers_per_product(spark, sf001).collect()}
    est = {r["product"]: r["n_distinct"] for r in baskets.approx_distinct_customers_per_product(spark, sf001).collect()}
    assert set(exact) == set(est)
    misses = [p for p, c in exact.items() if abs(est[p] - c) > max(2, 0.05 * c)]
    assert len(misses) <= 0.01 * len(exact)
    assert all(abs(est[p] - c) <= max(3, 0.10 * c) and est[p] >= 1 for p, c in exact.items())


def test_approx_distinct_users_within_bounds(spark, sf001):
    exact = {r["item"]: r["n_users"] for r in visits.distinct_users_per_item(spark, sf001).collect()}
    est = {r["item"]: r["n_users"] for r in visits.approx_distinct_users_per_item(spark, sf001).collect()}
    assert set(exact) == set(est)
    assert all(abs(est[i] - c) <= max(3, 0.10 * c) for i, c in exact.items())


def test_success_model_learns_a_planted_rule(spark):
    # Made-up campaigns: small goals in Games succeed, everything else fails.
    rows = []
    for i in range(3000):
        main = ["Games", "Music", "Art"][i % 3]
        goal = 500.0 if i % 2 else 50000.0
        state = "successful" if (main == "Games" and goal < 1000) else "failed"
        rows.append((f"id{i}", "n", "c", main, "USD", state, "US", None, None, goal, 0.0, 1, 0.0, 0.0, goal, "f", i))
    cols = ("ID string, name string, category string, main_category string, currency string, state string, "
            "country string, deadline_date date, launched_date date, goal_int double, pledged_int double, "
            "backers_int int, usd_pledged_int double, usd_pledged_real_int double, usd_goal_real_int double, "
            "file_name string, line_no long")
    df = spark.createDataFrame(rows, cols).withColumn("launched_date", F.to_date(F.lit("2015-01-01"))).withColumn(
        "deadline_date", F.date_add("launched_date", 30))
    model_rows = success_model.model_rows(df)
    model = success_model.train_success_model(model_rows)
    scored = success_model.predict_success(model, model_rows).where("split = 'test'")
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert scored.count() > 300 and acc > 0.95
    metrics = {r["split"]: r for r in success_model.success_metrics(
        success_model.predict_success(model, model_rows)).collect()}
    held_out = metrics["test"]
    assert held_out["accuracy"] > held_out["majority_rate"] + 0.1 and held_out["auc"] > 0.95


def test_success_classifier_on_tables(spark, sf001):
    df = success_model.campaign_success_classifier(spark, sf001)
    stats = df.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                    F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
                                    F.avg("label").alias("pos")).collect()
    by = {r["split"]: r for r in stats}
    assert set(by) == {"train", "test"}
    majority = max(by["test"]["pos"], 1 - by["test"]["pos"])
    assert by["test"]["acc"] >= majority - 0.05
    assert df.where(F.col("probability").isNull()).count() == 0


def test_user_event_files_are_grouped_and_sorted(spark, sf001, scratch):
    import pyarrow.parquet as pq

    out = os.path.join(scratch, "user_files")
    visits.write_user_event_files(spark, sf001, out, rows_per_file=5_000)
    keys = []
    for path in sorted(glob.glob(os.path.join(out, "part-*.parquet"))):
        t = pq.read_table(path, columns=["user_id", "ts", "event_id", "received_at"]).to_pylist()
        keys.extend((r["user_id"], r["ts"], r["event_id"], r["received_at"]) for r in t)
    assert keys == sorted(keys)
    assert len(keys) == spark.read.parquet(f"{sf001}/visit_events.parquet").where("user_id IS NOT NULL").count()


def test_salted_bucketed_join_same_rows_no_exchange(spark, sf001, scratch):
    from lineworks.operators.joins import join_bucketed

    acc, pay = keyed.keyed(spark, sf001, "account_lines"), keyed.keyed(spark, sf001, "payment_lines")
    df = join_bucketed(spark, acc, pay, "key", 8, os.path.join(scratch, "salted"), salts=4)
    assert "Exchange" not in plan_text(df)
    assert Counter(tuple(r) for r in df.collect()) == Counter(tuple(r) for r in keyed.keyed_inner_join(spark, sf001).collect())


def test_campaign_reports_job(spark, sf001, scratch):
    out = os.path.join(scratch, "reports")
    campaigns.write_campaign_reports(spark, sf001, out)
    reports = spark.read.parquet(f"{out}/reports")
    names = {r["report"] for r in reports.select("report").distinct().collect()}
    assert names == {"latest_launch_date", "state_distribution", "top_launch_countries", "success_rate_by_country",
                     "top_successful_main_categories", "publishing_category_shares", "top_two_categories_per_main"}
    states = {r["key"]: r["count"] for r in reports.where("report = 'state_distribution'").collect()}
    assert states == {r["state"]: r["count"] for r in campaigns.state_distribution(spark, sf001).collect()}
    top = reports.where("report = 'top_launch_countries'").orderBy("position").collect()
    assert [r["key"] for r in top] == [r["country"] for r in campaigns.top_launch_countries(spark, sf001).collect()]


def test_table_writers_round_trip(spark, sf001, scratch):
    jobs = [
        (campaigns.write_campaign_table, campaigns.campaign_ingest),
        (campaigns.write_rejected_lines, campaigns.campaign_rejected_lines),
        (visits.write_event_dedup, visits.event_dedup),
    ]
    for i, (write, query) in enumerate(jobs):
        out = os.path.join(scratch, f"table{i}")
        write(spark, sf001, out)
        assert rows_of(spark.read.parquet(out)) == rows_of(query(spark, sf001))
    out = os.path.join(scratch, "distinct_lines")
    archive.write_line_set(archive.union_distinct_lines(spark, sf001), out)
    assert Counter(text_lines_of(out)) == Counter(r["line"] for r in archive.union_distinct_lines(spark, sf001).collect())


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_line_set_jobs(spark, sf001, scratch):
    for i, (write, query) in enumerate([(archive.write_union_all_lines, archive.union_all_lines),
                                        (archive.write_lines_occurring_twice, archive.lines_occurring_twice)]):
        out = os.path.join(scratch, f"set{i}")
        write(spark, sf001, out)
        assert Counter(text_lines_of(out)) == Counter(r["line"] for r in query(spark, sf001).collect())
