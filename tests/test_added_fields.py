"""New fields of market objects, crawls of the market list, and the desk's report."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from quotehouse.operators.history import integrity_problems
from quotehouse.plans import jobs
from quotehouse.plans.landing import LANDED_DETAILS_SQL, LANDED_PAGES_SQL, land_crawls, land_details
from quotehouse.sources.tables import Warehouse

from compare import assert_same, duck_rows

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def landed(spark, folder, pulls: list[list[dict]]) -> Warehouse:
    """A warehouse where each list of made-up objects is one pull, an hour after the one before."""
    starts = [T0 + dt.timedelta(hours=i) for i in range(len(pulls))]
    spark.createDataFrame(
        [(i, "coins_markets", "scheduled", "2024-05-01", at, at, 200, len(pulls[i])) for i, at in enumerate(starts)],
        "pull_id long, resource string, mode string, snapshot_date string, started_at timestamp, "
        "finished_at timestamp, http_status int, rows_reported long").write.parquet(f"{folder}/pulls.parquet")
    spark.createDataFrame(
        [(i, 1, k + 1, starts[i], "2024-05-01", json.dumps(o)) for i, p in enumerate(pulls) for k, o in enumerate(p)],
        "pull_id long, page int, position int, landed_at timestamp, snapshot_date string, body string"
    ).write.parquet(f"{folder}/market_rows.parquet")
    return Warehouse(spark, folder)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_raw_table_keeps_the_rows_of_the_merge(spark, request, folder):
    root = request.getfixturevalue(folder)
    full = jobs.raw_table_evolution(spark, root)
    merged = jobs.merge_upsert(spark, root)
    assert_same(full.select(*merged.columns).collect(), merged.collect())
    assert full.where("price_change_percentage_1h_in_currency IS NOT NULL").count() > 0


def test_revisions_by_hand(spark, scratch):
    landed(spark, scratch, [[{"id": "a", "current_price": 1}], [{"id": "b"}], [{"id": "a", "current_price": 1.0}],
                            [{"id": "a", "current_price": 2}], [{"id": "a", "current_price": 1}]])
    rows = jobs.market_revisions(spark, scratch).where("id = 'a'").orderBy("revision").collect()
    assert [(r["revision"], r["pull_id"], r["current_price"]) for r in rows] == [(1, 0, 1), (2, 3, 2), (3, 4, 1)]
    assert [r["known_to"] for r in rows] == [rows[1]["known_from"], rows[2]["known_from"], None]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repaired_history_has_no_problems(spark, request, folder, scratch):
    repaired = jobs.history_repair(spark, request.getfixturevalue(folder), f"{scratch}/history")
    assert integrity_problems(repaired).isEmpty()
    repairs = spark.read.parquet(f"{scratch}/history/repairs")
    assert {r[0] for r in repairs.select("repair").distinct().collect()} <= {"ended earlier", "left out"}


ANSWERS = ("answer_id long, crawl_id long, path string, page int, attempt int, snapshot_date string, "
           "http_status int, body string")


def test_a_crawl_lands_whole_or_not_at_all(spark, scratch):
    # Made-up answers: crawl 1 lands after a retry, 2 is throttled, 3 lacks a page, 4 never ends.
    pages = [(1, 1, 1, 503, "<html>"), (1, 1, 2, 200, '[{"id": "\\u00e9", "current_price": 1}'),
             (1, 1, 3, 200, ' [{"id": "\\u00e9",\n "current_price": "1"}, null, {"id": null}]'),
             (1, 2, 1, 200, "[]"), (1, 3, 1, 200, '[{"id": "late"}]'), (2, 1, 1, 200, "[]"),
             (3, 1, 1, 200, '[{"id": "a"}]'), (3, 2, 6, 200, '[{"id": "b"}]'), (3, 3, 1, 200, "[]"),
             (4, 1, 1, 200, '[{"id": "a"}]')]
    answers = spark.createDataFrame(
        [(i, crawl, "coins/markets", page, attempt, "2025-01-01", status, body)
         for i, (crawl, page, attempt, status, body) in enumerate(pages)], ANSWERS)
    for _ in range(2):  # the second run lands nothing anew
        rows = land_crawls(spark, answers, scratch).orderBy("position").collect()
        assert [(r["crawl_id"], r["position"], r["id"], r["ok"]) for r in rows] == [
            (1, 1, "é", True), (1, 2, None, False), (1, 3, None, False)]
        assert rows[0]["current_price"] == 1
        pulls = spark.read.parquet(f"{scratch}/pulls").orderBy("pull_id").collect()
        assert [(p["pull_id"], p["rows_reported"]) for p in pulls] == [(1, 3), (2, 0), (3, 0), (4, 0)]
    failed = spark.read.parquet(f"{scratch}/failed_crawls").collect()
    assert sorted(r["crawl_id"] for r in failed) == [2, 3, 4]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landed_pages_match_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = jobs.land_market_list(spark, root).groupBy("crawl_id", "page").agg(F.count("*")).collect()
    assert_same(got, duck_rows(root, LANDED_PAGES_SQL))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landed_details_match_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = jobs.detail_fetch_fanout(spark, root).select("crawl_id", "requested_id", "doc_id").collect()
    assert_same(got, duck_rows(root, LANDED_DETAILS_SQL))


def test_each_listed_asset_is_looked_up_once(spark, scratch):
    """Made-up answers: a list that repeats an asset, and documents with failed attempts."""
    document = json.dumps({"id": "a", "symbol": "A"})
    replies = [("coins/markets", 1, 1, 200, '[{"id": "a"}, {"id": "a"}, {"id": "b"}, {"id": "c"}, {"id": null}]'),
               ("coins/markets", 2, 1, 200, "[]"), ("coins/a", 1, 1, 429, None), ("coins/a", 1, 2, 200, "{cut"),
               ("coins/a", 1, 3, 200, document), ("coins/a", 1, 4, 200, "{}"), ("coins/unlisted", 1, 1, 200, document),
               *[("coins/b", 1, n, 503, None) for n in range(1, 6)], ("coins/b", 1, 6, 200, document)]
    answers = spark.createDataFrame(
        [(i, 7, path, page, attempt, "2025-01-01", status, body)
         for i, (path, page, attempt, status, body) in enumerate(replies)], ANSWERS)
    land_crawls(spark, answers, scratch)
    for _ in range(2):  # the second run looks nothing up again
        found = land_details(spark, answers, scratch).orderBy("requested_id").collect()
        assert [(r["requested_id"], r["doc_id"], r["http_status"], r["landed"]) for r in found] == [
            ("a", 4, 200, True), ("b", None, 503, False), ("c", None, None, False)]
    docs = spark.read.parquet(f"{scratch}/coin_docs").collect()
    assert [(d["pull_id"], d["body"], d["snapshot_date"]) for d in docs] == [(-8, document, "2025-01-01")]
    pulls = spark.read.parquet(f"{scratch}/pulls").where("resource = 'coin_metadata'").collect()
    assert [(p["pull_id"], p["rows_reported"]) for p in pulls] == [(-8, 1)]


def test_log_and_child_table_beside_the_evolved_tables(spark, scratch):
    landed(spark, f"{scratch}/in", [
        [{"id": "a"}],
        [{"id": "a", "score": "high", "tags": ["x", None]}, {"id": "b", "links": {"site": "s"}}]])
    log = jobs.schema_change_log(spark, f"{scratch}/in", f"{scratch}/raw").collect()
    assert {tuple(r) for r in log} == {
        ("coins_markets", "score", "string", 1), ("coins_markets", "links__site", "string", 1),
        ("coins_markets__tags", "value", "string", 1)}
    raw = spark.read.parquet(f"{scratch}/raw/coins_markets")
    assert {(r["id"], r["score"], r["links__site"]) for r in raw.collect()} == {("a", "high", None), ("b", None, "s")}

    child = jobs.evolve_child_tables(spark, f"{scratch}/in", f"{scratch}/tags")
    parent = spark.read.parquet(f"{scratch}/tags/coins_markets")
    assert parent.count() == 3
    joined = child.join(parent, ["pull_id", "page", "position"]).orderBy("idx").collect()
    assert [(r["id"], r["idx"], r["value"]) for r in joined] == [("a", 0, "x"), ("a", 1, None)]


def test_log_takes_one_pass_over_the_stored_rows(spark, scratch):
    """Made-up objects: a repeated id, nulls, empty and mixed lists, and fields that change their kind."""
    landed(spark, f"{scratch}/in", [
        [{"id": "a", "none": None, "empty": [], "mixed": [1, "a"], "parts": {"x": None, "y": [1], "w": 1.5}},
         {"id": "a"}, {"id": "a", "mixed": True, "nothing": {}}],
        [{"id": "b", "empty": ["s"], "mixed": {"z": 2}, "parts": {"x": 1, "w": "later"}}]])
    log = jobs.schema_change_log(spark, f"{scratch}/in", f"{scratch}/raw")
    assert sorted(map(tuple, log.collect())) == [
        ("coins_markets", "mixed", "boolean", 0), ("coins_markets", "mixed__z", "double", 1),
        ("coins_markets", "parts__w", "double", 0), ("coins_markets", "parts__x", "double", 1),
        ("coins_markets", "parts__y", "string", 0), ("coins_markets__empty", "value", "string", 0),
        ("coins_markets__mixed", "value", "string", 0)]
    plan = log._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan and "Union" not in plan
