"""Parsing rules, pull outcomes, the keyed merge and the daily load on rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quotehouse.functions.columns import rank_bucket, utc_date, week_start
from quotehouse.operators.merge import merge_market_rows, upsert_partitions
from quotehouse.operators.pulls import market_pull_outcomes
from quotehouse.sources.market import parse_market_rows
from quotehouse.sources.tables import Warehouse

ROWS_SCHEMA = ("pull_id bigint, page int, position int, landed_at timestamp, "
               "snapshot_date string, body string")
PULLS_SCHEMA = ("pull_id bigint, resource string, mode string, snapshot_date string, "
                "started_at timestamp, finished_at timestamp, http_status int, rows_reported bigint")
DOCS_SCHEMA = ("doc_id bigint, pull_id bigint, requested_id string, fetched_at timestamp, "
               "snapshot_date string, http_status int, body string")
T0 = dt.datetime(2024, 12, 1, 3, 0, tzinfo=dt.timezone.utc)


def body(**fields) -> str:
    base = {"id": "alpha", "symbol": "alp", "name": "Alpha", "current_price": 1.0,
            "market_cap": 10.0, "market_cap_rank": 1, "last_updated": "2024-12-01T02:00:00.000Z"}
    base.update(fields)
    return json.dumps(base)


def parsed_one(spark, text):
    rows = spark.createDataFrame([(1, 1, 1, T0, "2024-12-01", text)], ROWS_SCHEMA)
    return parse_market_rows(rows).first()


@pytest.mark.parametrize("value,expected", [
    (7, 7.0), ("12.5", 12.5), (None, None), ("-3e2", -300.0), (1.5e-05, 1.5e-05)])
def test_prices_that_pass(spark, value, expected):
    row = parsed_one(spark, body(current_price=value))
    assert row["ok"] and row["current_price"] == expected


@pytest.mark.parametrize("value", [True, "NaN", "1d", "not-a-number", {"usd": 1}, [1], "Infinity"])
def test_prices_that_break_the_contract(spark, value):
    row = parsed_one(spark, body(current_price=value))
    assert not row["ok"] and row["current_price"] is None
    assert "current_price" in row["bad_columns"]


@pytest.mark.parametrize("value,expected,ok", [
    (7, 7, True), (7.0, 7, True), ("7", 7, True), (1.5, None, False), ("x", None, False)])
def test_rank_rules(spark, value, expected, ok):
    row = parsed_one(spark, body(market_cap_rank=value))
    assert row["market_cap_rank"] == expected and row["ok"] is ok


def test_unusable_bodies(spark):
    cut = body()[:40]
    assert not parsed_one(spark, cut)["is_object"]
    assert not parsed_one(spark, "[1, 2]")["is_object"]
    numeric_id = parsed_one(spark, body(id=5))
    assert numeric_id["is_object"] and numeric_id["id"] is None and not numeric_id["ok"]
    missing = json.loads(body())
    del missing["id"]
    assert not parsed_one(spark, json.dumps(missing))["ok"]


def test_text_kept_exactly_and_roi(spark):
    row = parsed_one(spark, body(name="  Ünïcode Coin ", roi={"times": 2.5, "currency": "usd",
                                                             "percentage": 250}))
    assert row["name"] == "  Ünïcode Coin "
    assert (row["roi_times"], row["roi_currency"], row["roi_percentage"]) == (2.5, "usd", 250.0)
    assert row["last_updated"] == dt.datetime(2024, 12, 1, 2, 0)


def test_rank_buckets(spark):
    ranks = [None, -1, 0, 10, 11, 50, 51, 100, 101]
    df = spark.createDataFrame([(r,) for r in ranks], "r bigint")
    got = [row[0] for row in df.select(rank_bucket("r")).collect()]
    assert got == ["Unranked", "Top 10", "Top 10", "Top 10", "Top 50", "Top 50",
                   "Top 100", "Top 100", "Other"]


def test_utc_date_and_week_start(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 31, 23, 59, tzinfo=dt.timezone.utc),
                                 dt.date(2024, 12, 29))], "ts timestamp, d date")
    row = df.select(utc_date("ts"), week_start("d")).first()
    assert row[0] == dt.date(2024, 12, 31) and row[1] == dt.date(2024, 12, 23)


def _rows(pull, ids, day="2024-12-01", price=1.0):
    return [(pull, 1, i + 1, T0, day, body(id=c, current_price=price)) for i, c in enumerate(ids)]


def _pulls(spark, specs):
    return spark.createDataFrame(
        [(p, "coins_markets", "scheduled", day, start, start + dt.timedelta(minutes=1), 200, n)
         for p, day, start, n in specs], PULLS_SCHEMA)


def _loadable(spark, pulls, rows):
    parsed = parse_market_rows(rows)
    outcomes = market_pull_outcomes(pulls, parsed).where(F.col("outcome") == "loaded")
    return parsed.join(outcomes.select("pull_id", "started_at"), "pull_id")


def test_merge_is_idempotent_and_later_pulls_win(spark, scratch):
    ids = [f"c{i}" for i in range(250)]
    target = f"{scratch}/raw"
    day1 = _rows(1, ids, price=1.0)
    rerun = _rows(2, ids, price=2.0)
    day2 = _rows(3, ids, day="2024-12-02")
    pulls = _pulls(spark, [(1, "2024-12-01", T0, 250), (2, "2024-12-01", T0 + dt.timedelta(hours=1), 250),
                           (3, "2024-12-02", T0 + dt.timedelta(days=1), 250)])
    counts = []
    for batch in (day1, rerun, rerun, day2):
        rows = spark.createDataFrame(batch, ROWS_SCHEMA)
        upsert_partitions(spark, merge_market_rows(_loadable(spark, pulls, rows)), target,
                          ["id", "snapshot_date"])
        counts.append(spark.read.parquet(target).count())
    assert counts == [250, 250, 250, 500]
    day1_prices = spark.read.parquet(target).where("snapshot_date = '2024-12-01'")
    assert {r[0] for r in day1_prices.select("current_price").collect()} == {2.0}


def test_membership_churn_keeps_departed_keys(spark, scratch):
    target = f"{scratch}/raw"
    pulls = _pulls(spark, [(1, "2024-12-01", T0, 250), (2, "2024-12-01", T0 + dt.timedelta(hours=3), 250)])
    for pull, ids in ((1, [f"c{i}" for i in range(1, 251)]), (2, [f"c{i}" for i in range(3, 253)])):
        rows = spark.createDataFrame(_rows(pull, ids), ROWS_SCHEMA)
        upsert_partitions(spark, merge_market_rows(_loadable(spark, pulls, rows)), target,
                          ["id", "snapshot_date"])
    assert spark.read.parquet(target).count() == 252


def _tiny_warehouse(spark, root, with_metadata=True, bad_pull=False):
    start = dt.datetime(2024, 12, 2, 0, 5, tzinfo=dt.timezone.utc)
    pulls = [(1, "coins_markets", "scheduled", "2024-12-02", start, start, 200, 3),
             (2, "coins_markets", "scheduled", "2024-12-02", start + dt.timedelta(hours=3),
              start + dt.timedelta(hours=3), 200, 2),
             (3, "coin_metadata", "detail", "2024-12-02", start + dt.timedelta(minutes=20),
              start + dt.timedelta(minutes=21), 200, 2)]
    rows = _rows(1, ["a", "b", "c"], day="2024-12-02") + _rows(2, ["a", "b"], day="2024-12-02", price=3.0)
    if bad_pull:
        rows[-1] = (2, 1, 2, T0, "2024-12-02", body(id="b", current_price="NaN"))
    docs = ([(10, 3, "a", start, "2024-12-02", 200, json.dumps({"id": "a", "symbol": "a"})),
             (11, 3, "b", start, "2024-12-02", 200, json.dumps({"id": "b", "symbol": "b"}))]
            if with_metadata else [(10, 3, "a", start, "2024-12-02", 429, None)])
    spark.createDataFrame(pulls, PULLS_SCHEMA).write.parquet(f"{root}/pulls.parquet")
    spark.createDataFrame(rows, ROWS_SCHEMA).write.parquet(f"{root}/market_rows.parquet")
    spark.createDataFrame(docs, DOCS_SCHEMA).write.parquet(f"{root}/coin_docs.parquet")
    return Warehouse(spark, root)
