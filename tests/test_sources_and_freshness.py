"""Landing raw responses, and freshness grading at its exact boundaries."""

from __future__ import annotations

import datetime as dt
import json

from quotehouse.operators.quality import source_freshness
from quotehouse.sources.market import parse_market_rows
from quotehouse.sources.responses import read_market_responses

AS_OF = dt.datetime(2024, 12, 31, 12, 0, tzinfo=dt.timezone.utc)


def test_json_array_and_json_lines_land_the_same_rows(spark, scratch):
    # Made-up market-list pages for the test.
    pages = {1: [{"id": "a", "current_price": 1.5}, {"id": "b", "current_price": "2"}],
             2: [{"id": "c", "current_price": None}]}
    for n, objects in pages.items():
        with open(f"{scratch}/page-{n}.json", "w") as f:
            json.dump(objects, f)
        with open(f"{scratch}/page-{n}.jsonl", "w") as f:
            f.write("\n".join(json.dumps(o) for o in objects) + "\n")
    arrays = read_market_responses(spark, f"{scratch}/*.json", 7, "2024-12-31", AS_OF)
    lines = read_market_responses(spark, f"{scratch}/*.jsonl", 7, "2024-12-31", AS_OF, json_lines=True)
    a = sorted(((r["page"], r["position"], json.loads(r["body"])["id"]) for r in arrays.collect()))
    b = sorted(((r["page"], r["position"], json.loads(r["body"])["id"]) for r in lines.collect()))
    assert a == b == [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")]
    parsed = {r["id"]: r for r in parse_market_rows(arrays).collect()}
    assert parsed["b"]["current_price"] == 2.0 and parsed["c"]["ok"]
    assert {r["snapshot_date"] for r in arrays.collect()} == {"2024-12-31"}


def _grade(spark, newest):
    schema = "last_updated timestamp"
    markets = spark.createDataFrame([(newest,)] if newest else [], schema)
    docs = spark.createDataFrame([], schema)
    return {r["table_name"]: r for r in source_freshness(markets, docs, AS_OF).collect()}


def test_freshness_boundaries(spark):
    hours = dt.timedelta(hours=1)
    second = dt.timedelta(seconds=1)
    cases = [(AS_OF - 30 * hours, "pass"), (AS_OF - 30 * hours - second, "warn"),
             (AS_OF - 48 * hours, "warn"), (AS_OF - 48 * hours - second, "error"), (None, "error")]
    for newest, status in cases:
        graded = _grade(spark, newest)
        assert graded["coins_markets"]["status"] == status
        assert graded["coin_metadata"]["status"] == "error"
    assert _grade(spark, AS_OF - 30 * hours)["coins_markets"]["age_seconds"] == 30 * 3600
