"""The paced detail-document fan-out, with a fetch function made up for the test."""

from __future__ import annotations

import json
import time

from quotehouse.sources.fetch import fetch_detail_documents, http_fetcher


def test_one_document_per_id_and_pacing(spark):
    def made_up_fetch(asset_id: str):
        # Made-up provider response for the test: throttles one id, answers the rest.
        if asset_id == "throttled":
            return 429, None
        return 200, json.dumps({"id": asset_id, "symbol": asset_id[:3]})

    ids = [("a",), ("b",), ("b",), ("c",), ("d",), ("throttled",), (None,)]
    batch = spark.createDataFrame(ids, "id string")
    start = time.monotonic()
    docs = fetch_detail_documents(batch, made_up_fetch, requests_per_second=10, concurrency=1).collect()
    elapsed = time.monotonic() - start
    assert sorted(r["requested_id"] for r in docs) == ["a", "b", "c", "d", "throttled"]
    assert {r["requested_id"]: r["http_status"] for r in docs}["throttled"] == 429
    assert elapsed >= 0.4


def test_failed_requests_are_repeated_and_end_no_job(spark):
    def made_up_fetch(asset_id: str, seen: dict = {}):
        # Made-up provider for the test: one asset times out twice, one always, one is unknown.
        seen[asset_id] = seen.get(asset_id, 0) + 1
        if asset_id == "lost" or asset_id == "slow" and seen[asset_id] < 3:
            return None, None
        return (404, None) if asset_id == "unknown" else (200, "{}")

    batch = spark.createDataFrame([("slow",), ("lost",), ("unknown",), ("a",)], "id string")
    docs = fetch_detail_documents(batch, made_up_fetch, requests_per_second=200, attempts=4).collect()
    assert {r["requested_id"]: (r["http_status"], r["attempts"]) for r in docs} == {
        "slow": (200, 3), "lost": (None, 4), "unknown": (404, 1), "a": (200, 1)}


def test_connection_that_is_refused_has_no_status():
    assert http_fetcher("http://127.0.0.1:1/{id}", timeout=1)("a") == (None, None)
