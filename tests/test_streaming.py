"""Streaming ingestion equals the batch merge, across micro-batch splits and restarts."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from quotehouse.plans import jobs
from quotehouse.streaming import ingest
from quotehouse.sources.tables import Warehouse

from compare import assert_same


def _land_in_parts(spark, wh, landing, parts):
    rows = wh.market_rows
    bounds = rows.agg(F.min("pull_id"), F.max("pull_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = rows.where((F.col("pull_id") >= lo + i * step) & (F.col("pull_id") < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(f"{landing}/part-{i:03d}")
    return [f"{landing}/part-{i:03d}" for i in range(parts)]


def test_stream_equals_batch_with_restart(spark, sf0001, scratch):
    wh = Warehouse(spark, sf0001)
    staging = f"{scratch}/staging"
    parts = _land_in_parts(spark, wh, staging, 4)
    landing = f"{scratch}/landing"
    target = f"{scratch}/target"

    # First run sees half of the landed files, then stops.
    for path in parts[:2]:
        spark.read.parquet(path).write.mode("append").parquet(landing)
    ingest.start_market_ingest(spark, landing, wh.pulls, target).awaitTermination()
    # More files land; the restarted stream picks up only the new ones.
    for path in parts[2:]:
        spark.read.parquet(path).write.mode("append").parquet(landing)
    ingest.start_market_ingest(spark, landing, wh.pulls, target).awaitTermination()

    ingest.settle_pulls(spark, wh.pulls, target)

    streamed = ingest.read_raw(spark, target).collect()
    assert_same(streamed, jobs.merge_upsert(spark, sf0001).collect())


def test_half_landed_pulls_wait(spark, sf0001, scratch):
    wh = Warehouse(spark, sf0001)
    pull = wh.pulls.where("resource = 'coins_markets' AND rows_reported > 10 AND mode = 'scheduled'").join(
        jobs.merge_upsert(spark, sf0001).select("pull_id").distinct(), "pull_id", "left_semi").first()
    rows = wh.market_rows.where(F.col("pull_id") == pull["pull_id"]).dropDuplicates(["page", "position"])
    landing, target = f"{scratch}/landing", f"{scratch}/target"

    def land(part):
        part.coalesce(1).write.mode("append").parquet(landing)
        ingest.start_market_ingest(spark, landing, wh.pulls, target).awaitTermination()
        return ingest.read_raw(spark, target).count()

    assert land(rows.where("position % 2 = 0")) == 0
    ingest.settle_pulls(spark, wh.pulls, target)
    assert 0 < ingest.read_raw(spark, target).count() < rows.count()
    assert land(rows.where("position % 2 = 1")) == rows.select(F.get_json_object("body", "$.id")).distinct().count()


def test_copies_do_not_complete_a_pull(spark, sf0001, scratch):
    wh = Warehouse(spark, sf0001)
    pull = wh.pulls.where("resource = 'coins_markets' AND rows_reported > 10 AND mode = 'scheduled'").join(
        jobs.merge_upsert(spark, sf0001).select("pull_id").distinct(), "pull_id", "left_semi").first()
    rows = wh.market_rows.where(F.col("pull_id") == pull["pull_id"]).dropDuplicates(["page", "position"])
    landing, target = f"{scratch}/landing", f"{scratch}/target"

    def land(part):
        part.coalesce(1).write.mode("append").parquet(landing)
        ingest.start_market_ingest(spark, landing, wh.pulls, target).awaitTermination()
        return ingest.read_raw(spark, target).count()

    half = rows.where("position % 2 = 0")
    assert land(half) == 0
    assert land(half.union(half)) == 0  # more rows than reported by now, half of the pull all the same
    assert land(rows.where("position % 2 = 1")) == rows.select(F.get_json_object("body", "$.id")).distinct().count()


def test_stream_latest_docs_equals_batch(spark, sf0001, scratch):
    wh = Warehouse(spark, sf0001)
    docs = wh.coin_docs
    landing = f"{scratch}/docs"
    for i, (lo, hi) in enumerate(((0, 200), (200, 400), (400, 10**9))):
        docs.where((F.col("doc_id") >= lo) & (F.col("doc_id") < hi)).coalesce(1).write.parquet(
            f"{landing}/part-{i}")
    target = f"{scratch}/latest"
    ingest.start_detail_latest(spark, f"{landing}/*", target, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(f"{target}/latest").select(*ingest.LATEST_DOC_COLUMNS).collect()
    batch = ingest.latest_docs(docs).select(*ingest.LATEST_DOC_COLUMNS).collect()
    assert_same(got, batch)


def test_many_small_files_are_taken_in_together(spark, sf0001, scratch):
    wh = Warehouse(spark, sf0001)
    wh.market_rows.repartition(6).write.parquet(f"{scratch}/rows")
    wh.coin_docs.repartition(6).write.parquet(f"{scratch}/docs")
    market, details = f"{scratch}/market", f"{scratch}/details"
    ingest.start_market_ingest(spark, f"{scratch}/rows", wh.pulls, market).awaitTermination()
    ingest.start_detail_latest(spark, f"{scratch}/docs", details).awaitTermination()
    for target in (market, details):
        assert [p.name for p in Path(f"{target}/checkpoint/commits").glob("[0-9]*")] == ["0"]
    ingest.settle_pulls(spark, wh.pulls, market)
    assert_same(ingest.read_raw(spark, market).collect(), jobs.merge_upsert(spark, sf0001).collect())
