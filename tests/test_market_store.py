"""The kept market store equals the jobs that read the whole landing."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotehouse.plans import jobs, market_store
from quotehouse.sources.tables import Warehouse
from quotehouse.streaming.ingest import read_buffer

from compare import assert_same


def test_store_grows_with_the_landing(spark, sf0001, scratch):
    wh, store, early = Warehouse(spark, sf0001), f"{scratch}/store", f"{scratch}/early"
    pulls = [r[0] for r in wh.market_rows.select("pull_id").distinct().orderBy("pull_id").collect()]
    middle = pulls[len(pulls) // 2]
    # At first the middle pull is half landed and not finished, and later ones are missing.
    wh.market_rows.where((F.col("pull_id") < middle) | ((F.col("pull_id") == middle) & (F.col("position") % 2 == 0))
                         ).write.parquet(f"{early}/market_rows.parquet")
    unfinished = F.when(F.col("pull_id") < middle, F.col("finished_at"))
    wh.pulls.withColumn("finished_at", unfinished).write.parquet(f"{early}/pulls.parquet")
    for root in (early, sf0001):
        jobs.market_date_summaries(spark, root, store)
        assert_same(market_store.stored_markets(spark, store).collect(), jobs.merge_upsert(spark, root).collect())
    for job in (jobs.rows_per_snapshot, jobs.total_rows, jobs.top_n_universe):
        assert_same(job(spark, sf0001, store=store).collect(), job(spark, sf0001).collect())
    assert_same(jobs.top_n_universe(spark, sf0001, 3, store).collect(), jobs.top_n_universe(spark, sf0001, 3).collect())

    jobs.market_date_summaries(spark, sf0001, store)
    assert read_buffer(spark, store).where("batch_id > 1").isEmpty()  # nothing was parsed again
