"""Write guarantees of the partitioned daily fact."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quotehouse.operators.staging import stg_markets


def _files(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                found[path] = os.stat(path).st_mtime_ns
    return found


def _days(start, end):
    import datetime as dt
    return [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def test_reconcile_prune_drops_stale_ids(spark, sf0001, scratch):
    from quotehouse.plans import jobs

    raw = f"{scratch}/raw"
    jobs.merge_upsert(spark, sf0001).write.partitionBy("snapshot_date").parquet(raw)
    labels = {r["id"]: r["status"] for r in
              jobs.snapshot_reconcile(spark, sf0001, prune=True, raw_path=raw).collect()}
    assert labels == {r["id"]: r["status"] for r in jobs.snapshot_reconcile(spark, sf0001).collect()}
    kept = spark.read.parquet(raw)
    day = kept.agg(F.max("snapshot_date")).first()[0]
    ids = {r[0] for r in kept.where(F.col("snapshot_date") == F.lit(day)).select("id").collect()}
    assert ids == {i for i, s in labels.items() if s != "stale"}
