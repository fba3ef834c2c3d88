"""The end-to-end daily run: every landed day, in order, with consistent running totals."""

from __future__ import annotations

from pyspark.sql import functions as F
from quotehouse.plans import jobs
from quotehouse.sources.tables import Warehouse


def test_every_day_in_order_with_growing_tables(spark, sf0001, scratch):
    report = jobs.end_to_end_daily_run(spark, sf0001, lake=f"{scratch}/lake").orderBy("snapshot_date").collect()
    labels = [r[0] for r in Warehouse(spark, sf0001).pulls.select(F.col("snapshot_date").cast("date"))
              .distinct().orderBy("snapshot_date").collect()]
    assert [r["snapshot_date"] for r in report] == labels
    loaded = [r for r in report if r["load_status"] == "loaded"]
    assert loaded, "at least one day loads"
    raw = [r["raw_rows"] for r in loaded]
    assert raw == sorted(raw)
    versions = [r["versions"] for r in loaded]
    assert versions == sorted(versions)
    assert all(r["open_versions"] <= r["versions"] for r in loaded)
    applied = [r["snapshot_date"] for r in report if r["snapshot_status"] == "applied"]
    skipped = [r["snapshot_date"] for r in loaded if r["snapshot_status"] == "skipped"]
    assert applied and all(s < a for s in skipped for a in applied)
    published = spark.table("dim_coin")
    assert published.where(F.col("status") == "active").count() == loaded[-1]["open_versions"]
