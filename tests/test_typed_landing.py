"""Market rows are typed once and kept from job to job."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quotehouse.operators.typed_landing import typed_market_rows
from quotehouse.plans import jobs
from quotehouse.sources.market import parse_market_rows
from quotehouse.sources.tables import Warehouse

from compare import assert_same


def _files(folder: str) -> dict[Path, int]:
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def _plain(rows: DataFrame) -> list[Row]:
    """Rows with their variant fields as text, which can be compared."""
    return rows.withColumns({c: F.to_json(c) for c in ("tags", "change_1h_raw")}).collect()


def test_only_dates_with_new_rows_are_typed_again(spark, odd, scratch):
    rows, tables, kept = Warehouse(spark, odd).market_rows, f"{scratch}/tables", f"{scratch}/kept"
    newest = rows.agg(F.max("snapshot_date")).first()[0]
    rows.where(F.col("snapshot_date") < newest).write.parquet(f"{tables}/market_rows.parquet")
    typed_market_rows(Warehouse(spark, tables, typed_folder=kept))
    before = _files(kept)
    # The newest date lands, and with it rows without a label and copies of rows of the date before.
    previous = rows.where(F.col("snapshot_date") < newest).agg(F.max("snapshot_date")).first()[0]
    (rows.where(F.col("snapshot_date").isNull() | (F.col("snapshot_date") >= newest))
     .unionByName(rows.where(F.col("snapshot_date") == previous).limit(3))
     .unionByName(rows.limit(2).withColumn("snapshot_date", F.lit(None).cast("string")))
     .write.mode("append").parquet(f"{tables}/market_rows.parquet"))
    wh = Warehouse(spark, tables, typed_folder=kept)
    want = parse_market_rows(wh.market_rows)
    assert_same(_plain(typed_market_rows(wh)), _plain(want))
    after = _files(kept)
    assert {p.parent.name for p in before.keys() - after.keys()} == {f"label={previous}"}
    day = Warehouse(spark, tables, typed_folder=kept).labelled(newest, newest)
    assert_same(_plain(typed_market_rows(day)), _plain(want.where(F.col("label") == newest)))
    assert _files(kept) == after


def test_jobs_share_the_kept_rows(spark, sf0001, scratch):
    names = [jobs.latest_quotes, jobs.merge_upsert, jobs.rows_per_snapshot]
    want = [job(spark, sf0001).collect() for job in names]
    spark.conf.set(jobs.TYPED_FOLDER, scratch)
    try:
        got = [job(spark, sf0001).collect() for job in names[:1]]
        files = _files(scratch)
        got += [job(spark, sf0001).collect() for job in names[1:]]
    finally:
        spark.conf.unset(jobs.TYPED_FOLDER)
    for g, w in zip(got, want, strict=True):
        assert_same(g, w)
    assert files and _files(scratch) == files
