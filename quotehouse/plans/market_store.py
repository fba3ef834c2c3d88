"""A kept market store: landed rows typed once, the merged raw table, and a summary of every date.

``extend_store`` takes in what has landed since its last run. Only new rows are parsed, and only
the dates that they, or pulls with a new state, belong to are merged and summarised again. Counts
and top lists are then read from the summaries, whatever the size of the landing.

The folder holds ``landed`` (typed rows by label and batch), ``raw_markets`` and ``quarantine``,
``summaries``, ``pulls`` (as last seen) and ``done``, which names the batches taken in whole. A run
that stops early leaves no entry there, so the next run does its batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.operators import fact
from quotehouse.operators.merge import read_stored
from quotehouse.operators.pulls import MARKETS
from quotehouse.sources.schemas import RAW_MARKET_SCHEMA
from quotehouse.sources.tables import Warehouse
from quotehouse.streaming.ingest import read_buffer, read_raw, rebuild_dates, typed_rows

#: Length of the stored top list of a date.
STORED_TOP = 250
_ROW = ["pull_id", "page", "position"]


def _summarise(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Row count and largest assets of each label; a label without rows has a count of 0."""
    largest = fact.top_n_universe(raw, STORED_TOP).groupBy("snapshot_date").agg(
        F.sort_array(F.collect_list(F.struct("position", "id", "market_cap"))).alias("largest"))
    return (labels.select(F.col("label").cast("date").alias("snapshot_date"))
            .join(fact.rows_per_snapshot(raw), "snapshot_date", "left").join(largest, "snapshot_date", "left")
            .withColumn("row_count", F.coalesce("row_count", F.lit(0))))


def extend_store(spark: SparkSession, wh: Warehouse, folder: str) -> None:
    """Take in the market rows of ``wh`` that the store in ``folder`` lacks.

    Copies of rows that are already there change nothing. An empty or missing folder is a new store.
    """
    done = read_stored(spark, f"{folder}/done", spark.range(0).schema)
    last = done.agg(F.coalesce(F.max("id"), F.lit(-1))).first()[0]
    batch = last + 1
    taken = read_buffer(spark, folder).where(F.col("batch_id") <= last).select(*_ROW).distinct()
    (typed_rows(wh.market_rows.join(taken, _ROW, "left_anti")).withColumn("batch_id", F.lit(batch))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("label", "batch_id").parquet(f"{folder}/landed"))

    pulls = wh.pulls.where(F.col("resource") == MARKETS)
    seen = read_stored(spark, f"{folder}/pulls/{last}", pulls.schema)
    landed = read_buffer(spark, folder)
    touched = (landed.where(F.col("batch_id") == batch).select("label")
               .union(pulls.exceptAll(seen).select("snapshot_date")).distinct())
    labels = [r[0] for r in touched.collect()]  # one per day
    if labels:
        rebuild_dates(spark, landed, pulls, labels, f"{folder}/raw_markets", f"{folder}/quarantine", settled=True)
        days = spark.createDataFrame([(label,) for label in labels], "label string")
        raw = read_raw(spark, folder).where(F.col("snapshot_date").cast("string").isin(labels))
        (_summarise(raw, days).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date").parquet(f"{folder}/summaries"))
    pulls.write.mode("overwrite").parquet(f"{folder}/pulls/{batch}")
    spark.range(batch, batch + 1).write.mode("append").parquet(f"{folder}/done")


def stored_markets(spark: SparkSession, folder: str) -> DataFrame:
    """The merged raw market table of the store."""
    return read_raw(spark, folder)


def date_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """``snapshot_date``, ``row_count`` and ``largest`` (the top list) of every date with rows."""
    schema = _summarise(spark.createDataFrame([], RAW_MARKET_SCHEMA),
                        spark.createDataFrame([], "label string")).schema
    return read_stored(spark, f"{folder}/summaries", schema).where(F.col("row_count") > 0)


def stored_top_n(spark: SparkSession, folder: str, n: int) -> DataFrame:
    """The ``n`` largest assets of each date; beyond the stored list they come from the raw table."""
    if n > STORED_TOP:
        return fact.top_n_universe(stored_markets(spark, folder), n)
    return (date_summaries(spark, folder).select("snapshot_date", F.explode("largest").alias("asset"))
            .select("snapshot_date", "asset.id", "asset.market_cap", "asset.position")
            .where(F.col("position") <= n))
