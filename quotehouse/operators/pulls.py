"""Outcome of every landing attempt, and the rows a loader may use.

A market pull is

* ``crashed`` when it never finished,
* ``empty`` when it was throttled (429) or landed no rows,
* ``rejected`` when any landed row breaks the type contract or is unusable,
* ``loaded`` otherwise - only these pulls feed the raw market table.

A metadata pull is ``loaded`` when at least one of its documents is usable,
else ``empty``.

Outcomes are one partial aggregation per pull (map-side combine, so a huge
pull does not land in one task) joined to the small pulls table; Spark's
adaptive execution broadcasts the per-pull side when it measures it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.columns import label_date
from quotehouse.session import ensure_checkpoint_dir
from quotehouse.operators.typed_landing import typed_market_rows
from quotehouse.sources.tables import Warehouse

MARKETS = "coins_markets"
METADATA = "coin_metadata"


def market_pull_outcomes(pulls: DataFrame, parsed_rows: DataFrame) -> DataFrame:
    """One row per ``coins_markets`` pull with its landed row count and outcome."""
    per_pull = parsed_rows.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(~F.col("ok")).alias("bad_rows"),
    )
    landed = F.coalesce(F.col("rows_landed"), F.lit(0))
    outcome = (
        F.when(F.col("finished_at").isNull(), "crashed")
        .when((F.col("http_status") == 429) | (landed == 0), "empty")
        .when(F.col("bad_rows") > 0, "rejected")
        .otherwise("loaded")
    )
    return (
        pulls.where(F.col("resource") == MARKETS)
        .join(per_pull, "pull_id", "left")
        .select(
            "pull_id", "resource", "mode",
            label_date("snapshot_date").alias("snapshot_date"),
            "started_at", "finished_at", "http_status", "rows_reported",
            landed.alias("rows_landed"),
            outcome.alias("outcome"),
        )
    )


def metadata_pull_outcomes(pulls: DataFrame, parsed_docs: DataFrame) -> DataFrame:
    """One row per ``coin_metadata`` pull with its landed document count and outcome."""
    per_pull = parsed_docs.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(F.col("doc_ok")).alias("ok_docs"),
    )
    landed = F.coalesce(F.col("rows_landed"), F.lit(0))
    outcome = F.when(F.coalesce(F.col("ok_docs"), F.lit(0)) > 0, "loaded").otherwise("empty")
    return (
        pulls.where(F.col("resource") == METADATA)
        .join(per_pull, "pull_id", "left")
        .select(
            "pull_id", "resource", "mode",
            label_date("snapshot_date").alias("snapshot_date"),
            "started_at", "finished_at", "http_status", "rows_reported",
            landed.alias("rows_landed"),
            outcome.alias("outcome"),
        )
    )


def market_outcomes(wh: Warehouse) -> DataFrame:
    """Outcome of every market pull of a warehouse, computed once per handle.

    Deciding outcomes reads every landed row; the result has one row per
    pull, so it is checkpointed (to the shared folder) and reused by every
    later step of the same job.
    """
    if "market_outcomes" not in wh.memo:
        ensure_checkpoint_dir(wh.spark)
        outcomes = market_pull_outcomes(wh.pulls, typed_market_rows(wh))
        wh.memo["market_outcomes"] = outcomes.checkpoint(eager=True)
    return wh.memo["market_outcomes"]


def loaded_market_pulls(wh: Warehouse) -> DataFrame:
    """``(pull_id, started_at, mode, snapshot_date)`` of every loadable market pull."""
    return (market_outcomes(wh).where(F.col("outcome") == "loaded")
            .select("pull_id", "started_at", "mode", F.col("snapshot_date").alias("pull_label")))


def loadable_market_rows(wh: Warehouse) -> DataFrame:
    """Parsed rows of loadable market pulls (copies kept) with the pull's start time."""
    rows = typed_market_rows(wh)
    return rows.join(loaded_market_pulls(wh).drop("pull_label"), "pull_id")


def loadable_pull(wh: Warehouse, pull_id: int | None = None) -> dict | None:
    """``started_at``, ``pull_id`` and ``day`` (the tables of its label) of a loadable market pull.

    Without ``pull_id`` that is the last one started. Labels are tried by their last start,
    so usually one day is parsed. None if there is no such pull.
    """
    pulls = wh.pulls.where(F.col("resource") == MARKETS)
    if pull_id is not None:
        pulls = pulls.where(F.col("pull_id") == F.lit(pull_id))
    # One label per landed day.
    labels = pulls.groupBy("snapshot_date").agg(F.max("started_at").alias("last")).collect()
    best = None
    for label, last in sorted(labels, key=lambda r: r["last"], reverse=True):
        if best and last < best["started_at"]:
            break
        day = wh.labelled(label, label)
        loaded = loaded_market_pulls(day)
        if pull_id is not None:
            loaded = loaded.where(F.col("pull_id") == F.lit(pull_id))
        found = loaded.agg(F.max(F.struct("started_at", "pull_id")).alias("p")).first()["p"]
        if found and (best is None or tuple(found) > (best["started_at"], best["pull_id"])):
            best = {**found.asDict(), "day": day}
    return best
