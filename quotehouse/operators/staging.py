"""Raw market table, staging views and metadata enrichment.

* ``raw_markets`` - the merge of every loadable market pull (optionally only
  pulls started before a run time);
* ``stg_markets`` - the nine renamed columns the daily fact uses;
* ``metadata_batch`` - one day's slimmed detail documents (the metadata table);
* ``stg_metadata`` - that batch as six columns keyed by coin;
* ``latest_snapshot`` - ranks on the newest label date as of a run time;
* ``enrich_metadata`` - metadata left-joined to those ranks, with the bucket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.columns import label_date, rank_bucket
from quotehouse.operators.merge import merge_market_rows
from quotehouse.operators.pulls import (
    MARKETS,
    METADATA,
    loaded_market_pulls,
)
from quotehouse.operators.typed_landing import typed_market_rows
from quotehouse.sources.docs import DOCS_CTES, SLIM_COLUMNS, parse_docs
from quotehouse.sources.market import LANDED_MARKET_ROWS_SQL
from quotehouse.sources.schemas import ENRICHED_COLUMNS, FACT_COLUMNS, STAGED_METADATA_COLUMNS
from quotehouse.sources.tables import Warehouse


class EmptyBatchError(RuntimeError):
    """A load or snapshot run found nothing it may use; nothing was written."""


def _ts(value: dt.datetime | None):
    return None if value is None else F.lit(value).cast("timestamp")


def raw_markets(wh: Warehouse, before: dt.datetime | None = None) -> DataFrame:
    """The raw market table: merge of loadable pulls (started before ``before``)."""
    pulls = loaded_market_pulls(wh).drop("pull_label")
    if before is not None:
        pulls = pulls.where(F.col("started_at") < _ts(before))
    return merge_market_rows(typed_market_rows(wh).join(pulls, "pull_id"))


def stg_markets(raw: DataFrame) -> DataFrame:
    """Stage the raw table: rename to the fact's nine columns, no filter or cast."""
    return raw.select(
        F.col("id").alias("coin_id"),
        "snapshot_date",
        F.col("current_price").alias("price_usd"),
        "market_cap",
        "total_volume",
        F.col("price_change_percentage_24h").alias("price_change_pct_24h"),
        "market_cap_rank",
        "circulating_supply",
        "last_updated",
    ).select(*FACT_COLUMNS)


def newest_label(wh: Warehouse, before: dt.datetime | None = None) -> str | None:
    """Greatest label date of a loadable market pull (started before ``before``).

    Every loadable pull contributes at least one key under its label, so this
    equals the raw table's newest ``snapshot_date`` without merging anything.
    Labels are tried from the newest on, so usually one day is parsed.
    """
    pulls = wh.pulls.where((F.col("resource") == MARKETS) & label_date("snapshot_date").isNotNull())
    if before is not None:
        pulls = pulls.where(F.col("started_at") < _ts(before))
    # One label per landed day.
    for label in sorted((r[0] for r in pulls.select("snapshot_date").distinct().collect()), reverse=True):
        loaded = loaded_market_pulls(wh.labelled(label, label))
        if before is not None:
            loaded = loaded.where(F.col("started_at") < _ts(before))
        if not loaded.isEmpty():
            return label
    return None


def latest_snapshot(wh: Warehouse, before: dt.datetime | None = None) -> DataFrame:
    """``(coin_id, snapshot_date, market_cap_rank)`` on the newest label date.

    Table-wide newest date, so a mislabelled future date wins. Empty when no
    loadable pull started before the run time.
    """
    label = newest_label(wh, before)
    if label is None:
        return wh.spark.createDataFrame([], "coin_id string, snapshot_date date, market_cap_rank bigint")
    raw = raw_markets(wh.labelled(label, label), before=before)
    return stg_markets(raw).select("coin_id", "snapshot_date", "market_cap_rank")


def metadata_batch(wh: Warehouse, day: str, before: dt.datetime | None = None,
                   strict: bool = True) -> DataFrame:
    """Slimmed documents of the last usable ``coin_metadata`` pull labelled ``day``.

    The pull is the last (by ``started_at``, then ``pull_id``) among those
    started before ``before`` that holds a usable document. One row per
    distinct ``doc_id``. Raises ``EmptyBatchError`` when no pull qualifies and
    ``strict`` is set.
    """
    pulls = wh.pulls.where((F.col("resource") == METADATA) & (F.col("snapshot_date") == F.lit(day)))
    if before is not None:
        pulls = pulls.where(F.col("started_at") < _ts(before))
    docs = (parse_docs(wh.coin_docs.where(F.col("snapshot_date") == F.lit(day)))
            .where(F.col("doc_ok"))
            .join(pulls.select("pull_id", "started_at"), "pull_id"))
    chosen = docs.agg(F.max(F.struct("started_at", "pull_id")).alias("p")).first()["p"]
    if chosen is None:
        if strict:
            raise EmptyBatchError(f"no usable coin_metadata documents for {day}")
        return docs.limit(0).select(*SLIM_COLUMNS)
    batch = docs.where(F.col("pull_id") == F.lit(chosen["pull_id"]))
    return batch.dropDuplicates(["doc_id"]).select(*SLIM_COLUMNS)


def stg_metadata(batch: DataFrame, *keep: str) -> DataFrame:
    """Six staged metadata columns keyed by coin, after those to ``keep``; nothing deduplicated."""
    return batch.select(*keep, F.col("id").alias("coin_id"), *STAGED_METADATA_COLUMNS[1:])


def enrich_metadata(staged: DataFrame, ranks: DataFrame, *run: str) -> DataFrame:
    """Left join of staged metadata to the latest ranks, plus the rank bucket.

    Both sides may hold many runs, told apart by the columns ``run``.
    """
    joined = staged.join(ranks.select(*run, "coin_id", "market_cap_rank"), [*run, "coin_id"], "left")
    return joined.withColumn("market_cap_rank_bucket", rank_bucket("market_cap_rank")).select(
        *run, *ENRICHED_COLUMNS)


def metadata_change_feed(batches: DataFrame) -> DataFrame:
    """Day-over-day attribute changes per asset across daily metadata batches.

    ``batches``: slimmed documents tagged with ``run_day``. When an id has two
    documents on one day the greatest ``doc_id`` counts. Each id is compared
    with its row on the latest earlier day it appears; one output row per
    differing column (null-safe, exact text, list order and repeats matter).
    """
    columns = ["symbol", "name", "categories", "max_supply"]
    per_day = (batches.groupBy("id", "run_day")
               .agg(F.max(F.struct("doc_id", *columns)).alias("_d"))
               .select("id", "run_day", *[F.col(f"_d.{c}").alias(c) for c in columns]))
    w = Window.partitionBy("id").orderBy("run_day")
    prev = per_day.select("id", "run_day", *columns,
                          F.lag("run_day").over(w).alias("previous_date"),
                          *[F.lag(c).over(w).alias(f"_p_{c}") for c in columns])
    changed = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in columns])
    return (prev.where(F.col("previous_date").isNotNull())
            .select("id", F.col("run_day").alias("snapshot_date"), "previous_date",
                    F.explode(changed).alias("column_name"))
            .where(F.col("column_name").isNotNull()))


# Reference SQL (DuckDB, tables registered as views under their names).

LATEST_SNAPSHOT_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT id AS coin_id, snapshot_date, market_cap_rank FROM raw
WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw)
"""

ENRICH_METADATA_SQL = LANDED_MARKET_ROWS_SQL + ", " + DOCS_CTES + """
, run AS (SELECT (SELECT d FROM newest_meta)::TIMESTAMP AT TIME ZONE 'UTC' + INTERVAL 2 HOURS AS r),
early AS (SELECT * FROM loadable WHERE started_at < (SELECT r FROM run)),
ranks AS (
    SELECT id AS coin_id, arg_max_null(market_cap_rank, (started_at, pull_id, last_updated, body)) AS rank
    FROM early WHERE snapshot_date = (SELECT max(snapshot_date) FROM early) GROUP BY id),
batch AS (
    SELECT DISTINCT ON (docs.doc_id) docs.*
    FROM docs JOIN meta_pulls p USING (pull_id)
    WHERE docs.doc_ok AND p.label_date = (SELECT d FROM newest_meta)
      AND (p.started_at, p.pull_id) = (
          SELECT max((p2.started_at, p2.pull_id)) FROM docs d2 JOIN meta_pulls p2 USING (pull_id)
          WHERE d2.doc_ok AND p2.label_date = (SELECT d FROM newest_meta)
            AND p2.started_at < (SELECT r FROM run)))
SELECT b.id AS coin_id, b.symbol, b.name, b.categories, b.max_supply, b.last_updated,
       r.rank AS market_cap_rank,
       CASE WHEN r.rank IS NULL THEN 'Unranked' WHEN r.rank <= 10 THEN 'Top 10'
            WHEN r.rank <= 50 THEN 'Top 50' WHEN r.rank <= 100 THEN 'Top 100' ELSE 'Other' END
           AS market_cap_rank_bucket
FROM batch b LEFT JOIN ranks r ON r.coin_id = b.id
"""
