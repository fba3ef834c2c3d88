"""Runnable jobs: each takes a session and a warehouse folder and returns a DataFrame.

The folder holds the landed tables (``pulls``, ``market_rows``, ``coin_docs``)
and the stored ones (``market_daily``, ``coin_versions``) as Parquet. Jobs
that write (merges, replaced tables, histories, quarantines, stream sinks)
write below the shared folder named by ``spark.checkpoint.dir``, each run in a
new location, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quotehouse.operators import analytics, explain, fact, history, quality, quotes
from quotehouse.operators.merge import (
    market_revisions as market_revisions_op,
    merge_market_rows,
    read_stored,
    upsert_partitions,
)
from quotehouse.operators.pulls import METADATA, loadable_market_rows, loadable_pull, loaded_market_pulls
from quotehouse.operators.runs import metadata_batches, run_days
from quotehouse.operators.staging import (
    EmptyBatchError,
    enrich_metadata,
    latest_snapshot as latest_snapshot_op,
    metadata_batch,
    metadata_change_feed as change_feed,
    newest_label,
    raw_markets,
    stg_markets as stg_markets_op,
    stg_metadata as stg_metadata_op,
)
from quotehouse.plans import daily_load, end_to_end, fact_table, history_runs, landing, market_store, raw_table, report
from quotehouse.session import ensure_checkpoint_dir, new_output_path
from quotehouse.sources.docs import parse_docs
from quotehouse.sources.market import market_snapshot_scan as scan_op
from quotehouse.sources.schemas import FACT_COLUMNS, HISTORY_COLUMNS, RAW_MARKET_COLUMNS, RAW_MARKET_SCHEMA
from quotehouse.sources.tables import Warehouse

RUN_HOUR = 2


#: Spark setting: a shared folder in which typed market rows are kept, one subfolder per warehouse.
TYPED_FOLDER = "spark.quotehouse.typedFolder"


def _wh(spark: SparkSession, root: str) -> Warehouse:
    kept = spark.conf.get(TYPED_FOLDER, None)
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return Warehouse(spark, root, typed_folder=f"{kept.rstrip('/')}/{name}" if kept else None)


def _run_time(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(RUN_HOUR), tzinfo=dt.timezone.utc)


def _newest_metadata_label(wh: Warehouse) -> str:
    value = (wh.pulls.where(F.col("resource") == METADATA)
             .agg(F.max("snapshot_date")).first()[0])
    if value is None:
        raise EmptyBatchError("no coin_metadata pulls landed")
    return value


# ------------------------------------------------------------------ stored fact

def daily_market_summary(spark, root):
    return analytics.daily_market_summary(_wh(spark, root).market_daily)


def market_breadth(spark, root):
    return analytics.market_breadth(_wh(spark, root).market_daily)


def market_concentration(spark, root, k: int = 10):
    return analytics.market_concentration(_wh(spark, root).market_daily, k)


def rolling_volatility(spark, root, days: int = 7, min_obs: int = 3):
    return analytics.rolling_volatility(_wh(spark, root).market_daily, days, min_obs)


def anomaly_flags(spark, root, days: int = 14, z: float = 3.0, min_obs: int = 5):
    return analytics.anomaly_flags(_wh(spark, root).market_daily, days, z, min_obs)


def rank_bucket_counts(spark, root):
    return analytics.rank_bucket_counts(_wh(spark, root).market_daily)


def rank_bucket_transitions(spark, root):
    return analytics.rank_bucket_transitions(_wh(spark, root).market_daily)


def listings_and_departures(spark, root):
    return analytics.listings_and_departures(_wh(spark, root).market_daily)


def coverage_gaps(spark, root):
    return analytics.coverage_gaps(_wh(spark, root).market_daily)


def drawdown_from_peak(spark, root):
    return analytics.drawdown_from_peak(_wh(spark, root).market_daily)


def weekly_rollup(spark, root):
    return analytics.weekly_rollup(_wh(spark, root).market_daily)


def monthly_returns(spark, root):
    return analytics.monthly_returns(_wh(spark, root).market_daily)


def top_movers(spark, root, k: int = 5):
    return analytics.top_movers(_wh(spark, root).market_daily, k)


def supply_inflation(spark, root):
    return analytics.supply_inflation(_wh(spark, root).market_daily)


def approx_change_quantiles(spark, root):
    return analytics.approx_change_quantiles(_wh(spark, root).market_daily)


def pairwise_return_correlation(spark, root, n: int = 20, days: int = 30, min_obs: int = 10):
    return analytics.pairwise_return_correlation(_wh(spark, root).market_daily, n, days, min_obs)


def point_in_time_join(spark, root):
    wh = _wh(spark, root)
    return history.point_in_time_join(wh.market_daily, wh.coin_versions)


def category_momentum(spark, root, days: int = 7):
    return analytics.category_momentum(point_in_time_join(spark, root), days)


def category_market_share(spark, root):
    return analytics.category_market_share(point_in_time_join(spark, root))


def market_move_attribution(spark, root):
    return explain.market_move_attribution(point_in_time_join(spark, root), _wh(spark, root).market_daily)


def supply_events(spark, root, min_pct: float = 0.0):
    wh = _wh(spark, root)
    return analytics.supply_events(wh.market_daily, wh.coin_versions, min_pct)


# ------------------------------------------------------------------ stored history

def dim_coin_publish(spark, root):
    out = history.publish(_wh(spark, root).coin_versions)
    out.createOrReplaceTempView("dim_coin")
    return out


def dim_coin_current(spark, root):
    return history.current_versions(_wh(spark, root).coin_versions)


def history_integrity_check(spark, root):
    return history.integrity_problems(_wh(spark, root).coin_versions)


def history_repair(spark, root, folder: str | None = None):
    """The stored history repaired, written to ``folder`` with a list of the repairs beside it."""
    folder = folder or new_output_path(spark, "history_repair")
    versions = _wh(spark, root).coin_versions
    repaired = history.repair_versions(versions)
    repaired.select(*HISTORY_COLUMNS).write.parquet(f"{folder}/coin_versions")
    history.repaired_versions(versions, repaired).write.parquet(f"{folder}/repairs")
    return spark.read.parquet(f"{folder}/coin_versions")


def dimension_churn(spark, root, as_of: dt.datetime | None = None, days: int = 14):
    return history.dimension_churn(_wh(spark, root).coin_versions, as_of, days)


def symbol_collisions(spark, root):
    return history.symbol_collisions(dim_coin_current(spark, root))


# ------------------------------------------------------------------ landing scans and audits

def market_snapshot_scan(spark, root):
    return scan_op(_wh(spark, root).market_rows)


def type_contract_check(spark, root):
    return quality.type_contract_check(_wh(spark, root).market_rows)


def quarantine_bad_rows(spark, root):
    """Quarantined rows, written to their own table (never to the raw table)."""
    ensure_checkpoint_dir(spark)
    out = new_output_path(spark, "quarantine")
    quality.quarantine_reasons(_wh(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def label_drift_audit(spark, root):
    return quality.label_drift_audit(_wh(spark, root).pulls)


def load_counts(spark, root):
    return quality.load_counts(_wh(spark, root))


def incomplete_pulls(spark, root):
    return quality.incomplete_pulls(_wh(spark, root))


def duplicate_landing_audit(spark, root):
    return quality.duplicate_landing_audit(_wh(spark, root).market_rows)


def detail_fetch_failures(spark, root):
    return quality.detail_fetch_failures(_wh(spark, root).coin_docs)


def metadata_fanout(spark, root):
    return quality.metadata_fanout(_wh(spark, root))


def nonempty_guard(spark, root):
    return quality.nonempty_guard(_wh(spark, root))


def schema_change_log(spark, root, folder: str | None = None):
    """What landed market data added to the declared schema.

    The raw table under ``folder`` takes on the same columns and child tables; rows from before
    a column came up read null there.
    """
    ensure_checkpoint_dir(spark)
    wh = _wh(spark, root)
    raw_table.build_raw_table(spark, wh, folder or new_output_path(spark, "raw_table"))
    return quality.schema_change_log(raw_table.rows_with_added_values(wh))


def evolve_child_tables(spark, root, folder: str | None = None):
    """The ``tags`` child table, written beside its parent: the typed rows of loadable pulls."""
    ensure_checkpoint_dir(spark)
    base = folder or new_output_path(spark, "raw")
    parent, child = f"{base}/coins_markets", f"{base}/coins_markets__tags"
    columns = dict.fromkeys(["pull_id", "page", "position", *RAW_MARKET_COLUMNS, "tags"])
    loadable_market_rows(_wh(spark, root)).select(*columns).write.parquet(parent)
    quality.evolve_child_tables(spark.read.parquet(parent)).write.parquet(child)
    return spark.read.parquet(child)


def evolved_column_probe(spark, root):
    return quality.evolved_column_probe(loadable_market_rows(_wh(spark, root)))


def source_freshness(spark, root, as_of: dt.datetime | None = None):
    wh = _wh(spark, root)
    if as_of is None:
        as_of = wh.pulls.agg(F.max("finished_at")).first()[0]
    markets = loadable_market_rows(wh).select("last_updated")
    docs = (parse_docs(wh.coin_docs)
            .where((F.col("http_status") == 200) & F.col("is_object")).select("last_updated"))
    return quality.source_freshness(markets, docs, as_of)


# ------------------------------------------------------------------ quotes

def latest_quotes(spark, root):
    return quotes.latest_quotes(loadable_market_rows(_wh(spark, root)))


def intraday_price_bars(spark, root):
    return quotes.intraday_price_bars(loadable_market_rows(_wh(spark, root)))


def stale_quotes(spark, root, hours: float = 24.0):
    return quotes.stale_quotes(loadable_market_rows(_wh(spark, root)), hours)


def key_conflicts(spark, root):
    return quotes.key_conflicts(loadable_market_rows(_wh(spark, root)))


def price_sanity_checks(spark, root):
    return quotes.price_sanity_checks(loadable_market_rows(_wh(spark, root)))


def approx_distinct_assets(spark, root):
    return quotes.approx_distinct_assets(loadable_market_rows(_wh(spark, root)))


# ------------------------------------------------------------------ raw table and staging

def merge_upsert(spark, root):
    """Merge all loadable pulls into a new date-partitioned raw table and read it back."""
    ensure_checkpoint_dir(spark)
    out = new_output_path(spark, "raw_markets")
    merged = merge_market_rows(loadable_market_rows(_wh(spark, root))).select(*RAW_MARKET_COLUMNS)
    upsert_partitions(spark, merged, out, ["id", "snapshot_date"])
    return read_stored(spark, out, RAW_MARKET_SCHEMA)


def raw_table_evolution(spark, root, folder: str | None = None):
    """The raw market table with every declared and added field, and its child tables, under ``folder``."""
    ensure_checkpoint_dir(spark)
    return raw_table.build_raw_table(spark, _wh(spark, root), folder or new_output_path(spark, "raw_table"))


def market_revisions(spark, root):
    return market_revisions_op(loadable_market_rows(_wh(spark, root)))


def restated_figures(spark, root):
    return explain.restated_figures(loadable_market_rows(_wh(spark, root)))


def land_market_list(spark, root, folder: str | None = None):
    """Land the crawls among the provider's answers under ``folder``; returns their typed rows."""
    ensure_checkpoint_dir(spark)
    folder = folder or new_output_path(spark, "landing")
    return landing.land_crawls(spark, _wh(spark, root).table("answers"), folder)


def detail_fetch_fanout(spark, root, folder: str | None = None):
    """Land the crawls among the provider's answers with one detail document per listed asset."""
    ensure_checkpoint_dir(spark)
    folder = folder or new_output_path(spark, "landing")
    answers = _wh(spark, root).table("answers")
    landing.land_crawls(spark, answers, folder)
    return landing.land_details(spark, answers, folder)


def stg_markets(spark, root):
    out = stg_markets_op(raw_markets(_wh(spark, root)))
    out.createOrReplaceTempView("stg_markets")
    return out


def market_date_summaries(spark, root, store: str | None = None):
    """Row count and largest assets of every date, after the market store in ``store`` took in what is new."""
    ensure_checkpoint_dir(spark)
    store = store or new_output_path(spark, "market_store")
    market_store.extend_store(spark, _wh(spark, root), store)
    return market_store.date_summaries(spark, store)


def rows_per_snapshot(spark, root, store: str | None = None):
    """Rows per date of the raw table; with a market store, from its summaries."""
    if store:
        return market_store.date_summaries(spark, store).select("snapshot_date", "row_count").orderBy("snapshot_date")
    return fact.rows_per_snapshot(raw_markets(_wh(spark, root)))


def total_rows(spark, root, store: str | None = None):
    """Rows of the raw table and of the fact; with a market store, the first from its summaries."""
    wh = _wh(spark, root)
    rows = (market_store.date_summaries(spark, store).agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"))
            if store else raw_markets(wh).agg(F.count(F.lit(1)).alias("row_count")))
    raw = rows.select(
        F.lit("raw_markets").alias("table_name"), "row_count")
    stored = wh.market_daily.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("market_daily").alias("table_name"), "row_count")
    return raw.unionByName(stored)


def max_snapshot_date(spark, root):
    wh = _wh(spark, root)
    raw = spark.createDataFrame([("raw_markets", newest_label(wh))], "table_name string, label string").select(
        "table_name", F.col("label").cast("date").alias("max_date"))
    stored = wh.market_daily.agg(F.max("snapshot_date").alias("max_date")).select(
        F.lit("market_daily").alias("table_name"), "max_date")
    return raw.unionByName(stored)


def top_n_universe(spark, root, n: int = 250, store: str | None = None):
    """The ``n`` largest assets of each date; with a market store, from its stored lists."""
    if store:
        return market_store.stored_top_n(spark, store, n)
    return fact.top_n_universe(raw_markets(_wh(spark, root)), n)


def metadata_replace_load(spark, root, day: str | None = None):
    """Replace a (new) metadata table with one day's slimmed batch; default the newest label."""
    wh = _wh(spark, root)
    day = day or _newest_metadata_label(wh)
    batch = metadata_batch(wh, day)
    out = new_output_path(spark, "coin_metadata")
    batch.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stg_metadata(spark, root, day: str | None = None):
    wh = _wh(spark, root)
    day = day or _newest_metadata_label(wh)
    out = stg_metadata_op(metadata_batch(wh, day))
    out.createOrReplaceTempView("stg_metadata")
    return out


def latest_snapshot(spark, root, run_ts: dt.datetime | None = None):
    return latest_snapshot_op(_wh(spark, root), before=run_ts)


def enrich_metadata_job(spark, root, day: str | None = None, run_ts: dt.datetime | None = None):
    wh = _wh(spark, root)
    day = day or _newest_metadata_label(wh)
    run_ts = run_ts or _run_time(dt.date.fromisoformat(day))
    staged = stg_metadata_op(metadata_batch(wh, day, before=run_ts))
    out = enrich_metadata(staged, latest_snapshot_op(wh, before=run_ts))
    out.createOrReplaceTempView("int_coin_metadata_enriched")
    return out


def fct_market_daily_incremental(spark, root, fact_path: str | None = None):
    """The fact brought forward with staged days after its newest date.

    ``fact_path`` is a date-partitioned fact table to append to. Without it the new days
    are written to a table of their own and returned together with the folder's fact.
    Only landed days after that date are parsed.
    """
    ensure_checkpoint_dir(spark)
    wh = _wh(spark, root)
    stored = wh.market_daily if fact_path is None else fact_table.read_fact(spark, fact_path)
    mark = fact.high_water_mark(stored)
    after = None if mark is None else (mark + dt.timedelta(days=1)).isoformat()
    out = fact_path or new_output_path(spark, "market_daily")
    fact_table.advance_fact(spark, out, stg_markets_op(raw_markets(wh.labelled(after, None))), mark)
    new = fact_table.read_fact(spark, out)
    return new if fact_path else stored.select(*FACT_COLUMNS).unionByName(new)


def fact_backfill(spark, root, start: dt.date | None = None, end: dt.date | None = None,
                  fact_path: str | None = None):
    """Reload ``[start, end]`` of the fact (default: the first to the last date it shares with staging).

    ``fact_path`` is a date-partitioned fact table whose partitions in the range are
    rewritten. Without it the range is written to a table of its own and returned together
    with the rest of the folder's fact.
    """
    ensure_checkpoint_dir(spark)
    wh = _wh(spark, root)
    stored = wh.market_daily if fact_path is None else fact_table.read_fact(spark, fact_path)
    if start is None or end is None:
        span = stored.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
        if span[0] is None:
            return stored.select(*FACT_COLUMNS)
        landed = loaded_market_pulls(wh.labelled(*[day.isoformat() for day in span]))
        shared = fact.shared_dates(stored, landed.select(F.col("pull_label").alias("snapshot_date"))).agg(
            F.min("snapshot_date"), F.max("snapshot_date")).first()
        start, end = start or shared[0], end or shared[1]
        if start is None or end is None:
            return stored.select(*FACT_COLUMNS)
    out = fact_path or new_output_path(spark, "market_daily")
    staged = stg_markets_op(raw_markets(wh.labelled(start.isoformat(), end.isoformat())))
    fact_table.backfill_fact(spark, out, staged, start, end, stored)
    written = fact_table.read_fact(spark, out)
    if fact_path:
        return written
    outside = ~F.col("snapshot_date").between(F.lit(start), F.lit(end))
    return stored.where(outside).select(*FACT_COLUMNS).unionByName(written)


def fact_raw_reconciliation(spark, root):
    wh = _wh(spark, root)
    return fact.fact_raw_reconciliation(wh.market_daily, stg_markets_op(raw_markets(wh)))


def snapshot_reconcile(spark, root, pull_id: int | None = None, prune: bool = False,
                       raw_path: str | None = None):
    """Reconcile a loadable market pull (default the newest) against the stored date.

    With ``prune`` the raw table at ``raw_path`` has that date rewritten from the
    batch alone, so ids the batch lacks disappear; the returned labels are the same.
    """
    wh = _wh(spark, root)
    target = loadable_pull(wh, pull_id)
    if target is None:
        return spark.createDataFrame([], "id string, status string")
    same_day = loadable_market_rows(target["day"])
    order = F.struct("started_at", "pull_id")
    before = F.struct(F.lit(target["started_at"]).cast("timestamp"), F.lit(target["pull_id"]).cast("bigint"))
    stored = same_day.where(order < before)
    batch = same_day.where(F.col("pull_id") == F.lit(target["pull_id"]))
    labels = fact.snapshot_reconcile(stored, batch)
    if prune:
        if raw_path is None:
            raise ValueError("prune needs the raw table's path")
        labels = labels.checkpoint(eager=True)
        fact.prune_date(batch, raw_path)
    return labels


def rekey_dedupe(spark, root):
    """One document per (requested_id, snapshot_date), verified and written to a new location."""
    ensure_checkpoint_dir(spark)
    out = new_output_path(spark, "coin_docs_keyed")
    fact.rekey_docs(_wh(spark, root).coin_docs).write.parquet(out)
    written = spark.read.parquet(out)
    if not fact.repeated_keys(written, ["requested_id", "snapshot_date"]).isEmpty():
        raise RuntimeError("rekeyed documents still repeat a key")
    return written


def metadata_change_feed(spark, root):
    wh = _wh(spark, root)
    runs = run_days(wh).withColumn("run_ts", F.lit(None).cast("timestamp"))
    return change_feed(metadata_batches(wh, runs))


# ------------------------------------------------------------------ history runs

def dim_coin_snapshot_run(spark, root, day: dt.date | None = None, run_ts: dt.datetime | None = None):
    ensure_checkpoint_dir(spark)
    wh = _wh(spark, root)
    return history_runs.snapshot_run(spark, wh, wh.coin_versions.select(*HISTORY_COLUMNS),
                                     new_output_path(spark, "coin_versions"), day, run_ts)


def scd2_rebuild(spark, root):
    ensure_checkpoint_dir(spark)
    return history_runs.rebuild(_wh(spark, root))


def history_replay_daily(spark, root, state_dir: str | None = None):
    ensure_checkpoint_dir(spark)
    state_dir = state_dir or new_output_path(spark, "history_replay")
    return history_runs.replay_daily(spark, _wh(spark, root), state_dir)


# ------------------------------------------------------------------ whole loads

def daily_market_load(spark, root, day: str | None = None, target_root: str | None = None):
    """Load one label day (default the newest landed label) into a warehouse folder."""
    ensure_checkpoint_dir(spark)
    wh = _wh(spark, root)
    if day is None:
        day = wh.pulls.agg(F.max("snapshot_date")).first()[0]
    targets = daily_load.LoadTargets.under(target_root or new_output_path(spark, "warehouse"))
    report = daily_load.daily_market_load(spark, wh, targets, day)
    return report.checkpoint(eager=True)


def end_to_end_daily_run(spark, root, lake: str | None = None):
    """Every landed day through load, fact, snapshot and publish; one report row per day."""
    ensure_checkpoint_dir(spark)
    lake = lake or new_output_path(spark, "lake")
    return end_to_end.run_all_days(spark, _wh(spark, root), lake)


def desk_report(spark, root):
    """Momentum, concentration, volatility and anomalies of the days that the stored fact lacks."""
    after = fact.high_water_mark(_wh(spark, root).market_daily)
    return report.desk_report(fct_market_daily_incremental(spark, root), history_replay_daily(spark, root), after)
