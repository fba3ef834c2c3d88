"""Views over individual loaded quotes (landed market rows of loadable pulls)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.columns import MICROS_PER_HOUR, hour_start
from quotehouse.operators.merge import merge_market_rows

QUOTE_COLUMNS = ["current_price", "market_cap", "market_cap_rank", "price_change_percentage_24h"]


def latest_quotes(loadable_rows: DataFrame) -> DataFrame:
    """Most recent loaded quote per asset (ties: greatest pull, page, position)."""
    rows = loadable_rows.where(F.col("ok") & F.col("last_updated").isNotNull())
    best = F.max(F.struct("last_updated", "pull_id", "page", "position", *QUOTE_COLUMNS)).alias("q")
    return rows.groupBy("id").agg(best).select(
        "id", "q.last_updated", "q.pull_id", *[F.col(f"q.{c}") for c in QUOTE_COLUMNS])


def intraday_price_bars(loadable_rows: DataFrame) -> DataFrame:
    """Hourly open/high/low/close per asset by provider time, each landed row once."""
    rows = (loadable_rows.where(F.col("ok") & F.col("current_price").isNotNull()
                                & F.col("last_updated").isNotNull())
            .dropDuplicates(["pull_id", "page", "position"]))
    order = ["last_updated", "pull_id", "page", "position"]
    return rows.groupBy("id", hour_start("last_updated").alias("hour_start")).agg(
        F.min(F.struct(*order, "current_price")).getField("current_price").alias("open"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.max(F.struct(*order, "current_price")).getField("current_price").alias("close"),
        F.count(F.lit(1)).alias("quotes"))


def stale_quotes(loadable_rows: DataFrame, hours: float = 24.0) -> DataFrame:
    """Raw-table rows whose provider time lags their landing by more than ``hours``."""
    merged = merge_market_rows(loadable_rows, extra=("landed_at",))
    lag = F.unix_micros("landed_at") - F.unix_micros("last_updated")
    return (merged.where(F.col("last_updated").isNotNull() & (lag > F.lit(hours * MICROS_PER_HOUR)))
            .select("id", "snapshot_date", "last_updated",
                    (lag / F.lit(float(MICROS_PER_HOUR))).alias("lag_hours")))


def key_conflicts(loadable_rows: DataFrame) -> DataFrame:
    """Asset-date keys reported with different prices or ranks (null counts as a value)."""
    def distinct_with_null(c: str):
        return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))

    per_key = loadable_rows.where(F.col("id").isNotNull()).groupBy("id", "snapshot_date").agg(
        F.count_distinct("pull_id").alias("pulls"),
        distinct_with_null("current_price").alias("prices"),
        distinct_with_null("market_cap_rank").alias("ranks"))
    return per_key.where((F.col("prices") >= 2) | (F.col("ranks") >= 2)).select(
        "id", "snapshot_date", F.col("pulls").cast("bigint"),
        F.col("prices").cast("bigint"), F.col("ranks").cast("bigint"))


def price_sanity_checks(loadable_rows: DataFrame) -> DataFrame:
    """One row per loaded row and failed consistency check (copies kept)."""
    p, hi, lo = F.col("current_price"), F.col("high_24h"), F.col("low_24h")
    cap, sup, mx = F.col("market_cap"), F.col("circulating_supply"), F.col("max_supply")
    checks = [
        ("negative_price", p < 0),
        ("zero_price", p == 0),
        ("high_below_low", hi < lo),
        ("price_outside_range", (p > hi) | (p < lo)),
        ("supply_over_max", sup > mx),
        ("cap_mismatch", F.abs(cap - p * sup) > F.abs(cap) * 0.01),
    ]
    failed = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                       for name, cond in checks]))
    rows = loadable_rows.where(F.col("ok"))
    return rows.select("pull_id", "page", "position", "id",
                       F.explode(failed).alias("check_name"))


def approx_distinct_assets(loadable_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct assets per label date."""
    return (loadable_rows.where(F.col("ok")).groupBy("snapshot_date")
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("assets")))
