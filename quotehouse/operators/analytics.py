"""Descriptive analytics over the daily fact and the asset history.

Rolling statistics use range frames over ``unix_date(snapshot_date)`` because
assets miss days: a 7-day window is 7 calendar days, not 7 rows. Per-coin
windows hold at most one row per day of the coin; per-day rankings are
``row_number`` filters, which Spark turns into a partial top-k before the
shuffle. Divisions that may hit zero are guarded.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.columns import log_return, rank_bucket, utc_date, week_start



def by_coin() -> Window:
    """Each coin's rows in date order."""
    return Window.partitionBy("coin_id").orderBy("snapshot_date")


def _day_number(col: str = "snapshot_date") -> Column:
    return F.unix_date(F.col(col)).cast("bigint")


def with_log_return(fact: DataFrame) -> DataFrame:
    """Adds ``log_return``: ln of the price ratio to the coin's previous calendar day."""
    return fact.withColumn(
        "log_return",
        log_return(F.col("price_usd"), F.lag("price_usd").over(by_coin()),
                   F.col("snapshot_date"), F.lag("snapshot_date").over(by_coin())))


def _category_rows(pit: DataFrame) -> DataFrame:
    """Point-in-time rows exploded to one row per distinct category entry."""
    return pit.select("*", F.explode(F.array_distinct("categories")).alias("category"))


def category_momentum(pit: DataFrame, days: int = 7) -> DataFrame:
    """Cap-weighted 24 h change per category and day, with its momentum and trend."""
    rows = pit.where((F.col("market_cap") > 0) & F.col("price_change_pct_24h").isNotNull())
    weighted = (_category_rows(rows).groupBy("category", "snapshot_date").agg(
        (F.sum(F.col("market_cap") * F.col("price_change_pct_24h")) / F.sum("market_cap"))
        .alias("weighted_change")))
    w = Window.partitionBy("category").orderBy(_day_number())
    recent = F.avg("weighted_change").over(w.rangeBetween(-(days - 1), 0))
    earlier = F.avg("weighted_change").over(w.rangeBetween(-(2 * days - 1), -days))
    out = weighted.withColumn("momentum", recent - earlier)
    trend = (F.when(F.col("momentum") > 0, "gaining").when(F.col("momentum") < 0, "losing")
             .when(F.col("momentum") == 0, "flat"))
    return out.withColumn("trend", trend).select(
        "category", "snapshot_date", "weighted_change", "momentum", "trend")


def category_market_share(pit: DataFrame) -> DataFrame:
    """Members, total cap and share of the day's total per category and day."""
    rows = pit.where(F.col("market_cap") > 0)
    totals = rows.groupBy("snapshot_date").agg(F.sum("market_cap").alias("_day_total"))
    per_cat = _category_rows(rows).groupBy("snapshot_date", "category").agg(
        F.count(F.lit(1)).alias("coins"), F.sum("market_cap").alias("category_cap"))
    return per_cat.join(totals, "snapshot_date").select(
        "snapshot_date", "category", "coins", "category_cap",
        (F.col("category_cap") / F.col("_day_total")).alias("share"))


def market_concentration(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top-1 and top-k cap shares and the Herfindahl index per day."""
    rows = fact.where(F.col("market_cap") > 0).select("snapshot_date", "coin_id", "market_cap")
    totals = rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum("market_cap").alias("total_cap"),
        F.max("market_cap").alias("_top1"),
        F.sum(F.col("market_cap") * F.col("market_cap")).alias("_sq"))
    ranked = rows.withColumn("_n", F.row_number().over(
        Window.partitionBy("snapshot_date").orderBy(F.col("market_cap").desc(), "coin_id")))
    topk = ranked.where(F.col("_n") <= k).groupBy("snapshot_date").agg(
        F.sum("market_cap").alias("_topk"))
    return totals.join(topk, "snapshot_date").select(
        "snapshot_date", F.col("assets").cast("bigint"), "total_cap",
        (F.col("_top1") / F.col("total_cap")).alias("top1_share"),
        (F.col("_topk") / F.col("total_cap")).alias("topk_share"),
        (F.col("_sq") / (F.col("total_cap") * F.col("total_cap"))).alias("hhi"))


def rolling_volatility(fact: DataFrame, days: int = 7, min_obs: int = 3) -> DataFrame:
    """Sample standard deviation of the coin's returns over ``days`` calendar days."""
    ret = with_log_return(fact)
    w = Window.partitionBy("coin_id").orderBy(_day_number()).rangeBetween(-(days - 1), 0)
    vol = F.when(F.count("log_return").over(w) >= min_obs, F.stddev_samp("log_return").over(w))
    return ret.select("coin_id", "snapshot_date", "log_return", vol.alias("volatility"))


def _zscore(value: str, w: Window, min_obs: int) -> Column:
    mean = F.avg(value).over(w)
    sd = F.stddev_samp(value).over(w)
    n = F.count(value).over(w)
    ok = F.col(value).isNotNull() & (n >= min_obs) & (sd != 0)
    return F.when(ok, (F.col(value) - mean) / sd)


def anomaly_flags(fact: DataFrame, days: int = 14, z: float = 3.0, min_obs: int = 5) -> DataFrame:
    """Asset-days whose return or volume z-score against the previous days exceeds ``z``."""
    ret = with_log_return(fact)
    w = Window.partitionBy("coin_id").orderBy(_day_number()).rangeBetween(-days, -1)
    scored = ret.select("coin_id", "snapshot_date",
                        _zscore("log_return", w, min_obs).alias("z_return"),
                        _zscore("total_volume", w, min_obs).alias("z_volume"))
    hit_r = F.coalesce(F.abs("z_return") > z, F.lit(False))
    hit_v = F.coalesce(F.abs("z_volume") > z, F.lit(False))
    kind = F.when(hit_r & hit_v, "both").when(hit_r, "return").when(hit_v, "volume")
    return scored.where(hit_r | hit_v).withColumn("kind", kind)


def supply_events(fact: DataFrame, history: DataFrame, min_pct: float = 0.0) -> DataFrame:
    """Circulating-supply increases/decreases and max-supply changes between versions."""
    prev = F.lag("circulating_supply").over(by_coin())
    supply = fact.select("coin_id", "snapshot_date", "circulating_supply",
                         prev.alias("_old"))
    moved = supply.where(F.col("_old").isNotNull() & F.col("circulating_supply").isNotNull()
                         & (F.col("_old") != F.col("circulating_supply")))
    big = (F.col("_old") == 0) | (
        F.abs(F.col("circulating_supply") / F.col("_old") - 1) * 100 > F.lit(min_pct))
    supply_out = moved.where(big).select(
        "coin_id", F.col("snapshot_date").alias("event_date"),
        F.when(F.col("circulating_supply") > F.col("_old"), "increase").otherwise("decrease").alias("kind"),
        F.col("_old").alias("old_value"), F.col("circulating_supply").alias("new_value"))
    by_version = Window.partitionBy("coin_id").orderBy("valid_from")
    caps = history.select("coin_id", "valid_from", "max_supply",
                          F.lag("max_supply").over(by_version).alias("_old"),
                          F.lag("valid_from").over(by_version).alias("_prev_from"))
    cap_out = caps.where(F.col("_prev_from").isNotNull()
                         & ~F.col("_old").eqNullSafe(F.col("max_supply"))).select(
        "coin_id", utc_date("valid_from").alias("event_date"), F.lit("cap_change").alias("kind"),
        F.col("_old").alias("old_value"), F.col("max_supply").alias("new_value"))
    return supply_out.unionByName(cap_out)


def daily_market_summary(fact: DataFrame) -> DataFrame:
    """Assets, total cap, total volume and median 24 h change per day."""
    return fact.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum("market_cap").alias("total_cap"),
        F.sum("total_volume").alias("total_volume"),
        F.median("price_change_pct_24h").alias("median_change"))


def market_breadth(fact: DataFrame) -> DataFrame:
    """Advancers, decliners, unchanged, no-data counts and the advance-decline ratio."""
    chg = F.col("price_change_pct_24h")
    counts = fact.groupBy("snapshot_date").agg(
        F.count_if(chg > 0).alias("advancers"), F.count_if(chg < 0).alias("decliners"),
        F.count_if(chg == 0).alias("unchanged"), F.count_if(chg.isNull()).alias("no_data"))
    ratio = F.when(F.col("decliners") != 0, F.col("advancers") / F.col("decliners"))
    return counts.withColumn("ad_ratio", ratio.cast("double"))


def rank_bucket_counts(fact: DataFrame) -> DataFrame:
    """Coins per day in each market-cap rank bucket."""
    return (fact.groupBy("snapshot_date", rank_bucket("market_cap_rank").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("coins")))


def rank_bucket_transitions(fact: DataFrame) -> DataFrame:
    """Per day, coins that moved between buckets since their row on the previous day."""
    b = rank_bucket("market_cap_rank")
    moved = fact.select(
        "snapshot_date", b.alias("to_bucket"),
        F.lag(b).over(by_coin()).alias("from_bucket"),
        F.lag("snapshot_date").over(by_coin()).alias("_prev"))
    return (moved.where((F.col("_prev") == F.date_sub("snapshot_date", 1))
                        & (F.col("from_bucket") != F.col("to_bucket")))
            .groupBy("snapshot_date", "from_bucket", "to_bucket")
            .agg(F.count(F.lit(1)).alias("moves")))


def listings_and_departures(fact: DataFrame) -> DataFrame:
    """Per day (but the first): coins entering, first seen and departing the fact."""
    rows = fact.select(
        "coin_id", "snapshot_date",
        F.lag("snapshot_date").over(by_coin()).alias("_prev"),
        F.lead("snapshot_date").over(by_coin()).alias("_next"))
    arrivals = rows.groupBy("snapshot_date").agg(
        F.count_if(F.col("_prev").isNull() | (F.col("_prev") != F.date_sub("snapshot_date", 1)))
        .alias("entered"),
        F.count_if(F.col("_prev").isNull()).alias("first_seen"))
    departures = (rows.where(F.col("_next").isNull() | (F.col("_next") != F.date_add("snapshot_date", 1)))
                  .groupBy(F.date_add("snapshot_date", 1).alias("snapshot_date"))
                  .agg(F.count(F.lit(1)).alias("departed")))
    first_day = fact.agg(F.min("snapshot_date").alias("_first"))
    out = arrivals.join(departures, "snapshot_date", "left").join(
        first_day, F.col("snapshot_date") > F.col("_first"), "left_semi")
    return out.select("snapshot_date", F.col("entered").cast("bigint"),
                      F.col("first_seen").cast("bigint"),
                      F.coalesce("departed", F.lit(0)).cast("bigint").alias("departed"))


def coverage_gaps(fact: DataFrame) -> DataFrame:
    """Per coin: span of days, days present, days missing and the longest gap."""
    gaps = fact.select("coin_id", "snapshot_date",
                       (F.datediff("snapshot_date", F.lag("snapshot_date").over(by_coin())) - 1)
                       .alias("_gap"))
    per = gaps.groupBy("coin_id").agg(
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"),
        F.count_distinct("snapshot_date").alias("days_present"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap"))
    missing = F.datediff("last_date", "first_date") + 1 - F.col("days_present")
    return per.select("coin_id", "first_date", "last_date",
                      F.col("days_present").cast("bigint"), missing.cast("bigint").alias("missing_days"),
                      F.greatest(F.col("longest_gap"), F.lit(0)).cast("bigint").alias("longest_gap"))


def drawdown_from_peak(fact: DataFrame) -> DataFrame:
    """Running peak price per coin and the drawdown from it."""
    rows = fact.where(F.col("price_usd") > 0)
    peak = F.max("price_usd").over(by_coin().rowsBetween(Window.unboundedPreceding, 0))
    out = rows.select("coin_id", "snapshot_date", "price_usd", peak.alias("peak"))
    return out.withColumn("drawdown", F.col("price_usd") / F.col("peak") - 1)


def weekly_rollup(fact: DataFrame) -> DataFrame:
    """Open, close, high, low, average volume and days per coin and ISO week."""
    priced = F.when(F.col("price_usd").isNotNull(), F.struct("snapshot_date", "price_usd"))
    return (fact.groupBy("coin_id", week_start("snapshot_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.min(priced).getField("price_usd").alias("open"),
        F.max(priced).getField("price_usd").alias("close"),
        F.max("price_usd").alias("high"), F.min("price_usd").alias("low"),
        F.avg("total_volume").alias("avg_volume")))


def monthly_returns(fact: DataFrame) -> DataFrame:
    """Simple return per coin and month from the previous month's last positive price."""
    closing = F.when(F.col("price_usd") > 0, F.struct("snapshot_date", "price_usd"))
    months = (fact.groupBy("coin_id", F.trunc("snapshot_date", "month").alias("month"))
              .agg(F.max(closing).getField("price_usd").alias("close"))
              .where(F.col("close").isNotNull()))
    w = Window.partitionBy("coin_id").orderBy("month")
    prev = months.select("coin_id", "month", "close",
                         F.lag("close").over(w).alias("_prev"), F.lag("month").over(w).alias("_pm"))
    return prev.where(F.col("_pm") == F.add_months("month", -1)).select(
        "coin_id", "month", "close", (F.col("close") / F.col("_prev") - 1).alias("month_return"))


def top_movers(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest and smallest 24 h changes per day among ranked coins."""
    rows = fact.where(F.col("market_cap_rank").isNotNull() & F.col("price_change_pct_24h").isNotNull())
    chg = F.col("price_change_pct_24h")

    def side(direction: str, order: Column) -> DataFrame:
        w = Window.partitionBy("snapshot_date").orderBy(order, F.col("coin_id"))
        return (rows.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
                .select("snapshot_date", F.lit(direction).alias("direction"),
                        F.col("position").cast("int"), "coin_id", chg.alias("change")))

    return side("gainer", chg.desc()).unionByName(side("loser", chg.asc()))


def supply_inflation(fact: DataFrame) -> DataFrame:
    """Annualized growth of circulating supply between a coin's first and last rows."""
    rows = fact.where(F.col("circulating_supply").isNotNull())
    ends = rows.groupBy("coin_id").agg(
        F.min(F.struct("snapshot_date", "circulating_supply")).alias("_f"),
        F.max(F.struct("snapshot_date", "circulating_supply")).alias("_l"))
    span = F.datediff("_l.snapshot_date", "_f.snapshot_date")
    first, last = F.col("_f.circulating_supply"), F.col("_l.circulating_supply")
    growth = F.when((span >= 30) & (first > 0), F.pow(last / first, F.lit(365.0) / span) - 1)
    return ends.select("coin_id", first.alias("first_supply"), last.alias("last_supply"),
                       span.cast("int").alias("span_days"), growth.alias("annual_growth"))


def approx_change_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of the 24 h change per day."""
    q = F.percentile_approx("price_change_pct_24h", [0.05, 0.5, 0.95], accuracy)
    per = (fact.where(F.col("price_change_pct_24h").isNotNull())
           .groupBy("snapshot_date").agg(q.alias("_q")))
    return per.select("snapshot_date", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p95"))


def pairwise_return_correlation(fact: DataFrame, n: int = 20, days: int = 30,
                                min_obs: int = 10) -> DataFrame:
    """Return correlation of every pair of the ``n`` largest assets over the last ``days``.

    The asset list is bounded by ``n`` (collected to build the pair list);
    returns are filtered to those assets and the window before the per-date
    self-join, so it emits at most ``n * (n - 1) / 2`` pairs per date.
    """
    spark = fact.sparkSession
    last = fact.agg(F.max("snapshot_date")).first()[0]
    schema = "coin_a string, coin_b string, obs bigint, corr double"
    if last is None:
        return spark.createDataFrame([], schema)
    top = [r[0] for r in (fact.where((F.col("snapshot_date") == F.lit(last))
                                     & F.col("market_cap").isNotNull())
                          .orderBy(F.col("market_cap").desc(), "coin_id")
                          .select("coin_id").limit(n).collect())]
    pairs = spark.createDataFrame(sorted(combinations(sorted(top), 2)), "coin_a string, coin_b string")
    rets = (with_log_return(fact.where(F.col("coin_id").isin(top)))
            .where((F.col("snapshot_date") >= F.date_sub(F.lit(last), days - 1))
                   & (F.col("snapshot_date") <= F.lit(last)) & F.col("log_return").isNotNull())
            .select("coin_id", "snapshot_date", "log_return"))
    a, b = rets.alias("a"), rets.alias("b")
    joined = a.join(b, (F.col("a.snapshot_date") == F.col("b.snapshot_date"))
                    & (F.col("a.coin_id") < F.col("b.coin_id")))
    stats = joined.groupBy(F.col("a.coin_id").alias("coin_a"), F.col("b.coin_id").alias("coin_b")).agg(
        F.count(F.lit(1)).alias("obs"),
        F.corr("a.log_return", "b.log_return").alias("_corr"),
        F.var_samp("a.log_return").alias("_va"), F.var_samp("b.log_return").alias("_vb"))
    out = pairs.join(stats, ["coin_a", "coin_b"], "left")
    corr = F.when((F.col("obs") >= min_obs) & (F.col("_va") > 0) & (F.col("_vb") > 0), F.col("_corr"))
    return out.select("coin_a", "coin_b", F.coalesce("obs", F.lit(0)).cast("bigint").alias("obs"),
                      corr.alias("corr"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; the tests compare each job with its statement.

DAILY_MARKET_SUMMARY_SQL = """
SELECT snapshot_date,
       count(*) AS assets,
       sum(market_cap) AS total_cap,
       sum(total_volume) AS total_volume,
       median(price_change_pct_24h) AS median_change
FROM market_daily
GROUP BY snapshot_date
"""

MARKET_BREADTH_SQL = """
SELECT snapshot_date,
       count(*) FILTER (WHERE price_change_pct_24h > 0) AS advancers,
       count(*) FILTER (WHERE price_change_pct_24h < 0) AS decliners,
       count(*) FILTER (WHERE price_change_pct_24h = 0) AS unchanged,
       count(*) FILTER (WHERE price_change_pct_24h IS NULL) AS no_data,
       CASE WHEN count(*) FILTER (WHERE price_change_pct_24h < 0) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE price_change_pct_24h > 0)::DOUBLE
                 / count(*) FILTER (WHERE price_change_pct_24h < 0) END AS ad_ratio
FROM market_daily
GROUP BY snapshot_date
"""

MARKET_CONCENTRATION_SQL = """
WITH pos AS (
    SELECT snapshot_date, coin_id, market_cap,
           row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap DESC, coin_id) AS n,
           sum(market_cap) OVER (PARTITION BY snapshot_date) AS total_cap
    FROM market_daily WHERE market_cap > 0)
SELECT snapshot_date, count(*) AS assets, any_value(total_cap) AS total_cap,
       max(market_cap) / any_value(total_cap) AS top1_share,
       sum(market_cap) FILTER (WHERE n <= 10) / any_value(total_cap) AS topk_share,
       sum((market_cap / total_cap) * (market_cap / total_cap)) AS hhi
FROM pos GROUP BY snapshot_date
"""

_RETURNS_CTE = """
WITH r AS (
    SELECT m.*,
           CASE WHEN p.price_usd > 0 AND m.price_usd > 0 THEN ln(m.price_usd / p.price_usd) END
               AS log_return
    FROM market_daily m
    LEFT JOIN market_daily p ON p.coin_id = m.coin_id AND p.snapshot_date = m.snapshot_date - 1)
"""

ROLLING_VOLATILITY_SQL = _RETURNS_CTE + """
SELECT coin_id, snapshot_date, log_return,
       CASE WHEN count(log_return) OVER w >= 3 THEN stddev_samp(log_return) OVER w END AS volatility
FROM r
WINDOW w AS (PARTITION BY coin_id ORDER BY snapshot_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

ANOMALY_FLAGS_SQL = _RETURNS_CTE + """
, z AS (
    SELECT coin_id, snapshot_date,
           CASE WHEN log_return IS NOT NULL AND count(log_return) OVER w >= 5
                     AND stddev_samp(log_return) OVER w <> 0
                THEN (log_return - avg(log_return) OVER w) / stddev_samp(log_return) OVER w END
               AS z_return,
           CASE WHEN total_volume IS NOT NULL AND count(total_volume) OVER w >= 5
                     AND stddev_samp(total_volume) OVER w <> 0
                THEN (total_volume - avg(total_volume) OVER w) / stddev_samp(total_volume) OVER w END
               AS z_volume
    FROM r
    WINDOW w AS (PARTITION BY coin_id ORDER BY snapshot_date
                 RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
SELECT coin_id, snapshot_date, z_return, z_volume,
       CASE WHEN abs(z_return) > 3 AND abs(z_volume) > 3 THEN 'both'
            WHEN abs(z_return) > 3 THEN 'return' ELSE 'volume' END AS kind
FROM z WHERE abs(z_return) > 3 OR abs(z_volume) > 3
"""

RANK_BUCKET_COUNTS_SQL = """
SELECT snapshot_date,
       CASE WHEN market_cap_rank IS NULL THEN 'Unranked' WHEN market_cap_rank <= 10 THEN 'Top 10'
            WHEN market_cap_rank <= 50 THEN 'Top 50' WHEN market_cap_rank <= 100 THEN 'Top 100'
            ELSE 'Other' END AS bucket,
       count(*) AS coins
FROM market_daily GROUP BY ALL
"""

RANK_BUCKET_TRANSITIONS_SQL = """
WITH b AS (
    SELECT coin_id, snapshot_date,
           CASE WHEN market_cap_rank IS NULL THEN 'Unranked' WHEN market_cap_rank <= 10 THEN 'Top 10'
                WHEN market_cap_rank <= 50 THEN 'Top 50' WHEN market_cap_rank <= 100 THEN 'Top 100'
                ELSE 'Other' END AS bucket
    FROM market_daily)
SELECT t.snapshot_date, f.bucket AS from_bucket, t.bucket AS to_bucket, count(*) AS moves
FROM b t JOIN b f ON f.coin_id = t.coin_id AND f.snapshot_date = t.snapshot_date - 1
WHERE f.bucket <> t.bucket
GROUP BY ALL
"""

LISTINGS_AND_DEPARTURES_SQL = """
WITH days AS (SELECT DISTINCT snapshot_date AS d FROM market_daily),
first_seen AS (SELECT coin_id, min(snapshot_date) AS d FROM market_daily GROUP BY coin_id)
SELECT d AS snapshot_date,
       (SELECT count(*) FROM market_daily m WHERE m.snapshot_date = d AND NOT EXISTS (
            SELECT 1 FROM market_daily p WHERE p.coin_id = m.coin_id AND p.snapshot_date = d - 1))
           AS entered,
       (SELECT count(*) FROM first_seen f WHERE f.d = days.d) AS first_seen,
       (SELECT count(*) FROM market_daily p WHERE p.snapshot_date = d - 1 AND NOT EXISTS (
            SELECT 1 FROM market_daily m WHERE m.coin_id = p.coin_id AND m.snapshot_date = d))
           AS departed
FROM days WHERE d > (SELECT min(d) FROM days)
"""

COVERAGE_GAPS_SQL = """
WITH g AS (
    SELECT coin_id, snapshot_date,
           snapshot_date - lag(snapshot_date) OVER (PARTITION BY coin_id ORDER BY snapshot_date) - 1
               AS gap
    FROM market_daily)
SELECT coin_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(DISTINCT snapshot_date) AS days_present,
       (max(snapshot_date) - min(snapshot_date) + 1) - count(DISTINCT snapshot_date) AS missing_days,
       coalesce(max(gap), 0)::BIGINT AS longest_gap
FROM g GROUP BY coin_id
"""

DRAWDOWN_FROM_PEAK_SQL = """
SELECT coin_id, snapshot_date, price_usd,
       max(price_usd) OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS peak,
       price_usd / max(price_usd) OVER (PARTITION BY coin_id ORDER BY snapshot_date) - 1 AS drawdown
FROM market_daily WHERE price_usd > 0
"""

WEEKLY_ROLLUP_SQL = """
SELECT coin_id, date_trunc('week', snapshot_date)::DATE AS week_start, count(*) AS days,
       arg_min(price_usd, snapshot_date) FILTER (WHERE price_usd IS NOT NULL) AS open,
       arg_max(price_usd, snapshot_date) FILTER (WHERE price_usd IS NOT NULL) AS close,
       max(price_usd) AS high, min(price_usd) AS low, avg(total_volume) AS avg_volume
FROM market_daily GROUP BY ALL
"""

MONTHLY_RETURNS_SQL = """
WITH c AS (
    SELECT coin_id, date_trunc('month', snapshot_date)::DATE AS month,
           arg_max(price_usd, snapshot_date) AS close
    FROM market_daily WHERE price_usd > 0 GROUP BY ALL)
SELECT c.coin_id, c.month, c.close, c.close / p.close - 1 AS month_return
FROM c JOIN c p ON p.coin_id = c.coin_id AND p.month = (c.month - INTERVAL 1 MONTH)::DATE
"""

TOP_MOVERS_SQL = """
WITH r AS (SELECT * FROM market_daily
           WHERE market_cap_rank IS NOT NULL AND price_change_pct_24h IS NOT NULL),
g AS (SELECT snapshot_date, 'gainer' AS direction,
             row_number() OVER (PARTITION BY snapshot_date ORDER BY price_change_pct_24h DESC, coin_id)
                 AS position, coin_id, price_change_pct_24h AS change FROM r),
l AS (SELECT snapshot_date, 'loser' AS direction,
             row_number() OVER (PARTITION BY snapshot_date ORDER BY price_change_pct_24h ASC, coin_id)
                 AS position, coin_id, price_change_pct_24h AS change FROM r)
SELECT snapshot_date, direction, position::INTEGER AS position, coin_id, change FROM g WHERE position <= 5
UNION ALL
SELECT snapshot_date, direction, position::INTEGER AS position, coin_id, change FROM l WHERE position <= 5
"""

SUPPLY_INFLATION_SQL = """
WITH e AS (
    SELECT coin_id, arg_min(circulating_supply, snapshot_date) AS first_supply,
           arg_max(circulating_supply, snapshot_date) AS last_supply,
           (max(snapshot_date) - min(snapshot_date))::INTEGER AS span_days
    FROM market_daily WHERE circulating_supply IS NOT NULL GROUP BY coin_id)
SELECT coin_id, first_supply, last_supply, span_days,
       CASE WHEN span_days >= 30 AND first_supply > 0
            THEN pow(last_supply / first_supply, 365.0 / span_days) - 1 END AS annual_growth
FROM e
"""

SUPPLY_EVENTS_SQL = """
WITH s AS (
    SELECT coin_id, snapshot_date, circulating_supply AS new_value,
           lag(circulating_supply) OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS old_value
    FROM market_daily),
v AS (
    SELECT coin_id, valid_from, max_supply AS new_value,
           lag(max_supply) OVER (PARTITION BY coin_id ORDER BY valid_from) AS old_value,
           lag(valid_from) OVER (PARTITION BY coin_id ORDER BY valid_from) AS prev_from
    FROM coin_versions)
SELECT coin_id, snapshot_date AS event_date,
       CASE WHEN new_value > old_value THEN 'increase' ELSE 'decrease' END AS kind,
       old_value, new_value
FROM s
WHERE old_value IS NOT NULL AND new_value IS NOT NULL AND old_value <> new_value
  AND (old_value = 0 OR abs(new_value / old_value - 1) * 100 > 0)
UNION ALL
SELECT coin_id, (valid_from AT TIME ZONE 'UTC')::DATE AS event_date, 'cap_change' AS kind,
       old_value, new_value
FROM v WHERE prev_from IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

_PIT_CTE = """
WITH pit AS (
    SELECT f.*, m.v.symbol AS symbol, m.v.name AS name, m.v.categories AS categories,
           m.v.market_cap_rank_bucket AS market_cap_rank_bucket
    FROM market_daily f
    LEFT JOIN (
        SELECT f2.coin_id, f2.snapshot_date, arg_max(v2, v2.valid_from) AS v
        FROM market_daily f2 JOIN coin_versions v2
          ON v2.coin_id = f2.coin_id
         AND v2.valid_from < (f2.snapshot_date + 1)::TIMESTAMP AT TIME ZONE 'UTC'
         AND (v2.valid_to IS NULL OR v2.valid_to >= (f2.snapshot_date + 1)::TIMESTAMP AT TIME ZONE 'UTC')
        GROUP BY ALL) m ON m.coin_id = f.coin_id AND m.snapshot_date = f.snapshot_date)
"""

POINT_IN_TIME_JOIN_SQL = _PIT_CTE + """
SELECT coin_id, snapshot_date, price_usd, market_cap, total_volume, price_change_pct_24h,
       market_cap_rank, circulating_supply, last_updated, symbol, name, categories,
       market_cap_rank_bucket
FROM pit
"""

CATEGORY_MARKET_SHARE_SQL = _PIT_CTE + """
, rows AS (SELECT * FROM pit WHERE market_cap > 0),
totals AS (SELECT snapshot_date, sum(market_cap) AS day_total FROM rows GROUP BY ALL),
cats AS (SELECT DISTINCT coin_id, snapshot_date, market_cap, unnest(categories) AS category FROM rows)
SELECT c.snapshot_date, c.category, count(*) AS coins, sum(c.market_cap) AS category_cap,
       sum(c.market_cap) / any_value(t.day_total) AS share
FROM cats c JOIN totals t USING (snapshot_date)
GROUP BY c.snapshot_date, c.category
"""

CATEGORY_MOMENTUM_SQL = _PIT_CTE + """
, cats AS (SELECT DISTINCT coin_id, snapshot_date, market_cap, price_change_pct_24h,
                  unnest(categories) AS category
           FROM pit WHERE market_cap > 0 AND price_change_pct_24h IS NOT NULL),
w AS (SELECT category, snapshot_date,
             sum(market_cap * price_change_pct_24h) / sum(market_cap) AS weighted_change
      FROM cats GROUP BY ALL),
m AS (SELECT a.category, a.snapshot_date, a.weighted_change,
             (SELECT avg(b.weighted_change) FROM w b WHERE b.category = a.category
                AND b.snapshot_date BETWEEN a.snapshot_date - 6 AND a.snapshot_date)
           - (SELECT avg(b.weighted_change) FROM w b WHERE b.category = a.category
                AND b.snapshot_date BETWEEN a.snapshot_date - 13 AND a.snapshot_date - 7) AS momentum
      FROM w a)
SELECT category, snapshot_date, weighted_change, momentum,
       CASE WHEN momentum > 0 THEN 'gaining' WHEN momentum < 0 THEN 'losing'
            WHEN momentum = 0 THEN 'flat' END AS trend
FROM m
"""
