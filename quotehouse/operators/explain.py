"""Why the desk's figures moved: market moves by cause, and figures restated by late corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.columns import day_start
from quotehouse.operators.analytics import _PIT_CTE
from quotehouse.sources.market import LANDED_MARKET_ROWS_SQL

#: Hour (UTC) of the day after a label at which the desk gets that day's figures.
SHOWN_HOUR = 26


def market_move_attribution(pit: DataFrame, days: DataFrame) -> DataFrame:
    """Each day's change in market cap by price, supply, and assets that joined or left.

    ``pit`` holds the fact rows with their categories, ``days`` every ``snapshot_date`` of the
    fact. A day counts if the day before it has rows, too. There is one row for the whole
    market and one for each category with members on either day; an asset that changes its
    category leaves the one and joins the other. A coin's two days meet in one row before its
    groups are exploded, so only partial sums of the groups are shuffled after that.
    """
    names = F.array_compact(F.array_distinct(F.coalesce("categories", F.array().cast("array<string>"))))
    groups = F.concat(
        F.array(F.struct(F.lit("market").alias("scope"), F.lit("market").alias("subject"))),
        F.transform(names, lambda name: F.struct(F.lit("category").alias("scope"), name.alias("subject"))))
    member = F.struct(F.col("market_cap").alias("cap"), F.col("circulating_supply").alias("supply"),
                      groups.alias("groups"))
    rows = pit.where(F.col("market_cap") > 0).select("coin_id", "snapshot_date", member.alias("now"))
    empty = F.lit(None).cast(rows.schema["now"].dataType)
    both = (rows.withColumn("before", empty)
            .unionByName(rows.select("coin_id", F.date_add("snapshot_date", 1).alias("snapshot_date"),
                                     F.col("now").alias("before"), empty.alias("now")))
            .groupBy("coin_id", "snapshot_date")
            .agg(F.first("before", ignorenulls=True).alias("before"), F.first("now", ignorenulls=True).alias("now")))

    dates = days.select("snapshot_date").distinct()
    compared = dates.join(dates.select(F.date_add("snapshot_date", 1).alias("snapshot_date")), "snapshot_date")
    none = F.array().cast(rows.schema["now"].dataType["groups"].dataType)
    old, new = F.coalesce("before.groups", none), F.coalesce("now.groups", none)
    members = (both.join(compared, "snapshot_date", "left_semi")
               .select("snapshot_date", "before", "now", F.explode(F.array_union(old, new)).alias("group"))
               .select("snapshot_date", "group.*",
                       F.when(F.array_contains(old, F.col("group")), F.col("before.cap")).alias("cap0"),
                       F.when(F.array_contains(new, F.col("group")), F.col("now.cap")).alias("cap1"),
                       F.col("before.supply").alias("supply0"), F.col("now.supply").alias("supply1")))
    stayed = F.col("cap0").isNotNull() & F.col("cap1").isNotNull()
    by_supply = F.when((F.col("supply0") > 0) & (F.col("supply1") > 0),
                       F.col("cap0") * (F.col("supply1") / F.col("supply0") - 1)).otherwise(0.0)

    def total(value: Column, condition: Column | None = None) -> Column:
        return F.coalesce(F.sum(value if condition is None else F.when(condition, value)), F.lit(0.0))

    return members.groupBy("snapshot_date", "scope", "subject").agg(
        total(F.col("cap0")).alias("cap_before"), total(F.col("cap1")).alias("cap_after"),
        total(F.col("cap1"), F.col("cap0").isNull()).alias("joined"),
        total(F.col("cap0"), F.col("cap1").isNull()).alias("departed"),
        total(by_supply, stayed).alias("supply_effect"),
        total(F.col("cap1") - F.col("cap0") - by_supply, stayed).alias("price_effect"))


def restated_figures(rows: DataFrame) -> DataFrame:
    """Daily figures that differ from those the desk was shown, because of later pulls.

    ``rows`` are the loadable market rows with the start of their pull. One pass keeps two
    winners per asset and date: over all pulls, and over those before the figures were given
    out at 02:00 UTC of the next day. Differences within a billionth of the figure don't count.
    """
    winner = F.struct("started_at", "pull_id", "last_updated", "body", "market_cap", "total_volume",
                      "price_change_percentage_24h")
    in_time = F.col("started_at") < day_start("snapshot_date", SHOWN_HOUR)
    merged = rows.where("id IS NOT NULL").groupBy("id", "snapshot_date").agg(
        F.max(F.when(in_time, winner)).alias("shown"), F.max(winner).alias("current"))

    def figures(side: str) -> Column:
        cap = F.col(f"{side}.market_cap")
        ranked = F.when(cap > 0, cap)
        return F.struct(
            F.count(side).cast("double").alias("assets"), F.sum(cap).alias("total_cap"),
            F.sum(f"{side}.total_volume").alias("total_volume"),
            F.median(f"{side}.price_change_percentage_24h").alias("median_change"),
            (F.sum(ranked * ranked) / (F.sum(ranked) * F.sum(ranked))).alias("hhi")).alias(side)

    names = ["assets", "total_cap", "total_volume", "median_change", "hhi"]
    daily = merged.groupBy("snapshot_date").agg(figures("shown"), figures("current"))
    pairs = F.array(*[F.struct(F.lit(name).alias("figure"), F.col(f"shown.{name}").alias("shown"),
                               F.col(f"current.{name}").alias("current")) for name in names])
    apart = F.abs(F.col("shown") - F.col("current")) > 1e-9 * F.greatest(F.abs("shown"), F.abs("current"))
    return (daily.select("snapshot_date", F.explode(pairs).alias("f")).select("snapshot_date", "f.*")
            .where((F.col("shown").isNull() != F.col("current").isNull()) | apart))


# Reference SQL (DuckDB, tables registered as views under their names) for the jobs above.

MARKET_MOVE_ATTRIBUTION_SQL = _PIT_CTE + """
, sized AS (SELECT * FROM pit WHERE market_cap > 0),
grouped AS (
    SELECT coin_id, snapshot_date AS d, market_cap AS cap, circulating_supply AS s,
           'market' AS scope, 'market' AS subject FROM sized
    UNION ALL
    SELECT * FROM (SELECT DISTINCT coin_id, snapshot_date, market_cap, circulating_supply, 'category',
                          unnest(categories) AS subject FROM sized) WHERE subject IS NOT NULL),
moves AS (
    SELECT coalesce(a.d, b.d + 1) AS d, coalesce(a.scope, b.scope) AS scope,
           coalesce(a.subject, b.subject) AS subject, b.cap AS cap0, a.cap AS cap1,
           CASE WHEN a.s > 0 AND b.s > 0 THEN b.cap * (a.s / b.s - 1) ELSE 0 END AS by_supply
    FROM grouped a FULL JOIN grouped b
      ON a.coin_id = b.coin_id AND a.d = b.d + 1 AND a.scope = b.scope AND a.subject = b.subject)
SELECT d AS snapshot_date, scope, subject, coalesce(sum(cap0), 0) AS cap_before,
       coalesce(sum(cap1), 0) AS cap_after,
       coalesce(sum(cap1) FILTER (WHERE cap0 IS NULL), 0) AS joined,
       coalesce(sum(cap0) FILTER (WHERE cap1 IS NULL), 0) AS departed,
       coalesce(sum(by_supply) FILTER (WHERE cap0 IS NOT NULL AND cap1 IS NOT NULL), 0) AS supply_effect,
       coalesce(sum(cap1 - cap0 - by_supply), 0) AS price_effect
FROM moves
WHERE d IN (SELECT snapshot_date FROM market_daily) AND d - 1 IN (SELECT snapshot_date FROM market_daily)
GROUP BY ALL
"""

_FIGURES_SQL = """
    SELECT snapshot_date, unnest([
        {'figure': 'assets', 'value': count(*)::DOUBLE}, {'figure': 'total_cap', 'value': sum(market_cap)},
        {'figure': 'total_volume', 'value': sum(total_volume)},
        {'figure': 'median_change', 'value': median(price_change_percentage_24h)},
        {'figure': 'hhi', 'value': sum(market_cap * market_cap) FILTER (WHERE market_cap > 0)
                                   / (sum(market_cap) FILTER (WHERE market_cap > 0)) ** 2}], recursive := true)
    FROM (SELECT DISTINCT ON (id, snapshot_date) * FROM loadable WHERE %s
          ORDER BY id, snapshot_date, started_at DESC, pull_id DESC, last_updated DESC NULLS LAST, body DESC)
    GROUP BY snapshot_date"""

RESTATED_FIGURES_SQL = LANDED_MARKET_ROWS_SQL + f"""
, current_figures AS ({_FIGURES_SQL % "true"}),
shown_figures AS ({_FIGURES_SQL % "started_at < (snapshot_date + 1)::TIMESTAMP AT TIME ZONE 'UTC' + INTERVAL 2 HOUR"})""" + """
SELECT * FROM (
    SELECT c.snapshot_date, c.figure,
           CASE WHEN c.figure = 'assets' THEN coalesce(s.value, 0) ELSE s.value END AS shown, c.value AS current
    FROM current_figures c LEFT JOIN shown_figures s USING (snapshot_date, figure))
WHERE (shown IS NULL) <> (current IS NULL)
   OR abs(shown - current) > 1e-9 * greatest(abs(shown), abs(current))
"""
