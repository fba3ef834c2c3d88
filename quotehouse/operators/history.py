"""Type-2 asset history: snapshot runs, one-job rebuild, publishing and checks.

A version is ``[valid_from, valid_to)``; ``valid_to`` is null while open. A run
at time ``R`` with a source (one row per coin) does, per coin's open version:

* absent from the source      -> close it at ``R``;
* present, a checked column differs (null-safe) -> close at ``R`` and open the
  source row from ``R``;
* present and unchanged       -> nothing (unchecked columns keep old values);
* a source coin without an open version -> open it from ``R``.

Only open versions take part in the join; closed history passes through.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.columns import MICROS_PER_DAY, version_status
from quotehouse.operators.staging import EmptyBatchError
from quotehouse.sources.schemas import CHECKED_COLUMNS, ENRICHED_COLUMNS, HISTORY_COLUMNS

TOP_BUCKETS = ["Top 10", "Top 50", "Top 100"]
FAR_FUTURE = dt.datetime(9999, 12, 31)
#: End of an open version among ends in microseconds.
_OPEN = 2**63 - 1


def any_checked_differs(left: str, right: str, columns: list[str] = CHECKED_COLUMNS) -> Column:
    """True when any checked column differs between two aliases, null-safe."""
    diffs = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]
    return reduce(lambda a, b: a | b, diffs)


def validate_source(source: DataFrame) -> None:
    """Fail a run whose source is empty or repeats (or lacks) a coin id."""
    stats = source.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("coin_id").alias("coins"),
        F.count("coin_id").alias("keyed"),
    ).first()
    if stats["rows"] == 0:
        raise EmptyBatchError("snapshot source is empty")
    if stats["coins"] != stats["rows"] or stats["keyed"] != stats["rows"]:
        raise EmptyBatchError("snapshot source repeats or lacks a coin_id")


def apply_snapshot_run(history: DataFrame, source: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The whole history after one run at ``run_ts`` with ``source``.

    ``source`` has the enriched columns, one row per coin (see
    ``validate_source``). When a coin has several open versions, the one with
    the greatest ``valid_from`` is the one the run compares; the others pass.
    """
    r = F.lit(run_ts).cast("timestamp")
    newest_open = Window.partitionBy("coin_id").orderBy(F.col("valid_from").desc())
    open_rows = history.where(F.col("valid_to").isNull())
    flagged = open_rows.withColumn("_n", F.row_number().over(newest_open))
    current = flagged.where(F.col("_n") == 1).drop("_n")
    passing = history.where(F.col("valid_to").isNotNull()).unionByName(
        flagged.where(F.col("_n") > 1).drop("_n"))

    h = current.alias("h")
    s = source.select(*ENRICHED_COLUMNS).alias("s")
    joined = h.join(s, F.col("h.coin_id") == F.col("s.coin_id"), "full_outer")
    in_h = F.col("h.coin_id").isNotNull()
    in_s = F.col("s.coin_id").isNotNull()
    changed = in_h & in_s & any_checked_differs("h", "s")

    kept = joined.where(in_h).select(
        *[F.col(f"h.{c}").alias(c) for c in HISTORY_COLUMNS if c != "valid_to"],
        F.when(~in_s | changed, r).otherwise(F.col("h.valid_to")).alias("valid_to"),
    )
    opened = joined.where(in_s & (~in_h | changed)).select(
        *[F.col(f"s.{c}").alias(c) for c in ENRICHED_COLUMNS],
        r.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    return passing.select(*HISTORY_COLUMNS).unionByName(kept).unionByName(opened)


def rebuild_history(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Whole history from per-run sources in one job, equal to replaying the runs.

    ``runs``: ``(run_idx, run_ts)`` for the valid runs, ``run_idx`` dense from 0
    in time order; ``snapshots``: the enriched columns plus ``run_idx``, one
    row per coin and run. A version starts where the coin's row differs from
    its row in the previous run, or the coin was absent from it; it ends at the
    run after its last run, or stays open.
    """
    return _versions(snapshots.withColumn("valid_from", F.lit(None).cast("timestamp")), runs)


def carry_history(open_versions: DataFrame, snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """What becomes of the ``open_versions`` in all ``runs``, and the versions these open.

    One job for any number of runs, equal to ``apply_snapshot_run`` for each of them in turn.
    ``snapshots`` and ``runs`` are as for ``rebuild_history``. An open version counts as the
    coin's row before the first run. Coins with several open versions, which interrupted runs
    leave behind, are few and taken run by run on their own.
    """
    several = (open_versions.groupBy("coin_id").agg(F.count("*").alias("n")).where("n > 1")
               .select("coin_id"))
    seeds = open_versions.join(several, "coin_id", "left_anti").select(
        *ENRICHED_COLUMNS, F.lit(-1).alias("run_idx"), "valid_from")
    later = snapshots.join(several, "coin_id", "left_anti").select(
        *ENRICHED_COLUMNS, "run_idx", F.lit(None).cast("timestamp").alias("valid_from"))
    return _versions(seeds.unionByName(later), runs).unionByName(_carry_several(
        open_versions.join(several, "coin_id", "left_semi"), snapshots.join(several, "coin_id", "left_semi"), runs))


def _carry_several(open_versions: DataFrame, snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """``carry_history`` for coins whose older open versions come back into play.

    A run compares the newest open version only; when that closes, the one before it is next.
    """
    times = [(r["run_idx"], r["run_ts"]) for r in
             runs.select("run_idx", F.unix_micros("run_ts").alias("run_ts")).orderBy("run_idx").collect()]

    def carry(versions: pa.Table, sources: pa.Table) -> pa.Table:
        still_open = sorted(versions.to_pylist(), key=lambda v: v["valid_from"])
        by_run, closed = {s.pop("run_idx"): s for s in sources.to_pylist()}, []
        for run, at in times:
            source, current = by_run.get(run), still_open[-1] if still_open else None
            if source and current and all(source[c] == current[c] for c in CHECKED_COLUMNS):
                continue
            if current:
                closed.append(still_open.pop() | {"valid_to": at})
            if source:
                still_open.append(source | {"valid_from": at, "valid_to": None})
        return pa.Table.from_pylist(closed + still_open, versions.schema)

    in_micros = [F.unix_micros(c).alias(c) for c in ("valid_from", "valid_to")]
    versions = open_versions.select(*ENRICHED_COLUMNS, *in_micros)
    sources = snapshots.select(*ENRICHED_COLUMNS, "run_idx")
    carried = versions.groupBy("coin_id").cogroup(sources.groupBy("coin_id")).applyInArrow(carry, versions.schema)
    return carried.select(*ENRICHED_COLUMNS, *[F.timestamp_micros(c).alias(c) for c in ("valid_from", "valid_to")]
                          ).select(*HISTORY_COLUMNS)


def _versions(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Versions from rows per coin and run; a row that has a ``valid_from`` keeps it."""
    by_coin = Window.partitionBy("coin_id").orderBy("run_idx")
    prev = snapshots.select(
        "*",
        F.lag("run_idx").over(by_coin).alias("_prev_idx"),
        *[F.lag(c).over(by_coin).alias(f"_prev_{c}") for c in CHECKED_COLUMNS],
    )
    differs = reduce(lambda a, b: a | b,
                     [~F.col(c).eqNullSafe(F.col(f"_prev_{c}")) for c in CHECKED_COLUMNS])
    starts = prev.withColumn(
        "_start",
        (F.col("_prev_idx").isNull() | (F.col("_prev_idx") != F.col("run_idx") - 1) | differs)
        .cast("int"))
    numbered = starts.withColumn(
        "_version", F.sum("_start").over(by_coin.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy("coin_id", "_version").agg(
        F.min(F.struct("run_idx", "valid_from", *[F.col(c) for c in ENRICHED_COLUMNS if c != "coin_id"]))
        .alias("first"),
        F.max("run_idx").alias("_last_idx"),
    )
    run_start = runs.select(F.col("run_idx").alias("_start_idx"), F.col("run_ts").alias("_start_ts"))
    run_end = runs.select((F.col("run_idx") - 1).alias("_last_idx"), F.col("run_ts").alias("valid_to"))
    out = (versions
           .join(run_start, F.col("first.run_idx") == F.col("_start_idx"), "left")
           .join(run_end, "_last_idx", "left"))
    return out.select(
        "coin_id",
        *[F.col("first").getField(c).alias(c) for c in ENRICHED_COLUMNS if c != "coin_id"],
        F.coalesce("first.valid_from", "_start_ts").alias("valid_from"), "valid_to",
    ).select(*HISTORY_COLUMNS)


def history_as_of(history: DataFrame, run_ts: Column) -> DataFrame:
    """The history as the run at ``run_ts`` left it; later runs only ever close and add versions."""
    return history.where(F.col("valid_from") <= run_ts).withColumn(
        "valid_to", F.when(F.col("valid_to") <= run_ts, F.col("valid_to")))


def publish(history: DataFrame) -> DataFrame:
    """Every version with its status; the exact rank and ``last_updated`` dropped."""
    return history.select(
        "coin_id", "symbol", "name", "categories", "max_supply", "market_cap_rank_bucket",
        version_status("valid_to").alias("status"), "valid_from", "valid_to")


def current_versions(history: DataFrame) -> DataFrame:
    """One row per coin with an open version: the open one with the greatest ``valid_from``."""
    latest = F.max(F.struct("valid_from", "symbol", "name", "categories", "max_supply",
                            "market_cap_rank_bucket")).alias("v")
    grouped = history.where(F.col("valid_to").isNull()).groupBy("coin_id").agg(latest)
    return grouped.select(
        "coin_id", "v.symbol", "v.name", "v.categories", "v.max_supply",
        "v.market_cap_rank_bucket", "v.valid_from")


def integrity_problems(history: DataFrame) -> DataFrame:
    """``(coin_id, problem, versions)`` for every broken type-2 rule.

    Overlaps are found with one ordered pass per coin (running maximum of the
    ends seen so far, and the next start) instead of comparing all pairs.
    """
    end = F.coalesce(F.col("valid_to"), F.lit(FAR_FUTURE).cast("timestamp"))
    nonempty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    by_coin = Window.partitionBy("coin_id").orderBy("valid_from", "_end")
    ranged = history.where(nonempty).select(
        "coin_id", "valid_from", end.alias("_end"))
    swept = ranged.select(
        "coin_id",
        ((F.col("valid_from") < F.max("_end").over(
            by_coin.rowsBetween(Window.unboundedPreceding, -1)))
         | (F.lead("valid_from").over(by_coin) < F.col("_end"))).alias("_hit"),
    )
    overlap = (swept.where(F.col("_hit")).groupBy("coin_id")
               .agg(F.count(F.lit(1)).alias("versions"))
               .select("coin_id", F.lit("overlap").alias("problem"), "versions"))
    many_open = (history.where(F.col("valid_to").isNull()).groupBy("coin_id")
                 .agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)
                 .select("coin_id", F.lit("many_open").alias("problem"), "versions"))
    empty = (history.where(F.col("valid_to") <= F.col("valid_from")).groupBy("coin_id")
             .agg(F.count(F.lit(1)).alias("versions"))
             .select("coin_id", F.lit("empty_range").alias("problem"), "versions"))
    same_start = (history.groupBy("coin_id", "valid_from").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= 2).groupBy("coin_id").agg(F.sum("n").alias("versions"))
                  .select("coin_id", F.lit("same_start").alias("problem"), "versions"))
    return (many_open.unionByName(overlap).unionByName(empty).unionByName(same_start)
            .select("coin_id", "problem", F.col("versions").cast("bigint")))


def repair_versions(history: DataFrame) -> DataFrame:
    """The history with at most one version of an asset in force at any time.

    Versions that were never in force are left out, and a version ends at the latest where
    the asset's next one begins. ``was_valid_to`` keeps the stored end beside the repaired one.
    """
    in_force = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    following = F.lead("valid_from").over(Window.partitionBy("coin_id").orderBy("valid_from"))
    return in_force.select(*HISTORY_COLUMNS, F.col("valid_to").alias("was_valid_to")).withColumn(
        "valid_to", F.least("valid_to", following))  # nulls do not count


def repaired_versions(history: DataFrame, repaired: DataFrame) -> DataFrame:
    """``coin_id``, ``valid_from``, ``valid_to`` and ``repair`` of the versions changed or left out."""
    changed = repaired.where(~F.col("valid_to").eqNullSafe(F.col("was_valid_to"))).select(
        "coin_id", "valid_from", F.col("was_valid_to").alias("valid_to"), F.lit("ended earlier").alias("repair"))
    left_out = history.where("valid_to <= valid_from").select(
        "coin_id", "valid_from", "valid_to", F.lit("left out").alias("repair"))
    return changed.unionByName(left_out)


def dimension_churn(history: DataFrame, as_of: dt.datetime | None = None, days: int = 14) -> DataFrame:
    """Recent changes per checked column among coins whose open version is top-100."""
    spark = history.sparkSession
    if as_of is None:
        as_of = history.agg(F.max("valid_from")).first()[0]
    labels = spark.createDataFrame([(c,) for c in CHECKED_COLUMNS], "column_name string")
    if as_of is None:
        return labels.select("column_name", F.lit(0).cast("bigint").alias("changes"),
                             F.lit(0).cast("bigint").alias("coins"))
    top = (history.where(F.col("valid_to").isNull()
                         & F.col("market_cap_rank_bucket").isin(TOP_BUCKETS))
           .select("coin_id").distinct())
    hi = F.lit(as_of).cast("timestamp")
    lo = F.timestamp_micros(F.unix_micros(hi) - F.lit(int(days) * 86_400_000_000))
    recent = (history.join(top, "coin_id", "left_semi")
              .where((F.col("valid_from") > lo) & (F.col("valid_from") <= hi)).alias("v"))
    pred = history.alias("p")
    pairs = recent.join(pred, (F.col("v.coin_id") == F.col("p.coin_id"))
                        & (F.col("p.valid_to") == F.col("v.valid_from")))
    flags = pairs.select(
        F.col("v.coin_id").alias("coin_id"), F.col("v.valid_from").alias("valid_from"),
        F.array(*[F.when(~F.col(f"v.{c}").eqNullSafe(F.col(f"p.{c}")), F.lit(c))
                  for c in CHECKED_COLUMNS]).alias("_changed"))
    changes = (flags.select("coin_id", "valid_from", F.explode("_changed").alias("column_name"))
               .where(F.col("column_name").isNotNull())
               .groupBy("column_name")
               .agg(F.count_distinct("coin_id", "valid_from").alias("changes"),
                    F.count_distinct("coin_id").alias("coins")))
    return labels.join(changes, "column_name", "left").select(
        "column_name",
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
        F.coalesce("coins", F.lit(0)).cast("bigint").alias("coins"))


def _in_force_from(history: DataFrame) -> DataFrame:
    """``coin_id``, ``at`` and ``version``: what is in force from ``at`` on, until ``version.until``.

    Times are microseconds. There is an entry for every start of a version, and one where a
    version ends before another that began earlier, which is then in force again.
    """
    versions = history.select(
        "coin_id", F.unix_micros("valid_from").alias("at"), F.struct(
            F.unix_micros("valid_from").alias("since"), "symbol", "name", "categories", "market_cap_rank_bucket",
            F.coalesce(F.unix_micros("valid_to"), F.lit(_OPEN)).alias("until")).alias("version")).where(
        F.col("coin_id").isNotNull() & (F.col("at") < F.col("version.until")))
    before = Window.partitionBy("coin_id").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    outlived = (versions.withColumn("longest", F.max("version.until").over(before))
                .where(F.col("longest") > F.col("version.until"))
                .select("coin_id", F.col("version.until").alias("end")).distinct())
    again = (outlived.join(versions, "coin_id")
             .where((F.col("at") <= F.col("end")) & (F.col("version.until") > F.col("end")))
             .groupBy("coin_id", F.col("end").alias("at")).agg(F.max("version").alias("version")))
    return versions.unionByName(again)


def point_in_time_join(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact row with the version in force at the end of its day.

    A version ``[valid_from, valid_to)`` is in force at the end of day ``d``
    (instant ``E = d + 1`` at midnight UTC) when ``valid_from < E <= valid_to``;
    of several, the one that began last counts. Versions and fact rows of a coin
    are put in one order of time, and the last version is carried forward to the
    rows after it: one shuffle, whatever the length of the versions.
    """
    day_end = (F.unix_date("snapshot_date").cast("long") + 1) * MICROS_PER_DAY
    changes = _in_force_from(history).select(
        "coin_id", F.col("at").alias("_at"), F.struct("at", "version").alias("_change"))
    # A version that begins at the very end of a day comes after that day's rows, which have no change.
    so_far = (Window.partitionBy("coin_id").orderBy("_at", F.col("_change.at").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = fact.withColumns({"_at": day_end, "_is_row": F.lit(True)})
    carried = (rows.unionByName(changes, allowMissingColumns=True)
               .withColumn("_last", F.max("_change").over(so_far).getField("version")).where("_is_row"))
    in_force = F.when(F.col("_at") <= F.col("_last.until"), F.col("_last"))
    return carried.withColumn("_last", in_force).select(
        *fact.columns, "_last.symbol", "_last.name", "_last.categories", "_last.market_cap_rank_bucket")


def symbol_collisions(current: DataFrame) -> DataFrame:
    """Symbol forms (trimmed, lower-cased) shared by two or more open coins."""
    form = F.lower(F.regexp_replace("symbol", r"(?U)^\s+|\s+$", ""))
    grouped = (current.where(F.col("symbol").isNotNull())
               .select(form.alias("symbol"), "coin_id")
               .groupBy("symbol")
               .agg(F.count_distinct("coin_id").alias("coins"),
                    F.array_sort(F.collect_set("coin_id")).alias("coin_ids")))
    return grouped.where(F.col("coins") >= 2).select(
        "symbol", F.col("coins").cast("bigint"), "coin_ids")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; the tests compare each job with its statement.

DIM_COIN_PUBLISH_SQL = """
SELECT coin_id, symbol, name, categories, max_supply, market_cap_rank_bucket,
       CASE WHEN valid_to IS NULL THEN 'active' ELSE 'inactive' END AS status,
       valid_from, valid_to
FROM coin_versions
"""

DIM_COIN_CURRENT_SQL = """
SELECT coin_id, symbol, name, categories, max_supply, market_cap_rank_bucket, valid_from
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY valid_from DESC) AS n
      FROM coin_versions WHERE valid_to IS NULL)
WHERE n = 1
"""

HISTORY_INTEGRITY_CHECK_SQL = """
WITH v AS (SELECT row_number() OVER () AS k, * FROM coin_versions),
pairs AS (
    SELECT a.coin_id, a.k AS ka, b.k AS kb FROM v a JOIN v b
      ON a.coin_id = b.coin_id AND a.k <> b.k
     AND (a.valid_to IS NULL OR a.valid_to > a.valid_from)
     AND (b.valid_to IS NULL OR b.valid_to > b.valid_from)
     AND a.valid_from < coalesce(b.valid_to, 'infinity'::TIMESTAMPTZ)
     AND b.valid_from < coalesce(a.valid_to, 'infinity'::TIMESTAMPTZ))
SELECT coin_id, 'many_open' AS problem, count(*) AS versions FROM coin_versions
WHERE valid_to IS NULL GROUP BY coin_id HAVING count(*) >= 2
UNION ALL
SELECT coin_id, 'overlap', count(DISTINCT ka) FROM pairs GROUP BY coin_id
UNION ALL
SELECT coin_id, 'empty_range', count(*) FROM coin_versions WHERE valid_to <= valid_from GROUP BY coin_id
UNION ALL
SELECT coin_id, 'same_start', sum(n)::BIGINT FROM (
    SELECT coin_id, valid_from, count(*) AS n FROM coin_versions GROUP BY ALL HAVING count(*) >= 2)
GROUP BY coin_id
"""

SYMBOL_COLLISIONS_SQL = """
WITH cur AS (
    SELECT coin_id, symbol FROM (
        SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY valid_from DESC) AS n
        FROM coin_versions WHERE valid_to IS NULL) WHERE n = 1 AND symbol IS NOT NULL)
SELECT lower(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
       count(DISTINCT coin_id) AS coins, list_sort(list(DISTINCT coin_id)) AS coin_ids
FROM cur GROUP BY 1 HAVING count(DISTINCT coin_id) >= 2
"""

DIMENSION_CHURN_SQL = """
WITH cutoff AS (SELECT max(valid_from) AS t FROM coin_versions),
top AS (SELECT DISTINCT coin_id FROM coin_versions
        WHERE valid_to IS NULL AND market_cap_rank_bucket IN ('Top 10', 'Top 50', 'Top 100')),
recent AS (SELECT v.* FROM coin_versions v, cutoff
           WHERE v.coin_id IN (SELECT coin_id FROM top)
             AND epoch_us(v.valid_from) > epoch_us(cutoff.t) - 14 * 86400000000
             AND v.valid_from <= cutoff.t),
ch AS (
    SELECT r.coin_id, r.valid_from, c.column_name
    FROM recent r JOIN coin_versions p ON p.coin_id = r.coin_id AND p.valid_to = r.valid_from,
         (VALUES ('symbol'), ('name'), ('categories'), ('max_supply'), ('market_cap_rank_bucket'))
             c(column_name)
    WHERE (c.column_name = 'symbol' AND r.symbol IS DISTINCT FROM p.symbol)
       OR (c.column_name = 'name' AND r.name IS DISTINCT FROM p.name)
       OR (c.column_name = 'categories' AND r.categories IS DISTINCT FROM p.categories)
       OR (c.column_name = 'max_supply' AND r.max_supply IS DISTINCT FROM p.max_supply)
       OR (c.column_name = 'market_cap_rank_bucket'
           AND r.market_cap_rank_bucket IS DISTINCT FROM p.market_cap_rank_bucket))
SELECT c.column_name,
       count(DISTINCT CASE WHEN ch.coin_id IS NOT NULL THEN (ch.coin_id, ch.valid_from) END) AS changes,
       count(DISTINCT ch.coin_id) AS coins
FROM (VALUES ('symbol'), ('name'), ('categories'), ('max_supply'), ('market_cap_rank_bucket'))
         c(column_name)
LEFT JOIN ch USING (column_name)
GROUP BY c.column_name
"""

HISTORY_REPAIR_SQL = """
WITH in_force AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY coin_id ORDER BY valid_from) AS following
    FROM coin_versions WHERE valid_to IS NULL OR valid_to > valid_from)
SELECT coin_id, symbol, name, categories, max_supply, last_updated, market_cap_rank,
       market_cap_rank_bucket, valid_from,
       CASE WHEN following IS NOT NULL AND (valid_to IS NULL OR valid_to > following)
            THEN following ELSE valid_to END AS valid_to
FROM in_force
"""
