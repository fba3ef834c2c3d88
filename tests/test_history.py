"""Type-2 history: single runs, one-job rebuild against replay, publishing, resumable replay."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quotehouse.operators.history import (apply_snapshot_run, carry_history, history_as_of, point_in_time_join,
                                          publish, rebuild_history)
from quotehouse.sources.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA

from compare import assert_same

SOURCE_SCHEMA = ("coin_id string, symbol string, name string, categories array<string>, "
                 "max_supply double, last_updated timestamp, market_cap_rank bigint, "
                 "market_cap_rank_bucket string")

T1, T2, T3 = (dt.datetime(2024, 1, d, 2, tzinfo=dt.timezone.utc) for d in (1, 2, 3))


def _row(coin, rank=5, bucket="Top 10", cats=("x",), max_supply=None, symbol=None):
    return (coin, symbol or coin.upper(), f"{coin} coin", list(cats) if cats is not None else None,
            max_supply, None, rank, bucket)


def _empty_history(spark):
    return spark.createDataFrame([], HISTORY_SCHEMA)


def _replay(spark, runs):
    history = _empty_history(spark)
    for ts, rows in runs:
        history = apply_snapshot_run(history, spark.createDataFrame(rows, SOURCE_SCHEMA), ts)
    return history


# Three runs over four made-up coins: a changes bucket (rank 11 at t3), b leaves
# and returns, c gains a max supply, d reorders its categories and then leaves.
GOLDEN_RUNS = [
    (T1, [_row("a", 5, "Top 10"), _row("b"), _row("c", max_supply=None), _row("d", cats=("x", "y"))]),
    (T2, [_row("a", 6, "Top 10"), _row("c", max_supply=None), _row("d", cats=("y", "x"))]),
    (T3, [_row("a", 11, "Top 50"), _row("b"), _row("c", max_supply=100.0)]),
]


def test_golden_three_runs(spark):
    history = _replay(spark, GOLDEN_RUNS).collect()
    assert len(history) == 8
    assert sum(r["valid_to"] is None for r in history) == 3
    by_coin = {}
    for r in history:
        by_coin.setdefault(r["coin_id"], []).append(r)
    a = sorted(by_coin["a"], key=lambda r: r["valid_from"])
    assert a[0]["market_cap_rank"] == 5 and a[0]["market_cap_rank_bucket"] == "Top 10"
    assert a[1]["market_cap_rank_bucket"] == "Top 50"
    spans = {c: sorted((r["valid_from"].day, r["valid_to"].day if r["valid_to"] else None)
                       for r in rows) for c, rows in by_coin.items()}
    assert spans == {"a": [(1, 3), (3, None)], "b": [(1, 2), (3, None)],
                     "c": [(1, 3), (3, None)], "d": [(1, 2), (2, 3)]}


def test_rerun_with_same_source_changes_nothing(spark):
    once = _replay(spark, GOLDEN_RUNS[:1])
    src = spark.createDataFrame(GOLDEN_RUNS[0][1], SOURCE_SCHEMA)
    twice = apply_snapshot_run(once, src, T2)
    assert_same(twice.collect(), once.collect())


def test_rebuild_equals_replay_on_made_up_runs(spark):
    runs = spark.createDataFrame([(i, ts) for i, (ts, _) in enumerate(GOLDEN_RUNS)],
                                 "run_idx int, run_ts timestamp")
    snaps = spark.createDataFrame(
        [(i, *row) for i, (_, rows) in enumerate(GOLDEN_RUNS) for row in rows],
        "run_idx int, " + SOURCE_SCHEMA)
    rebuilt = rebuild_history(snaps, runs).select(*HISTORY_COLUMNS)
    assert_same(rebuilt.collect(), _replay(spark, GOLDEN_RUNS).collect())


def test_publish_status(spark):
    history = _replay(spark, GOLDEN_RUNS)
    statuses = {(r["coin_id"], r["valid_to"] is None, r["status"]) for r in publish(history).collect()}
    assert all((status == "active") == is_open for _, is_open, status in statuses)


def test_many_runs_in_one_job_equal_one_run_after_the_other(spark):
    """Made-up coins that change, leave and return; some begin with several open versions."""
    random.seed(3)
    start = dt.datetime(2024, 1, 1, 2, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(days=i) for i in range(1, 9)]

    def row(coin):
        return _row(coin, random.randint(1, 3), random.choice(["Top 10", "Top 50"]), random.choice([None, ("x",)]),
                    random.choice([None, 1.0]))

    coins = [f"coin{i}" for i in range(30)]
    stored = spark.createDataFrame(
        [(*row(c), start - dt.timedelta(days=k), None) for i, c in enumerate(coins) for k in range(i % 4)],
        f"{SOURCE_SCHEMA}, valid_from timestamp, valid_to timestamp").select(*HISTORY_COLUMNS)
    batches = [[row(c) for c in coins if random.random() < 0.6] for _ in times]
    runs = spark.createDataFrame([*enumerate(times)], "run_idx int, run_ts timestamp")
    snapshots = spark.createDataFrame([(*r, i) for i, batch in enumerate(batches) for r in batch],
                                      f"{SOURCE_SCHEMA}, run_idx int")
    carried = carry_history(stored, snapshots, runs).checkpoint()
    history = stored
    for at, batch in zip(times, batches, strict=True):
        history = apply_snapshot_run(history, spark.createDataFrame(batch, SOURCE_SCHEMA), at).checkpoint()
        assert_same(history_as_of(carried, F.lit(at)).collect(), history.collect())


def test_version_at_the_end_of_a_day(spark):
    """Versions that overlap, nest, begin together, are empty or belong to no coin."""
    random.seed(3)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def moment():
        return start + dt.timedelta(hours=12 * random.randint(0, 24))

    versions = [(random.choice(["a", "b", "c", None]), f"s{i}", None, None, None, moment(),
                 random.choice([moment(), moment(), moment(), None]), None, None) for i in range(60)]
    days = [(coin, (start + dt.timedelta(days=d)).date(), float(d))
            for coin in ("a", "b", "c", "unknown", None) for d in range(-1, 14)]
    days += [days[3], ("a", None, 0.0)]
    history = spark.createDataFrame(versions, "coin_id string, symbol string, name string, categories array<string>, "
                                    "max_supply double, valid_from timestamp, valid_to timestamp, "
                                    "market_cap_rank bigint, market_cap_rank_bucket string")
    fact = spark.createDataFrame(days, "coin_id string, snapshot_date date, price_usd double")

    def symbol(coin, day):
        end = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1) if day else None
        return max(((v[5], v[1]) for v in versions if coin and day and v[0] == coin and v[5] < end
                    and (v[6] is None or v[6] >= end)), default=(None, None))[1]

    got = point_in_time_join(fact, history).select("coin_id", "snapshot_date", "price_usd", "symbol").collect()
    assert_same(got, [(*row, symbol(*row[:2])) for row in days])
    assert point_in_time_join(fact, history.limit(0)).where("symbol IS NULL").count() == len(days)
