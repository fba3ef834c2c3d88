"""Bodies that only look like JSON objects, tables without rows, and fields that change."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from quotehouse.functions.columns import iso_instant, strict_double, strict_whole
from quotehouse.plans import jobs

# Bodies made up for these tests, most of them deliberately broken.
BODIES = {'{"id":"a"}': True, ' {"id":"a"}\n': True, "": False, " ": False, '{"id":"a"} xyz': False,
          "{'id':'a'}": False, '{"id":"a"}{"id":"b"}': False, '{"id":"a"},{"id":"b"}': False,
          '["a"]': False, "5": False, "null": False, '{"id":"a"': False, "{}": True}


def test_numbers_and_instants_are_taken_literally(spark):
    values = ["12.5", "12.5\n", "9223372036854775807", "9223372036854775808", "7.0", "2024", "12:30:00",
              "2024-05-01T10:00:00Z", "2024-05-01T10:00:00.5+02:00"]
    got = [tuple(r) for r in spark.createDataFrame([(v,) for v in values], "v string").select(
        strict_double("v"), strict_whole("v"), F.unix_micros(iso_instant("v"))).collect()]
    assert [g[0] for g in got[:2]] == [12.5, None]
    assert [g[1] for g in got] == [None, None, 2**63 - 1, None, 7, 2024, None, None, None]
    assert [g[2] is not None for g in got] == [False] * 7 + [True] * 2


@pytest.fixture(scope="module")
def copied(spark, odd, tmp_path_factory):
    """Writes the small tables to a new folder, some of them changed or emptied."""
    def copy(**changes) -> str:
        folder = str(tmp_path_factory.mktemp("tables"))
        for name in ("pulls", "market_rows", "coin_docs", "market_daily", "coin_versions"):
            table = spark.read.parquet(f"{odd}/{name}.parquet")
            changes.get(name, lambda t: t)(table).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return copy


def test_jobs_on_empty_tables(spark, copied):
    nothing_landed = copied(pulls=lambda t: t.limit(0), market_rows=lambda t: t.limit(0),
                            coin_docs=lambda t: t.limit(0))
    assert jobs.merge_upsert(spark, nothing_landed).count() == 0
    stored = spark.read.parquet(f"{nothing_landed}/coin_versions.parquet")
    assert jobs.history_replay_daily(spark, nothing_landed).count() == stored.count()
    no_fact = copied(market_daily=lambda t: t.limit(0))
    staged = jobs.stg_markets(spark, no_fact).count()
    assert jobs.fct_market_daily_incremental(spark, no_fact).count() == staged > 0
    assert jobs.fact_backfill(spark, no_fact).count() == 0


def test_newest_day_does_not_depend_on_the_process_time_zone(sf0001, tmp_path):
    code = ("from quotehouse.session import build_session; from quotehouse.plans import history_runs as h;"
            f"s = build_session('local[1]'); t = s.read.parquet('{sf0001}/coin_versions.parquet');"
            "print('DAY', h._newest_day(t))")
    days = {next(line for line in subprocess.run(
        [sys.executable, "-c", code], env=os.environ | {"TZ": zone, "PYTHONPATH": os.getcwd()},
        capture_output=True, text=True, timeout=300).stdout.splitlines() if line.startswith("DAY"))
        for zone in ("UTC", "America/New_York")}
    assert len(days) == 1
