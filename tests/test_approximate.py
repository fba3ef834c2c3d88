"""Approximate jobs against brute-force exact answers, within their stated error."""

from __future__ import annotations

import math

from quotehouse.plans import jobs

from compare import duck_rows


def test_change_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r["snapshot_date"]: r for r in jobs.approx_change_quantiles(spark, sf001).collect()}
    values = {}
    for day, change in duck_rows(sf001, "SELECT snapshot_date, price_change_pct_24h FROM market_daily "
                                        "WHERE price_change_pct_24h IS NOT NULL"):
        values.setdefault(day, []).append(change)
    assert set(got) == set(values)
    for day, vals in values.items():
        vals.sort()
        n = len(vals)
        slack = math.ceil(0.01 * n)
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[day][col]]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack


def test_distinct_assets_within_five_percent(spark, sf001):
    got = {r["snapshot_date"]: r["assets"] for r in jobs.approx_distinct_assets(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in jobs.merge_upsert(spark, sf001).groupBy("snapshot_date").count().collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
