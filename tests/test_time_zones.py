"""Results do not depend on the session time zone: all day and hour arithmetic is UTC."""

from __future__ import annotations

import pytest

from quotehouse.plans import jobs

from compare import normalize

JOBS = [jobs.label_drift_audit, jobs.supply_events, jobs.point_in_time_join,
        jobs.intraday_price_bars, jobs.dimension_churn]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_other_session_time_zones(spark, sf0001, job):
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(normalize(job(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
