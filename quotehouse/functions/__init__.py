"""Column-level helpers: every function here returns a ``Column``.

They are plain Spark SQL expressions, so they stay inside whole-stage codegen
and never cross into Python.
"""

from quotehouse.functions.columns import (
    RANK_BUCKETS,
    day_start,
    iso_instant,
    log_return,
    rank_bucket,
    run_time,
    strict_double,
    strict_whole,
    utc_date,
    version_status,
)

__all__ = [
    "RANK_BUCKETS",
    "day_start",
    "iso_instant",
    "log_return",
    "rank_bucket",
    "run_time",
    "strict_double",
    "strict_whole",
    "utc_date",
    "version_status",
]
