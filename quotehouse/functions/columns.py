"""Scalar column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Rank buckets of the asset dimension: label and the largest rank it holds,
# checked in this order; a null rank is 'Unranked', anything larger 'Other'.
RANK_BUCKETS = [("Top 10", 10), ("Top 50", 50), ("Top 100", 100)]
UNRANKED = "Unranked"
OTHER = "Other"

# A plain decimal number written as text: sign, digits, optional fraction and
# optional exponent. 'NaN', 'Infinity', '1d' and booleans do not match.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A whole ISO-8601 instant: date, time and, optionally, fraction and zone.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_bucket(rank: Column | str) -> Column:
    """Market-cap rank bucket; the first matching bound wins."""
    rank = _col(rank)
    expr = F.when(rank.isNull(), F.lit(UNRANKED))
    for label, bound in RANK_BUCKETS:
        expr = expr.when(rank <= bound, F.lit(label))
    return expr.otherwise(F.lit(OTHER))


def version_status(valid_to: Column | str) -> Column:
    """'active' for an open version, 'inactive' once it has an end."""
    return F.when(_col(valid_to).isNull(), "active").otherwise("inactive")


def strict_double(raw: Column | str) -> Column:
    """Double from the raw JSON text of a value, or null when it is not a plain number.

    ``raw`` is the field as captured by ``from_json`` into a string column: a
    JSON number arrives as its digits, a JSON string as its content, anything
    else (booleans, objects, lists) as JSON text that the pattern rejects.
    """
    raw = _col(raw)
    return F.when(raw.rlike(PLAIN_NUMBER), raw.try_cast("double"))


def strict_whole(raw: Column | str) -> Column:
    """Bigint from a whole-valued plain number (7, 7.0, '7'), else null.

    Digits alone are taken exactly, up to the largest bigint.
    """
    value = strict_double(raw)
    return F.when(value.isNotNull(), F.coalesce(_col(raw).try_cast("bigint"), F.when(
        (value == F.floor(value)) & (F.abs(value) < F.lit(float(1 << 63))), value.cast("bigint"))))


def rejected(raw: Column | str, parsed: Column) -> Column:
    """True when a value is present and non-null but failed its type rule."""
    return _col(raw).isNotNull() & parsed.isNull()


def iso_instant(text: Column | str) -> Column:
    """ISO-8601 text (with its zone, e.g. a trailing 'Z') as a timestamp.

    Anything else is null, also what Spark would take for a year or a time of today.
    """
    return F.when(_col(text).rlike(ISO_INSTANT), _col(text).try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def day_start(day: Column | str, hours: int = 0) -> Column:
    """Timestamp of midnight UTC (plus ``hours``) starting a date."""
    micros = (F.unix_date(_col(day)).cast("bigint") * F.lit(MICROS_PER_DAY)
              + F.lit(hours * MICROS_PER_HOUR))
    return F.timestamp_micros(micros)


def run_time(day: Column | str, hour: int = 2) -> Column:
    """The snapshot run time of a label date: that day at ``hour``:00 UTC."""
    return day_start(day, hour)


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("bigint"))


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week holding ``day``."""
    day = _col(day)
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def label_date(label: Column | str) -> Column:
    """An ISO 'YYYY-MM-DD' label as a date."""
    return _col(label).try_cast("date")


def log_return(price: Column, prev_price: Column, day: Column, prev_day: Column) -> Column:
    """ln(price / previous price) when the previous row is the previous calendar day
    and both prices are positive; null otherwise."""
    ok = (prev_day == F.date_sub(day, 1)) & (price > 0) & (prev_price > 0)
    return F.when(ok, F.ln(price / prev_price))
