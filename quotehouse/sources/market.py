"""Parsing of landed market-list rows under the declared market schema.

One landed row holds one market-list object as JSON text. ``parse_market_rows``
turns every row (copies included) into typed columns plus validation flags:

* ``is_object`` - the body is a JSON object (a cut-off body is not);
* ``id_ok`` - ``id`` is a non-null JSON string;
* ``bad_columns`` - the checked numeric columns whose value is present, not
  null, and breaks its frozen type (see ``strict_double``/``strict_whole``);
* ``ok`` - all three hold, so the row may be loaded.

Everything is one ``from_json`` per row, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quotehouse.functions.columns import (
    iso_instant,
    label_date,
    rejected,
    strict_double,
    strict_whole,
)
from quotehouse.sources.schemas import (
    JSON_OPTIONS,
    MARKET_DOUBLE_FIELDS,
    MARKET_RANK_FIELD,
    ROI_SCHEMA,
    market_body_schema,
)

# Columns of the typed market scan, in order.
SCAN_COLUMNS = [
    "pull_id", "page", "position", "snapshot_date", "id", "symbol", "name",
    "current_price", "market_cap", "market_cap_rank", "total_volume",
    "circulating_supply", "total_supply", "max_supply",
    "price_change_percentage_24h", "roi_times", "roi_currency",
    "roi_percentage", "last_updated", "ok",
]


def json_text(variant: Column) -> Column:
    """A variant holding a JSON string as that exact text; null for any other value."""
    return F.when(F.schema_of_variant(variant) == F.lit("STRING"),
                  F.variant_get(variant, "$", "string"))


def parse_once(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` as column ``name`` so that it is evaluated once per row.

    The value goes through a one-element ``explode`` (a Generate node). Without
    it the optimizer pushes later filters below the projection and substitutes
    the parse into every reference, parsing the same JSON many times per row.
    Row count is unchanged: the array always holds exactly one element.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def parse_objects(df: DataFrame, name: str, schema: StructType) -> DataFrame:
    """Add the JSON object in ``body`` as ``name``; null if the body is anything else.

    The body is read as the only element of a list. Text after the object, a second
    object or no object at all then break the list, which reading the object alone
    would not notice.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), ArrayType(schema), JSON_OPTIONS)
    return (parse_once(df, "_listed", listed)
            .withColumn(name, F.when(F.size("_listed") == 1, F.get("_listed", F.lit(0))))
            .drop("_listed"))


def parse_market_rows(rows: DataFrame) -> DataFrame:
    """Typed view of landed market rows; keeps every landed column as well.

    ``snapshot_date`` becomes a date (the label); ``label`` keeps the text.
    """
    parsed = parse_objects(rows, "_j", market_body_schema())

    def j(name: str) -> Column:
        return F.col("_j").getField(name)

    doubles = {name: strict_double(j(name)) for name in MARKET_DOUBLE_FIELDS}
    rank = strict_whole(j(MARKET_RANK_FIELD))
    bad = [F.when(rejected(j(name), doubles[name]), F.lit(name)) for name in MARKET_DOUBLE_FIELDS]
    bad.append(F.when(rejected(j(MARKET_RANK_FIELD), rank), F.lit(MARKET_RANK_FIELD)))
    bad_columns = F.array_compact(F.array(*bad))

    # A body that is not a JSON object parses to all-null fields, so the typed
    # columns need no extra guard; leaving them unconditional lets Spark
    # evaluate each shared subexpression once per row.
    roi = F.from_json(j("roi"), ROI_SCHEMA)
    is_object = F.col("_j").isNotNull()
    ident = json_text(j("id"))
    id_ok = is_object & ident.isNotNull()

    cols = [F.col(c) for c in rows.columns if c != "snapshot_date"]
    cols += [
        F.col("snapshot_date").alias("label"),
        label_date(F.col("snapshot_date")).alias("snapshot_date"),
        ident.alias("id"),
        json_text(j("symbol")).alias("symbol"),
        json_text(j("name")).alias("name"),
    ]
    cols += [v.alias(k) for k, v in doubles.items()]
    cols += [
        rank.alias("market_cap_rank"),
        strict_double(roi.getField("times")).alias("roi_times"),
        json_text(roi.getField("currency")).alias("roi_currency"),
        strict_double(roi.getField("percentage")).alias("roi_percentage"),
        iso_instant(j("last_updated")).alias("last_updated"),
        j("tags").alias("tags"),
        j("price_change_percentage_1h_in_currency").alias("change_1h_raw"),
        is_object.alias("is_object"),
        id_ok.alias("id_ok"),
        bad_columns.alias("bad_columns"),
        (id_ok & (F.size(bad_columns) == 0)).alias("ok"),
    ]
    return parsed.select(*cols)


def market_snapshot_scan(rows: DataFrame) -> DataFrame:
    """Every landed market row as typed columns (repeats stay), with ``ok``."""
    return parse_market_rows(rows).select(*SCAN_COLUMNS)


# Reference SQL (DuckDB, tables registered as views under their names).
# ``LANDED_MARKET_ROWS_SQL`` types every landed row the same way as
# ``parse_market_rows`` and marks the loadable pulls; queries over the landing
# build on it.

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT')"
_PLAIN = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _sql_double(doc: str, key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (f"CASE WHEN json_type({doc}, {path}) IN {_NUMBER_TYPES} "
            f"THEN json_extract({doc}, {path})::DOUBLE "
            f"WHEN json_type({doc}, {path}) = 'VARCHAR' "
            f"AND regexp_full_match(json_extract_string({doc}, {path}), {_PLAIN}) "
            f"THEN json_extract_string({doc}, {path})::DOUBLE END")


def _sql_present(doc: str, key: str) -> str:
    path = f"'$.\"{key}\"'"
    return f"coalesce(json_type({doc}, {path}) NOT IN ('NULL'), false)"


def _sql_text(doc: str, key: str) -> str:
    path = f"'$.\"{key}\"'"
    return f"CASE WHEN json_type({doc}, {path}) = 'VARCHAR' THEN json_extract_string({doc}, {path}) END"


def _landed_sql() -> str:
    doubles = ",\n           ".join(f"{_sql_double('b', k)} AS {k}" for k in MARKET_DOUBLE_FIELDS)
    rank_raw = _sql_double("b", MARKET_RANK_FIELD)
    bad = " + ".join(
        f"({_sql_present('b', k)} AND {_sql_double('b', k)} IS NULL)::INT"
        for k in MARKET_DOUBLE_FIELDS)
    bad_rank = (f"({_sql_present('b', MARKET_RANK_FIELD)} AND "
                f"(({rank_raw}) IS NULL OR ({rank_raw}) <> floor({rank_raw})))::INT")
    return f"""
WITH typed AS (
    SELECT pull_id, page, position, landed_at, snapshot_date AS label,
           snapshot_date::DATE AS snapshot_date, body,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS b
    FROM market_rows),
scan AS (
    SELECT pull_id, page, position, landed_at, label, snapshot_date, body, b,
           b IS NOT NULL AS is_object,
           {_sql_text('b', 'id')} AS id, {_sql_text('b', 'symbol')} AS symbol,
           {_sql_text('b', 'name')} AS name,
           {doubles},
           CASE WHEN ({rank_raw}) = floor({rank_raw}) THEN ({rank_raw})::BIGINT END AS market_cap_rank,
           {_sql_double("json_extract(b, '$.roi')", 'times')} AS roi_times,
           {_sql_text("json_extract(b, '$.roi')", 'currency')} AS roi_currency,
           {_sql_double("json_extract(b, '$.roi')", 'percentage')} AS roi_percentage,
           TRY_CAST(json_extract_string(b, '$.last_updated') AS TIMESTAMPTZ) AS last_updated,
           CASE WHEN b IS NULL THEN NULL ELSE {bad} + {bad_rank} END AS bad_values
    FROM typed),
judged AS (
    SELECT *, is_object AND id IS NOT NULL AND bad_values = 0 AS ok FROM scan),
outcomes AS (
    SELECT p.pull_id, p.started_at, p.mode, p.snapshot_date::DATE AS label_date,
           CASE WHEN p.finished_at IS NULL THEN 'crashed'
                WHEN p.http_status = 429 OR coalesce(c.n, 0) = 0 THEN 'empty'
                WHEN c.bad > 0 THEN 'rejected' ELSE 'loaded' END AS outcome,
           coalesce(c.n, 0) AS rows_landed
    FROM pulls p
    LEFT JOIN (SELECT pull_id, count(*) AS n, count(*) FILTER (WHERE NOT ok) AS bad
               FROM judged GROUP BY pull_id) c USING (pull_id)
    WHERE p.resource = 'coins_markets'),
loadable AS (
    SELECT j.*, o.started_at FROM judged j JOIN outcomes o USING (pull_id)
    WHERE o.outcome = 'loaded'),
raw AS (
    SELECT id, snapshot_date,
           arg_max_null(pull_id, (started_at, pull_id, last_updated, body)) AS pull_id,
           arg_max_null(current_price, (started_at, pull_id, last_updated, body)) AS current_price,
           arg_max_null(market_cap, (started_at, pull_id, last_updated, body)) AS market_cap,
           arg_max_null(market_cap_rank, (started_at, pull_id, last_updated, body)) AS market_cap_rank,
           arg_max_null(total_volume, (started_at, pull_id, last_updated, body)) AS total_volume,
           arg_max_null(circulating_supply, (started_at, pull_id, last_updated, body)) AS circulating_supply,
           arg_max_null(price_change_percentage_24h, (started_at, pull_id, last_updated, body))
               AS price_change_percentage_24h,
           arg_max_null(last_updated, (started_at, pull_id, last_updated, body)) AS last_updated,
           arg_max_null(landed_at, (started_at, pull_id, last_updated, body)) AS landed_at
    FROM loadable GROUP BY id, snapshot_date)
"""


LANDED_MARKET_ROWS_SQL = _landed_sql()

MARKET_SNAPSHOT_SCAN_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT pull_id, page, position, snapshot_date, id, symbol, name, current_price, market_cap,
       market_cap_rank, total_volume, circulating_supply, total_supply, max_supply,
       price_change_percentage_24h, roi_times, roi_currency, roi_percentage, last_updated, ok
FROM judged
"""

MERGE_UPSERT_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT id, snapshot_date, pull_id, current_price, market_cap, market_cap_rank, total_volume,
       circulating_supply, price_change_percentage_24h, last_updated
FROM raw
"""

STG_MARKETS_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT id AS coin_id, snapshot_date, current_price AS price_usd, market_cap, total_volume,
       price_change_percentage_24h AS price_change_pct_24h, market_cap_rank, circulating_supply,
       last_updated
FROM raw
"""

ROWS_PER_SNAPSHOT_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT snapshot_date, count(*) AS row_count FROM raw GROUP BY snapshot_date
"""

TOTAL_ROWS_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT 'raw_markets' AS table_name, count(*) AS row_count FROM raw
UNION ALL SELECT 'market_daily', count(*) FROM market_daily
"""

MAX_SNAPSHOT_DATE_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT 'raw_markets' AS table_name, max(snapshot_date) AS max_date FROM raw
UNION ALL SELECT 'market_daily', max(snapshot_date) FROM market_daily
"""

TOP_N_UNIVERSE_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT snapshot_date, id, market_cap, position::INTEGER AS position FROM (
    SELECT snapshot_date, id, market_cap,
           row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap DESC NULLS LAST, id)
               AS position
    FROM raw) WHERE position <= 250
"""

LATEST_QUOTES_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT id, arg_max_null(last_updated, k) AS last_updated, arg_max_null(pull_id, k) AS pull_id,
       arg_max_null(current_price, k) AS current_price, arg_max_null(market_cap, k) AS market_cap,
       arg_max_null(market_cap_rank, k) AS market_cap_rank,
       arg_max_null(price_change_percentage_24h, k) AS price_change_percentage_24h
FROM (SELECT *, (last_updated, pull_id, page, position) AS k FROM loadable
      WHERE ok AND last_updated IS NOT NULL)
GROUP BY id
"""

STALE_QUOTES_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT id, snapshot_date, last_updated,
       (epoch_us(landed_at) - epoch_us(last_updated)) / 3600000000.0 AS lag_hours
FROM raw
WHERE last_updated IS NOT NULL AND epoch_us(landed_at) - epoch_us(last_updated) > 24 * 3600000000
"""

KEY_CONFLICTS_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT id, snapshot_date, count(DISTINCT pull_id) AS pulls,
       count(DISTINCT current_price) + max((current_price IS NULL)::INT) AS prices,
       count(DISTINCT market_cap_rank) + max((market_cap_rank IS NULL)::INT) AS ranks
FROM loadable GROUP BY id, snapshot_date
HAVING count(DISTINCT current_price) + max((current_price IS NULL)::INT) >= 2
    OR count(DISTINCT market_cap_rank) + max((market_cap_rank IS NULL)::INT) >= 2
"""

INTRADAY_PRICE_BARS_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT id, time_bucket(INTERVAL 1 HOUR, last_updated) AS hour_start,
       arg_min_null(current_price, (last_updated, pull_id, page, position)) AS open,
       max(current_price) AS high, min(current_price) AS low,
       arg_max_null(current_price, (last_updated, pull_id, page, position)) AS close,
       count(*) AS quotes
FROM (SELECT DISTINCT ON (pull_id, page, position) * FROM loadable
      WHERE ok AND current_price IS NOT NULL AND last_updated IS NOT NULL)
GROUP BY ALL
"""

TYPE_CONTRACT_CHECK_SQL = LANDED_MARKET_ROWS_SQL.replace(
    "CASE WHEN b IS NULL THEN NULL ELSE", "CASE WHEN b IS NULL THEN NULL ELSE") + """
, per_column AS (
    SELECT t.pull_id, f.column_name
    FROM typed t, (SELECT unnest([""" + ", ".join(
        f"'{k}'" for k in MARKET_DOUBLE_FIELDS + [MARKET_RANK_FIELD]) + """]) AS column_name) f
    WHERE t.b IS NOT NULL AND coalesce(json_type(t.b, '$."' || f.column_name || '"') <> 'NULL', false)
      AND CASE WHEN f.column_name = 'market_cap_rank' THEN
               NOT coalesce(
                   (json_type(t.b, '$.market_cap_rank') IN """ + _NUMBER_TYPES + """
                    AND json_extract(t.b, '$.market_cap_rank')::DOUBLE
                        = floor(json_extract(t.b, '$.market_cap_rank')::DOUBLE))
                   OR (json_type(t.b, '$.market_cap_rank') = 'VARCHAR'
                       AND regexp_full_match(json_extract_string(t.b, '$.market_cap_rank'), """ + _PLAIN + """)
                       AND json_extract_string(t.b, '$.market_cap_rank')::DOUBLE
                           = floor(json_extract_string(t.b, '$.market_cap_rank')::DOUBLE)), false)
          ELSE NOT coalesce(
                   json_type(t.b, '$."' || f.column_name || '"') IN """ + _NUMBER_TYPES + """
                   OR (json_type(t.b, '$."' || f.column_name || '"') = 'VARCHAR'
                       AND regexp_full_match(json_extract_string(t.b, '$."' || f.column_name || '"'), """ + _PLAIN + """)),
                   false) END
    UNION ALL
    SELECT pull_id, 'body' FROM typed WHERE b IS NULL)
SELECT pull_id, column_name, count(*) AS bad_values FROM per_column GROUP BY ALL
"""

MARKET_REVISIONS_SQL = LANDED_MARKET_ROWS_SQL + """
, per_pull AS (
    SELECT DISTINCT ON (id, snapshot_date, pull_id) id, snapshot_date, pull_id, started_at,
           current_price, market_cap, market_cap_rank, total_volume
    FROM loadable ORDER BY id, snapshot_date, pull_id, last_updated DESC NULLS LAST, body DESC),
compared AS (
    SELECT *, lag((current_price, market_cap, market_cap_rank, total_volume)) OVER w
              IS NOT DISTINCT FROM (current_price, market_cap, market_cap_rank, total_volume)
              AND row_number() OVER w > 1 AS same
    FROM per_pull WINDOW w AS (PARTITION BY id, snapshot_date ORDER BY started_at, pull_id))
SELECT id, snapshot_date, row_number() OVER w AS revision, pull_id, current_price, market_cap,
       market_cap_rank, total_volume, started_at AS known_from, lead(started_at) OVER w AS known_to
FROM compared WHERE NOT same
WINDOW w AS (PARTITION BY id, snapshot_date ORDER BY started_at, pull_id)
"""
