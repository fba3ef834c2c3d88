"""Data-quality checks on the landing: type contract, quarantine, schema
evolution and audits of pulls and detail documents.

Everything is a grouped aggregation over the landed rows (partial aggregation
map-side) joined to the one-row-per-pull table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.columns import label_date, utc_date
from quotehouse.operators.pulls import METADATA, MARKETS, market_outcomes
from quotehouse.operators.typed_landing import typed_market_rows
from quotehouse.sources.docs import DOCS_CTES, parse_docs
from quotehouse.sources.market import LANDED_MARKET_ROWS_SQL, parse_market_rows
from quotehouse.sources.schemas import MARKET_DECLARED_FIELDS
from quotehouse.sources.tables import Warehouse

FEEDS = [METADATA, MARKETS]


# ---------------------------------------------------------------- type contract

def type_contract_check(rows: DataFrame) -> DataFrame:
    """Per pull and column, values that break the frozen types (copies count again).

    A body that is not a JSON object counts once under ``body``.
    """
    parsed = parse_market_rows(rows)
    cols = F.when(~F.col("is_object"), F.array(F.lit("body"))).otherwise(F.col("bad_columns"))
    return (parsed.select("pull_id", F.explode(cols).alias("column_name"))
            .groupBy("pull_id", "column_name").agg(F.count(F.lit(1)).alias("bad_values")))


def quarantine_reasons(wh: Warehouse) -> DataFrame:
    """Every landed row of a pull that is not loadable, with the first matching reason."""
    parsed = typed_market_rows(wh)
    outcomes = market_outcomes(wh).select("pull_id", "outcome", "finished_at")
    rows = parsed.join(outcomes, "pull_id", "left")
    reason = (F.when(F.col("outcome") == "crashed", "crashed_pull")
              .when(~F.col("is_object"), "unparsable")
              .when(~F.col("id_ok"), "missing_id")
              .when(F.size("bad_columns") > 0, "bad_type")
              .otherwise("pull_rejected"))
    not_loadable = F.col("outcome").isNull() | (F.col("outcome") != "loaded")
    return rows.where(not_loadable).select("pull_id", "page", "position", reason.alias("reason"), "body")


# ---------------------------------------------------------------- schema evolution

def _json_type(schema_text: Column) -> Column:
    """Column type recorded for a new field from its variant schema text."""
    return (F.when(schema_text.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"), "double")
            .when(schema_text == "BOOLEAN", "boolean")
            .when(schema_text == "STRING", "string"))


def _element_type(schema_text: Column) -> Column:
    inner = F.regexp_extract(schema_text, r"^ARRAY<(.*)>$", 1)
    return F.coalesce(_json_type(inner), F.lit("string"))


def schema_change_log(loadable_rows: DataFrame) -> DataFrame:
    """Columns and child tables that landed data added beyond the declared fields.

    ``loadable_rows`` are parsed rows of loadable pulls with ``started_at``.
    """
    fields = F.from_json(F.col("body"), "map<string,variant>")
    extra = F.map_filter(fields, lambda k, v: ~k.isin(MARKET_DECLARED_FIELDS))
    place = F.struct("started_at", "pull_id", "page", "position").alias("place")
    kv = (loadable_rows.select(place, F.explode(extra).alias("field", "value"))
          .withColumn("_t", F.schema_of_variant("value"))
          .where(F.col("_t") != "VOID"))
    # An object stands for its members, any other value for itself, so one pass finds all columns.
    is_object, is_list = F.col("_t").startswith("OBJECT"), F.col("_t").startswith("ARRAY")
    members = F.when(is_object, F.from_json(F.to_json("value"), "map<string,variant>")).otherwise(
        F.create_map("field", "value"))
    found = (kv.select("place", "field", "_t", F.explode(members).alias("key", "v"))
             .withColumn("_it", F.schema_of_variant("v")).where(F.col("_it") != "VOID")
             .select("place",
                     F.when(is_list, F.concat(F.lit("coins_markets__"), "field"))
                     .otherwise("coins_markets").alias("table_name"),
                     F.when(is_list, "value").when(is_object, F.concat_ws("__", "field", "key"))
                     .otherwise(F.col("field")).alias("column_name"),
                     F.when(is_list, _element_type(F.col("_t")))
                     .when(is_object, F.coalesce(_json_type(F.col("_it")), F.lit("string")))
                     .otherwise(_json_type(F.col("_t"))).alias("data_type"))
             .where(F.col("data_type").isNotNull()))
    first = found.groupBy("table_name", "column_name").agg(
        F.min(F.struct("place", "data_type")).alias("_f"))
    return first.select("table_name", "column_name", F.col("_f.data_type").alias("data_type"),
                        F.col("_f.place.pull_id").alias("first_pull_id"))


def evolve_child_tables(loadable_rows: DataFrame, field: str = "tags") -> DataFrame:
    """Child table of a list field: one row per element with its parent row and position."""
    values = F.try_variant_get(F.col(field), "$", "array<string>")
    is_list = F.schema_of_variant(F.col(field)).startswith("ARRAY")
    rows = loadable_rows.where(is_list & (F.size(values) > 0))
    return rows.select("pull_id", "page", "position",
                       F.posexplode(values).alias("idx", "value")).select(
        "pull_id", "page", "position", F.col("idx").cast("int"), "value")


def evolved_column_probe(loadable_rows: DataFrame, limit: int = 5) -> DataFrame:
    """First rows (by date, id, pull, page, position) where the new 1 h change is a number."""
    t = F.schema_of_variant("change_1h_raw")
    numeric = t.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")
    rows = loadable_rows.where(F.col("change_1h_raw").isNotNull() & numeric)
    return (rows.select("snapshot_date", "id", "pull_id", "page", "position",
                        F.variant_get("change_1h_raw", "$", "double").alias("value"))
            .orderBy("snapshot_date", "id", "pull_id", "page", "position").limit(limit))


# ---------------------------------------------------------------- pull audits

def label_drift_audit(pulls: DataFrame) -> DataFrame:
    """Pulls whose label differs from the UTC day they started."""
    run_date = utc_date("started_at")
    label = label_date("snapshot_date")
    return (pulls.where(label != run_date)
            .select("pull_id", "mode", label.alias("snapshot_date"), run_date.alias("run_date"),
                    F.datediff(label, run_date).cast("int").alias("days_off")))


def _landed_counts(wh: Warehouse) -> DataFrame:
    """``(pull_id, rows_landed, distinct_landed)`` over both landed tables."""
    markets = wh.market_rows.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_distinct("page", "position").alias("distinct_landed"))
    docs = wh.coin_docs.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_distinct("doc_id").alias("distinct_landed"))
    return (markets.withColumn("resource", F.lit(MARKETS))
            .unionByName(docs.withColumn("resource", F.lit(METADATA))))


def load_counts(wh: Warehouse) -> DataFrame:
    """Rows actually landed per pull against the rows the loader reported."""
    counts = _landed_counts(wh)
    out = wh.pulls.join(counts, ["pull_id", "resource"], "left")
    landed = F.coalesce("rows_landed", F.lit(0)).cast("bigint")
    distinct = F.coalesce("distinct_landed", F.lit(0)).cast("bigint")
    return out.select("pull_id", "resource", landed.alias("rows_landed"),
                      distinct.alias("distinct_landed"), "rows_reported",
                      (distinct == F.col("rows_reported")).alias("matches"))


def incomplete_pulls(wh: Warehouse) -> DataFrame:
    """Pulls a restarted loader must redo or skip, with the first matching reason."""
    lc = load_counts(wh).select("pull_id", "distinct_landed")
    p = wh.pulls.join(lc, "pull_id", "left")
    reason = (F.when(F.col("finished_at").isNull(), "crashed")
              .when(F.col("http_status") == 429, "throttled")
              .when(F.col("rows_reported") == 0, "empty")
              .when(F.col("distinct_landed") != F.col("rows_reported"), "short"))
    return (p.select("pull_id", "resource", label_date("snapshot_date").alias("snapshot_date"),
                     reason.alias("reason")).where(F.col("reason").isNotNull()))


def duplicate_landing_audit(rows: DataFrame) -> DataFrame:
    """Per market pull, re-landed copies and ids listed at two or more positions."""
    parsed = parse_market_rows(rows)
    copies = parsed.groupBy("pull_id").agg(
        (F.count(F.lit(1)) - F.count_distinct("page", "position")).alias("relanded_rows"))
    placed = (parsed.where(F.col("id").isNotNull())
              .select("pull_id", "page", "position", "id").distinct()
              .groupBy("pull_id", "id").agg(F.count(F.lit(1)).alias("_spots"))
              .where(F.col("_spots") >= 2)
              .groupBy("pull_id").agg(F.count(F.lit(1)).alias("repeated_ids")))
    out = copies.join(placed, "pull_id", "left").select(
        "pull_id", F.col("relanded_rows").cast("bigint"),
        F.coalesce("repeated_ids", F.lit(0)).cast("bigint").alias("repeated_ids"))
    return out.where((F.col("relanded_rows") > 0) | (F.col("repeated_ids") > 0))


def detail_fetch_failures(docs: DataFrame) -> DataFrame:
    """Outcomes of the distinct documents of each metadata pull."""
    parsed = parse_docs(docs).dropDuplicates(["doc_id"])
    status = F.col("http_status")
    empty_body = (status == 200) & (F.col("body").isNull() | F.col("body").rlike(r"^\s*\{\s*\}\s*$")
                                    | ~F.col("is_object"))
    return parsed.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(F.col("doc_ok")).alias("ok"),
        F.count_if(status == 429).alias("throttled"),
        F.count_if(empty_body).alias("empty_body"),
        F.count_if(F.col("doc_ok") & ~F.col("has_market_data")).alias("no_market_data"))


def metadata_fanout(wh: Warehouse) -> DataFrame:
    """Did each detail pull fetch every asset of the market batch it looked up?"""
    parsed = typed_market_rows(wh)
    outcomes = market_outcomes(wh)
    batches = outcomes.where((F.col("outcome") == "loaded") & (F.col("mode") != "watch")).select(
        F.col("pull_id").alias("batch_pull"), F.col("started_at").alias("_bs"),
        F.col("snapshot_date").alias("_label"))
    meta = wh.pulls.where(F.col("resource") == METADATA).select(
        "pull_id", "started_at", label_date("snapshot_date").alias("_label"))
    chosen = (meta.join(batches, "_label", "left")
              .where(F.col("_bs").isNull() | (F.col("_bs") < F.col("started_at")))
              .groupBy("pull_id")
              .agg(F.max(F.when(F.col("batch_pull").isNotNull(),
                                F.struct("_bs", "batch_pull"))).alias("_b"))
              .select("pull_id", F.col("_b.batch_pull").alias("batch_pull")))
    chosen = meta.select("pull_id").join(chosen, "pull_id", "left")
    batch_ids = (parsed.where(F.col("id").isNotNull())
                 .select(F.col("pull_id").alias("batch_pull"), "id").distinct())
    wanted = chosen.join(batch_ids, "batch_pull")
    docs = parse_docs(wh.coin_docs)
    fetched = (docs.where((F.col("http_status") == 200) & F.col("is_object"))
               .select("pull_id", F.col("requested_id").alias("id")).distinct())
    missing = (wanted.join(fetched, ["pull_id", "id"], "left_anti")
               .groupBy("pull_id").agg(F.array_sort(F.collect_list("id")).alias("missing")))
    per_batch = wanted.groupBy("pull_id").agg(F.count(F.lit(1)).alias("batch_ids"))
    requested = docs.groupBy("pull_id").agg(
        F.count_distinct("requested_id").alias("requested"),
        F.count_distinct(F.when((F.col("http_status") == 200) & F.col("is_object"),
                                F.col("requested_id"))).alias("fetched_ok"))
    out = (chosen.join(per_batch, "pull_id", "left").join(requested, "pull_id", "left")
           .join(missing, "pull_id", "left"))
    return out.select(
        "pull_id",
        F.coalesce("batch_ids", F.lit(0)).cast("bigint").alias("batch_ids"),
        F.coalesce("requested", F.lit(0)).cast("bigint").alias("requested"),
        F.coalesce("fetched_ok", F.lit(0)).cast("bigint").alias("fetched_ok"),
        F.coalesce("missing", F.array().cast("array<string>")).alias("missing"))


def nonempty_guard(wh: Warehouse) -> DataFrame:
    """Per label date, the expected feeds that received nothing loadable."""
    outcomes = market_outcomes(wh)
    markets = (outcomes.where(F.col("outcome") == "loaded").groupBy("snapshot_date")
               .agg(F.sum("rows_landed").alias("market_rows_loaded")))
    docs = parse_docs(wh.coin_docs).where(F.col("doc_ok")).select("pull_id", "doc_id")
    meta_pulls = wh.pulls.where(F.col("resource") == METADATA).select(
        "pull_id", label_date("snapshot_date").alias("snapshot_date"))
    meta = (docs.join(meta_pulls, "pull_id").groupBy("snapshot_date")
            .agg(F.count_distinct("doc_id").alias("metadata_docs")))
    labels = wh.pulls.select(label_date("snapshot_date").alias("snapshot_date")).distinct()
    out = labels.join(markets, "snapshot_date", "left").join(meta, "snapshot_date", "left")
    m = F.coalesce("market_rows_loaded", F.lit(0)).cast("bigint")
    d = F.coalesce("metadata_docs", F.lit(0)).cast("bigint")
    empty = F.array_compact(F.array(F.when(d == 0, F.lit(METADATA)), F.when(m == 0, F.lit(MARKETS))))
    return out.select("snapshot_date", m.alias("market_rows_loaded"), d.alias("metadata_docs"),
                      empty.alias("empty_feeds"))


# ---------------------------------------------------------------- freshness

WARN_AFTER_HOURS = 30
ERROR_AFTER_HOURS = 48


def source_freshness(markets_newest: DataFrame, metadata_newest: DataFrame, as_of,
                     warn_hours: int = WARN_AFTER_HOURS,
                     error_hours: int = ERROR_AFTER_HOURS) -> DataFrame:
    """Grade each feed by the age of its newest provider timestamp at ``as_of``.

    Inputs are one-column frames of candidate ``last_updated`` values; only
    values not after ``as_of`` count. Ages compare in microseconds, so the
    boundaries are exact: at most ``warn_hours`` passes, at most
    ``error_hours`` warns, older (or no timestamp) is an error.
    """
    limit = F.lit(as_of).cast("timestamp")

    def grade(name: str, values: DataFrame) -> DataFrame:
        newest = values.where(F.col("last_updated") <= limit).agg(F.max("last_updated").alias("newest"))
        age = F.unix_micros(limit) - F.unix_micros("newest")
        status = (F.when(F.col("newest").isNull(), "error")
                  .when(age <= F.lit(warn_hours * 3_600_000_000), "pass")
                  .when(age <= F.lit(error_hours * 3_600_000_000), "warn")
                  .otherwise("error"))
        return newest.select(F.lit(name).alias("table_name"), "newest",
                             F.floor(age / F.lit(1_000_000)).cast("bigint").alias("age_seconds"),
                             status.alias("status"))

    return grade(MARKETS, markets_newest).unionByName(grade(METADATA, metadata_newest))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the audits above return; the tests compare each job with its statement.

LABEL_DRIFT_AUDIT_SQL = """
SELECT pull_id, mode, snapshot_date::DATE AS snapshot_date,
       (started_at AT TIME ZONE 'UTC')::DATE AS run_date,
       (snapshot_date::DATE - (started_at AT TIME ZONE 'UTC')::DATE)::INTEGER AS days_off
FROM pulls
WHERE snapshot_date::DATE <> (started_at AT TIME ZONE 'UTC')::DATE
"""

LOAD_COUNTS_SQL = """
WITH landed AS (
    SELECT pull_id, 'coins_markets' AS resource, count(*) AS n,
           count(DISTINCT (page, position)) AS d FROM market_rows GROUP BY pull_id
    UNION ALL
    SELECT pull_id, 'coin_metadata', count(*), count(DISTINCT doc_id) FROM coin_docs GROUP BY pull_id)
SELECT p.pull_id, p.resource, coalesce(l.n, 0) AS rows_landed, coalesce(l.d, 0) AS distinct_landed,
       p.rows_reported, coalesce(l.d, 0) = p.rows_reported AS matches
FROM pulls p LEFT JOIN landed l ON l.pull_id = p.pull_id AND l.resource = p.resource
"""

INCOMPLETE_PULLS_SQL = """
WITH landed AS (
    SELECT pull_id, count(DISTINCT (page, position)) AS d FROM market_rows GROUP BY pull_id
    UNION ALL
    SELECT pull_id, count(DISTINCT doc_id) FROM coin_docs GROUP BY pull_id),
r AS (
    SELECT p.pull_id, p.resource, p.snapshot_date::DATE AS snapshot_date,
           CASE WHEN p.finished_at IS NULL THEN 'crashed'
                WHEN p.http_status = 429 THEN 'throttled'
                WHEN p.rows_reported = 0 THEN 'empty'
                WHEN coalesce(l.d, 0) <> p.rows_reported THEN 'short' END AS reason
    FROM pulls p LEFT JOIN (SELECT pull_id, sum(d) AS d FROM landed GROUP BY pull_id) l USING (pull_id))
SELECT * FROM r WHERE reason IS NOT NULL
"""

QUARANTINE_BAD_ROWS_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT j.pull_id, j.page, j.position,
       CASE WHEN o.outcome = 'crashed' THEN 'crashed_pull'
            WHEN NOT j.is_object THEN 'unparsable'
            WHEN j.id IS NULL THEN 'missing_id'
            WHEN j.bad_values > 0 THEN 'bad_type'
            ELSE 'pull_rejected' END AS reason,
       j.body
FROM judged j LEFT JOIN outcomes o USING (pull_id)
WHERE o.outcome IS NULL OR o.outcome <> 'loaded'
"""

DUPLICATE_LANDING_AUDIT_SQL = LANDED_MARKET_ROWS_SQL + """
, copies AS (SELECT pull_id, count(*) - count(DISTINCT (page, position)) AS relanded_rows
             FROM market_rows GROUP BY pull_id),
spots AS (SELECT pull_id, id FROM (SELECT DISTINCT pull_id, page, position, id FROM judged
                                   WHERE id IS NOT NULL)
          GROUP BY pull_id, id HAVING count(*) >= 2),
rep AS (SELECT pull_id, count(*) AS repeated_ids FROM spots GROUP BY pull_id)
SELECT c.pull_id, c.relanded_rows, coalesce(r.repeated_ids, 0) AS repeated_ids
FROM copies c LEFT JOIN rep r USING (pull_id)
WHERE c.relanded_rows > 0 OR coalesce(r.repeated_ids, 0) > 0
"""

PRICE_SANITY_CHECKS_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT pull_id, page, position, id, check_name FROM (
    SELECT *, unnest([
        CASE WHEN current_price < 0 THEN 'negative_price' END,
        CASE WHEN current_price = 0 THEN 'zero_price' END,
        CASE WHEN high_24h < low_24h THEN 'high_below_low' END,
        CASE WHEN current_price > high_24h OR current_price < low_24h THEN 'price_outside_range' END,
        CASE WHEN circulating_supply > max_supply THEN 'supply_over_max' END,
        CASE WHEN abs(market_cap - current_price * circulating_supply) > abs(market_cap) * 0.01
             THEN 'cap_mismatch' END]) AS check_name
    FROM loadable WHERE ok)
WHERE check_name IS NOT NULL
"""

EVOLVED_COLUMN_PROBE_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT snapshot_date, id, pull_id, page, position,
       json_extract(b, '$.price_change_percentage_1h_in_currency')::DOUBLE AS value
FROM loadable
WHERE json_type(b, '$.price_change_percentage_1h_in_currency')
      IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
ORDER BY snapshot_date, id, pull_id, page, position
LIMIT 5
"""

EVOLVE_CHILD_TABLES_SQL = LANDED_MARKET_ROWS_SQL + """
SELECT pull_id, page, position, (i - 1)::INTEGER AS idx,
       json_extract_string(b, '$.tags[' || (i - 1) || ']') AS value
FROM (SELECT *, generate_series(1, json_array_length(b, '$.tags')::BIGINT) AS s FROM loadable
      WHERE json_type(b, '$.tags') = 'ARRAY' AND json_array_length(b, '$.tags') > 0),
     unnest(s) t(i)
"""

SOURCE_FRESHNESS_SQL = LANDED_MARKET_ROWS_SQL + ", " + DOCS_CTES + """
, cutoff AS (SELECT max(finished_at) AS t FROM pulls),
newest AS (
    SELECT 'coins_markets' AS table_name, max(last_updated) AS newest FROM loadable
    WHERE last_updated <= (SELECT t FROM cutoff)
    UNION ALL
    SELECT 'coin_metadata', max(last_updated) FROM docs
    WHERE http_status = 200 AND is_object AND last_updated <= (SELECT t FROM cutoff))
SELECT table_name, newest,
       floor((epoch_us((SELECT t FROM cutoff)) - epoch_us(newest)) / 1000000)::BIGINT AS age_seconds,
       CASE WHEN newest IS NULL THEN 'error'
            WHEN epoch_us((SELECT t FROM cutoff)) - epoch_us(newest) <= 30 * 3600000000 THEN 'pass'
            WHEN epoch_us((SELECT t FROM cutoff)) - epoch_us(newest) <= 48 * 3600000000 THEN 'warn'
            ELSE 'error' END AS status
FROM newest
"""

NONEMPTY_GUARD_SQL = LANDED_MARKET_ROWS_SQL + ", " + DOCS_CTES + """
, labels AS (SELECT DISTINCT snapshot_date::DATE AS d FROM pulls),
m AS (SELECT label_date AS d, sum(rows_landed) AS n FROM outcomes WHERE outcome = 'loaded' GROUP BY 1),
k AS (SELECT p.label_date AS d, count(DISTINCT docs.doc_id) AS n FROM docs JOIN meta_pulls p USING (pull_id)
      WHERE docs.doc_ok GROUP BY 1)
SELECT labels.d AS snapshot_date, coalesce(m.n, 0)::BIGINT AS market_rows_loaded,
       coalesce(k.n, 0)::BIGINT AS metadata_docs,
       list_filter(['coin_metadata', 'coins_markets'],
                   lambda x: (x = 'coin_metadata' AND coalesce(k.n, 0) = 0)
                     OR (x = 'coins_markets' AND coalesce(m.n, 0) = 0)) AS empty_feeds
FROM labels LEFT JOIN m USING (d) LEFT JOIN k USING (d)
"""

METADATA_FANOUT_SQL = LANDED_MARKET_ROWS_SQL + ", " + DOCS_CTES + """
, batches AS (SELECT pull_id AS batch_pull, started_at AS bs, label_date FROM outcomes
              WHERE outcome = 'loaded' AND mode <> 'watch'),
chosen AS (
    SELECT mp.pull_id,
           (SELECT b.batch_pull FROM batches b WHERE b.label_date = mp.label_date AND b.bs < mp.started_at
            ORDER BY b.bs DESC, b.batch_pull DESC LIMIT 1) AS batch_pull
    FROM meta_pulls mp),
wanted AS (SELECT DISTINCT c.pull_id, j.id FROM chosen c JOIN judged j ON j.pull_id = c.batch_pull
           WHERE j.id IS NOT NULL),
fetched AS (SELECT DISTINCT pull_id, requested_id AS id FROM docs WHERE http_status = 200 AND is_object)
SELECT c.pull_id,
       (SELECT count(*) FROM wanted w WHERE w.pull_id = c.pull_id) AS batch_ids,
       (SELECT count(DISTINCT requested_id) FROM docs d WHERE d.pull_id = c.pull_id) AS requested,
       (SELECT count(*) FROM fetched f WHERE f.pull_id = c.pull_id) AS fetched_ok,
       coalesce((SELECT list_sort(list(w.id)) FROM wanted w WHERE w.pull_id = c.pull_id
                 AND NOT EXISTS (SELECT 1 FROM fetched f WHERE f.pull_id = w.pull_id AND f.id = w.id)),
                []::VARCHAR[]) AS missing
FROM chosen c
"""
