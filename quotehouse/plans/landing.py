"""Landing of crawls: the provider's answers become rows that later jobs read.

A crawl asks for the pages of the market list in turn and repeats a page until the answer is
good. It lands whole or not at all. The landed list then says which detail documents are looked
up: one for each asset, however often the list repeats it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse.operators.merge import read_stored
from quotehouse.operators.pulls import MARKETS, METADATA
from quotehouse.sources.market import parse_market_rows, parse_once
from quotehouse.sources.schemas import COIN_DOCS, MARKET_ROWS

LIST_PATH, DETAIL_PATH = "coins/markets", "coins/"
ATTEMPTS = 5
PULLS = (StructType().add("pull_id", "long").add("resource", "string").add("mode", "string")
         .add("snapshot_date", "string").add("started_at", "timestamp").add("finished_at", "timestamp")
         .add("http_status", "integer").add("rows_reported", "long"))

FAILED_DETAILS = (StructType().add("pull_id", "long").add("snapshot_date", "string").add("requested_id", "string")
                  .add("attempts", "integer").add("http_status", "integer"))


def good_pages(answers: DataFrame) -> DataFrame:
    """The first good answer to each page of a crawl, with its ``elements``.

    Good is status 200 with a JSON array. An answer is read as the only element of a list,
    so that anything after the array is noticed.
    """
    asked = answers.where((F.col("path") == LIST_PATH) & (F.col("http_status") == 200)
                          & F.col("attempt").between(1, ATTEMPTS) & (F.col("page") >= 1))
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>")
    read = parse_once(asked, "listed", listed).where(
        (F.size("listed") == 1) & F.schema_of_variant(F.get("listed", F.lit(0))).startswith("ARRAY"))
    texts = F.transform(F.try_variant_get(F.get("listed", F.lit(0)), "$", "array<variant>"),
                        lambda element: F.coalesce(F.to_json(element), F.lit("null")))
    return (read.select("crawl_id", "page", "attempt", "snapshot_date", texts.alias("elements"))
            .groupBy("crawl_id", "page").agg(F.min(F.struct("attempt", "snapshot_date", "elements")).alias("a"))
            .select("crawl_id", "page", "a.snapshot_date", "a.elements"))


def crawl_outcomes(answers: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per crawl: its label, ``last_page`` if it lands (else null), and the last status."""
    ends = pages.where(F.size("elements") == 0).groupBy("crawl_id").agg(F.min("page").alias("end_page"))
    reached = (pages.join(ends, "crawl_id").where(F.col("page") < F.col("end_page"))
               .groupBy("crawl_id", "end_page").agg(F.count("*").alias("n_pages"))
               .where(F.col("n_pages") == F.col("end_page") - 1)
               .select("crawl_id", F.col("n_pages").cast("int").alias("last_page")))
    asked = F.when(F.col("path") == LIST_PATH, F.struct("page", "attempt"))
    crawls = answers.groupBy("crawl_id").agg(F.min("snapshot_date").alias("snapshot_date"),
                                             F.max_by("http_status", asked).alias("http_status"))
    return crawls.join(reached, "crawl_id", "left")


def land_crawls(spark: SparkSession, answers: DataFrame, folder: str) -> DataFrame:
    """Land every crawl of ``answers`` that ``folder`` does not have yet; returns what has landed.

    Writes ``market_rows`` and ``pulls`` in the form of the landed tables; a failed crawl has
    a pull without rows, and its id is listed in ``failed_crawls``. Pulls are written last: a
    run that stops before writes the same rows again, in place of the first ones.
    """
    known = read_stored(spark, f"{folder}/pulls", PULLS).select(F.col("pull_id").alias("crawl_id"))
    new = answers.join(known, "crawl_id", "left_anti")
    now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    pages = good_pages(new).checkpoint(eager=True)
    crawls = crawl_outcomes(new, pages).checkpoint(eager=True)
    landed = (pages.join(crawls.select("crawl_id", "last_page"), "crawl_id")
              .where(F.col("page") <= F.col("last_page"))
              .select(F.col("crawl_id").alias("pull_id"), "page", "snapshot_date",
                      F.posexplode("elements").alias("position", "body"))
              .select("pull_id", "page", (F.col("position") + 1).alias("position"), now.alias("landed_at"),
                      "snapshot_date", "body"))
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("pull_id").parquet(f"{folder}/market_rows"))
    sizes = pages.groupBy("crawl_id", "page").agg(F.sum(F.size("elements")).alias("n"))
    reported = (sizes.join(crawls.select("crawl_id", "last_page"), "crawl_id")
                .where(F.col("page") <= F.col("last_page")).groupBy("crawl_id").agg(F.sum("n").alias("n")))
    failed = crawls.where(F.col("last_page").isNull())
    failed.select("crawl_id", "snapshot_date", "http_status").write.mode("append").parquet(f"{folder}/failed_crawls")
    (crawls.join(reported, "crawl_id", "left").select(
        F.col("crawl_id").alias("pull_id"), F.lit(MARKETS).alias("resource"), F.lit("scheduled").alias("mode"),
        "snapshot_date", now.alias("started_at"), now.alias("finished_at"), "http_status",
        F.coalesce("n", F.lit(0)).alias("rows_reported")).write.mode("append").parquet(f"{folder}/pulls"))
    rows = parse_market_rows(read_stored(spark, f"{folder}/market_rows", MARKET_ROWS))
    return rows.select(F.col("pull_id").alias("crawl_id"), "snapshot_date", "page", "position", "id", "symbol",
                       "name", "current_price", "market_cap", "market_cap_rank", "total_volume",
                       "last_updated", "ok")


def wanted_details(landed: DataFrame) -> DataFrame:
    """``crawl_id``, ``snapshot_date`` and ``requested_id``: the assets on each landed market list."""
    return (parse_market_rows(landed).where(F.col("id").isNotNull())
            .select(F.col("pull_id").alias("crawl_id"), F.col("label").alias("snapshot_date"),
                    F.col("id").alias("requested_id")).distinct())


def answered_details(answers: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the first good answer to each request, or else the last one.

    Good is status 200 with a JSON object. An asset is asked for until then, ``ATTEMPTS`` times
    at most; an attempt without an answer timed out. Adds ``attempts``, ``doc_id`` (the answer),
    ``http_status``, ``body`` and ``good``.
    """
    asked = answers.where(F.col("path").startswith(DETAIL_PATH) & (F.col("path") != LIST_PATH)
                          & (F.col("page") == 1) & F.col("attempt").between(1, ATTEMPTS))
    kind = F.schema_of_variant(F.try_parse_json("body"))
    good = F.coalesce((F.col("http_status") == 200) & kind.startswith("OBJECT"), F.lit(False))
    replies = asked.select("crawl_id", F.substring("path", len(DETAIL_PATH) + 1, 1 << 30).alias("requested_id"),
                           "attempt", F.col("answer_id").alias("doc_id"), "http_status", "body", good.alias("good"))
    reply = F.struct("attempt", "doc_id", "http_status", "body")
    found = (wanted.join(replies, ["crawl_id", "requested_id"], "left")
             .groupBy("crawl_id", "snapshot_date", "requested_id")
             .agg(F.min(F.when(F.col("good"), reply)).alias("first_good"),
                  F.max(F.when(F.col("attempt") == ATTEMPTS, F.col("http_status"))).alias("last_status")))
    return found.select("crawl_id", "snapshot_date", "requested_id",
                        F.coalesce("first_good.attempt", F.lit(ATTEMPTS)).alias("attempts"), "first_good.doc_id",
                        F.coalesce("first_good.http_status", "last_status").alias("http_status"),
                        "first_good.body", F.col("first_good").isNotNull().alias("good"))


def land_details(spark: SparkSession, answers: DataFrame, folder: str) -> DataFrame:
    """Look up the detail documents of every crawl landed in ``folder`` that lacks them.

    Writes ``coin_docs`` and a pull for each crawl, in the form of the landed tables; the pull has
    the id ``-1 - crawl_id``, as the crawl's own id names its list. An asset that no attempt gets is
    listed in ``failed_details`` and lands no document. Pulls are written last: a run that stops
    before writes the same documents again, in place of the first ones. Returns one row for each
    asset looked up since the folder began, with the outcome.
    """
    pulls = read_stored(spark, f"{folder}/pulls", PULLS)
    done = pulls.where(F.col("resource") == METADATA).select((-1 - F.col("pull_id")).alias("pull_id"))
    lists = (pulls.where((F.col("resource") == MARKETS) & (F.col("rows_reported") > 0))
             .select("pull_id", "snapshot_date").join(done, "pull_id", "left_anti"))
    rows = read_stored(spark, f"{folder}/market_rows", MARKET_ROWS).join(lists, "pull_id", "left_semi")
    replies = answered_details(answers, wanted_details(rows)).checkpoint(eager=True)
    now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    pull_id = (-1 - F.col("crawl_id")).alias("pull_id")

    def write(table: DataFrame, name: str) -> None:
        (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("pull_id").parquet(f"{folder}/{name}"))

    write(replies.where("good").select("doc_id", pull_id, "requested_id", now.alias("fetched_at"),
                                       "snapshot_date", "http_status", "body"), "coin_docs")
    write(replies.select(pull_id, "snapshot_date", "requested_id", "attempts", "http_status")
          .where(~replies["good"]), "failed_details")
    landed = replies.groupBy("crawl_id").agg(F.count_if("good").alias("n"))
    (lists.withColumnRenamed("pull_id", "crawl_id").join(landed, "crawl_id", "left").select(
        pull_id, F.lit(METADATA).alias("resource"), F.lit("detail").alias("mode"), "snapshot_date",
        now.alias("started_at"), now.alias("finished_at"), F.lit(200).alias("http_status"),
        F.coalesce("n", F.lit(0)).alias("rows_reported")).write.mode("append").parquet(f"{folder}/pulls"))
    got = read_stored(spark, f"{folder}/coin_docs", COIN_DOCS).select(
        "pull_id", "snapshot_date", "requested_id", "doc_id", "http_status")
    failed = read_stored(spark, f"{folder}/failed_details", FAILED_DETAILS).select(
        "pull_id", "snapshot_date", "requested_id", F.lit(None).cast("long").alias("doc_id"), "http_status")
    return got.union(failed).select((-1 - F.col("pull_id")).alias("crawl_id"), "snapshot_date", "requested_id",
                                    "doc_id", "http_status", F.col("doc_id").isNotNull().alias("landed"))


# Reference SQL (DuckDB, with ``answers`` as a view): crawls that land, with their rows per page,
# and the assets on their lists with the answer that gives the document.
_LANDED_LISTS = """
WITH good AS (
    SELECT crawl_id, page, arg_min(body, attempt) AS body
    FROM answers
    WHERE path = 'coins/markets' AND http_status = 200 AND attempt BETWEEN 1 AND 5 AND page >= 1
          AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    GROUP BY crawl_id, page),
ends AS (SELECT crawl_id, min(page) AS last FROM good WHERE json_array_length(body) = 0 GROUP BY crawl_id),
landed AS (
    SELECT crawl_id, last FROM ends JOIN good USING (crawl_id)
    WHERE page < last GROUP BY crawl_id, last HAVING count(*) = last - 1)"""

LANDED_PAGES_SQL = _LANDED_LISTS + """
SELECT crawl_id, page, json_array_length(body) AS n
FROM good JOIN landed USING (crawl_id) WHERE page < last
"""

LANDED_DETAILS_SQL = _LANDED_LISTS + """,
objects AS (
    SELECT crawl_id, unnest(json_extract(body, '$[*]')) AS o
    FROM good JOIN landed USING (crawl_id) WHERE page < last),
documents AS (
    SELECT crawl_id, path[7:] AS requested_id, arg_min(answer_id, attempt) AS doc_id
    FROM answers
    WHERE path LIKE 'coins/%' AND path <> 'coins/markets' AND http_status = 200 AND attempt BETWEEN 1 AND 5
          AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    GROUP BY ALL)
SELECT DISTINCT objects.crawl_id, json_extract_string(o, '$.id') AS requested_id, doc_id
FROM objects LEFT JOIN documents d ON d.crawl_id = objects.crawl_id AND d.requested_id = json_extract_string(o, '$.id')
WHERE json_type(o, '$.id') = 'VARCHAR'
"""
