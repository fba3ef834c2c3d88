"""Landing raw provider responses as market rows.

A market-list response is a JSON array of objects, one file per page. Each
object becomes one landed row (as JSON text, untouched) with its page, its
position in the page, the landing time and the label date stamped on every row
of the pull. JSON Lines files (one object per line) are read line by line.

Whole-text reading makes one row per file, so very large landings should be
written as JSON Lines; both forms give the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PAGE_PATTERN = r"page[-_=]?(\d+)"


def read_market_responses(spark: SparkSession, path: str, pull_id: int, label: str,
                          landed_at: dt.datetime | None = None, json_lines: bool = False) -> DataFrame:
    """Landed rows ``(pull_id, page, position, landed_at, snapshot_date, body)``.

    The page number is taken from the file name (``page-2.json``; 1 when the
    name has none); positions count from 1 within a page. ``label`` is the
    snapshot date stamped on every row; ``landed_at`` defaults to now (UTC).
    """
    landed_at = landed_at or dt.datetime.now(dt.timezone.utc)
    page = F.coalesce(
        F.regexp_extract(F.input_file_name(), PAGE_PATTERN, 1).try_cast("int"), F.lit(1))
    if json_lines:
        text = spark.read.text(path).select(page.alias("page"), F.col("value").alias("body"))
        text = text.where(F.trim("body") != "")
        numbered = text.withColumn("_n", F.monotonically_increasing_id())
        rows = numbered.select(
            "page", "body",
            F.row_number().over(Window.partitionBy("page").orderBy("_n")).alias("position"))
    else:
        files = spark.read.text(path, wholetext=True).select(page.alias("page"), "value")
        rows = files.select("page", F.posexplode(F.from_json("value", "array<string>"))
                            .alias("position", "body")).withColumn("position", F.col("position") + 1)
    return rows.select(
        F.lit(pull_id).cast("bigint").alias("pull_id"),
        F.col("page").cast("int"),
        F.col("position").cast("int"),
        F.lit(landed_at).cast("timestamp").alias("landed_at"),
        F.lit(label).alias("snapshot_date"),
        "body",
    )
