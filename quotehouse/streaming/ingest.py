"""Structured Streaming ingestion of landed market rows and detail documents.

``stream_ingest`` reads landed market rows as a file stream. Each micro-batch
is parsed once and appended, typed, to a durable buffer (one partition per label
date and batch id, so a replayed batch overwrites itself). The buffer is the
state of every pull: a pull is released once as many different rows have landed
as it reported, however many copies there are. Only then are the label dates of
the released pulls derived anew from their typed rows: pull outcomes are decided
against the static pulls table, loadable pulls are merged into the raw table
(only those date partitions are rewritten) and rows of rejected or crashed pulls
go to the quarantine. ``settle_pulls`` takes in those that stay short. Because a
date is always rebuilt from everything landed for it, a pull is judged on all of
its rows, and the final raw table equals the batch merge for any split into
micro-batches and across restarts. The stream's checkpoint records the files
processed.

``stream_detail_latest`` keeps each asset's latest usable detail document with
a streaming aggregation (state in the checkpoint) and rewrites a small sink
table with the complete result after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quotehouse.operators.merge import merge_market_rows, read_stored
from quotehouse.operators.pulls import market_pull_outcomes
from quotehouse.session import ensure_checkpoint_dir, new_output_path
from quotehouse.sources.docs import DOCS_CTES, parse_docs
from quotehouse.sources.market import MERGE_UPSERT_SQL, parse_market_rows
from quotehouse.sources.schemas import MARKET_ROWS, RAW_MARKET_COLUMNS, RAW_MARKET_SCHEMA
from quotehouse.sources.tables import Warehouse

#: Landed file bytes in a micro-batch, at most. Every batch derives what it touches anew, so many
#: small ones would write the same dates again and again.
BYTES_PER_BATCH = 4 << 30

LATEST_DOC_COLUMNS = ["id", "symbol", "name", "categories", "max_supply", "last_updated",
                      "fetched_at", "doc_id"]


def _delete_partition(spark: SparkSession, table: str, column: str, value: str) -> None:
    """Remove one partition directory of a table this job wrote itself."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{table}/{column}={value}")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(path):
        fs.delete(path, True)


def short_pulls(buffer: DataFrame, pulls: DataFrame) -> DataFrame:
    """``label`` and ``pull_id`` of the pulls that lack rows they reported; copies do not count."""
    landed = buffer.groupBy("label", "pull_id").agg(F.count_distinct("page", "position").alias("n"))
    return (landed.join(pulls.select("pull_id", "rows_reported"), "pull_id").where("n < rows_reported")
            .select("label", "pull_id"))


def rebuild_dates(spark: SparkSession, buffer: DataFrame, pulls: DataFrame, labels: list[str],
                  raw_path: str, quarantine_path: str, settled: bool = False) -> None:
    """Re-derive the raw table and quarantine for ``labels`` from all buffered rows.

    Pulls with fewer rows than they reported are left for later, unless ``settled`` says
    that no more will come.
    """
    rows = buffer.where(F.col("label").isin(labels))
    if not settled:
        rows = rows.join(short_pulls(rows, pulls), ["label", "pull_id"], "left_anti")
    outcomes = market_pull_outcomes(pulls, rows).select("pull_id", "started_at", "outcome")
    judged = rows.join(outcomes, "pull_id", "left").checkpoint(eager=True)

    loaded = judged.where(F.col("outcome") == "loaded")
    merged = merge_market_rows(loaded).select(*RAW_MARKET_COLUMNS).checkpoint(eager=True)
    present = {r[0].isoformat() for r in merged.select("snapshot_date").distinct().collect()}
    for label in set(labels) - present:
        _delete_partition(spark, raw_path, "snapshot_date", label)
    if present:
        (merged.hint("rebalance", "snapshot_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(raw_path))

    reason = (F.when(F.col("outcome") == "crashed", "crashed_pull")
              .when(~F.col("is_object"), "unparsable")
              .when(~F.col("id_ok"), "missing_id")
              .when(F.size("bad_columns") > 0, "bad_type")
              .otherwise("pull_rejected"))
    bad = judged.where(F.col("outcome").isNull() | (F.col("outcome") != "loaded")).select(
        "pull_id", "page", "position", reason.alias("reason"), "body", "label")
    bad_labels = {r[0] for r in bad.select("label").distinct().collect()}
    for label in set(labels) - bad_labels:
        _delete_partition(spark, quarantine_path, "label", label)
    if bad_labels:
        (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("label").parquet(quarantine_path))


def _file_stream(spark: SparkSession, schema, landing: str, max_files: int | None) -> DataFrame:
    """File stream over a landing folder, or over one landed file.

    A micro-batch takes up to ``max_files`` files, or ``BYTES_PER_BATCH`` without that number.

    A file source needs a folder or a glob; a single file is turned into a glob
    that matches exactly that file (its last character as a one-letter class).
    """
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    reader = spark.readStream.schema(schema).option(*limit)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(landing)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        landing = f"{landing[:-1]}[{landing[-1]}]"
    return reader.parquet(landing)


def typed_rows(rows: DataFrame) -> DataFrame:
    """Landed rows as the buffer keeps them."""
    columns = dict.fromkeys(["label", "pull_id", "page", "position", "body", "is_object", "id_ok",
                             "bad_columns", "ok", "last_updated", *RAW_MARKET_COLUMNS])
    return parse_market_rows(rows).select(*columns)


def read_buffer(spark: SparkSession, target_dir: str) -> DataFrame:
    """All rows that the stream has taken in so far, typed."""
    schema = typed_rows(spark.createDataFrame([], MARKET_ROWS)).schema
    return read_stored(spark, f"{target_dir}/landed",
                       StructType([*schema, StructField("batch_id", LongType())]))


def settle_pulls(spark: SparkSession, pulls: DataFrame, target_dir: str) -> None:
    """Take in the pulls that landed fewer rows than they reported, once no more rows will come."""
    buffer = read_buffer(spark, target_dir)
    labels = [r[0] for r in short_pulls(buffer, pulls).select("label").distinct().collect()]
    if labels:
        rebuild_dates(spark, buffer, pulls, labels, f"{target_dir}/raw_markets", f"{target_dir}/quarantine",
                      settled=True)


def start_market_ingest(spark: SparkSession, landing: str, pulls: DataFrame, target_dir: str,
                        max_files_per_trigger: int | None = None):
    """Start the ingest stream from ``landing`` (Parquet files of landed rows) into ``target_dir``.

    ``target_dir`` holds ``checkpoint``, ``landed`` (the buffer), ``raw_markets``
    and ``quarantine``. Returns the running query (trigger: all available).
    """
    landed_schema = spark.read.parquet(landing).schema
    buffer_path = f"{target_dir}/landed"

    def process(batch: DataFrame, batch_id: int) -> None:
        (typed_rows(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("label", "batch_id").parquet(buffer_path))
        buffer = read_buffer(spark, target_dir)
        new = buffer.where(F.col("batch_id") == batch_id).select("label", "pull_id").distinct()
        touched = buffer.join(new, ["label", "pull_id"], "left_semi")
        released = new.join(short_pulls(touched, pulls), ["label", "pull_id"], "left_anti")
        labels = [r[0] for r in released.select("label").distinct().collect()]
        if labels:
            rebuild_dates(spark, buffer, pulls, labels, f"{target_dir}/raw_markets", f"{target_dir}/quarantine")

    stream = _file_stream(spark, landed_schema, landing, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{target_dir}/checkpoint")
            .trigger(availableNow=True).start())


def read_raw(spark: SparkSession, target_dir: str) -> DataFrame:
    path = f"{target_dir}/raw_markets"
    return read_stored(spark, path, RAW_MARKET_SCHEMA)


def stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed market rows of a warehouse folder into a new raw table."""
    ensure_checkpoint_dir(spark)
    wh = Warehouse(spark, root)
    target = new_output_path(spark, "stream_ingest")
    query = start_market_ingest(spark, wh.path("market_rows"), wh.pulls, target)
    query.awaitTermination()
    settle_pulls(spark, wh.pulls, target)
    return read_raw(spark, target)


def latest_docs(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per id the usable document with the greatest fetch time, then id."""
    docs = parse_docs(stream).where(F.col("doc_ok"))
    best = F.max(F.struct("fetched_at", "doc_id", "symbol", "name", "categories",
                          "max_supply", "last_updated")).alias("d")
    return docs.groupBy("id").agg(best).select(
        "id", "d.symbol", "d.name", "d.categories", "d.max_supply", "d.last_updated",
        "d.fetched_at", "d.doc_id")


def start_detail_latest(spark: SparkSession, landing: str, target_dir: str,
                        max_files_per_trigger: int | None = None):
    """Start the latest-document stream; the sink table is ``target_dir/latest``."""
    schema = spark.read.parquet(landing).schema
    sink = f"{target_dir}/latest"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    stream = _file_stream(spark, schema, landing, max_files_per_trigger)
    return (latest_docs(stream).writeStream.outputMode("complete").foreachBatch(process)
            .option("checkpointLocation", f"{target_dir}/checkpoint")
            .trigger(availableNow=True).start())


def stream_detail_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed detail documents of a warehouse folder to the latest-per-asset table."""
    ensure_checkpoint_dir(spark)
    wh = Warehouse(spark, root)
    target = new_output_path(spark, "stream_detail_latest")
    start_detail_latest(spark, wh.path("coin_docs"), target).awaitTermination()
    return spark.read.parquet(f"{target}/latest").select(*LATEST_DOC_COLUMNS)


# Reference SQL (DuckDB, tables registered as views under their names): the
# final state of each stream, whatever the micro-batch split.

def _stream_sql() -> tuple[str, str]:
    latest = "WITH " + DOCS_CTES + """
SELECT id, arg_max_null(symbol, (fetched_at, doc_id)) AS symbol,
       arg_max_null(name, (fetched_at, doc_id)) AS name,
       arg_max_null(categories, (fetched_at, doc_id)) AS categories,
       arg_max_null(max_supply, (fetched_at, doc_id)) AS max_supply,
       arg_max_null(last_updated, (fetched_at, doc_id)) AS last_updated,
       max(fetched_at) AS fetched_at,
       arg_max_null(doc_id, (fetched_at, doc_id)) AS doc_id
FROM docs WHERE doc_ok GROUP BY id
"""
    return MERGE_UPSERT_SQL, latest


STREAM_INGEST_SQL, STREAM_DETAIL_LATEST_SQL = _stream_sql()
