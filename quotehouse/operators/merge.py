"""Keyed merge of market rows and the write paths of the raw and fact tables.

The merge keeps one row per ``(id, snapshot_date)``: the row from the last pull
(by ``started_at``, then ``pull_id``) holding the key; inside that pull the copy
with the greatest ``last_updated`` (nulls lowest), then the greatest body text.
It is a single ``groupBy`` whose aggregate is ``max`` of an ordered struct, so
Spark combines partial winners map-side and a key with millions of copies
never has to sit in one task.

Writes rewrite only the ``snapshot_date`` partitions a batch touches (dynamic
partition overwrite): survivors of those dates are the stored rows whose key
the batch lacks, unioned with the batch. Applying the same batch twice gives
the same table, and a key is never removed by a later pull that lacks it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse.sources.schemas import RAW_MARKET_COLUMNS
from quotehouse.sources.tables import read_evolving

_PAYLOAD = [c for c in RAW_MARKET_COLUMNS if c not in ("id", "snapshot_date", "pull_id")]


def merge_market_rows(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Reduce loadable parsed market rows to one winning row per key.

    ``rows`` needs ``id``, ``snapshot_date``, ``started_at``, ``pull_id``,
    ``last_updated``, ``body`` and the payload columns; ``extra`` columns of
    the winning row are carried along after the raw columns.
    """
    winner = F.max(F.struct(
        F.col("started_at").alias("started_at"),
        F.col("pull_id").alias("pull_id"),
        F.col("last_updated").alias("lu"),
        F.col("body").alias("body"),
        *[F.col(c).alias(c) for c in [*_PAYLOAD, *extra]],
    )).alias("w")
    merged = rows.where(F.col("id").isNotNull()).groupBy("id", "snapshot_date").agg(winner)
    return merged.select(
        "id", "snapshot_date", F.col("w.pull_id").alias("pull_id"),
        *[F.col("w").getField(c).alias(c) for c in [*_PAYLOAD, *extra]],
    )


REVISED = ["current_price", "market_cap", "market_cap_rank", "total_volume"]


def market_revisions(rows: DataFrame) -> DataFrame:
    """Every set of values an asset had on a date, with the time in which it was the known one.

    ``rows`` are as for ``merge_market_rows``. Each pull counts with its winning row; a
    revision starts where price, cap, rank or volume differ from the pull before. The window
    holds one narrow row per pull of an asset on one date.
    """
    best = F.max(F.struct("last_updated", "body", *REVISED)).alias("w")
    per_pull = rows.groupBy("id", "snapshot_date", "started_at", "pull_id").agg(best).select(
        "id", "snapshot_date", "started_at", "pull_id", *[f"w.{c}" for c in REVISED])
    order = Window.partitionBy("id", "snapshot_date").orderBy("started_at", "pull_id")
    same = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in REVISED])
    first = F.row_number().over(order) == 1
    return (per_pull.withColumn("starts", first | ~same).where("starts").select(
        "id", "snapshot_date", F.row_number().over(order).cast("long").alias("revision"), "pull_id", *REVISED,
        F.col("started_at").alias("known_from"), F.lead("started_at").over(order).alias("known_to")))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path`` and holds anything (markers do not count)."""
    if not path_exists(spark, path):
        return False
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    entries = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(jvm_path)
    return any(not entry.getPath().getName().startswith(("_", ".")) for entry in entries)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table under its declared schema; without any file it is empty."""
    found = (spark.read.schema(schema).parquet(path) if has_data(spark, path)
             else spark.createDataFrame([], schema))
    return found.select(*["`" + name.replace("`", "``") + "`" for name in schema.fieldNames()])


def upsert_partitions(spark: SparkSession, batch: DataFrame, target: str,
                      keys: list[str], partition_col: str = "snapshot_date",
                      dates: list | None = None) -> None:
    """Merge ``batch`` into the table at ``target``, touching only its partitions.

    An empty batch changes nothing.
    Unless the caller names the batch's ``dates``, the batch is checkpointed to
    the shared folder first, so it is computed once while its dates are found.
    """
    if dates is None:
        batch = batch.checkpoint(eager=True)
        dates = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not dates:
        return
    if has_data(spark, target):
        stored = read_evolving(spark, target).where(F.col(partition_col).isin(dates))
        survivors = stored.join(batch.select(*keys), keys, "left_anti")
        out = survivors.unionByName(batch, allowMissingColumns=True)
    else:
        out = batch
    # A rebalance gathers a date in few files, and splits it over tasks when it is large.
    (out.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(target))


def replace_table(df: DataFrame, target: str) -> None:
    """Make the table at ``target`` equal to ``df`` (a full static overwrite)."""
    df.write.mode("overwrite").parquet(target)


def delete_insert(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key is not incoming, plus all incoming rows."""
    survivors = stored.join(incoming.select(*keys).distinct(), keys, "left_anti")
    return survivors.unionByName(incoming)
