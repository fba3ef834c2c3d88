"""Typed market rows, written once for all steps and, in a kept landing, for all jobs.

Reading a landed body as JSON costs far more than reading its typed columns. So the typed rows
of a warehouse are written to shared storage, and outcomes, merge, audits and quotes read those.
With ``typed_folder`` in the warehouse they are kept there by label date: a later job only reads
the bodies of dates on which rows have landed since. Without it they last for one handle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.operators.merge import read_stored
from quotehouse.session import new_output_path
from quotehouse.sources.market import parse_market_rows
from quotehouse.sources.tables import Warehouse


def _grown_labels(landed: DataFrame, typed: DataFrame) -> list[str | None]:
    """Labels with other numbers of landed and typed rows: the landing only ever grows."""
    counts = (landed.select(F.col("snapshot_date").alias("label"), F.lit(1).alias("n"))
              .unionAll(typed.select("label", F.lit(-1).alias("n"))))
    return [r[0] for r in counts.groupBy("label").agg(F.sum("n").alias("n")).where("n <> 0").collect()]


def typed_market_rows(wh: Warehouse) -> DataFrame:
    """``parse_market_rows`` of the landed market rows, copies included, each body parsed once.

    A run that stops early leaves dates with a wrong number of rows, which the next one types again.
    """
    if "typed_market_rows" not in wh.memo:
        rows = parse_market_rows(wh.market_rows)
        if wh.typed_folder is None:
            folder = new_output_path(wh.spark, "typed_market_rows")
            rows.write.option("compression", "zstd").parquet(folder)
            typed = wh.spark.read.schema(rows.schema).parquet(folder)
        else:
            typed = wh.within_labels(read_stored(wh.spark, wh.typed_folder, rows.schema), "label")
            labels = _grown_labels(wh.market_rows, typed)  # at most one per day
            if labels:
                label = F.col("snapshot_date")
                grown = label.isin([x for x in labels if x is not None])
                if None in labels:
                    grown = label.isNull() | grown
                (parse_market_rows(wh.market_rows.where(grown)).write.mode("overwrite").option("compression", "zstd")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("label").parquet(wh.typed_folder))
                typed = wh.within_labels(read_stored(wh.spark, wh.typed_folder, rows.schema), "label")
        wh.memo["typed_market_rows"] = typed
    return wh.memo["typed_market_rows"]
