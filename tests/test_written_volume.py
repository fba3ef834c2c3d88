"""Landed bodies are large, so jobs write them well compressed and shuffle them rarely."""

from __future__ import annotations

from pathlib import Path

from quotehouse.operators.typed_landing import typed_market_rows
from quotehouse.sources.tables import Warehouse


def test_typed_rows_are_written_with_zstd(spark, sf0001, scratch):
    typed_market_rows(Warehouse(spark, sf0001, typed_folder=f"{scratch}/typed")).count()
    files = [*Path(f"{scratch}/typed").rglob("*.parquet")]
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)
