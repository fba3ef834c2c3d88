"""Helpers that the corpus operators share: reading, storing and adding columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
import zstandard
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.session import new_output_path


#: Row groups end after a few megabytes; Parquet otherwise collects 100 rows before it looks at their size.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}
#: Has Spark delete what a query shuffled as soon as it ends, not when the session happens to collect garbage.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the tables stored since ``passing_tables`` began.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def _file_system(path: str) -> tuple[JavaObject, JavaObject]:
    """Hadoop's file system for ``path``, and the path as it takes it."""
    spark = SparkSession.active()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def write_file(path: str, data: bytes) -> None:
    """One file in storage that Spark reaches, such as the shared folder."""
    files, place = _file_system(path)
    out = files.create(place)
    try:
        out.write(data)
    finally:
        out.close()


@contextmanager
def passing_tables() -> Iterator[None]:
    """Tables that ``stored`` writes in this block are deleted at its end, but for those to keep.

    What was shuffled for a table is deleted once the table is written.
    """
    conf = SparkSession.active().conf
    deletes = conf.get(DELETE_SHUFFLES)
    before = _passing.set([])
    conf.set(DELETE_SHUFFLES, "true")
    try:
        yield
    finally:
        conf.set(DELETE_SHUFFLES, deletes)
        for path in _passing.get():
            files, folder = _file_system(path)
            files.delete(folder, True)
        _passing.reset(before)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str, keep: bool = False, large_rows: bool = False) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then neither compute it again nor depend on the executors that made it.
    ``keep`` lets the table outlast the block of ``passing_tables`` that it is written in.
    Of ``large_rows``, with megabytes each, only a few are written and read at once.
    """
    path = new_output_path(df.sparkSession, job)
    df.write.options(**LARGE_ROWS if large_rows else {}).parquet(path)
    if not keep and _passing.get() is not None:
        _passing.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with compressed ``packed`` bytes instead of ``body`` (binary), for a smaller shuffle."""
    def pack(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(3).compress
        for frame in frames:
            packed = pa.array(map(compress, frame.column("body").to_pylist()), pa.binary())
            yield frame.drop_columns("body").append_column("packed", packed)

    return rows.mapInArrow(pack, rows.drop("body").schema.add("packed", "binary"))


def as_row(df: DataFrame, **extra: Column) -> DataFrame:
    """The whole input row in one column ``row``, beside the operator's own columns.

    Input columns then cannot clash with the names an operator uses for its work.
    """
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("row"),
                     *[value.alias(name) for name, value in extra.items()])


def with_results(df: DataFrame, columns: list[str], results: Mapping[str, Column]) -> DataFrame:
    """Unpack ``row``; results replace input columns of their name, new ones follow."""
    kept = [results[c].alias(c) if c in results else F.col("row").getField(c).alias(c)
            for c in columns]
    return df.select(*kept, *[v.alias(k) for k, v in results.items() if k not in columns])


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for a row.

    A column that a lambda function refers to is otherwise computed again for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
