"""Comparison of rows that share a key, in groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.tables import stored


def dealt_groups(keyed: DataFrame, member: str, block: int) -> DataFrame:
    """``keyed`` with a ``group_id`` instead of ``key``, sorted by group within partitions.

    Any two rows with the same key meet in a group; keys with one row are left out. Rows of
    a key with more than ``block`` rows are dealt into blocks by a hash of ``member``, and
    each pair of blocks makes a group of its own, so no group is larger than about two blocks.
    """
    sizes = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "group_sizes")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(F.col("own"), other), F.greatest(F.col("own"), other)))
    return (keyed.join(sizes, "key").withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("pair", F.explode(pairs))
            .withColumn("group_id", F.xxhash64("key", "pair"))
            .drop("key", "n", "blocks", "own", "pair")
            .repartition("group_id").sortWithinPartitions("group_id"))


def whole_groups(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The groups of a partition sorted by ``group_id``, each as a whole."""
    rest: list[pa.Table] = []
    for frame in frames:
        ids = frame.column("group_id").to_numpy(zero_copy_only=False)
        table, start = pa.Table.from_batches([frame]), 0
        for end in [*((ids[1:] != ids[:-1]).nonzero()[0] + 1), len(ids)]:
            if rest and rest[0]["group_id"][0].as_py() != ids[start]:
                yield pa.concat_tables(rest)
                rest = []
            rest.append(table.slice(start, end - start))
            start = end
    if rest:
        yield pa.concat_tables(rest)


class Forest:
    """Which members of a group are connected so far."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def connect(self, a: int, b: int) -> bool:
        """Connect two members; false if they already were."""
        a, b = self.root(a), self.root(b)
        self.parent[b] = a
        return a != b


def link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
