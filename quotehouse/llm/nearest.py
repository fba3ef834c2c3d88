"""Nearest vectors by inner product from randomly rotated one-bit codes.

Every vector is rotated at random and only the signs are kept, packed into bits, with two
numbers that correct the estimate. A query's inner products are estimated from the codes.
The estimate's error bound tells which vectors may be among the nearest; only those are
compared with the query in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.tables import stored

#: Vectors and queries compared in one group.
VECTOR_BLOCK = 8192
QUERY_BLOCK = 2048
#: Standard errors between an estimate and its bound.
BOUND = 4.0
INDEX = "vec_id long, vector binary, code binary, norm double, alignment double"
RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def rotation(dimension: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same wherever it is made."""
    gauss = np.random.default_rng(seed).standard_normal((dimension, dimension))
    q, r = np.linalg.qr(gauss)
    return q * np.sign(np.diag(r))


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Vectors that can take part, in double precision and once per id.

    Left out are null ids, vectors that are null, zero or hold null or non-finite
    components, and vectors whose length is not the table's most common one.
    """
    values = F.col("vector")
    rows = (table.select(table[vec_id].cast("long").alias("vec_id"),
                         table[vector].cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.forall(
                values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))
            .where(F.exists(values, lambda x: x != 0)))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n")
    common = lengths.first()
    return (rows.where(F.size("vector") == (common["n"] if common else 0))
            .groupBy("vec_id").agg(F.max("vector").alias("vector")))


def one_bit_codes(vectors: DataFrame) -> DataFrame:
    """The index: packed signs, norm and alignment (code with vector) of every vector."""
    def encode(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            if not frame.num_rows:
                continue
            flat = frame.column("vector").flatten().to_numpy(zero_copy_only=False)
            values = flat.reshape(frame.num_rows, -1)
            norms = np.linalg.norm(values, axis=1)
            turned = values / norms[:, None] @ rotation(values.shape[1])
            alignment = np.abs(turned).sum(axis=1) / np.sqrt(values.shape[1])
            yield pa.RecordBatch.from_arrays(
                [frame.column("vec_id"), pa.array([v.tobytes() for v in values], pa.binary()),
                 pa.array([c.tobytes() for c in np.packbits(turned > 0, axis=1)], pa.binary()),
                 pa.array(norms), pa.array(alignment)],
                ["vec_id", "vector", "code", "norm", "alignment"])

    return vectors.mapInArrow(encode, INDEX)


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def possibly_best(vectors: np.ndarray, near: np.ndarray, query: np.ndarray, k: int,
                  longest: float) -> np.ndarray:
    """The places in ``near`` whose vectors may have one of the ``k`` highest scores, ties included.

    A matrix product is quick, but its last digits depend on a vector's place, which would break
    ties at random. It therefore only leaves out vectors that are behind by more than rounding
    explains. ``longest`` is the greatest norm of the vectors.
    """
    if len(near) <= k:
        return near
    quick = vectors.take(near, axis=0) @ query
    rounding = 2 * len(query) * np.finfo(np.float64).eps * longest * np.linalg.norm(query)
    return near[~(quick < np.partition(quick, -k)[-k] - rounding)]


def best_in_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of a block for each query, by exact inner product."""
    if not queries.num_rows or not block.num_rows:
        return RESULT.empty_table()
    asked, vectors = _matrix(queries["vector"], np.float64), _matrix(block["vector"], np.float64)
    ids, asked_ids = block["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    dimension = vectors.shape[1]
    signs = np.unpackbits(_matrix(block["code"], np.uint8), axis=1, count=dimension)
    signs = signs.astype(np.float32) * 2 - 1
    norm, aligned = block["norm"].to_numpy(), block["alignment"].to_numpy()
    scale = norm / aligned / np.sqrt(dimension)
    spread = (BOUND * norm * np.sqrt(np.maximum(0, 1 - aligned**2)) / aligned
              / np.sqrt(max(dimension - 1, 1)))
    turn, longest = rotation(dimension), norm.max()
    found = []
    for start in range(0, len(asked), 256):
        part = asked[start:start + 256]
        estimates = (part @ turn).astype(np.float32) @ signs.T * scale
        for query, own, guess in zip(part, asked_ids[start:start + 256], estimates, strict=True):
            guess[ids == own] = -np.inf
            highest = guess + spread * np.linalg.norm(query)
            # The best guesses, compared in full, set the score that others must be able to reach.
            first = np.argpartition(-guess, min(4 * k, len(guess) - 1))[:4 * k]
            first = first[ids[first] != own]
            exact = np.sort((vectors[first] * query).sum(axis=1))
            least = exact[-k] if len(exact) >= k else -np.inf
            near = np.flatnonzero((highest >= least - 1e-9 * abs(least)) & (ids != own)) \
                if np.isfinite(least) else np.flatnonzero(ids != own)
            near = possibly_best(vectors, near, query, k, longest)
            scores = (vectors[near] * query).sum(axis=1)
            top = np.lexsort((ids[near], -scores))[:k]
            found.append((np.full(len(top), own), ids[near][top], scores[top]))
    return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], schema=RESULT)


def nearest_vectors(table: DataFrame, is_query: str, k: int = 20, vec_id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest.

    ``is_query`` is a SQL condition on ``vec_id`` that tells the queries. Every other vector
    is a candidate; ties go to the smaller id; with fewer than ``k`` candidates all are
    returned. See ``usable_vectors`` for rows that take no part. An empty table gives none.

    Vectors and queries are dealt into blocks, and each pair of blocks is one small group.
    """
    index = stored(one_bit_codes(usable_vectors(table, vec_id, vector)), "one_bit_codes")
    queries = index.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    blocks = max(1, ceil(index.count() / VECTOR_BLOCK))
    askers = max(1, ceil(queries.count() / QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int, key: str) -> DataFrame:
        return rows.select("*", F.pmod(F.xxhash64(key), F.lit(n_own)).alias(own),
                           F.explode(F.expr(f"sequence(0L, {n_other - 1}L)")).alias(other))

    asked = dealt(queries, "asker", askers, "block", blocks, "query_id")
    given = dealt(index, "block", blocks, "asker", askers, "vec_id")
    found = (asked.groupBy("asker", "block").cogroup(given.groupBy("asker", "block"))
             .applyInArrow(lambda left, right: best_in_block(left, right, k),
                           "query_id long, vec_id long, score double"))
    best = F.slice(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("below"), "vec_id", "score"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"))
