"""Removal of long passages that occur more than once, to the byte.

The method is bucket-pointer refinement, as known from suffix arrays. Starts of strings are
put into buckets by their first bytes. A bucket is refined by the bucket identifiers of later
offsets: two strings of 2n bytes are equal if the identifiers of their first n bytes are, and
those at offset n. Refined identifiers are used for the next refinement, up to the full length.
Identifiers are hashes of the bytes, so that executors agree on them without a common rank.

Only strings that may repeat are followed to the end. All strings that share their least
64-byte identifier at the same place form a run; runs are what is shuffled and compared.
Buckets of one run drop out, runs that are equal as a whole need no look at single strings,
and the others are refined in small groups of strings before they are followed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse.llm.tables import packed_texts, stored, with_results

ANCHOR_BYTES = 64
#: Bytes of a text refined at once; a very long text is taken in parts that overlap.
PART_BYTES = 1 << 21
#: Bits that hold the place of an anchor in such a part when anchors are compared.
PLACE = np.uint64((1 << 22) - 1)
#: Neighbouring strings that are refined together before they are looked at one by one.
GROUP = 8
RUN = "doc_key long, start long, strings long, anchor long, block long"


def refined(ids: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of longer strings from those of their beginning and of a later offset."""
    mixed = ids[:-offset] * np.uint64(0x9E3779B97F4A7C15) + ids[offset:]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def string_ids(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Identifiers of all strings of 64 bytes and of each longer length, by their start."""
    ids = data.astype(np.uint64)
    for n in (1, 2, 4):  # the first buckets are the eight bytes themselves
        ids = (ids[:-n] << np.uint64(8 * n)) | ids[n:]
    for n in (8, 16, 32):
        ids = refined(ids, n)
    found, n = [ids], ANCHOR_BYTES
    for length in lengths:  # ascending
        while 2 * n < length:
            ids, n = refined(ids, n), 2 * n
        found.append(refined(ids, length - n))
    return found


def runs_of(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of strings, anchor and block identifier of the runs of a text."""
    span = length - ANCHOR_BYTES + 1
    for base in range(0, len(text) - length + 1, PART_BYTES):
        data = np.frombuffer(text, np.uint8)[base:base + PART_BYTES + length - 1]
        anchors, ids = string_ids(data, length)
        # The least anchor of every string, the leftmost of equal ones, with its place.
        least = (anchors & ~PLACE) | np.arange(len(anchors), dtype=np.uint64)
        n = 1
        while n < span:
            offset = min(n, span - n)
            least, n = np.minimum(least[:-offset], least[offset:]), n + offset
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        strings = np.diff(np.append(starts, len(least)))
        ends = ids[starts + strings - 1]
        block = refined(np.stack([ids[starts] + strings.astype(np.uint64), ends], 1).ravel(), 1)[::2]
        yield (starts + base, strings, anchors[(least[starts] & PLACE).astype(np.int64)].view(np.int64),
               block.view(np.int64))


def groups_of_strings(run: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """A run's strings in groups of up to 8 neighbours that lie alike around the anchor.

    For each group: the place of its first string, the number of strings, the identifier of
    the bytes that all of them hold and that of the whole group; then those of all strings.
    """
    anchors, shared, ids = string_ids(run, length - GROUP + 1, length)
    anchor = int((anchors[:length - ANCHOR_BYTES + 1] & ~PLACE).argmin())
    starts = np.arange(anchor % GROUP - GROUP, len(ids), GROUP)
    starts = starts[starts > -GROUP]
    first, end = np.maximum(starts, 0), np.minimum(starts + GROUP, len(ids))
    blocks = (ids[first] * np.uint64(0x9E3779B97F4A7C15)) ^ ids[end - 1] ^ (end - first).astype(np.uint64)
    return first, end - first, shared[starts + GROUP - 1].view(np.int64), blocks.view(np.int64), \
        ids.view(np.int64)


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``doc_key`` and ``spans`` (start, strings): starts of repeated strings in ``texts``."""
    def runs(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for key, body in zip(frame.column("doc_key"), frame.column("body"), strict=True):
                for found in runs_of(body.as_buffer().to_pybytes(), length):
                    keys = pa.array(np.full(len(found[0]), key.as_py()), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [keys, *map(pa.array, found)],
                        ["doc_key", "start", "strings", "anchor", "block"])

    found = texts.mapInArrow(runs, RUN)
    anchors = stored(found.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("block") == F.max("block")).alias("alike"))
        .where("n > 1").drop("n"), "anchors")
    shared = stored(found.join(anchors, "anchor"), "shared_runs")
    mixed = shared.where("NOT alike")
    blocks = stored(mixed.groupBy("anchor", "block").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_key", "start", "strings")).alias("at")), "blocks")
    whole = (shared.where("alike").select("doc_key", "start", "strings")
             .union(mixed.join(blocks.where("n > 1"), ["anchor", "block"])
                    .select("doc_key", "start", "strings")))

    # One run of every other block is refined further, beside one of each repeated block.
    wanted = (blocks.select("at.*", "anchor", (F.col("n") == 1).alias("single"))
              .groupBy("doc_key").agg(F.collect_list(
                  F.struct("start", "strings", "anchor", "single")).alias("runs")))

    def follow(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for frame in frames:
            for key, packed, wanted_runs in zip(*(frame.column(c) for c in ("doc_key", "packed", "runs")),
                                                strict=True):
                data = np.frombuffer(unpack(packed.as_py()), np.uint8)
                runs = wanted_runs.as_py()
                first, sizes, shared, blocks, ids = zip(*(groups_of_strings(
                    data[r["start"]:r["start"] + r["strings"] + length - 1], length) for r in runs),
                    strict=True)
                groups = [len(f) for f in first]
                start, anchor, single = (np.repeat([r[c] for r in runs], groups)
                                         for c in ("start", "anchor", "single"))
                sizes = np.concatenate(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(start), key.as_py())), pa.array(start + np.concatenate(first)),
                     pa.array(sizes), pa.array(anchor), pa.array(single),
                     pa.array(np.concatenate(shared)), pa.array(np.concatenate(blocks)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                              pa.array(np.concatenate(ids)))],
                    ["doc_key", "start", "strings", "anchor", "single", "shared", "block", "ids"])

    followed = stored(
        packed_texts(texts).dropDuplicates(["doc_key"]).join(wanted, "doc_key").mapInArrow(
            follow, "doc_key long, start long, strings long, anchor long, single boolean, shared long, "
                    "block long, ids array<long>"), "string_groups")
    # Again, buckets of one drop out and groups that are equal as a whole are done.
    buckets = stored(followed.groupBy("anchor", "shared").agg(
        F.count("*").alias("n"), (F.min("block") == F.max("block")).alias("alike"))
        .where("n > 1").drop("n"), "string_buckets")
    left = followed.join(buckets, ["anchor", "shared"])
    whole = whole.union(left.where("alike AND single").select("doc_key", "start", "strings"))
    strings = stored(
        left.where("NOT alike")
        .select("doc_key", "anchor", "single", "start", F.posexplode("ids").alias("place", "string"))
        .select("doc_key", "anchor", "single", (F.col("start") + F.col("place")).alias("start"), "string"),
        "strings")
    again = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    parts = (strings.where("single").join(again, ["anchor", "string"])
             .select("doc_key", "start", F.lit(1).cast("long").alias("strings")))
    return whole.union(parts).groupBy("doc_key").agg(
        F.collect_list(F.struct("start", "strings")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """Removes every byte that a string of ``length`` bytes covers which also starts elsewhere.

    Elsewhere is any other place, in the same document or another; matches do not cross
    documents, and all strings are judged on the input. Adds ``kept`` (the remaining bytes,
    which may begin or end inside a character), ``n_bytes``, ``n_removed`` and ``removed``
    (start and end of each removed run) in place of the text. All other columns are kept,
    input columns of these names replaced.

    * A null text counts as empty. Texts shorter than ``length`` are never touched.
    * Every row is a document of its own, so a repeated row repeats its whole text.
    """
    if length < ANCHOR_BYTES + GROUP:
        raise ValueError(f"length must be at least {ANCHOR_BYTES + GROUP}")
    others = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*[docs[c] for c in others]).alias("row"),
                       F.xxhash64(docs[doc_id], docs[text]).alias("doc_key"),
                       F.coalesce(docs[text], F.lit("")).cast("binary").alias("body"))
    spans = repeated_spans(rows.select("doc_key", "body"), length)
    results = "kept binary, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>"

    def cut(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for frame in frames:
            out = []
            for packed, found in zip(frame.column("packed"), frame.column("spans"), strict=True):
                data = np.frombuffer(unpack(packed.as_py()), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if found.is_valid and len(found):
                    start, strings = (found.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + strings + length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                out.append((data[~gone].tobytes(), len(data), int(gone.sum()),
                            [{"start": int(a), "end": int(b)} for a, b in turns]))
            columns = zip(*out, strict=True) if out else ((),) * 4
            types = (pa.binary(), pa.int64(), pa.int64(),
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [frame.column("row"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["row", "kept", "n_bytes", "n_removed", "removed"])

    schema = StructType([*rows.select("row").schema, *StructType.fromDDL(results)])
    joined = packed_texts(rows).join(spans, "doc_key", "left").select("row", "packed", "spans")
    return with_results(joined.mapInArrow(cut, schema), others,
                        {c: F.col(c) for c in ("kept", "n_bytes", "n_removed", "removed")})
