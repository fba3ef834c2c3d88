"""MinHash fingerprints of texts, and near-duplicate classes found with them.

A fingerprint keeps the least value of every universal hash function over the text's word
shingles; the share of equal places estimates the Jaccard similarity of two texts. For
near duplicates, bands of the fingerprint are joined and the similarity is then computed
from the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.components import connected_components
from quotehouse.llm.groups import Forest, dealt_groups, link_batch, whole_groups
from quotehouse.llm.tables import stored

PERMUTATIONS = 128
#: Bands of five places: texts 0.8 alike share one of them in all but 1 of 20,000 cases.
BANDS, BAND_ROWS = 25, 5
SHINGLES_AT_ONCE = 2048
#: Texts of one band compared in one group; larger groups are dealt out in blocks.
BLOCK = 512
#: Multiplier and increment of each hash function x -> (a * x + b) mod 2**64, high bits kept.
_RANDOM = np.random.default_rng(5)
FACTORS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
INCREMENTS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, np.uint64)


def shingle_hashes(text: bytes, shingle_words: int = 5) -> np.ndarray:
    """A 64-bit hash per word shingle; shorter texts are one shingle, texts without words none."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - shingle_words + 1) if words else 0
    found = np.zeros(n, np.uint64)
    for k in range(min(shingle_words, len(words))):
        found = (found ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(31)
    return found


def signature(text: bytes, shingle_words: int = 5) -> np.ndarray:
    """16 bits of the least value of every hash function; all ones for a text without words."""
    least = np.full(PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    shingles = shingle_hashes(text, shingle_words)
    for start in range(0, len(shingles), SHINGLES_AT_ONCE):
        values = shingles[start:start + SHINGLES_AT_ONCE, None] * FACTORS + INCREMENTS
        np.minimum(least, (values.min(axis=0) >> np.uint64(32)).astype(np.uint32), out=least)
    return least.astype("<u2")


def with_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replaces text columns by binary fingerprints; ``columns`` maps text to fingerprint names.

    Equal texts have equal fingerprints; null texts are empty. Other columns are kept.
    """
    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            prints = [pa.array([signature(t.as_buffer().to_pybytes() if t.is_valid else b"").tobytes()
                                for t in frame.column(text)], pa.binary()) for text in columns]
            kept = frame.drop_columns([*columns])
            yield pa.RecordBatch.from_arrays([*kept.columns, *prints],
                                             [*kept.schema.names, *columns.values()])

    schema = texts.drop(*columns).schema
    for name in columns.values():
        schema = schema.add(name, "binary")
    return texts.mapInArrow(batches, schema)


def likeness(left: Column, right: Column) -> Column:
    """Share of equal places of two fingerprints, the estimate of the Jaccard similarity."""
    same = F.transform(F.sequence(F.lit(0), F.lit(PERMUTATIONS - 1)), lambda i: F.when(
        F.substring(left, i * 2 + 1, F.lit(2)) == F.substring(right, i * 2 + 1, F.lit(2)), 1)
        .otherwise(0))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.lit(float(PERMUTATIONS))


def near_duplicate_classes(docs: DataFrame, least_similarity: float = 0.8, text: str = "text",
                           doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id reachable over similar texts.

    Texts are similar if the Jaccard similarity of their five-word shingles is at least
    ``least_similarity``. Copies are taken together first, so a large group of them costs one
    comparison. Null and empty texts are copies of each other. Every row gets its row.
    """
    body = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(docs[doc_id].alias("doc_id"), body.alias("text"),
                       F.xxhash64(body, F.lit(1)).alias("text_key"))
    copies = stored(rows.select("doc_id", "text_key"), "text_keys")
    distinct = rows.select("text_key", "text").dropDuplicates(["text_key"])
    prints = stored(with_fingerprints(distinct, {"text": "fingerprint"}), "fingerprints")
    bands = F.explode(F.array(*[
        F.struct(F.lit(band).alias("band"),
                 F.substring("fingerprint", band * BAND_ROWS * 2 + 1, BAND_ROWS * 2).alias("places"))
        for band in range(BANDS)]))
    groups = dealt_groups(prints.select("text_key", bands.alias("key")), "text_key", BLOCK)
    groups = stored(groups, "bands")
    met = groups.select("text_key").distinct()

    def shingled(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            sets = [np.unique(shingle_hashes(t.as_buffer().to_pybytes())).tobytes()
                    for t in frame.column("text")]
            yield pa.RecordBatch.from_arrays([frame.column("text_key"), pa.array(sets, pa.binary())],
                                             ["text_key", "shingles"])

    def links(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(frames):
            keys = group["text_key"].to_pylist()
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            forest, found = Forest(len(keys)), []
            for i in range(len(keys)):
                for j in range(i):
                    if forest.root(i) != forest.root(j):
                        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        union = len(sets[i]) + len(sets[j]) - both
                        if both >= least_similarity * union and forest.connect(i, j):
                            found.append((keys[i], keys[j]))
            yield link_batch(found)

    sets = (distinct.join(met, "text_key", "left_semi")
            .mapInArrow(shingled, "text_key long, shingles binary"))
    compared = (groups.join(stored(sets, "shingles"), "text_key")
                .repartition("group_id").sortWithinPartitions("group_id"))
    roots = connected_components(compared.mapInArrow(links, "a long, b long"))
    firsts = copies.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    rooted = stored(firsts.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
                    .withColumn("root", F.coalesce("root", "text_key")), "rooted_texts")
    classes = rooted.groupBy("root").agg(F.min("first_id").alias("class_id"))
    named = stored(rooted.join(classes, "root").select("text_key", "class_id"), "named_texts")
    return copies.join(named, "text_key").select("doc_id", "class_id")
