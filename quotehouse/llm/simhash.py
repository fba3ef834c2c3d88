"""SimHash fingerprints and near-duplicate groups at a small bit distance.

Fingerprints close to each other are found by pigeonring filtering: the 64 bits form a
ring of segments, and two fingerprints at distance ``t`` or less always have a start from
which every chain of ``l`` consecutive segments differs in at most ``l * t / 8`` bits.
The first segments of such a chain are equal, which gives exact join keys; the budgets of
the longer chains then prune candidates before the full distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.components import connected_components
from quotehouse.llm.groups import Forest, dealt_groups, link_batch, whole_groups
from quotehouse.llm.tables import as_row, stored, with_results

SEGMENTS = 8
SEGMENT_BITS = 8
HASH_SEED = 42
#: Shingles whose bits are counted at once; bounds the memory that a very long text needs.
SHINGLES_AT_ONCE = 1 << 15
#: Fingerprints of one join key compared in one group; larger groups are dealt out in blocks.
BLOCK = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles, repeats included; 0 for a text without words."""
    words = text.lower().split()  # on bytes: ASCII white space and A-Z only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = words[start:min(start + SHINGLES_AT_ONCE, n) + shingle_words - 1]
        shingles = (zip(*(part[k:] for k in range(shingle_words)))
                    if len(words) >= shingle_words else [words])
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles),
                             np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def with_simhash(texts: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """Replaces the column ``text`` by its signed 64-bit ``simhash``; a null text is empty."""
    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                      for t in frame.column(text)]
            kept = frame.drop_columns(text)
            yield kept.append_column("simhash", pa.array(prints, pa.int64()))

    return texts.mapInArrow(batches, texts.drop(text).schema.add("simhash", "long"))


def _segment_mask(segments: list[int]) -> int:
    """Mask of the given ring segments as a signed 64-bit number."""
    mask = sum(((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * (s % SEGMENTS)) for s in segments)
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def ring_keys(max_bits: int) -> list[tuple[int, list[int]]]:
    """Chain starts with the segments that must be equal for one of its join keys.

    Segments whose budget is below one bit are equal as they stand. Of the next ones,
    as long as their budget is below two bits, all but one are equal; each choice of
    the one that may differ gives a key of its own.
    """
    equal, near = (next(n for n in range(SEGMENTS + 1)
                        if n == SEGMENTS or (n + 1) * max_bits >= budget * SEGMENTS)
                   for budget in (1, 2))
    free = range(equal, near)
    return [(start, [start + s for s in (*range(equal), *others)])
            for start in range(SEGMENTS)
            for others in (combinations(free, len(free) - 1) if len(free) > 1 else [()])]


def chain_links(left: np.ndarray, right: np.ndarray, start: int,
                max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs within ``max_bits`` bits whose chains from ``start`` keep the budgets."""
    differing = left[:, None] ^ right[None, :]
    i, j = np.arange(len(left)).repeat(len(right)), np.tile(np.arange(len(right)), len(left))
    differing = differing.ravel().view(np.uint64)  # of signed numbers, absolute values are counted
    for length in range(1, SEGMENTS + 1):  # the last chain is the whole ring
        mask = np.int64(_segment_mask([start + s for s in range(length)])).view(np.uint64)
        fits = np.bitwise_count(differing & mask) * SEGMENTS <= length * max_bits
        i, j, differing = i[fits], j[fits], differing[fits]
    return i, j


def group_links(prints: np.ndarray, start: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints of a group as all its close pairs would.

    At most one link fewer than there are fingerprints: a pair that is already connected
    adds nothing, so a dense group does not give rise to all its pairs.
    """
    forest = Forest(len(prints))
    links = []
    step = 256
    for a in range(0, len(prints), step):
        for b in range(a, len(prints), step):
            left, right = prints[a:a + step], prints[b:b + step]
            for i, j in zip(*chain_links(left, right, start, max_bits), strict=True):
                if forest.connect(a + int(i), b + int(j)):
                    links.append((int(left[i]), int(right[j])))
    return links


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of ``simhash`` at ``max_bits`` or less.

    The links connect what all close pairs would connect. Fingerprints that share a join
    key are compared in blocks of bounded size, each pair of blocks in a group of its own.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be 0 to {SEGMENTS - 1}")
    keys = F.explode(F.array(*[
        F.struct(F.lit(start).alias("start"), F.lit(n).alias("kind"),
                 F.col("simhash").bitwiseAND(F.lit(_segment_mask(equal))).alias("shared"))
        for n, (start, equal) in enumerate(ring_keys(max_bits))]))
    keyed = prints.select("simhash", keys.alias("key"))
    groups = dealt_groups(keyed.withColumn("start", F.col("key.start")), "simhash", BLOCK)

    def links(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for group in whole_groups(frames):
            found += group_links(group["simhash"].to_numpy(), group["start"][0].as_py(), max_bits)
            if len(found) >= BLOCK:
                yield link_batch(found)
                found = []
        yield link_batch(found)

    return groups.mapInArrow(links, "a long, b long")


def fingerprint_components(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each distinct ``simhash`` with ``component_print``, the fingerprint naming its component."""
    distinct = stored(prints.select("simhash").distinct(), "distinct_simhash")
    roots = connected_components(close_fingerprints(distinct, max_bits))
    return distinct.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", F.coalesce("root", "simhash").alias("component_print"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``simhash`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; a component
    is everything reachable over links, and ``component_id`` its smallest id.

    * Null and empty texts, and texts of white space only, have fingerprint 0.
    * Repeated rows each get their row. A null id names a component only if all ids in it
      are null. An empty table gives an empty result.
    """
    texts = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    prints = stored(with_simhash(texts, shingle_words), "simhash")
    # Copies are taken together before anything is joined.
    firsts = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    rooted = stored(fingerprint_components(prints, max_bits).join(firsts, "simhash"), "rooted")
    ids = rooted.groupBy("component_print").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(ids, "component_print").select("simhash", "component_id"), "named")
    return prints.join(named, "simhash").select("doc_id", "simhash", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                           text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without near duplicates: of each component one row stays, unchanged.

    That is a row with the smallest id, null ids coming last; of several such rows with
    different texts one is chosen by a hash, of equal ones any.
    """
    rows = as_row(docs, text=docs[text], doc_id=docs[doc_id].cast("long"),
                  doc_key=F.xxhash64(docs[doc_id], docs[text]))
    prints = stored(with_simhash(rows.drop("row"), shingle_words), "simhash")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")
    firsts = prints.groupBy("simhash").agg(F.min(order).alias("first"))
    kept = (fingerprint_components(prints, max_bits).join(firsts, "simhash")
            .groupBy("component_print").agg(F.min("first").alias("first"))
            .select("first.doc_key"))
    return with_results(rows.select("row", "doc_key").join(stored(kept, "kept"), "doc_key")
                        .dropDuplicates(["doc_key"]), docs.columns, {})
