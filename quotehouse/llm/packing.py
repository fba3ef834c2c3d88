"""Packing of tokenised documents into training sequences of one length.

Bounded-space packing: every partition keeps a fixed number of open sequences and places
each piece where it leaves the smallest gap. When it fits nowhere, the fullest sequence is
closed and a new one opened. What is still open at the end is packed again, together with
that of neighbouring partitions.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.byte_bpe import text_slices, word_encoder
from quotehouse.llm.tables import stored

#: Partitions whose open sequences are merged in one group.
MERGED_PARTITIONS = 32
PIECE = ["doc_id long", "start long", "length long", "ids_crc32 long", "doc_tokens long"]


class OpenSequences:
    """At most ``limit`` sequences (None: any number) that still take pieces."""

    def __init__(self, size: int, limit: int | None, first_id: int):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.gaps: list[tuple[int, int]] = []  # gap and sequence, the smallest gap first
        self.pieces: dict[int, list[tuple]] = {}

    def place(self, piece: tuple, length: int) -> Iterator[tuple[int, list[tuple]]]:
        """Take in a piece; gives the sequences that this closes."""
        at = bisect_left(self.gaps, (length, -1))
        if at < len(self.gaps):
            gap, sequence = self.gaps.pop(at)
        else:
            if len(self.gaps) == self.limit:
                yield self.close(self.gaps.pop(0)[1])
            gap, sequence = self.size, self.next_id
            self.next_id += 1
            self.pieces[sequence] = []
        self.pieces[sequence].append((*piece, sequence, self.size - gap))
        if gap > length:
            insort(self.gaps, (gap - length, sequence))
        else:
            yield self.close(sequence)

    def close(self, sequence: int) -> tuple[int, list[tuple]]:
        return sequence, self.pieces.pop(sequence)


def _pieces(ids: np.ndarray, size: int, with_ids: bool) -> Iterable[tuple[tuple, int]]:
    for start in range(0, len(ids), size):
        part = np.ascontiguousarray(ids[start:start + size], "<u4")
        yield ((start, len(part), zlib.crc32(part), len(ids),
                *([part.view(np.int32)] if with_ids else [])), len(part))


def pack_documents(docs: DataFrame, definition: str, end_id: int, size: int = 2048,
                   open_sequences: int = 64, with_ids: bool = True, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """One row per piece of a document and where it lies.

    A document is its ids followed by ``end_id``; it is cut only where it exceeds ``size``.
    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (over little-endian 32-bit ids), ``doc_tokens``, ``ids`` if ``with_ids``,
    ``sequence_id`` and ``offset`` in the sequence, where pieces follow without gaps.

    * Null and empty texts consist of ``end_id`` alone. Repeated rows are packed each.
    * ``definition`` is a byte-level tokenizer, see ``byte_bpe``.
    """
    names = [c.split()[0] for c in PIECE] + ["ids"] * with_ids + ["sequence_id", "offset"]
    schema = ", ".join([*PIECE, *["ids array<int>"] * with_ids, "sequence_id long", "offset long"])

    def pack(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        partition = TaskContext.get().partitionId()
        room = OpenSequences(size, open_sequences, partition << 33)
        types = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids + [pa.int64()] * 2

        def rows(sequences: list[tuple[int, list[tuple]]], group: int | None) -> pa.RecordBatch:
            found = [piece for _, pieces in sequences for piece in pieces]
            columns = list(zip(*found, strict=True)) or [()] * len(types)
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(columns, types, strict=True)),
                 pa.array([group] * len(found), pa.int64())], [*names, "merge_group"])

        for frame in frames:
            for part in text_slices(frame, "body"):
                ids, lengths = encoder.encode(pa.compute.fill_null(part.column("body"), ""))
                closed, end = [], 0
                for doc, n in zip(part.column("doc_id").to_pylist(), lengths, strict=True):
                    own = np.append(ids[end:end + n], end_id)
                    end += n
                    for piece, length in _pieces(own, size, with_ids):
                        closed += room.place((doc, *piece), length)
                yield rows(closed, None)
        yield rows([*room.pieces.items()], partition // MERGED_PARTITIONS)

    def merge(key: tuple, left: pd.DataFrame) -> pd.DataFrame:
        left = left.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        room = OpenSequences(size, None, (1 << 62) + (int(key[0]) << 33))
        pieces = left[names[:-2]].astype({"doc_id": "object"})
        full = [s for piece in pieces.itertuples(index=False, name=None)
                for s in room.place(piece, piece[2])]
        packed = pd.DataFrame([p for _, ps in [*full, *room.pieces.items()] for p in ps],
                              columns=names)
        return packed.astype({"doc_id": "Int64"})

    bodies = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("body"))
    packed = stored(bodies.mapInArrow(pack, f"{schema}, merge_group long"), "packed")
    merged = (packed.where(F.col("merge_group").isNotNull()).groupBy("merge_group")
              .applyInPandas(merge, schema))
    return packed.where(F.col("merge_group").isNull()).drop("merge_group").union(merged)
