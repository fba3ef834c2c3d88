"""Phrases whose words stand together far more often than chance would have it.

Phrases are counted one length after the other. A phrase is the pair of the two phrases one word
shorter that overlap in it, so only phrases with two frequent parts are counted, and the numbers
of the parts fit into one integer at every length.

Each chunk of the corpus counts its phrases in a counting quotient filter: the integer is permuted
invertibly, its high bits are the place in the filter and its low bits are stored. Nothing is lost,
and a filter takes a few bytes a phrase. As filters are sorted, those of all chunks are merged range
by range; phrases found frequent get a number, which goes back to the chunks that have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.llm.byte_bpe import text_slices
from quotehouse.llm.tables import stored

#: Text bytes whose phrases are counted in one filter, and those cut into words at once.
CHUNK_BYTES, BYTES_AT_ONCE = 8 << 20, 2 << 20
#: Phrases in a range of merged filters, on average and at most.
MERGED_AT_ONCE = 1 << 21
#: Pieces end at these signs; a byte that no text has marks their place.
PIECE_ENDS, MARK = b".,;:!?\n\x0b\x0c\r", b"\xff"
ROUNDS = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]
LONGS = pa.list_(pa.int64())


def _mixed(half: np.ndarray, constant: np.uint64, bits: int) -> np.ndarray:
    return ((half + np.uint64(1)) * constant) >> np.uint64(64 - bits)


def permuted(pairs: np.ndarray, bits: int) -> np.ndarray:
    """Numbers of ``2 * bits`` bits dealt out evenly, each to another one."""
    left, right = pairs >> np.uint64(bits), pairs & np.uint64((1 << bits) - 1)
    for constant in ROUNDS:
        left, right = right, left ^ _mixed(right, constant, bits)
    return left << np.uint64(bits) | right


def restored(numbers: np.ndarray, bits: int) -> np.ndarray:
    """The pairs that ``permuted`` has turned into ``numbers``."""
    left, right = numbers >> np.uint64(bits), numbers & np.uint64((1 << bits) - 1)
    for constant in reversed(ROUNDS):
        left, right = right ^ _mixed(left, constant, bits), left
    return left << np.uint64(bits) | right


def quotient_filter(numbers: np.ndarray, counts: np.ndarray, bits: int) -> dict[str, bytes | int]:
    """A filter of sorted, distinct ``numbers`` of ``bits`` bits with their counts."""
    rest_bits = bits - min(bits, int(log2(len(numbers))))
    size = np.bincount((numbers >> np.uint64(rest_bits)).astype(np.int64), minlength=1 << bits - rest_bits)
    rest = (numbers & np.uint64((1 << rest_bits) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return {"rest_bits": rest_bits, "sizes": size.astype("<u4").tobytes(),
            "rests": rest[:, :ceil(rest_bits / 8)].tobytes(), "counts": counts.astype("<u4").tobytes()}


def filter_entries(rest_bits: int, sizes: bytes, rests: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted numbers in a filter and their counts."""
    found = np.frombuffer(counts, "<u4").astype(np.int64)
    size = np.frombuffer(sizes, "<u4")
    rest = np.zeros((len(found), 8), np.uint8)
    rest[:, :ceil(rest_bits / 8)] = np.frombuffer(rests, np.uint8).reshape(len(found), -1)
    places = np.repeat(np.arange(len(size), dtype=np.uint64), size)
    return places << np.uint64(rest_bits) | rest.view("<u8").ravel(), found


def chunks_of_words(docs: DataFrame) -> DataFrame:
    """Chunks of one language: their distinct ``words`` with ``counts``, and the text as places
    in that list (``ids``), with -1 between pieces."""
    pieces = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")

    def cut(texts: pa.Array) -> pa.Array:
        whole = b"\n".join(texts.to_pylist()).lower().translate(pieces)
        return pa.array((whole + b"\n").replace(b"\n", b" " + MARK + b" ").split(), pa.binary())

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for frame in frames:
            for part in text_slices(frame, "body", CHUNK_BYTES):
                for lang in part.column("lang").unique():
                    own = part.filter(pc.equal(part.column("lang"), lang))
                    words = pa.chunked_array([cut(s.column("body")) for s in text_slices(own, "body", BYTES_AT_ONCE)])
                    coded = words.combine_chunks().dictionary_encode()
                    places = coded.indices.to_numpy()
                    mark = pc.index(coded.dictionary, MARK).as_py()
                    counts = np.bincount(places)
                    counts[mark] = 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([chunk]), pa.array([lang.as_py()]), pa.array([coded.dictionary], pa.list_(pa.binary())),
                         pa.array([counts], LONGS), pa.array([np.where(places == mark, -1, places)], pa.list_(pa.int32()))],
                        ["chunk", "lang", "words", "counts", "ids"])
                    chunk += 1

    return docs.mapInArrow(batches, "chunk long, lang string, words array<binary>, counts array<long>, ids array<int>")


def count_words(chunks: DataFrame, ranges: int, min_count: int) -> DataFrame:
    """Words that occur ``min_count`` times in all chunks of their language.

    Rows without a ``chunk`` have the ``words`` of one ``lang`` with new ``ids`` and ``counts``, and
    ``n``, the number of all words of that language that are in the same range of hashes. The others
    have the new ids (``ids``) of the places (``pairs``) in the list of words of a chunk.
    """
    def deal(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for chunk, lang, words, counts in zip(*frame.columns, strict=True):
                listed = words.values
                own = (hash_array(listed.to_numpy(zero_copy_only=False)) % np.uint64(ranges)).astype(np.int64)
                order = np.argsort(own, kind="stable")
                ends = pa.array(np.searchsorted(own[order], np.arange(ranges + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, values) for values in (
                    listed.take(pa.array(order)), counts.values.take(pa.array(order)), pa.array(order))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(ranges), pa.int64()), pa.array([chunk.as_py()] * ranges, pa.int64()),
                     pa.array([lang.as_py()] * ranges), *lists], ["range", "chunk", "lang", "words", "counts", "places"])

    def merge(table: pa.Table) -> pa.Table:
        number, rows, numbered = table["range"][0].as_py(), [], 0
        for lang in table["lang"].unique():
            own = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
            words, counts, places = (own[c].chunk(0).flatten() for c in ("words", "counts", "places"))
            coded = words.dictionary_encode()
            codes = coded.indices.to_numpy()
            totals = np.bincount(codes, counts.to_numpy(), len(coded.dictionary)).astype(np.int64)
            frequent = totals >= min_count
            new = np.where(frequent, (numbered + np.cumsum(frequent) - 1) * ranges + number, -1)
            numbered += int(frequent.sum())
            rows.append((None, lang.as_py(), coded.dictionary.filter(pa.array(frequent)), None, new[frequent],
                         totals[frequent], int(totals.sum())))
            ids, places = new[codes], places.to_numpy()
            ends = np.cumsum([0, *pc.list_value_length(own["words"]).to_pylist()])
            for chunk, start, end in zip(own["chunk"].to_pylist(), ends[:-1], ends[1:], strict=True):
                known = np.flatnonzero(ids[start:end] >= 0) + start
                if len(known):
                    rows.append((chunk, None, None, places[known], ids[known], None, None))
        types = [pa.int64(), pa.string(), pa.list_(pa.binary()), LONGS, LONGS, LONGS, pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                        ["chunk", "lang", "words", "pairs", "ids", "counts", "n"])

    dealt = chunks.select("chunk", "lang", "words", "counts").mapInArrow(
        deal, "range long, chunk long, lang string, words array<binary>, counts array<long>, places array<long>")
    return dealt.groupBy("range").applyInArrow(
        merge, "chunk long, lang string, words array<binary>, pairs array<long>, ids array<long>, counts array<long>, n long")


def pairs_in(ids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where two frequent phrases follow each other, and the number of that pair."""
    at = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
    return at, ids[at].astype(np.uint64) << np.uint64(bits) | ids[at + 1].astype(np.uint64)


def count_pairs(chunks: DataFrame, bits: int, ranges: int, min_count: int) -> DataFrame:
    """Pairs of neighbouring ids that occur ``min_count`` times in all chunks.

    Rows without a ``chunk`` have the ``pairs`` themselves with new ``ids`` and ``counts``; the
    others have the new ids of those that a chunk has. ``ranges`` is a power of two.
    """
    range_bits = min(2 * bits, int(log2(ranges)))
    low = 2 * bits - range_bits

    def filters(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for chunk, ids in zip(frame.column("chunk").to_pylist(), frame.column("ids"), strict=True):
                numbers = permuted(pairs_in(ids.values.to_numpy(), bits)[1], bits)
                numbers, counts = np.unique(numbers, return_counts=True)
                ends = np.searchsorted(numbers >> np.uint64(low), np.arange((1 << range_bits) + 1))
                rows = [{"range": r, "chunk": chunk, **quotient_filter(
                            numbers[a:b] & np.uint64((1 << low) - 1), counts[a:b], low)}
                        for r, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    def merge(table: pa.Table) -> pa.Table:
        number = table["range"][0].as_py()
        fields = table.select(["rest_bits", "sizes", "rests", "counts"]).to_pylist()
        parts = [filter_entries(**f) for f in fields]
        numbers, counts = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.argsort(numbers, kind="stable")  # merges the sorted parts
        sorted_numbers = numbers[order]
        firsts = np.flatnonzero(np.concatenate([[True], sorted_numbers[1:] != sorted_numbers[:-1]]))
        totals = np.add.reduceat(counts[order], firsts)
        frequent = totals >= min_count
        new = np.where(frequent, (np.cumsum(frequent) - 1 << range_bits) + number, -1)
        ids = np.empty(len(numbers), np.int64)
        ids[order] = np.repeat(new, np.diff(np.append(firsts, len(numbers))))

        def pairs(found: np.ndarray) -> np.ndarray:
            return restored(found | np.uint64(number << low), bits).astype(np.int64)

        rows = [(None, pairs(sorted_numbers[firsts][frequent]), new[frequent], totals[frequent])]
        start = 0
        for chunk, (own, _) in zip(table["chunk"].to_pylist(), parts, strict=True):
            here = ids[start:start + len(own)]
            start += len(own)
            if (here >= 0).any():
                rows.append((chunk, pairs(own[here >= 0]), here[here >= 0], None))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64(), *[LONGS] * 3],
                                                        strict=True)], ["chunk", "pairs", "ids", "counts"])

    found = chunks.mapInArrow(filters, "range long, chunk long, rest_bits long, sizes binary, rests binary, counts binary")
    return found.groupBy("range").applyInArrow(
        merge, "chunk long, pairs array<long>, ids array<long>, counts array<long>")


def with_new_ids(chunks: DataFrame, found: DataFrame, bits: int | None) -> DataFrame:
    """``chunks`` whose ids are those of the phrases in ``found``, -1 where there is none.

    Phrases are pairs of the present ids, or these themselves without ``bits``.
    """
    def renumber(own: pa.Table, new: pa.Table) -> pa.Table:
        if not own.num_rows:
            return own
        ids = own["ids"].chunk(0).values.to_numpy()
        at, pairs = pairs_in(ids, bits) if bits else (np.flatnonzero(ids >= 0), ids[ids >= 0].astype(np.uint64))
        result = np.full(len(ids), -1, np.int64)
        if new.num_rows:
            known, number = (new[c].combine_chunks().values.to_numpy() for c in ("pairs", "ids"))
            order = np.argsort(known)
            place = np.minimum(np.searchsorted(known, pairs.astype(np.int64), sorter=order), len(known) - 1)
            same = known[order[place]] == pairs.astype(np.int64)
            result[at[same]] = number[order[place[same]]]
        idle = (result[1:] < 0) & (result[:-1] < 0)
        result = result[np.append(True, ~idle)]
        return pa.table([own["chunk"], pa.array([result], pa.list_(pa.int32()))], ["chunk", "ids"])

    return (chunks.select("chunk", "ids").groupBy("chunk")
            .cogroup(found.select("chunk", "pairs", "ids").groupBy("chunk"))
            .applyInArrow(renumber, "chunk long, ids array<int>"))


def frequent_phrases(docs: DataFrame, min_count: int, longest: int) -> tuple[list[DataFrame], DataFrame]:
    """Tables of the frequent phrases of 1, 2, ... words, and the number of words of each language.

    Columns: ``id``, ``lang``, ``phrase``, ``a`` (its count), ``heads`` and ``tails``: the counts of
    what stands before and after each cut.
    """
    chunks = stored(chunks_of_words(docs), "word_chunks", large_rows=True)
    total = chunks.agg(F.sum(F.size("ids"))).first()[0] or 0
    ranges = 1 << max(0, ceil(log2(max(1, total) / MERGED_AT_ONCE)))
    found = stored(count_words(chunks, ranges, min_count), "word_counts", large_rows=True)
    by_language = found.where("chunk IS NULL")
    sizes = by_language.groupBy("lang").agg(F.sum("n").alias("n"))
    none = F.expr("cast(array() as array<bigint>)")
    known = by_language.select("lang", F.explode(F.arrays_zip("words", "ids", "counts")).alias("w")).select(
        F.col("w.ids").alias("id"), "lang", F.col("w.words").cast("string").alias("phrase"),
        F.col("w.counts").alias("a"), none.alias("heads"), none.alias("tails"))
    found = found.where("chunk IS NOT NULL")
    phrases, bits = [known], None
    for _ in range(2, longest + 1):
        chunks = stored(with_new_ids(chunks, found, bits), "phrase_chunks", large_rows=True)
        bits = max(1, int(phrases[-1].agg(F.max("id")).first()[0] or 0).bit_length())
        if bits > 31:
            raise ValueError("too many frequent phrases for one integer a pair; raise min_count")
        found = stored(count_pairs(chunks, bits, ranges, min_count), "phrase_counts", large_rows=True)
        pairs = found.where("chunk IS NULL").select(F.explode(F.arrays_zip("pairs", "ids", "counts")).alias("p")).select(
            F.col("p.ids").alias("id"), F.col("p.counts").alias("a"), F.shiftright("p.pairs", bits).alias("left"),
            F.col("p.pairs").bitwiseAND(F.lit((1 << bits) - 1)).alias("right"))
        left, right = (phrases[-1].select(F.col("id").alias(side), F.struct("lang", "phrase", "a", "heads", "tails").alias(name))
                       for side, name in (("left", "l"), ("right", "r")))
        phrases.append(stored(pairs.join(left, "left").join(right, "right").select(
            "id", "l.lang", F.concat_ws(" ", "l.phrase", F.substring_index("r.phrase", " ", -1)).alias("phrase"), "a",
            F.concat("l.heads", F.array("l.a")).alias("heads"), F.concat(F.array("r.a"), "r.tails").alias("tails"),
            "left", "right"), "phrases"))
        found = found.where("chunk IS NOT NULL")
    return phrases, sizes


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, most: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` telling phrases of 2 to ``longest`` words in each language, by ``rank``.

    Words are what spaces and tabs divide, with A-Z in lower case; no phrase reaches over a line
    end or one of ``.,;:!?``. ``a`` is how often the phrase occurs (``min_count`` at least) among
    the ``n`` words of its language. Cut in two, with parts that occur ``l`` and ``r`` times, it
    scores ``floor(1000 * a * n / (l * r))``; its lowest cut counts. Phrases that only occur within
    one longer phrase are left out.

    Null texts have no words; a null language is ``und``. Repeated rows count each. An empty
    table, or one without frequent phrases, gives an empty result.
    """
    bodies = docs.select(F.coalesce(docs[lang], F.lit("und")).alias("lang"),
                         F.coalesce(docs[text], F.lit("")).cast("binary").alias("body"))
    phrases, sizes = frequent_phrases(bodies, min_count, longest)
    kept = []
    for own, longer in zip(phrases[1:], [*phrases[2:], None], strict=True):
        if longer is not None:
            within = [longer.where(F.col("a") == F.element_at(counts, place)).select(F.col(side).alias("id"))
                      for side, counts, place in (("left", "heads", -1), ("right", "tails", 1))]
            own = own.join(within[0].union(within[1]), "id", "left_anti")
        kept.append(own.select("lang", "phrase", "a", "heads", "tails"))
    cuts = F.expr("""array_min(transform(heads, (l, i) -> named_struct(
        'score', 1000 * cast(a as decimal(20, 0)) * n div (cast(l as decimal(20, 0)) * tails[i]),
        'words', i, 'l', l, 'r', tails[i])))""")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (reduce(DataFrame.union, kept).join(sizes, "lang").withColumn("cut", cuts)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
