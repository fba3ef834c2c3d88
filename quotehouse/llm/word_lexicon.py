"""Byte-level BPE with a lexicon of frequent words.

The frequent words of a corpus are compiled, with their token ids, into a minimal acyclic
transducer: an automaton in which words share beginnings and endings, and whose arcs add up
to a word's number in the list of ids. It is written once to the shared folder, shipped to
the executors as a file and mapped into memory there, so that all workers of a machine share
one copy. Words that it lacks are merged by the vocabulary itself; ids never depend on which
words are frequent.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer, pre_tokenizers

from quotehouse.llm.byte_bpe import (IDS_AT_ONCE, byte_characters, joined_tokens, text_slices,
                                     token_bytes)
from quotehouse.llm.tables import stored, write_file
from quotehouse.session import new_output_path

#: Text bytes encoded at once in a task; each word that the lexicon lacks is merged once in them.
BYTES_AT_ONCE = 2 << 20
#: Text bytes whose words are counted at once in a task.
COUNTED_AT_ONCE = 8 << 20
#: Words held as Python strings at once.
WORDS_AT_ONCE = 1 << 17
#: White space, letters and numbers up to U+02C1, the last character that ``WORDS`` knows.
SPACE, LETTER, NUMBER = r"\t-\r \x85\xa0", r"A-Za-zªµºÀ-ÖØ-öø-ˁ", r"0-9²³¹¼-¾"
LAST_CHARACTER = "ˁ"
#: How byte-level vocabularies cut a text into words before they merge bytes.
WORDS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
                   rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class Merger:
    """Cuts texts into words and encodes words, both by a tokenizer definition (JSON)."""

    def __init__(self, definition: str):
        whole = Tokenizer.from_str(definition)
        self.model = Tokenizer(whole.model)
        self.characters = dict(enumerate(byte_characters()))
        self.cut = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
        self.at_special = re.compile("|".join(f"({re.escape(s)})" for s in self.special) or "(?!)")

    def words(self, text: str) -> list[str]:
        """The words of ``text``; special tokens in it are words of their own."""
        if any(s in text for s in self.special):
            return [w for part in self.at_special.split(text) if part
                    for w in ([part] if part in self.special else self.plain_words(part))]
        return self.plain_words(text)

    def plain_words(self, text: str) -> list[str]:
        if text.isascii() or max(text) <= LAST_CHARACTER:
            return WORDS.findall(text)
        return [text[start:end] for _, (start, end) in self.cut(text)]

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row and the number of ids of each."""
        written = [w.encode().decode("latin-1").translate(self.characters) for w in words]
        found = self.model.encode(written, is_pretokenized=True, add_special_tokens=False)
        ids, places = np.array(found.ids, np.int32), np.array(found.word_ids, np.int64)
        special = [i for i, w in enumerate(words) if w in self.special]
        for i in reversed(special):
            own = np.flatnonzero(places == i)
            ids = np.concatenate([ids[:own[0]], [self.special[words[i]]], ids[own[-1] + 1:]])
            places = np.delete(places, own[1:])
        return ids.astype(np.int32), np.bincount(places, minlength=len(words))


def minimal_automaton(words: list[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """States of the smallest automaton that accepts just ``words``; the last one is the start.

    ``words`` are sorted, distinct and not empty. A state tells whether a word may end there
    and has an arc (byte, state) for each next byte. States that accept the same endings are one.
    """
    states: dict[tuple, int] = {}
    path: list[list] = [[False, {}]]
    previous = b""
    for word in [*words, b""]:
        for depth in range(len(previous), len(commonprefix([previous, word])), -1):
            ends, arcs = path.pop()
            path[-1][1][previous[depth - 1]] = states.setdefault((ends, (*arcs.items(),)), len(states))
        path += [[False, {}] for _ in word[len(path) - 1:]]
        path[-1][0] = bool(word)
        previous = word
    start = (False, (*path[0][1].items(),))
    states.pop(start, None)
    return [*states, start]


def transducer(words: list[bytes]) -> dict[str, np.ndarray]:
    """The minimal automaton of ``words`` as flat arrays, with outputs on its arcs.

    The arc of state ``s`` for byte ``b`` lies at ``base[s] + b`` if ``owner`` is ``s`` there.
    The ``output`` of the arcs of a word add up to the word's place in ``words``.
    """
    states = minimal_automaton(words)
    accepted = np.zeros(len(states), np.int64)
    base = np.zeros(len(states), np.int32)
    free = np.ones(512 + 256 * len(states), bool)
    owner, target, output = (np.full(len(free), -1, np.int32) for _ in range(3))
    for number, (ends, arcs) in enumerate(states):
        accepted[number] = ends + sum(accepted[to] for _, to in arcs)
    # States with many arcs are placed first, in order; those with one arc fill the gaps.
    order = sorted((s for s, (_, arcs) in enumerate(states) if arcs), key=lambda s: -len(states[s][1]))
    start, gap = 0, 256
    for number in order:
        ends, arcs = states[number]
        labels = np.array([b for b, _ in arcs])
        if len(arcs) > 1:
            while not (fits := free[start + np.arange(256)[:, None] + labels].all(axis=1)).any():
                start += 256
            base[number] = start + int(fits.argmax())
        else:
            while not free[gap]:
                gap += 1
            base[number] = gap - int(labels[0])
        slots = base[number] + labels
        free[slots], owner[slots] = False, number
        target[slots] = [to for _, to in arcs]
        output[slots] = ends + np.cumsum([0, *(accepted[to] for _, to in arcs[:-1])])
    used = int(np.flatnonzero(~free).max(initial=0)) + 257
    return {"base": base, "ends": np.array([ends for ends, _ in states], np.int32),
            "owner": owner[:used], "target": target[:used], "output": output[:used]}


class Lexicon:
    """The transducer and the ids of its words, mapped from a file."""

    def __init__(self, path: str):
        table = pa.ipc.open_file(pa.memory_map(path)).read_all()
        self.arrays = {c: table[c].chunk(0).values.to_numpy() for c in table.column_names}

    def places(self, words: pa.StringArray) -> np.ndarray:
        """The place of each word in the lexicon, -1 if it is not there."""
        a = self.arrays
        ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        found = np.full(len(words), -1, np.int64)
        walking = np.flatnonzero(np.diff(ends))
        at, left = ends[walking].astype(np.int64), np.diff(ends)[walking]
        state, place = np.full(len(walking), len(a["base"]) - 1), np.zeros(len(walking), np.int64)
        while len(walking):
            slot = a["base"][state] + data[at]
            place, left, at = place + a["output"][slot], left - 1, at + 1
            known = a["owner"][slot] == state
            state = a["target"][slot]
            over = known & (left == 0)
            over[over] = a["ends"][state[over]] == 1
            found[walking[over]] = place[over]
            on = known & (left > 0)
            walking, at, left, state, place = (x[on] for x in (walking, at, left, state, place))
        return found


def frequent_words(docs: DataFrame, share: float, text: str = "text") -> list[str]:
    """Words between spaces that make up at least ``share`` of all that repeat in the documents.

    There are at most ``1 / share`` of them, however large the corpus is.
    """
    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for part in text_slices(frame, "body", COUNTED_AT_ONCE):
                words = pc.split_pattern(part.column("body"), " ").flatten()
                yield pa.RecordBatch.from_arrays(words.value_counts().flatten(), ["word", "n"])

    counts = docs.select(docs[text].alias("body")).mapInArrow(count, "word string, n long")
    repeated = stored(counts.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"),
                      "repeated_words")
    total = repeated.agg(F.sum("n")).first()[0] or 0
    return [r.word for r in repeated.where(F.col("n") >= share * total).select("word").collect()]


def write_lexicon(docs: DataFrame, definition: str, share: float = 1e-6, text: str = "text") -> str:
    """Compile the frequent words of ``docs`` and ship them to all executors; gives the file's name.

    Only words that are at least ``share`` of the corpus are taken, which bounds the file.
    """
    spark, merger = docs.sparkSession, Merger(definition)
    pieces = {w for word in frequent_words(docs, share, text) for w in merger.plain_words(" " + word)}
    words = sorted(w.encode() for w in pieces - {*merger.special})
    ids, sizes = merger.merged([w.decode() for w in words]) if words else (np.empty(0), np.empty(0))
    arrays = transducer(words) | {"ids": ids, "id_ends": np.concatenate([[0], np.cumsum(sizes)])}
    table = pa.table({k: pa.array([v.astype(np.int32)], pa.list_(pa.int32())) for k, v in arrays.items()})
    folder = new_output_path(spark, "lexicon")
    name = f"lexicon-{folder.rpartition('/')[2]}.arrow"
    out = pa.BufferOutputStream()
    with pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table)
    write_file(f"{folder}/{name}", out.getvalue().to_pybytes())
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def _encoded(texts: list[str], merger: Merger, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row and the number of ids of each text."""
    counts, waiting, cut = [0], [], [pa.array([], pa.string())]
    for text in texts:
        found = merger.words(text)
        counts.append(len(found))
        waiting += found
        if len(waiting) > WORDS_AT_ONCE:
            cut.append(pa.array(waiting, pa.string()))
            waiting = []
    words = pa.chunked_array([*cut, pa.array(waiting, pa.string())]).combine_chunks().dictionary_encode()
    places, known = lexicon.places(words.dictionary), lexicon.arrays["id_ends"]
    ids, seen = lexicon.arrays["ids"], places >= 0
    starts, sizes = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
    starts[seen], sizes[seen] = known[places[seen]], np.diff(known)[places[seen]]
    if not seen.all():
        new, own = merger.merged(words.dictionary.filter(pa.array(~seen)).to_pylist())
        starts[~seen], sizes[~seen] = len(ids) + np.cumsum(own) - own, own
        ids = np.concatenate([ids, new])
    order = words.indices.to_numpy()
    lengths = sizes[order]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    flat = ids[np.repeat(starts[order] - ends[:-1], lengths) + np.arange(ends[-1])]
    return flat, np.diff(ends[np.cumsum(counts)])


def encode_with_lexicon(docs: DataFrame, definition: str, lexicon: str, text: str = "text",
                        doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and token ``ids`` of every row, as the tokenizer ``definition`` gives them.

    ``lexicon`` is the name that ``write_lexicon`` gave. Special tokens in a text get their own
    id, none are added. Null and empty texts have no ids, repeated rows each get their row, an
    empty table gives an empty one, and texts may be of any length.
    """
    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, words = Merger(definition), Lexicon(SparkFiles.get(lexicon))
        for frame in frames:
            for part in text_slices(frame, "body", BYTES_AT_ONCE):
                texts = pc.fill_null(part.column("body"), "").to_pylist()
                ids, lengths = _encoded(texts, merger, words)
                ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32()))],
                    ["doc_id", "ids"])

    return (docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("body"))
            .mapInArrow(batches, "doc_id long, ids array<int>"))


def decode_to_text(tokens: DataFrame, definition: str) -> DataFrame:
    """Adds ``text`` to a table with a column ``ids``; special tokens are written out.

    Ids become bytes first and characters only as a whole. Bytes that are no character, as at
    the ends of a part of a text, read U+FFFD. Null ids give null.
    """
    rest = tokens.drop("text")

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(token_bytes(definition), pa.binary())
        for frame in frames:
            for part in text_slices(frame, "ids", IDS_AT_ONCE):
                texts = [None if t is None else t.decode("utf-8", "replace")
                         for t in joined_tokens(part.column("ids"), table).to_pylist()]
                yield part.append_column("text", pa.array(texts, pa.string()))

    return rest.mapInArrow(batches, StructType([*rest.schema, StructField("text", StringType())]))
