"""Stretches of words that repeat with a period, such as a phrase said ten times in a row.

A suffix automaton of the words gives a tree in which every repeated string lies on the path of
each prefix that ends with it. Words are appended one after the other; each recolours the path of
its prefix with its own number, as the access of a link-cut tree does. A segment of one colour
then holds the strings that ended last at one earlier word. If such a string is longer than the
distance to that word, both occurrences overlap: a square, which is a run if the next word ends it.

The tree is complete before words are appended, so the segments lie in stacks along its heavy
paths. The automaton only sees the parts of a text where a run is possible at all: there, every
three words in a row have occurred a short way before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotehouse.llm.byte_bpe import text_slices

RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int]]:
    """Length and suffix link of every state. State ``i`` is the prefix of ``i`` words.

    The arc from a prefix to the next is not stored; ``arcs`` has all others.
    """
    n = len(words)
    length, link = [*range(n + 1)], [-1] + [0] * n
    arcs: dict[int, dict[int, int]] = {}
    for i, word in enumerate(words):
        state = link[i]
        while state >= 0:
            if state < n and words[state] == word:
                to = state + 1
                break
            own = arcs.setdefault(state, {})
            if word in own:
                to = own[word]
                break
            own[word] = i + 1
            state = link[state]
        else:
            continue
        if length[to] == length[state] + 1:
            link[i + 1] = to
            continue
        copy = len(length)
        length.append(length[state] + 1)
        link.append(link[to])
        arcs[copy] = {**arcs.get(to, {}), **({words[to]: to + 1} if to <= i else {})}
        link[to] = link[i + 1] = copy
        while state >= 0 and arcs.get(state, {}).get(word) == to:
            arcs[state][word] = copy
            state = link[state]
    return length, link


def heavy_paths(length: list[int], link: list[int]) -> list[int]:
    """The first state of the heavy path that each state is on."""
    order = np.argsort(length, kind="stable")[1:].tolist()
    size, heavy = [1] * len(length), [0] * len(length)
    for state in reversed(order):
        size[link[state]] += size[state]
    size[0] = 0
    for state in order:
        if size[state] > size[heavy[link[state]]]:
            heavy[link[state]] = state
    top = [*range(len(length))]
    for state in order:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs_of(words: list[int], min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least that length and that many periods."""
    length, link = suffix_automaton(words)
    top = heavy_paths(length, link)
    coloured: dict[int, list[tuple[int, int]]] = {}  # by path: longest string and last end, shortest on top
    found = []
    for i in range(len(words)):
        state, below = i + 1, -1
        while state > 0:
            longest, nearest, reach = length[state], -1, 0
            segments = coloured.setdefault(top[state], [])
            while segments and reach < longest:
                reach, last = segments[-1]
                nearest = max(nearest, last)
                shared, period = min(reach, longest), i - last
                # A segment that goes on below has been looked at there.
                if (last != below and shared >= (min_exponent - 1) * period and shared + period >= min_length
                        and (i + 1 == len(words) or words[i + 1] != words[i + 1 - period])):
                    found.append((i + 1 - shared - period, shared + period, period))
                if reach <= longest:
                    segments.pop()
            segments.append((longest, i))
            state, below = link[top[state]], nearest
    return found


def possible_parts(codes: np.ndarray, docs: np.ndarray, min_exponent: int) -> Iterator[tuple[int, int]]:
    """Start and end of parts outside which no run of 6 words or more can lie.

    ``codes`` are the words of several documents, ``docs`` their documents in order. In a run of
    period q every three words have occurred at most q words before, but for the first q.
    """
    if len(codes) < 6:
        return
    keys = docs[2:].astype(np.uint64)
    for k in range(3):
        keys = (keys ^ codes[k:len(codes) - 2 + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    order = np.argsort(keys, kind="stable")
    back = np.zeros(len(keys), np.int64)
    again = keys[order[1:]] == keys[order[:-1]]
    back[order[1:][again]] = (order[1:] - order[:-1])[again]
    back[docs[2:] != docs[:-2]] = 0
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[0], back > 0, [0]])))
        starts, ends = edges[::2], edges[1::2]
        longest_period = (ends - starts + 2) // (min_exponent - 1)
        inside = np.flatnonzero(back)
        far = inside[back[inside] > np.repeat(longest_period, ends - starts)]
        if not len(far):
            break
        back[far] = 0
    first_word = np.searchsorted(docs, docs[starts])
    starts, ends = np.maximum(starts - longest_period, first_word), ends + 2
    start = end = 0
    for s, e in sorted(zip(starts.tolist(), ends.tolist(), strict=True)):
        if s >= end or docs[s] != docs[start]:
            if end:
                yield start, end
            start, end = s, e
        end = max(end, e)
    if end:
        yield start, end


def _runs_by_document(words: pa.Array, counts: np.ndarray, min_length: int,
                      min_exponent: int) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of every document that has any, by start, then period."""
    codes = words.dictionary_encode().indices.to_numpy()
    docs, firsts = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
    found: dict[int, list[tuple[int, int, int]]] = {}
    for start, end in possible_parts(codes, docs, min_exponent):
        if runs := runs_of(codes[start:end].tolist(), min_length, min_exponent):
            doc = int(docs[start])
            before = start - int(firsts[doc])
            found.setdefault(doc, []).extend((s + before, length, q) for s, length, q in runs)
    return {doc: sorted(runs, key=lambda r: (r[0], r[2])) for doc, runs in found.items()}


def collapse_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4, text: str = "text",
                  doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, the ``runs`` of every text and the ``text`` with one period left of each.

    Words are what ASCII white space divides. A run is a stretch of words in which those
    ``period`` apart are equal, with the smallest such period, that no neighbouring word extends.
    Runs have ``min_length`` words (6 or more) and ``min_exponent`` periods (2 or more) at least;
    ``start`` counts words from 0. The words left are joined by one space.

    Null, empty and blank texts have no runs and an empty text. Repeated rows each get their row,
    an empty table gives an empty one. A text may be of any length; its words are held in one task.
    """
    if min_length < 6 or min_exponent < 2:
        raise ValueError("runs have 6 words and 2 periods at least")

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for part in text_slices(frame, "body"):
                texts = [t.split() for t in pc.fill_null(part.column("body"), b"").to_pylist()]
                counts = np.fromiter(map(len, texts), np.int64, len(texts))
                words = pa.array([w for own in texts for w in own], pa.binary())
                found = _runs_by_document(words, counts, min_length, min_exponent)
                for doc, runs in found.items():
                    kept = np.ones(len(texts[doc]), bool)
                    for start, length, period in runs:
                        kept[start + period:start + length] = False
                    texts[doc] = [texts[doc][i] for i in np.flatnonzero(kept)]
                sizes = [len(found.get(doc, ())) for doc in range(len(texts))]
                fields = np.array([r for doc in sorted(found) for r in found[doc]], np.int64).reshape(-1, 3)
                runs = pa.StructArray.from_arrays([pa.array(c) for c in fields.T], ["start", "length", "period"])
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends, runs),
                     pa.array([b" ".join(own) for own in texts], pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "text"])

    return (docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("binary").alias("body"))
            .mapInArrow(batches, f"doc_id long, runs {RUNS}, text string"))
