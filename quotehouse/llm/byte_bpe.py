"""Byte-level BPE over Arrow batches: ids with character offsets, and the way back.

Texts are encoded by ranks with the tiktoken library, or by a tokenizer definition with the
tokenizers library. For the latter a text is cut at single spaces, where no token can reach
across, so that a word that occurs again is looked up instead of encoded again.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

#: Text bytes encoded at once in a task.
BYTES_AT_ONCE = 2 << 20
#: Ids decoded at once in a task.
IDS_AT_ONCE = 1 << 20
#: Words remembered in a worker, some 40 MB; beyond that it starts anew.
WORDS_KEPT = 250_000
#: White space next to a space (or the mark below): such texts cannot be cut at every space.
WIDE_SPACE = r"\x00| [\s\v\pZ\x{85}\x1C-\x1F]|[\s\v\pZ\x{85}\x1C-\x1F] |^ | $"
WORD_START = re.compile(r"(?<=\S)(?= \S)")
LETTERS = re.compile(" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+")
#: Signs after a letter are words of their own; a mark stands for the missing space.
SIGNS, MARK = r"([A-Za-z])([.,;:!?)]+)", "\0"
#: How split patterns leave the last white space of several to the word after it, and the same
#: for texts that are cut before that one. No step back is needed then, at any length.
LAST_SPACE_APART, ALL_SPACE = r"|\s+(?!\S)|\s+", r"|\s+"
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LAST_SPACE = re.compile(rf"(?<=[{SPACE}])(?=[{SPACE}][^{SPACE}])")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Bytes that are visible in Latin-1 stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def _halves(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two parts whose merge makes ``token``, found by merging with lower ranks only."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        best = min(range(len(parts) - 1),
                   key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return parts


def tokenizer_from_ranks(path: str, split_pattern: str) -> str:
    """Tokenizer definition (JSON) for a file of base64 tokens with their ranks.

    Every match of ``split_pattern`` is encoded on its own; there are no special tokens.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    characters = byte_characters()
    written = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [tuple(written[part] for part in _halves(token, ranks))
              for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    tokenizer = Tokenizer(models.BPE({written[t]: rank for t, rank in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(split_pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


def tokenizer_from_file(path: str) -> str:
    """Tokenizer definition of a tokenizers JSON file with a byte-level vocabulary."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts by the words in them; ids of words are kept for the next texts."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        # Runs of letters need no pattern: their bytes go to the model as characters, in one
        # text per thousand, with the character of a line end between them.
        self.characters = dict(enumerate(byte_characters()))
        self.runs = Tokenizer(self.tokenizer.model)
        self.runs.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(self.characters[10])
        self.widths = np.fromiter(map(len, _token_bytes(definition)), np.int64)
        self.forget()

    def forget(self) -> None:
        self.places = {"": 0}
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(2, np.int64)

    def learn(self, words: list[str]) -> None:
        runs = [w for w in words if LETTERS.fullmatch(w)]
        others = [w for w in words if not LETTERS.fullmatch(w)]
        calls = ["\n".join(runs[i:i + 1000]).encode().decode("latin-1").translate(self.characters)
                 for i in range(0, len(runs), 1000)]
        found = [np.array(e.ids, np.int32) for encoded in (
            self.runs.encode_batch_fast(calls, add_special_tokens=False),
            self.tokenizer.encode_batch_fast(others, add_special_tokens=False)) for e in encoded]
        flat = np.concatenate(found)
        # Tokens cover the bytes of all words without a gap, which tells where each word ends.
        words = runs + others
        sizes = np.fromiter((len(w) if w.isascii() else len(w.encode()) for w in words), np.int64, len(words))
        ends = np.searchsorted(np.cumsum(self.widths[flat]), np.cumsum(sizes)) + 1
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words)),
                               strict=True))
        self.ids = np.concatenate([self.ids, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])

    def places_of(self, words: list[str]) -> np.ndarray:
        """Where the ids of each word are kept; new words are encoded first."""
        if new := [w for w in dict.fromkeys(words) if w not in self.places]:
            self.learn(new)
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text; none may be null."""
        if len(self.places) > WORDS_KEPT:
            self.forget()
        wide = pa.compute.match_substring_regex(texts, WIDE_SPACE)
        # Arrow cuts at the spaces and finds equal words, so that each is looked up once.
        marked = pa.compute.replace_substring_regex(
            pa.compute.if_else(wide, "", texts), SIGNS, rf"\1 {MARK}\2")
        parts = pa.compute.split_pattern(marked, " ")
        offsets, words = parts.offsets.to_numpy(), parts.flatten()
        firsts = words.take(pa.array(offsets[:-1])).to_pylist()
        words = words.dictionary_encode()
        spaced = self.places_of([word[1:] if word.startswith(MARK) else " " + word
                                 for word in words.dictionary.to_pylist()])
        places = spaced[words.indices.to_numpy()]
        places[offsets[:-1]] = self.places_of(firsts)  # no space in front of these
        # Texts with wide space, empty so far, are put in word by word.
        cut = [WORD_START.split(text) for text in texts.filter(wide).to_pylist()]
        sizes = np.zeros(len(texts), np.int64)
        sizes[wide.to_numpy(zero_copy_only=False)] = [len(words) for words in cut]
        places = np.insert(places, np.repeat(offsets[:-1], sizes),
                           self.places_of([word for words in cut for word in words]))
        starts, lengths = self.ends[places], self.ends[places + 1] - self.ends[places]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])]
        return ids, np.diff(before[offsets + np.concatenate([[0], np.cumsum(sizes)])])


class RankEncoder:
    """Encodes texts by ranks: of all neighbours, those whose union has the lowest id merge first."""

    def __init__(self, definition: str, split_pattern: str):
        tokens = _token_bytes(definition)
        self.widths = np.fromiter(map(len, tokens), np.int64)
        self.cut = split_pattern.endswith(LAST_SPACE_APART)
        if self.cut:
            split_pattern = split_pattern.removesuffix(LAST_SPACE_APART) + ALL_SPACE
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self.ids_of = tiktoken.Encoding("ranks", pat_str=split_pattern, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text; none may be null."""
        found, lengths = [np.empty(0, np.int32)], []
        cut = pa.compute.and_(pa.compute.match_substring_regex(texts, f"[{SPACE}][{SPACE}]"), self.cut)
        for text, is_cut in zip(texts.to_pylist(), cut.to_pylist(), strict=True):
            parts = [np.array(self.ids_of(part), np.int32)
                     for part in (LAST_SPACE.split(text) if is_cut else [text])]
            found += parts
            lengths.append(sum(map(len, parts)))
        return np.concatenate(found), np.array(lengths, np.int64)


@lru_cache(maxsize=2)
def rank_encoder(definition: str, split_pattern: str) -> RankEncoder:
    """The encoder of this worker process, kept from task to task."""
    return RankEncoder(definition, split_pattern)


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process, kept from task to task."""
    return WordEncoder(definition)


def text_slices(frame: pa.RecordBatch, column: str, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batch in slices of bounded text length, or number of list elements, one row at least."""
    values = frame.column(column)
    length = pa.compute.list_value_length if pa.types.is_list(values.type) else pa.compute.binary_length
    sizes = np.cumsum(pa.compute.fill_null(length(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < frame.num_rows:
        limit = size + (sizes[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(sizes, limit, "right")))
        yield frame.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()  # other workers of the machine need it too


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every id, from the vocabulary by the reversed byte table."""
    model = json.loads(definition)
    codes = {c: b for b, c in enumerate(byte_characters())}
    special = {t["id"]: t["content"].encode() for t in model["added_tokens"]}
    table = [b""] * (max([*model["model"]["vocab"].values(), *special]) + 1)
    for token, i in model["model"]["vocab"].items():
        table[i] = bytes(codes[c] for c in token) if i not in special else b""
    for i, content in special.items():
        table[i] = content
    return table


@lru_cache(maxsize=2)
def _token_bytes(definition: str) -> list[bytes]:
    return token_bytes(definition)


def _character_starts(texts: pa.StringArray, widths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Character offsets, in its text, of tokens that cover all texts without a gap.

    A byte's character is the number of bytes before it that begin one.
    """
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    places = np.concatenate([[0], np.cumsum(widths)])
    characters = begins[np.minimum(places[:-1] + 1, len(data))] - 1
    return characters - np.repeat(begins[places[ends[:-1]]], np.diff(ends))


def encode_texts(docs: DataFrame, definition: str, text: str = "text",
                 doc_id: str = "doc_id", with_starts: bool = True,
                 split_pattern: str | None = None) -> DataFrame:
    """``doc_id``, token ``ids`` and, if wanted, the character offset ``starts`` of each token.

    For a definition from ``tokenizer_from_ranks``, its ``split_pattern`` makes this much faster.
    A token that begins inside a character has the offset of that character. Null and
    empty texts have no tokens; repeated rows each get their row.
    """
    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(definition, split_pattern) if split_pattern else word_encoder(definition)
        for frame in frames:
            for part in text_slices(frame, "body"):
                body = pa.compute.fill_null(part.column("body"), "")
                ids, lengths = encoder.encode(body)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                lists = {"ids": ids}
                if with_starts:
                    lists["starts"] = _character_starts(body, encoder.widths[ids], ends)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
                       for values in lists.values())], ["doc_id", *lists])

    schema = "doc_id long, ids array<int>" + ", starts array<int>" * with_starts
    return (docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("body"))
            .mapInArrow(batches, schema))


def joined_tokens(ids: pa.ListArray, table: pa.BinaryArray) -> pa.BinaryArray:
    """The bytes of each list of ids by the ``table`` of all tokens; null for a null list."""
    ends = ids.offsets.to_numpy()
    values = ids.values.slice(ends[0], ends[-1] - ends[0])  # those of a slice alone
    tokens = pa.ListArray.from_arrays(pa.array(ends - ends[0]), table.take(values))
    return pa.compute.if_else(ids.is_valid(), pa.compute.binary_join(tokens, b""), None)


def decode_ids(tokens: DataFrame, definition: str, as_text: bool = True) -> DataFrame:
    """Adds ``decoded`` (bytes) and, if ``as_text``, ``text`` to a table with a column ``ids``.

    Ids are turned into bytes first and into characters only as a whole, so characters
    split over tokens come back. A character cut off at either end of the ids, as in a
    part of a text, reads U+FFFD in ``text`` and is kept in ``decoded``. Null ids give null.
    """
    schema = tokens.drop("decoded", "text").schema

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(_token_bytes(definition), pa.binary())
        for frame in frames:
            for part in text_slices(frame, "ids", IDS_AT_ONCE):
                decoded = joined_tokens(part.column("ids"), table)
                found = part.append_column("decoded", decoded)
                if as_text:
                    texts = [None if d is None else d.decode("utf-8", "replace") for d in decoded.to_pylist()]
                    found = found.append_column("text", pa.array(texts, pa.string()))
                yield found

    names = schema.names[:]
    schema.add("decoded", "binary")
    if as_text:
        schema.add("text", "string")
    return tokens.select(names).mapInArrow(batches, schema)
