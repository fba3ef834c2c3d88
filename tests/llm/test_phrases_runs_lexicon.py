"""Telling phrases, runs of repeating words and the word lexicon against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotehouse.llm import collocations as phrases
from quotehouse.llm import jobs
from quotehouse.llm import word_lexicon as lexicon
from quotehouse.llm.byte_bpe import text_slices, tokenizer_from_file
from quotehouse.llm.periodic_runs import collapse_runs, runs_of
from quotehouse.llm.tables import stored

#: Columns besides text and lang have names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, ids string, chunk string, runs string"


def some_documents(spark):
    """Null, empty and blank texts, repeated rows, odd signs and white space, and a long text."""
    random.seed(4)
    known = ["new york city", "The the", "a\tb", "é漢 x", "<|endoftext|>", "it's", "12½", "zz.", "q!\nnew york",
             "new\x0byork", "end;", "\x1c \x85", " "]
    texts = [None, "", " \n\t", *(" ".join(random.choices(known, k=random.randint(1, 60))) for _ in range(60)),
             "very long text, " * 9000]
    langs = [None, "en", "de", "und"]
    rows = [(i, t, random.choice(langs), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "new york", None, None, None, None)], DOCS)


def expected_phrases(docs, min_count: int, longest: int, most: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    sizes: Counter = Counter()
    for doc in docs:
        lang = doc.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (doc.text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1)
                                for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= min_count and len(p) > 1}
        within = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if frequent[p[i:i + k]] == a}
        rows = []
        for p, a in frequent.items():
            if p not in within:
                score, k = min((1000 * a * sizes[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        result += [(lang, n, p.decode(), -a, left, right, sizes[lang], -score)
                   for n, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(result)


@pytest.mark.parametrize("merged_at_once", [1 << 21, 50])
def test_phrases_equal_a_count_of_all(spark, monkeypatch, merged_at_once):
    monkeypatch.setattr(phrases, "MERGED_AT_ONCE", merged_at_once)  # one range or many
    docs = some_documents(spark)
    got = phrases.collocations(docs, min_count=3, longest=4, most=25).collect()
    assert sorted(map(tuple, got)) == expected_phrases(docs.collect(), 3, 4, 25)


def test_phrases_of_tables_without_any(spark):
    docs = some_documents(spark)
    assert phrases.collocations(docs.limit(0)).isEmpty()
    assert phrases.collocations(docs, min_count=10**6).isEmpty()


def test_query_uses_phrases_of_100_and_more(spark, tmp_path):
    texts = [("new york " * 50, "en"), ("new york x " * 50, "en"), ("old york " * 99, "en"), (None, None)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, jobs.telling_phrases(spark, str(tmp_path)).collect()))
    assert got == expected_phrases(docs.collect(), 100, 5, 2000)
    assert got


@pytest.mark.parametrize("bits", [1, 5, 18, 31])
def test_filters_lose_nothing(bits):
    random.seed(bits)
    pairs = np.array(sorted({random.getrandbits(2 * bits) for _ in range(3000)}), np.uint64)
    numbers = phrases.permuted(pairs, bits)
    assert (phrases.restored(numbers, bits) == pairs).all() and len(set(numbers.tolist())) == len(pairs)
    numbers.sort()
    counts = np.arange(1, len(numbers) + 1) * 1000
    found = phrases.filter_entries(**phrases.quotient_filter(numbers, counts, 2 * bits))
    assert (found[0] == numbers).all() and (found[1] == counts).all()


def plain_runs(words: list, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p))
                          for p in range(1, period))
            if end > start and length >= max(min_length, min_exponent * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_exponent", [2, 4])
def test_runs_equal_a_look_at_every_period(spark, min_exponent):
    random.seed(min_exponent)
    texts: list[str | None] = [None, "", " \x0b\n", "a", "a\ta\na a\ra a", "b a a a a a a"]
    for _ in range(300):
        words: list[str] = []
        while len(words) < random.randint(0, 70):
            stretch = random.choices(["a", "b", "é", "d.", "\x1c"][:random.randint(1, 5)], k=random.randint(1, 6))
            words = (words + stretch * random.randint(1, 6))[:-random.randint(1, 3)]
        texts.append(random.choice([" ", "\n"]).join(words))
    rows = [(i, t, None, None, None, "r") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4], (None, "a", None, None, None, None)], DOCS)
    got = collapse_runs(docs, min_length=6, min_exponent=min_exponent).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        text = texts[row.doc_id] if row.doc_id is not None else "a"
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 6, min_exponent)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in again)
    assert collapse_runs(docs.limit(0)).isEmpty()


def test_runs_of_long_texts():
    once = list(range(700))
    assert runs_of([-1, *once * 60, *once[:9], -2], 6, 4) == [(1, 700 * 60 + 9, 700)]
    assert runs_of([7] * 100_000, 6, 4) == [(0, 100_000, 1)]


def test_transducer_numbers_its_words():
    random.seed(1)
    words = sorted({bytes(random.choices(b"abc\xff\x00", k=random.randint(1, 7))) for _ in range(3000)})
    arrays = lexicon.transducer(words)
    assert len(arrays["base"]) < len(words) / 2  # endings are shared

    def place(word: bytes) -> int:
        state, number = len(arrays["base"]) - 1, 0
        for byte in word:
            slot = arrays["base"][state] + byte
            if arrays["owner"][slot] != state:
                return -1
            state, number = arrays["target"][slot], number + arrays["output"][slot]
        return int(number) if arrays["ends"][state] else -1

    assert [place(w) for w in words] == [*range(len(words))]
    assert all(place(w + b"z") == -1 for w in words)


@pytest.mark.parametrize("share", [1e-6, 0.02, 2.0])
def test_ids_do_not_depend_on_the_lexicon(spark, share):
    definition = tokenizer_from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    library = Tokenizer.from_str(definition)
    docs = some_documents(spark)
    tokens = lexicon.encode_with_lexicon(docs, definition, lexicon.write_lexicon(docs, definition, share))
    texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
    found = lexicon.decode_to_text(tokens, definition).collect()
    assert Counter((r.doc_id, r.text) for r in found) == texts
    for row in found:
        assert row.ids == library.encode(row.text, add_special_tokens=False).ids
    assert lexicon.encode_with_lexicon(docs.limit(0), definition, lexicon.write_lexicon(docs.limit(0), definition)).isEmpty()
    cut = spark.createDataFrame([(None,), ([],), (library.encode("漢").ids[:1],)], "ids array<int>")
    assert [r.text for r in lexicon.decode_to_text(cut, definition).collect()] == [None, "", "�"]


def test_large_rows_are_stored_a_few_at_once(spark):
    values = F.expr("transform(sequence(1, 500000), i -> xxhash64(id, i))")
    rows = spark.range(0, 12, 1, 1).select("id", values.alias("numbers"))
    table = stored(rows, "large_rows", large_rows=True)
    digest = F.xxhash64("id", "numbers")
    assert sorted(table.select(digest).collect()) == sorted(rows.select(digest).collect())
    file = pq.ParquetFile(table.inputFiles()[0].removeprefix("file://"))
    groups = [file.metadata.row_group(g) for g in range(file.num_row_groups)]
    assert max(g.total_byte_size for g in groups) < 32 << 20


def test_decoding_holds_few_ids_at_once():
    """The memory that decoding takes depends neither on the rows of a batch nor on their place in it."""
    definition = tokenizer_from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    table = pa.array(lexicon.token_bytes(definition), pa.binary())
    ids = pa.array([[262] * 1000, None, [], *[[262] * 1000] * 3000], pa.list_(pa.int32()))
    slices = [p.column("ids") for p in text_slices(pa.record_batch([ids], ["ids"]), "ids", 1 << 20)]
    assert [len(s) for s in slices] == [1050, 1048, 905]
    for part in slices:
        before = pa.total_allocated_bytes()
        found = lexicon.joined_tokens(part, table)
        assert pa.total_allocated_bytes() - before < 6 << 20
        assert found.to_pylist() == [None if i is None else b" the" * len(i) for i in part.to_pylist()]


def test_round_trip_query(spark, tmp_path):
    docs = some_documents(spark)
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        expected[row.doc_id, len(ids), *(hashlib.sha256(t.encode()).hexdigest()
                                         for t in (",".join(map(str, ids)), back))] += 1
    assert Counter(map(tuple, jobs.lexicon_round_trip(spark, str(tmp_path)).collect())) == expected


def test_words_are_cut_as_by_the_library():
    merger = lexicon.Merger(tokenizer_from_file(jobs.tokenizer_file("byte_bpe_50k.json")))
    random.seed(2)
    signs = [*"aé1² \n\t'!ˁ˂漢", "\x1c", "\x85", "\xa0", "'s", "'LL", "　", "՘"]
    for _ in range(3000):
        text = "".join(random.choices(signs, k=12))
        assert merger.words(text) == [text[a:b] for _, (a, b) in merger.cut(text)]
    assert merger.merged([" the", "zzq"])[1].sum() == len(merger.merged([" the", "zzq"])[0])
    assert pa.array([" the"]).to_pylist() == merger.words(" the")
