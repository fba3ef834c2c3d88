"""The corpus operators applied to the tables of one folder, with digests of their outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.llm.byte_bpe import (decode_ids, encode_texts, tokenizer_from_file,
                                     tokenizer_from_ranks)
from quotehouse.llm.collocations import collocations
from quotehouse.llm.language_id import fit_language_model, identify_languages
from quotehouse.llm.line_dedup import drop_frequent_lines
from quotehouse.llm.nearest import nearest_vectors
from quotehouse.llm.packing import pack_documents
from quotehouse.llm.quality import judge_quality
from quotehouse.llm.repeats import remove_repeats
from quotehouse.llm.secrets import find_secrets, fit_forest, made_up_findings
from quotehouse.llm.simhash import near_duplicate_groups
from quotehouse.llm.tables import read_table
from quotehouse.llm.word_lexicon import decode_to_text, encode_with_lexicon, write_lexicon

#: How the byte-level vocabulary cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    return judge_quality(docs, trusted).select("doc_id", "lang", "perplexity", "limit", "good")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document because 200 bytes or more repeat elsewhere."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, length=200).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three of four parts of them by id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred",
                    "score", "rejected"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text they decode to."""
    definition = tokenizer_from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"), SPLIT_PATTERN)
    docs = read_table(spark, tables_dir, "documents")
    tokens = encode_texts(docs, definition, with_starts=False, split_pattern=SPLIT_PATTERN)
    decoded = decode_ids(tokens, definition, as_text=False)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate for a secret in the documents, judged; values only as digests."""
    forest = fit_forest(made_up_findings(spark))
    found = find_secrets(read_table(spark, tables_dir, "documents"), forest)
    return found.select("doc_id", "start", F.char_length("value").alias("length"), "n_places",
                        "score", "is_secret", F.sha2("value", 256).alias("value_sha256"))


def documents_without_frequent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document because at least 10 documents have them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (drop_frequent_lines(docs, min_docs=10, min_chars=1)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it is in."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                         "component_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    definition = tokenizer_from_file(tokenizer_file("byte_bpe_50k.json"))
    return pack_documents(read_table(spark, tables_dir, "documents"), definition,
                          END_OF_DOCUMENT, size=2048, with_ids=False)


def lexicon_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, looked up in a lexicon of frequent words, with digests
    of its ids and of the text they decode to."""
    definition = tokenizer_from_file(tokenizer_file("byte_bpe_50k.json"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = encode_with_lexicon(docs, definition, write_lexicon(docs, definition))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_to_text(tokens, definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def telling_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of every language among those that occur 100 times."""
    return collocations(read_table(spark, tables_dir, "documents").select("text", "lang"))
