"""From raw documents to packed training sequences, one stage after the other.

Every stage takes what the one before it kept and is written out before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.llm.byte_bpe import tokenizer_from_file
from quotehouse.llm.jobs import END_OF_DOCUMENT, tokenizer_file
from quotehouse.llm.language_id import drop_unidentified, fit_language_model
from quotehouse.llm.line_dedup import drop_frequent_lines
from quotehouse.llm.packing import pack_documents
from quotehouse.llm.secrets import fit_forest, made_up_findings, redact_secrets
from quotehouse.llm.simhash import keep_one_of_each_group
from quotehouse.llm.tables import read_table, stored


def _with_new_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date after the text has changed."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", length)


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones among them teach."""
    return drop_unidentified(docs, fit_language_model(docs))


def without_frequent_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that 10 or more of them share."""
    return _with_new_length(drop_frequent_lines(docs, with_counts=False))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs, shingle_words=3, max_bits=3)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    return _with_new_length(redact_secrets(docs, fit_forest(made_up_findings(spark))))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids and places in sequences of 2048 tokens."""
    definition = tokenizer_from_file(tokenizer_file("byte_bpe_50k.json"))
    return pack_documents(docs, definition, END_OF_DOCUMENT, size=2048)


STAGES = [
    ("language ID", identified),
    ("line dedup", without_frequent_lines),
    ("SimHash near-dedup", without_near_duplicates),
    ("secret scans", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the table ``documents``; gives the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_").lower())
    return STAGES[-1][1](spark, docs, tables_dir)
