"""Removal of lines that many documents share, such as menus, banners and notices.

Lines are exploded, normalised and hashed; the documents of each hash are counted,
and lines of hashes over the threshold are dropped. The other lines are put together
again in their order.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.tables import as_row, computed_once, stored, with_results

#: ASCII white space that does not count at either end of a line.
EDGE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(EDGE_SPACE)), ascii_uppercase, ascii_lowercase)


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def frequent_line_hashes(texts: DataFrame, text: str, min_docs: int, min_chars: int) -> DataFrame:
    """Hashes of the line keys that occur in at least ``min_docs`` rows of ``texts``.

    A key counts once in each document, and counts are summed before they are
    shuffled, so a line that every document has is no burden to one task.
    """
    hashes = F.transform(
        F.filter(F.transform(lines_of(F.col(text)), line_key),
                 lambda key: F.char_length(key) >= min_chars),
        lambda key: F.xxhash64(key))
    return (texts.select(F.explode(F.array_distinct(hashes)).alias("line_hash"))
            .groupBy("line_hash").agg(F.count("*").alias("n_docs"))
            .where(F.col("n_docs") >= min_docs).select("line_hash"))


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                        with_counts: bool = True, text: str = "text",
                        doc_id: str = "doc_id") -> DataFrame:
    """The documents without the lines that at least ``min_docs`` of them share.

    With ``with_counts``, adds ``n_lines`` (before dropping) and ``n_dropped``; an input
    column of such a name is then replaced. All other columns are kept.

    * A null text counts as empty, which is one empty line, and comes back as empty.
    * Keys shorter than ``min_chars`` characters are never dropped.
    * Every row is a document of its own, also when its id or text repeats.
    * An empty table gives an empty table.
    * The time for a text grows with its length, however many lines it has.
    """
    # Equal texts under one id lose the same lines, so this key needs no row number.
    rows = as_row(docs, doc_key=F.xxhash64(docs[doc_id], docs[text]), body=docs[text])
    frequent = stored(frequent_line_hashes(rows.select("body"), "body", min_docs, min_chars),
                      "frequent_lines")
    dropped = (
        rows.select("doc_key", F.posexplode(lines_of(F.col("body"))).alias("position", "line"))
        .select("doc_key", "position", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_key", "position", F.xxhash64("key").alias("line_hash"))
        .join(frequent, "line_hash")
        .groupBy("doc_key").agg(F.collect_set("position").alias("dropped")))
    lines = lines_of(F.col("body"))

    def without_dropped(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    results = {text: F.when(F.col("dropped").isNull(), F.coalesce("body", F.lit("")))
               .otherwise(computed_once(lines, without_dropped))}
    if with_counts:
        results["n_lines"] = F.size(lines).cast("long")
        results["n_dropped"] = F.coalesce(F.size("dropped"), F.lit(0)).cast("long")
    return with_results(rows.join(dropped, "doc_key", "left"), docs.columns, results)
