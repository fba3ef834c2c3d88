"""Text quality by the perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over bytes. Its counts are
tables that grow with the corpus, and probabilities come from joins with them. Documents
are dealt into shards: only the distinct n-grams of a shard are joined with the model, not
those of every document, and come back to the shard's texts. A document is good if its
perplexity is not above a quantile of the trusted documents in its language, each of these
being scored by a model that has not seen it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.tables import packed_texts, passing_tables, stored

ORDER = 5
#: Text bytes looked at once; bounds the memory that a very long text needs.
BYTES_AT_ONCE = 1 << 22
#: Text bytes in a shard, on average.
SHARD_BYTES = 1 << 24
#: Parts of the trusted documents; each is scored with the counts of the others.
FOLDS = 3


def ngrams(text: bytes) -> Iterator[np.ndarray]:
    """The n-gram that ends at each byte, as a number; a text begins after line ends.

    A-Z count as a-z.
    """
    before = b"\n" * (ORDER - 1)
    for start in range(0, len(text), BYTES_AT_ONCE):
        part = before + text[start:start + BYTES_AT_ONCE].lower()
        before = part[-(ORDER - 1):]
        data = np.frombuffer(part, np.uint8).astype(np.int64)
        grams = data[:len(data) - ORDER + 1]
        for k in range(1, ORDER):
            grams = (grams << 8) | data[k:len(data) - ORDER + 1 + k]
        yield grams


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of several counts with their sums."""
    grams, counts = (np.concatenate(c) for c in zip(*parts, strict=True))
    distinct, places = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(places, counts, len(distinct)).astype(np.int64)


def batch_counts(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct n-grams with their counts, for each few megabytes of texts."""
    waiting, size = [], 0
    for text in texts:
        for grams in ngrams(text):
            waiting.append(grams)
            size += len(grams)
            if size >= BYTES_AT_ONCE:
                yield np.unique(np.concatenate(waiting), return_counts=True)
                waiting, size = [], 0
    if waiting:
        yield np.unique(np.concatenate(waiting), return_counts=True)


def _shard_ngrams(shard: tuple[pa.Scalar], texts: pa.Table, trusted: pa.Table) -> pa.Table:
    """Distinct n-grams of the texts of a shard; ``n`` counts them in trusted texts alone."""
    unpack = zstandard.ZstdDecompressor().decompress
    is_trusted = pc.is_in(texts["doc_id"], trusted["doc_id"])
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for packed, weight in ((texts["packed"].filter(is_trusted), 1), (texts["packed"].filter(pc.invert(is_trusted)), 0)):
        for grams, counts in batch_counts(unpack(p.as_buffer()) for p in packed):
            parts.append((grams, counts * weight))
            if len(parts) == 16:
                parts = [_counted(parts)]
    grams, counts = _counted(parts)
    return pa.table({"shard": np.full(len(grams), shard[0].as_py(), np.int32), "gram": grams, "n": counts})


def _discounted(counts: DataFrame, models: list[str]) -> dict[str, Column]:
    """What each model takes from its counts of 1, 2 and 3 or more.

    It follows from how many n-grams have counts of 1 to 4.
    """
    row = counts.agg(*[F.count_if(F.col(m) == c) for m in models for c in range(1, 5)]).first()
    taken = {}
    for i, m in enumerate(models):
        n = [max(1, found) for found in row[4 * i:4 * i + 4]]
        y = n[0] / (n[0] + 2 * n[1])
        # Never nothing, or a small corpus would leave no probability for what it lacks.
        first, second, more = (min(max(0.1, k - (k + 1) * y * n[k] / n[k - 1]), k) for k in (1, 2, 3))
        taken[m] = (F.when(F.col(m) == 0, 0.0).when(F.col(m) == 1, first).when(F.col(m) == 2, second)
                    .otherwise(more))
    return taken


def kneser_ney(counts: DataFrame) -> DataFrame:
    """For each ``gram`` of ``counts``, the chance of its last byte after the others.

    Each other column of ``counts`` is a model, with 0 for n-grams that it lacks, and becomes a
    column of chances. The highest order uses the counts themselves, lower ones the number of
    different bytes in front. What discounting takes away goes to the next lower order, and at
    last to all 256 bytes alike.
    """
    models = counts.columns[1:]
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1)).alias("gram")
        levels.append(stored(levels[-1].groupBy(shorter).agg(
            *[F.count_if(F.col(m) > 0).alias(m) for m in models]), "ngram_counts"))
    chances = None
    for order, seen in enumerate(reversed(levels), 1):
        taken = _discounted(seen, models)
        context = F.shiftright("gram", 8).alias("context")
        contexts = seen.groupBy(context).agg(
            *[F.sum(m).alias(f"{m}_total") for m in models], *[F.sum(taken[m]).alias(f"{m}_left") for m in models])
        rows = seen.select("*", context).join(contexts, "context")
        if chances is None:
            rows = rows.select("*", *[F.lit(1 / 256).alias(f"{m}_lower") for m in models])
        else:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1)).alias("shorter")
            rows = rows.select("*", shorter).join(chances.select(
                F.col("gram").alias("shorter"), *[F.col(m).alias(f"{m}_lower") for m in models]), "shorter")
        chances = stored(rows.select("gram", *[F.coalesce(F.try_divide(
            F.col(m) - taken[m] + F.col(f"{m}_left") * F.col(f"{m}_lower"), F.col(f"{m}_total")),
            F.col(f"{m}_lower")).alias(m) for m in models]), "ngram_chances")
    return chances


def _perplexities(texts: pa.Table, chances: pa.Table) -> pa.Table:
    """The texts of a shard with ``perplexity`` and ``unseen`` instead of ``packed``."""
    unpack = zstandard.ZstdDecompressor().decompress
    grams = pd.Index(chances["gram"].to_numpy())
    surprises = [-np.log(chances[c].to_numpy()) for c in ("chance", "unseen")]
    found = []
    for packed in texts["packed"]:
        data = unpack(packed.as_buffer())
        totals = np.zeros(2)
        for part in ngrams(data):
            places = grams.get_indexer(part)
            totals += [s[places].sum() for s in surprises]
        found.append(np.exp(totals / len(data)).tolist() if data else (None, None))
    texts = texts.drop_columns(["shard", "packed"])
    for i, name in enumerate(("perplexity", "unseen")):
        texts = texts.append_column(name, pa.array([f[i] for f in found], pa.float64()))
    return texts


def perplexities(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """``texts`` (``doc_id``, ``doc_key``, ``body`` and others) with perplexities instead of ``body``.

    ``perplexity`` is that under the model of all texts with an id in ``trusted`` (``doc_id``, without
    nulls), ``unseen`` that under the model without the part of them that the text would be in.
    """
    size = texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    # All texts of a shard are in the same part. The ids of trusted ones go to the shards that may have them:
    # texts are many times larger, and move only to their shard.
    spread = max(1, ceil(size / SHARD_BYTES / FOLDS))
    by_id = F.pmod(F.xxhash64("doc_id"), F.lit(spread)) * FOLDS
    shard = (F.when(F.col("doc_id").isNull(), F.pmod("doc_key", F.lit(spread)) * FOLDS).otherwise(by_id)
             + F.pmod(F.xxhash64("body"), F.lit(FOLDS))).cast("int")
    body = F.coalesce("body", F.lit("")).cast("binary")
    dealt = packed_texts(texts.select(*[c for c in texts.columns if c != "body"], shard.alias("shard"),
                                      body.alias("body")))
    ids = (trusted.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))).alias("fold"))
           .select("doc_id", (by_id + F.col("fold")).cast("int").alias("shard")))
    grams = stored(
        dealt.select("shard", "doc_id", "packed").groupBy("shard").cogroup(ids.groupBy("shard"))
        .applyInArrow(_shard_ngrams, "shard int, gram long, n long").groupBy("gram")
        .agg(F.collect_list("shard").alias("shards"), F.sum("n").alias("chance"),
             *[F.sum(F.when(F.col("shard") % FOLDS != k, F.col("n")).otherwise(0)).alias(f"without_{k}")
               for k in range(FOLDS)]), "ngrams")
    looked_up = (grams.select("gram", "shards").join(kneser_ney(grams.drop("shards")), "gram")
                 .select("*", F.explode("shards").alias("shard"))
                 .select("shard", "gram", "chance", F.get(F.array(*[f"without_{k}" for k in range(FOLDS)]),
                                                          F.col("shard") % FOLDS).alias("unseen")))
    schema = texts.drop("body").schema.add("perplexity", "double").add("unseen", "double")
    return dealt.groupBy("shard").cogroup(looked_up.groupBy("shard")).applyInArrow(_perplexities, schema)


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99,
                  text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """Adds ``perplexity``, ``limit`` and ``good`` to every document.

    ``trusted_ids`` has one column with the ids of trusted documents: the model is trained on
    all of them, and ``limit`` is the ``quantile`` of their perplexities in each language, taken
    from models without the part of them that is scored. Copies of a text are in the same part.

    * Null and empty texts have perplexity null and are not good.
    * A language without trusted documents, null included, has the limit of all of them.
    * Without any trusted document every text is as probable as any, and all are good.
    * Input columns of these names are replaced, all others kept, and so is every row.
    """
    id_type = docs.schema[doc_id].dataType
    trusted = trusted_ids.select(trusted_ids[0].cast(id_type).alias("doc_id")).dropna().distinct()
    key = F.xxhash64(docs[doc_id], docs[text])
    texts = docs.select(docs[doc_id].alias("doc_id"), docs[lang].alias("lang"), key.alias("doc_key"),
                        docs[text].alias("body"))
    with passing_tables():
        scores = stored(perplexities(texts, trusted), "perplexities", keep=True)
    unseen = scores.join(trusted, "doc_id", "left_semi").select("lang", F.col("unseen").alias("perplexity"))
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    overall = unseen.agg(limit).first()[0]
    limits = stored(unseen.where("lang IS NOT NULL").groupBy(F.col("lang").alias("known_lang"))
                    .agg(limit.alias("limit")), "limits")
    by_key = scores.groupBy("doc_key").agg(F.max("perplexity").alias("perplexity"))
    # Columns stay apart, so that texts are not shuffled for a caller who does not select them.
    rows = docs.select(*[docs[c].alias(f"column_{i}") for i, c in enumerate(docs.columns)],
                       key.alias("doc_key"), docs[lang].alias("own_lang"))
    judged = (rows.join(by_key, "doc_key").join(limits, F.col("own_lang") == F.col("known_lang"), "left")
              .withColumn("limit", F.coalesce("limit", F.lit(float("inf") if overall is None else overall))))
    results = {"perplexity": F.col("perplexity"), "limit": F.col("limit"),
               "good": F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False))}
    return judged.select(*[results.get(c, F.col(f"column_{i}")).alias(c) for i, c in enumerate(docs.columns)],
                         *[value.alias(c) for c, value in results.items() if c not in docs.columns])
