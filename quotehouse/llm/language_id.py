"""Language identification from hashed subwords.

The embeddings of a text's hashed subwords are averaged and a linear softmax gives the
language. Embeddings and weights are trained together by stochastic gradient descent;
held-out texts then set the temperature of the scores and the score below which a
prediction is rejected. The scores only compare learned languages, so a text must also have
subwords about as usual in the predicted language as held-out texts have; others are rejected.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.tables import as_row, with_results

UNKNOWN = "und"
BUCKET_BITS = 16
DIMENSIONS = 16
SUBWORD_BYTES = (2, 3, 4)
#: Text bytes whose subwords are looked up at once; bounds memory for very long texts.
BYTES_AT_ONCE = 1 << 20
ASCII_LETTER = re.compile(rb"[A-Za-z]")


@dataclass(frozen=True)
class LanguageModel:
    """Scores per subword bucket: the embeddings already multiplied by the weights.

    As many columns follow with the log of the bucket's share in each language. ``least_usual``
    is the lowest mean of these that a text may have, after ``tolerance`` over the root of its length.
    """

    languages: list[str]
    bucket_scores: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float
    least_usual: np.ndarray
    tolerance: np.ndarray


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8")))


def subword_buckets(text: bytes) -> np.ndarray:
    """Hash buckets of all subwords: runs of 2 to 4 bytes, with white space as word ends."""
    data = np.frombuffer(b" %b " % text.lower(), np.uint8).astype(np.uint32)
    found, run = [], data
    for n in range(2, max(SUBWORD_BYTES) + 1):
        run = (run[:-1] << np.uint32(8)) | data[n - 1:]
        found.append(((run + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def text_scores(text: bytes, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the softmax, and how usual the subwords are in each language.

    Both come from sums over parts, so the text may be of any length.
    """
    total, n = np.zeros(model.bucket_scores.shape[1]), 0
    for start in range(0, len(text), BYTES_AT_ONCE):
        buckets = subword_buckets(text[start:start + BYTES_AT_ONCE])
        total += model.bucket_scores[buckets].sum(axis=0, dtype=np.float64)
        n += len(buckets)
    scores, usual = np.split(total / max(n, 1), 2)
    return scores + model.bias, usual + model.tolerance / max(len(text), 1) ** 0.5


def _least_usual(own: np.ndarray, others: np.ndarray) -> float:
    """Halfway from the lowest hundredth of a language's own texts to what those of others reach.

    Where these do not lie apart, as far below that hundredth as it is below the median.
    """
    low, middle = np.quantile(own, [0.01, 0.5])
    foreign = np.quantile(others, 0.9) if len(others) else np.inf
    return float((low + foreign) / 2 if foreign < low else 2 * low - middle)


def train(texts: list[bytes], languages: list[str], epochs: int = 8, rate: float = 4.0,
          precision: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fit on four fifths of the texts and calibrate on the rest.

    ``precision`` is the share of accepted predictions that must be right on the held-out
    texts; the smallest rejection score that reaches it is taken, so none is rejected for
    its score where the model is good enough without.
    """
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    target = np.array([names.index(x) for x in languages])
    held = order[: len(order) // 5]
    embeddings = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(names)), np.float32)
    bias = np.zeros(len(names), np.float32)
    bags, seen = {}, np.full((1 << BUCKET_BITS, len(names)), 0.1)
    for i in order[len(held):]:
        buckets, counts = np.unique(subword_buckets(texts[i]), return_counts=True)
        bags[int(i)] = buckets, (counts / counts.sum()).astype(np.float32)
        seen[buckets, target[i]] += counts
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in random.permutation(list(bags)):
            buckets, shares = bags[int(i)]
            mean = shares @ embeddings[buckets]
            error = _softmax(mean @ weights + bias)
            error[target[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= np.float32(0.01) * step * error
            embeddings[buckets] -= step * np.outer(shares, back)
    shares = seen / seen.sum(axis=0)
    usual = np.log(shares)
    spread = np.sqrt((shares * usual ** 2).sum(axis=0) - (shares * usual).sum(axis=0) ** 2)
    table = np.hstack([embeddings @ weights, usual.astype(np.float32)])
    model = LanguageModel(names, table, bias, 1.0, 0.0, np.full(len(names), -np.inf), 3 * spread)
    if not len(held):
        return model
    scores, usual = map(np.stack, zip(*(text_scores(texts[i], model) for i in held), strict=True))
    truth = target[held]
    losses = {t: -np.log(_softmax(scores / t)[np.arange(len(held)), truth] + 1e-12).mean()
              for t in np.geomspace(0.1, 10, 41)}
    temperature = float(min(losses, key=losses.get))
    top = _softmax(scores / temperature)
    right, best = top.argmax(axis=1) == truth, top.max(axis=1)
    limits = [0.0, *np.sort(best)]
    reject_below = next((x for x in limits if right[best >= x].mean() >= precision), 0.0)
    own = usual[np.arange(len(held)), truth]
    # A language without held-out texts has the limit of all.
    least = np.array([_least_usual(usual[truth == k, k] if (truth == k).any() else own, usual[truth != k, k])
                      for k in range(len(names))])
    return replace(model, temperature=temperature, reject_below=float(reject_below), least_usual=least)


def fit_language_model(labelled: DataFrame, max_docs: int = 6000, text: str = "text",
                       lang: str = "lang", doc_id: str = "doc_id") -> LanguageModel:
    """Train on at most ``max_docs`` documents that have a text, a language and an id.

    They are chosen by a hash of the id, whatever the order or number of rows; their whole
    texts go to one task and only the model returns. Without any such document the model
    knows no language and rejects every text.
    """
    rows = labelled.select(labelled[doc_id].alias("doc_id"), labelled[lang].alias("lang"),
                           labelled[text].alias("body")).dropna()
    chosen = (rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(max_docs))
    sample = rows.join(F.broadcast(chosen), "doc_id", "left_semi")  # max_docs ids at most

    def fit(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((tuple(r.values()) for frame in frames for r in frame.to_pylist()))
        if rows:
            _, langs, texts = zip(*rows, strict=True)
            model = train([t.encode() for t in texts], list(langs))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    fitted = sample.select("doc_id", "lang", "body").repartition(1).mapInArrow(fit, "model binary")
    found = fitted.first()
    return pickle.loads(found["model"]) if found else LanguageModel(
        [], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0), 1.0, 0.0, np.zeros(0), np.zeros(0))


def _judged(docs: DataFrame, model: LanguageModel, text: str) -> DataFrame:
    """Whole rows in ``row`` with ``lang_pred``, ``score`` and ``rejected``."""
    def predict(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            langs, scores, rejected = [], [], []
            for body in frame.column("body"):
                data = body.as_buffer().to_pybytes() if body.is_valid else b""
                if model.languages and has_letter(data):
                    found, usual = text_scores(data, model)
                    chances = _softmax(found / model.temperature)
                    best = int(chances.argmax())
                    langs.append(model.languages[best])
                    scores.append(float(chances[best]))
                    rejected.append(bool(chances[best] < model.reject_below or usual[best] < model.least_usual[best]))
                else:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    rejected.append(True)
            yield pa.RecordBatch.from_arrays(
                [frame.column("row"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())], ["row", "lang_pred", "score", "rejected"])

    rows = as_row(docs, body=docs[text])
    schema = rows.select("row").schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return rows.mapInArrow(predict, schema)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` (calibrated, 0 to 1) and ``rejected`` to every row.

    Only the text is looked at. Null texts and texts without a letter are ``und`` with
    score 0 and rejected. Texts unlike the predicted language, such as those in a language that
    was not learned and encoded data, are rejected too. Input columns of these names are replaced, all others kept.
    """
    return with_results(_judged(docs, model, text), docs.columns,
                        {c: F.col(c) for c in ("lang_pred", "score", "rejected")})


def drop_unidentified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows whose language the model does not reject, unchanged."""
    return with_results(_judged(docs, model, text).where("NOT rejected"), docs.columns, {})
