"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed byte trigrams and
four-grams, on which a linear softmax decides.  Both layers are trained by
stochastic gradient descent.  As everything before the softmax is linear, a
trained model is one score per bucket and language, and scoring is a sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.spans import LOWER, Chunk, chunks
from meteolake.llm.staging import bounded_sample, fitted_in_a_task

UNKNOWN = "und"
BUCKETS = 1 << 13

#: ASCII that is no letter counts as a space, so that punctuation says nothing.
_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


class LanguageModel(NamedTuple):
    labels: list[str]
    scores: np.ndarray      #: per bucket and label
    bias: np.ndarray
    temperature: float      #: divides the scores so that probabilities match accuracy
    threshold: float        #: texts whose best probability is lower are rejected


def _subwords(chunk: Chunk) -> np.ndarray:
    """Two buckets per byte: of the trigram and of the four-gram starting there."""
    b = np.append(_LETTERS[chunk.data].astype(np.uint32), np.zeros(3, np.uint32))
    three = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16)
    four = three | b[3:] << np.uint32(24)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    return np.stack([three * np.uint32(0x9E3779B1) >> shift, four * np.uint32(0x85EBCA6B) >> shift], axis=1)


def subword_shares(texts: pa.Array) -> Iterator[bytes]:
    """Per text the buckets of its subwords, then the share of each among them, as 16-bit numbers."""
    for chunk in chunks(texts):
        found = _subwords(chunk)
        for a, b in zip(chunk.starts.tolist(), chunk.starts[1:].tolist()):
            buckets, counts = np.unique(found[a:b], return_counts=True)
            yield buckets.astype(np.uint16).tobytes() + (counts / (2 * (b - a))).astype(np.float16).tobytes()


def _dense(rows: list[bytes]) -> np.ndarray:
    """One row per text with the shares of all buckets."""
    out = np.zeros((len(rows), BUCKETS), np.float32)
    for to, row in zip(out, rows):
        buckets, shares = np.frombuffer(row, np.uint16).reshape(2, -1)
        to[buckets] = shares.view(np.float16)
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language_model(shares: list[bytes], labels: list[str], *, width: int = 16, epochs: int = 12,
                       rate: float = 4.0, batch: int = 16, kept: float = 0.999) -> LanguageModel:
    """Train on ``subword_shares``; a tenth of the rows calibrates the probabilities.

    The rejection threshold lets the share ``kept`` of that tenth pass.
    """
    names = sorted(set(labels))
    y = np.searchsorted(names, labels)
    rng = np.random.default_rng(7)
    order = rng.permutation(len(y))
    held, train = order[:len(y) // 10], order[len(y) // 10:]
    embed = rng.normal(0, 0.5, (BUCKETS, width)).astype(np.float32)
    weight, bias = rng.normal(0, 0.1, (width, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // batch)):
            x = _dense([shares[i] for i in rows])
            mean = x @ embed
            error = _softmax(mean @ weight + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= max(1, len(rows))
            # Shares are small numbers: the embedding layer takes longer steps.
            embed, weight, bias = (embed - 20 * step * (x.T @ (error @ weight.T)),
                                   weight - step * (mean.T @ error), bias - step * error.sum(axis=0))
    scores = (embed @ weight).astype(np.float32)
    temperature, threshold = 1.0, 0.0
    if len(held):
        logits = _dense([shares[i] for i in held]) @ scores + bias
        losses = {t: -np.log(_softmax(logits / t)[np.arange(len(held)), y[held]] + 1e-12).mean()
                  for t in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0)}
        temperature = min(losses, key=losses.get)
        threshold = min(0.5, float(np.quantile(_softmax(logits / temperature).max(axis=1), 1 - kept)))
    return LanguageModel(names, scores, bias, temperature, threshold)


def train_language_model(docs: DataFrame, rows: int = 4000) -> LanguageModel:
    """Learn the languages in column ``lang`` from about ``rows`` documents.

    One task trains on their bucket shares, at most 32 KB per document.
    Without any text of known language, the model accepts every text as ``und``.
    """
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array(list(subword_shares(texts)), pa.binary())

    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    def fit(sample: pa.Table) -> LanguageModel:
        # Sorted, so that the model does not depend on the order in which rows arrive.
        shares, langs = zip(*sorted(zip(sample["shares"].to_pylist(), sample["lang"].to_pylist())))
        return fit_language_model(list(shares), list(langs))

    sample = bounded_sample(known, rows, F.col("lang"), "doc_id", "text").select("lang", packed("text").alias("shares"))
    return fitted_in_a_task(sample, fit) or LanguageModel(
        [UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 0.0)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score, accepted) of a text.

    ``score`` is the calibrated probability of ``lang``.  Texts without letters
    and null texts are ``und`` with score 0 and not accepted.
    """
    table = np.ascontiguousarray(model.scores)

    @F.arrow_udf("lang string, score double, accepted boolean")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for chunk in chunks(texts):
            found = _subwords(chunk)
            sums = np.add.reduceat(table[found[:, 0]] + table[found[:, 1]], chunk.starts[:-1], axis=0, dtype=np.float64)
            chance = _softmax((sums / (2 * np.diff(chunk.starts))[:, None] + model.bias) / model.temperature)
            langs += [model.labels[i] for i in chance.argmax(axis=1)]
            scores += chance.max(axis=1).tolist()
        known = [any(map(str.isalpha, t or "")) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([l if k else UNKNOWN for l, k in zip(langs, known)], pa.string()),
             pa.array([s if k else 0.0 for s, k in zip(scores, known)], pa.float64()),
             pa.array([k and s >= model.threshold for s, k in zip(scores, known)], pa.bool_())],
            ["lang", "score", "accepted"])

    return predict.asNondeterministic()(text)  # evaluated once, however often it is used


def identified_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: id, predicted language, score, accepted."""
    return docs.select("doc_id", language_of(F.col("text"), model).alias("found")) \
        .select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
