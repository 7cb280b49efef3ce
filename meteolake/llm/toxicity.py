"""Toxicity scores by gradient-boosted trees over dense text features.

Two lexicons count insults: a fixed one, and one learned from the labels, which
holds the words that are many times more frequent in toxic texts.  While the
trees are trained, a text's learned words come from the other folds only, so
that the trees see the lexicon as it will do on new texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.spans import LOWER, Chunk, chunks, hash_spans
from meteolake.llm.staging import bounded_sample, fitted_in_a_task, staged

#: Insults in English, German, French and Spanish.
INSULTS = """
    idiot idiots moron morons stupid dumb loser losers scum trash garbage pathetic worthless disgusting clown clowns
    fool fools imbecile jerk pig pigs vermin filth bastard bitch crap shit fuck fucking asshole cretin dimwit freak
    creep coward liar ugly retard parasite rat subhuman
    dumm dummkopf idioten trottel arschloch abschaum versager widerlich wertlos scheisse depp
    imbécile crétin connard connasse merde ordure salaud débile abruti minable
    estúpido estúpida imbécil idiota basura asqueroso cabrón mierda inútil payaso escoria patético
""".split()
SECOND_PERSON = "you your yours yourself u ur du dein deine dich dir ihr euch tu toi ton ta vous votre tú ti usted ustedes".split()

FEATURES = ("insults per word", "insults", "distinct places of insults", "disguised insults", "insults near second person",
            "second person per word", "capitals", "punctuation", "exclamation marks", "digits", "marks inside words",
            "words", "learned words per word", "learned words")

#: A learned word is in at least so many toxic texts, and so many times
#: likelier in them than in others.
LEARNED_TEXTS, LEARNED_ODDS = 4, 20
FOLDS = 4

#: Digits and marks commonly written for letters.
_DISGUISE = LOWER.copy()
for _written, _meant in zip(b"0134578@$!|", b"oieastbasil"):
    _DISGUISE[_written] = _meant
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def _kinds(marks: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[[ord(c) for c in marks]] = 1
    return table


_CAPITAL, _DIGIT = _kinds("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _kinds("0123456789")
_PUNCTUATION, _EXCLAMATION = _kinds("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"), _kinds("!")


def _word_hashes(words: list[str]) -> np.ndarray:
    chunk = next(chunks(pa.array(words)))
    return np.unique(hash_spans(chunk.data, chunk.starts[:-1], chunk.ends()))


_INSULTS, _SECOND_PERSON = _word_hashes(INSULTS), _word_hashes(SECOND_PERSON)


def _listed(hashes: np.ndarray, sorted_list: np.ndarray) -> np.ndarray:
    if not len(sorted_list):
        return np.zeros(len(hashes), bool)
    return sorted_list[np.minimum(np.searchsorted(sorted_list, hashes), len(sorted_list) - 1)] == hashes


def _runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of letters."""
    edge = np.flatnonzero(np.diff(_LETTER[data], prepend=False, append=False))
    return edge[::2], hash_spans(data, edge[::2], edge[1::2])


def _chunk_features(chunk: Chunk, learned: np.ndarray) -> np.ndarray:
    per_text = lambda flags: np.add.reduceat(flags, chunk.starts[:-1])
    between = lambda total, places: np.diff(total[np.searchsorted(places, chunk.starts)])
    running = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    data = LOWER[chunk.data]
    start, hashes = _runs(data)
    insult, second = _listed(hashes, _INSULTS), _listed(hashes, _SECOND_PERSON)
    seconds = running(second)
    at = np.arange(len(start))
    near = insult & (seconds[np.minimum(at + 5, len(start))] > seconds[np.maximum(at - 4, 0)])
    apart = insult & ~np.concatenate([[False], insult[:-1]])[:len(insult)]
    hidden_start, hidden = _runs(_DISGUISE[chunk.data])
    insults, words = between(running(insult), start), between(running(insult | True), start)
    disguised = np.maximum(between(running(_listed(hidden, _INSULTS)), hidden_start) - insults, 0)
    toxic_words = between(running(_listed(hashes, learned)), start)
    marks = _PUNCTUATION[chunk.data]
    inner = np.zeros(len(data), np.int64)
    inner[1:-1] = marks[1:-1] * _LETTER[data[:-2]] * _LETTER[data[2:]]
    size, some = np.diff(chunk.starts).astype(float), np.maximum(words, 1)
    return np.stack([insults / some, insults, between(running(apart), start), disguised,
                     between(running(near), start), between(seconds, start) / some, per_text(_CAPITAL[chunk.data]) / size,
                     per_text(marks) / size, per_text(_EXCLAMATION[chunk.data]) / size,
                     per_text(_DIGIT[chunk.data]) / size, per_text(inner) / some, words,
                     toxic_words / some, toxic_words], axis=1)


def text_features(texts: pa.Array, learned: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; null and empty texts have zeros.

    ``learned`` holds the sorted hashes of the learned lexicon.
    """
    return np.concatenate([np.zeros((0, len(FEATURES))), *(_chunk_features(c, learned) for c in chunks(texts))])


class Tree(NamedTuple):
    """A complete binary tree of fixed depth, level by level."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(rows) and node[0] < len(self.feature):
            node = 2 * node + 1 + (x[rows, self.feature[node]] > self.cut[node])
        return node - len(self.feature)


class ToxicityModel(NamedTuple):
    base: float
    trees: list[Tree]
    knots: np.ndarray    #: raw scores and the calibrated probabilities they stand for
    values: np.ndarray
    learned: np.ndarray  #: sorted hashes of the learned lexicon

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.base + sum((t.leaf[t.leaves(x)] for t in self.trees), np.zeros(len(x)))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.knots, self.values)


def _grow(x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, cuts: list[np.ndarray], depth: int,
          rate: float, least: int = 10) -> Tree:
    """One regression tree on the loss's gradient, each node split where it gains most."""
    nodes = 2 ** depth - 1
    feature, cut = np.zeros(nodes, np.int64), np.full(nodes, np.inf)
    bins = [np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)]
    place = np.zeros(len(x), np.int64)
    for node in range(nodes):
        rows = np.flatnonzero(place == node)
        best, g, h = 1e-6, gradient[rows].sum(), hessian[rows].sum()
        for f, c in enumerate(cuts):
            of = lambda weight: np.cumsum(np.bincount(bins[f][rows], weight, len(c) + 1))[:-1]
            left_g, left_h, count = of(gradient[rows]), of(hessian[rows]), of(None)
            gain = left_g ** 2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g ** 2 / (h + 1)
            gain[(count < least) | (len(rows) - count < least)] = 0
            if len(c) and gain.max() > best:
                best, feature[node], cut[node] = gain.max(), f, c[gain.argmax()]
        place[rows] = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
    place -= nodes
    total = lambda weight: np.bincount(place, weight, nodes + 1)
    return Tree(feature, cut, -rate * total(gradient) / (total(hessian) + 1))


def _isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step function of least squares, by pooling violators."""
    blocks: list[list[float]] = []  # mean, weight, first and last score
    for s, v in sorted(zip(score.tolist(), y.tolist())):
        blocks.append([v, 1, s, s])
        while len(blocks) > 1 and (blocks[-2][0] >= blocks[-1][0] or blocks[-2][3] == blocks[-1][2]):
            mean, weight, _, last = blocks.pop()
            before = blocks[-1]
            before[0] = (before[0] * before[1] + mean * weight) / (before[1] + weight)
            before[1], before[3] = before[1] + weight, last
    knots = [(edge, (m * w + 0.5) / (w + 1)) for m, w, a, b in blocks for edge in ((a, b) if b > a else (a,))]
    knots, values = map(np.array, zip(*knots))
    return knots, np.maximum.accumulate(values)


def fit_toxicity_model(x: np.ndarray, y: np.ndarray, learned: np.ndarray, *, trees: int = 60, depth: int = 3,
                       rate: float = 0.2) -> ToxicityModel:
    """Boost trees on three quarters of the rows; calibrate on the others."""
    held = np.arange(len(y)) % 4 == 3
    held &= len(y) >= 40
    a, b = x[~held], y[~held].astype(float)
    base = float(np.log((b.sum() + 0.5) / (len(b) - b.sum() + 0.5)))
    cuts = [np.unique(np.quantile(a[:, f], np.linspace(0, 1, 33)[:-1])) for f in range(x.shape[1])]
    score, grown = np.full(len(b), base), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        grown.append(_grow(a, chance - b, chance * (1 - chance), cuts, depth, rate))
        score += grown[-1].leaf[grown[-1].leaves(a)]
    model = ToxicityModel(base, grown, np.empty(0), np.empty(0), learned)
    part = held if held.any() else ~held
    return model._replace(**dict(zip(("knots", "values"), _isotonic(model.raw(x[part]), y[part]))))


def _toxic_words(known: DataFrame) -> list[np.ndarray]:
    """The lexicon learned without each fold in turn, and from all of them."""
    @F.arrow_udf("array<long>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        found = []
        for chunk in chunks(texts):
            start, hashes = _runs(LOWER[chunk.data])
            bounds = np.searchsorted(start, chunk.starts).tolist()
            found += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
        return pa.array(found, pa.list_(pa.int64()))

    # One count per fold and label, and behind them the sizes of these groups.
    cells = [((F.col("fold") == fold) & (F.col("toxic") == toxic)).cast("long")
             for toxic in (0, 1) for fold in range(FOLDS)]
    sums = [F.sum(c).alias(f"n{i}") for i, c in enumerate(cells)]
    texts = np.array(known.agg(*sums).first(), float).reshape(2, FOLDS)
    rows = known.select("fold", "toxic", F.explode(distinct_words("text")).alias("word")).groupBy("word").agg(*sums) \
        .where(" + ".join(f"n{i}" for i in range(FOLDS, 2 * FOLDS)) + f" >= {LEARNED_TEXTS}").toArrow()
    words = np.asarray(rows["word"]).view(np.uint64)
    counts = np.array([np.asarray(c) for c in rows.columns[1:]], float).reshape(2, FOLDS, -1)
    lexicons = []
    for fold in range(FOLDS + 1):
        others = np.arange(FOLDS) != fold
        (clean, toxic), (all_clean, all_toxic) = counts[:, others].sum(axis=1), texts[:, others].sum(axis=1)
        odds = toxic / max(1, all_toxic) / ((clean + 0.5) / max(1, all_clean))
        lexicons.append(np.sort(words[(toxic >= LEARNED_TEXTS) & (odds > LEARNED_ODDS)]))
    return lexicons


def train_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = 16_000) -> ToxicityModel:
    """Learn ``labels.toxic`` from about ``rows`` labelled documents.

    Labels without a document and documents without a label are left out.
    Without any labelled document, the model gives every text the score 0.
    """
    chosen = bounded_sample(labels.select("doc_id", "toxic").dropna().distinct(), rows, F.lit(0), "doc_id")
    known = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(4 * rows)
                   .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS))), "labelled")
    if known.isEmpty():
        return ToxicityModel(0.0, [], np.zeros(1), np.zeros(1), np.empty(0, np.uint64))
    lexicons = _toxic_words(known)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        folds, out = folds.to_numpy(), np.zeros((len(texts), len(FEATURES)))
        for fold in range(FOLDS):
            rows = np.flatnonzero(folds == fold)
            out[rows] = text_features(texts.take(pa.array(rows)), lexicons[fold])
        return pa.array(list(out), pa.list_(pa.float64()))

    def fit(sample: pa.Table) -> ToxicityModel:
        ids, toxic = (sample[c].to_numpy() for c in ("doc_id", "toxic"))
        x = np.stack(sample["x"].to_numpy())
        order = np.lexsort([*x.T, toxic, ids])
        return fit_toxicity_model(x[order], toxic[order], lexicons[-1])

    return fitted_in_a_task(known.select("doc_id", "toxic", features("text", "fold").alias("x")), fit)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Calibrated probability that a text is toxic; null texts count as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(text_features(texts, model.learned)), pa.float64())

    return score.asNondeterministic()(text)  # evaluated once, however often it is used


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``docs``: id, score and whether it reaches one half."""
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
