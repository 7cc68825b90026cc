"""Learned quality score: an additive model of lookup tables with pair interactions.

Training is cyclic boosting: feature by feature, a shallow tree over the
feature's bins is fitted to the current residuals and added to that feature's
lookup table; then the strongest pairs of features get two-way tables in the
same way.  A score is the sum of one table entry per feature and pair.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.hashing import SPACES, WordHasher, byte_texts, shingles
from linkrank.llm.labelled import in_fold, labelled_texts, sampled, sigmoid, training_labels
from linkrank.session import load_table

FEATURES = (
    "log_words", "word_bytes", "symbols", "shouts", "upper", "digits", "stops",
    "distinct_words", "repeated_windows", "repeated_lines", "line_words",
)
#: Most labelled documents that a model is fitted on.
SAMPLE_ROWS = 20_000
FOLDS, HELD_OUT = 4, 2
KEEP_SCORE = 0.7


class Model(NamedTuple):
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]
    start: float


def feature_reader():
    """Return ``read(data) -> list of floats`` for the UTF-8 bytes of one text."""
    words_of, lines_of = WordHasher(SPACES), WordHasher(b"\n")

    def repeated(hashes):
        return 1 - len(np.unique(hashes)) / len(hashes) if len(hashes) else 0.0

    def read(data: bytes) -> list[float]:
        starts, ends, words = words_of(data)
        n = max(1, len(words))
        at = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        count = lambda chars: int(at[np.frombuffer(chars, np.uint8)].sum())
        upper, lower = int(at[65:91].sum()), int(at[97:123].sum())
        lines = lines_of(data)[2]
        return [
            np.log1p(len(words)), float((ends - starts).sum()) / n, count(b"#*$%&|<>") / n, count(b"!?") / n,
            upper / max(1, upper + lower), int(at[48:58].sum()) / n, count(b".,;") / n,
            len(np.unique(words)) / n, repeated(shingles(words, 3)), repeated(lines), np.log1p(n / max(1, len(lines))),
        ]

    return read


def _best_cut(g: np.ndarray, h: np.ndarray, l2: float = 1.0) -> tuple[float, int]:
    """Gain and position of the best split of a row of bins."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g**2 / (left_h + l2) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + l2) - g.sum() ** 2 / (h.sum() + l2)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2, l2: float = 1.0) -> np.ndarray:
    """Values per bin of a tree of at most ``depth`` levels."""
    gain, cut = _best_cut(g, h)
    if depth == 0 or gain <= 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + l2))
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])


def _quadrants(g: np.ndarray, h: np.ndarray, l2: float = 1.0) -> tuple[float, np.ndarray]:
    """Gain and values of the best cut of a two-way table into four parts."""
    best = (0.0, np.zeros_like(g))
    for i in range(1, g.shape[0]):
        for j in range(1, g.shape[1]):
            parts = [(slice(*a), slice(*b)) for a in ((0, i), (i, None)) for b in ((0, j), (j, None))]
            sums = [(g[p].sum(), h[p].sum() + l2) for p in parts]
            gain = sum(a * a / b for a, b in sums)
            if gain > best[0]:
                values = np.empty_like(g)
                for p, (a, b) in zip(parts, sums):
                    values[p] = a / b
                best = (gain, values)
    return best


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 80, rate: float = 0.15, pairs: int = 4, pair_bins: int = 6) -> Model:
    """Fit tables to features ``x`` and labels ``y``; without rows of both labels the score is constant."""
    share = (y.sum() + 1) / (len(y) + 2)
    cuts = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(c) else np.empty(0) for c in x.T]
    edges, coarse = cuts(bins), cuts(pair_bins)
    tables = [np.zeros(len(e) + 1) for e in edges]
    start = float(np.log(share / (1 - share)))
    if not 0 < y.sum() < len(y):
        return Model(edges, tables, coarse, [], start)
    at = [np.searchsorted(e, c, "right") for e, c in zip(edges, x.T)]
    rough = [np.searchsorted(e, c, "right") for e, c in zip(coarse, x.T)]
    total = np.full(len(y), start)

    def sums(where, size):
        p = sigmoid(total)
        return np.bincount(where, y - p, size), np.bincount(where, p * (1 - p), size)

    for _ in range(rounds):
        for j, table in enumerate(tables):
            step = rate * _tree(*sums(at[j], len(table)))
            table += step
            total += step[at[j]]

    def two_way(i, j):
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        g, h = sums(rough[i] * shape[1] + rough[j], shape[0] * shape[1])
        return _quadrants(g.reshape(shape), h.reshape(shape))

    strongest = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -two_way(*p)[0])[:pairs]
    grids = [(i, j, np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1))) for i, j in strongest]
    for _ in range(rounds // 4):
        for i, j, grid in grids:
            step = rate * two_way(i, j)[1]
            grid += step
            total += step[rough[i], rough[j]]
    return Model(edges, tables, coarse, grids, start)


def predict(model: Model, x: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1 of a feature matrix, by adding table entries."""
    total = np.full(len(x), model.start)
    for edges, table, c in zip(model.edges, model.tables, x.T):
        total += table[np.searchsorted(edges, c, "right")]
    for i, j, grid in model.pairs:
        total += grid[np.searchsorted(model.coarse[i], x[:, i], "right"), np.searchsorted(model.coarse[j], x[:, j], "right")]
    return sigmoid(total)


def features(text: Column) -> Column:
    """The feature vector of a text; null counts as empty."""
    read = feature_reader()

    def batch(texts):
        return pa.array([read(t) for t in byte_texts(texts)], pa.list_(pa.float64()))

    return F.arrow_udf(batch, "array<double>", F.ArrowUDFType.SCALAR)(text)


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Fit a model on at most ``rows`` of the labelled documents."""
    known = labelled_texts(docs, sampled(labels, rows)).select(features(F.col("text")).alias("x"), "label").toArrow()
    x = np.array(known["x"].to_pylist(), float).reshape(-1, len(FEATURES))
    return fit(x, known["label"].to_numpy().astype(float))


def quality_score(text: Column, model: Model) -> Column:
    """Probability that a text is good, from 0 to 1; null and empty texts are scored too."""
    read = feature_reader()

    def batch(texts):
        return pa.array(predict(model, np.array([read(t) for t in byte_texts(texts)], float).reshape(-1, len(FEATURES))))

    return F.arrow_udf(batch, "double", F.ArrowUDFType.SCALAR)(text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out fold's labels."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, training_labels(load_table(spark, folder, "labels"), "quality", FOLDS, HELD_OUT))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
