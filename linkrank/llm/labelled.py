"""Labelled training documents and a small logistic calibration, shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of the id, as text, falls into one fold."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def training_labels(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """One row per labelled id outside the held-out fold: doc_id and label (0 or 1).

    Null labels are left out; an id with conflicting labels takes the larger.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), folds, held_out))
    return known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and label of the labelled documents."""
    return docs.select("doc_id", "text").join(labels, "doc_id").select("doc_id", "text", "label")


def sampled(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids, chosen by hash, so the same ids always give the same sample."""
    return F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.diag([*[ridge] * (x.shape[1] - 1), 1e-3])
    for _ in range(steps):
        p = sigmoid(x @ w)
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return w
