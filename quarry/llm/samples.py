"""Bounded samples of labelled texts for fitting a model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts are scored like all others, but no model is fitted to them.
LONGEST = 20_000


def id_remainder(parts: int) -> Column:
    """``crc32`` of the id as text, modulo ``parts``: splits documents for training and testing."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def drawn(key: Column, share: float) -> Column:
    """Whether the hash of ``key`` is in the lowest ``share`` (above 0) of all 64-bit values."""
    return F.xxhash64(key) <= F.lit(int(2**64 * share) - 2**63 - 1)


def labelled_texts(docs: DataFrame, labels: DataFrame, size: int) -> tuple[list[tuple[str, object]], dict[object, float]]:
    """About ``size`` texts of each label, and each label's share of ``labels``.

    ``labels`` has ``doc_id`` and ``label``; null labels are ignored.  Rows are drawn by a hash of
    their id, so the sample is the same in every run, and its size doesn't grow with the tables.
    """
    labels = labels.select("doc_id", "label").where("doc_id is not null and label is not null")
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not counts:
        return [], {}
    wanted = [(F.col("label") == k) & drawn(F.col("doc_id"), min(1, size / n)) for k, n in counts.items()]
    chosen = wanted[0]
    for more in wanted[1:]:
        chosen |= more
    label_of = {r["doc_id"]: r["label"] for r in labels.where(chosen).orderBy("doc_id", "label").collect()}
    texts = docs.where(F.col("doc_id").isin(list(label_of)) & (F.char_length("text") <= LONGEST)).select("doc_id", "text")
    total = sum(counts.values())
    rows = sorted((r["doc_id"], r["text"]) for r in texts.collect())
    return [(text, label_of[i]) for i, text in rows], {k: n / total for k, n in counts.items()}


def fitted_curve(values: np.ndarray, positive: np.ndarray, share: float) -> tuple[np.ndarray, float]:
    """Slopes and offset of the logistic curve that turns rows of ``values`` into probabilities.

    The rows are weighted so that the curve holds for a table with a ``share`` of positive rows.
    """
    x = np.column_stack((values, np.ones(len(values))))
    weight = np.where(positive, share / positive.mean(), (1 - share) / (1 - positive.mean()))
    # Softened targets keep the curve finite where the labels are separable.
    target = np.where(positive, 1 - 1 / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    line = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(len(line))
        line += np.clip(np.linalg.solve(hessian, x.T @ (weight * (target - p)) - 1e-6 * line), -5, 5)
    return line[:-1], float(line[-1])
