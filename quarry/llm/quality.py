"""Text quality by a convolutional network over bytes.

Filters read a few neighbouring bytes each.  A text is covered by overlapping chunks; in each
chunk every filter's highest response counts, a linear layer makes a value of them, and the
average over all chunks becomes the text's probability.  Besides the bytes, the filters see how
soon each byte's neighbourhood repeats, which marks stuttering text in any language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.samples import fitted_curve, labelled_texts
from quarry.llm.textbytes import text_bytes

WIDTH = 5
FILTERS = 12
CHUNK = 512
#: A chunk starts at every so many bytes and so overlaps the next one.
STRIDE = 448
#: Largest distance of a repetition that the filters see.
LAGS = 12
SAMPLE = 800
#: Chunks of a text used in one training step.
SHOWN = 4
#: Chunks scored at once.
BATCH = 1024


def repeats(chunks: np.ndarray) -> np.ndarray:
    """At each byte, the smallest distance at which the same four bytes stood before, or 0."""
    fours = chunks[:, :-3].astype(np.uint32)
    for i in (1, 2, 3):
        fours = fours << np.uint32(8) | chunks[:, i : chunks.shape[1] - 3 + i]
    found = np.zeros(chunks.shape, np.uint8)
    for lag in range(LAGS, 1, -1):
        found[:, lag:-3][fours[:, lag:] == fours[:, :-lag]] = lag
    return found


def text_chunks(data: np.ndarray) -> np.ndarray:
    """The chunks that cover ``data``; the last ends with spaces."""
    count = 1 + max(0, -(-(len(data) - CHUNK) // STRIDE))
    padded = np.full((count - 1) * STRIDE + CHUNK, 32, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STRIDE]


@dataclass
class QualityModel:
    """``table[k, b]``: what byte ``b`` at place ``k`` adds to each filter; ``near`` the same for repeats."""

    table: np.ndarray
    near: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        places = CHUNK - WIDTH + 1
        found = self.near[repeats(chunks)[:, :places]]
        for k in range(WIDTH):
            found += self.table[k][chunks[:, k : k + places]]
        return found

    def chunk_values(self, chunks: np.ndarray) -> np.ndarray:
        return np.maximum(self.responses(chunks).max(1), 0) @ self.weights

    def values(self, texts: pa.Array) -> np.ndarray:
        """The average value of each text's chunks."""
        data, offsets = text_bytes(texts)
        sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
        held: list[np.ndarray] = []
        rows: list[int] = []

        def score() -> None:
            np.add.at(sums, rows, self.chunk_values(np.concatenate(held)))
            held.clear()
            rows.clear()

        for row in range(len(texts)):
            chunks = text_chunks(data[offsets[row] : offsets[row + 1]])
            counts[row] = len(chunks)
            for at in range(0, len(chunks), BATCH):
                held.append(chunks[at : at + BATCH])
                rows += [row] * len(held[-1])
                if len(rows) >= BATCH:
                    score()
        if rows:
            score()
        return sums / np.maximum(counts, 1)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.values(texts) + self.offset, -30, 30)))


def fit(texts: list[bytes], good: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.02) -> QualityModel:
    """Train all layers together by stochastic gradient descent with adaptive steps (Adam)."""
    rng = np.random.default_rng(1)
    model = QualityModel(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        rng.normal(0, 0.1, (LAGS + 1, FILTERS)).astype(np.float32),
        np.where(np.arange(FILTERS) % 2, 0.5, -0.5).astype(np.float32),
    )
    parameters = [model.table, model.near, model.weights]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    chunks = [text_chunks(np.frombuffer(t, np.uint8)) for t in texts]
    # Both labels count alike.
    importance = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for some in (order[i : i + batch] for i in range(0, len(order), batch)):
            shown = np.concatenate([chunks[i][rng.integers(len(chunks[i]), size=SHOWN)] for i in some])
            responses = model.responses(shown)
            places = responses.argmax(1)
            highest = np.take_along_axis(responses, places[:, None], 1)[:, 0]
            active = np.maximum(highest, 0)
            logits = (active @ model.weights).reshape(-1, SHOWN).mean(1)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - good[some]) * importance[some] / len(some)
            back = np.repeat(error / SHOWN, SHOWN)[:, None]
            slopes = (back * model.weights * (highest > 0)).astype(np.float32)
            gradients = [np.zeros_like(p) for p in parameters]
            rows, filters = np.arange(len(shown))[:, None], np.arange(FILTERS)[None]
            for k in range(WIDTH):
                np.add.at(gradients[0][k], (shown[rows, places + k], filters), slopes)
            np.add.at(gradients[1], (repeats(shown)[rows, places], filters), slopes)
            gradients[2] += (active * back).sum(0)
            step += 1
            for p, g, (m, v) in zip(parameters, gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Learn from about ``sample`` texts of each label; ``labels`` has ``doc_id`` and ``label``.

    Returns None unless both labels occur.
    """
    rows, shares = labelled_texts(docs, labels, sample)
    good = np.array([label == 1 for _, label in rows], bool)
    if good.all() or not good.any():
        return None
    model = fit([text.encode() for text, _ in rows], good)
    values = model.values(pa.array([text for text, _ in rows]))
    slopes, model.offset = fitted_curve(values[:, None], good, shares.get(1, 0.5))
    model.slope = float(slopes[0])
    return model


def quality(text: Column, model: QualityModel | None) -> Column:
    """The probability that ``text`` is of good quality; null counts as empty.  Without a model it is 1."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(pa.array(texts, pa.string(), from_pandas=True)))

    return score(text)
