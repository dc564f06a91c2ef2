"""Language identification with hashed subword embeddings.

Every run of two or four bytes has an embedding, found by hash; a text is the average
of its embeddings, and a linear softmax layer turns it into one probability for each language.
Both layers are trained by stochastic gradient descent.  For scoring they are multiplied into
one table, so a text costs one look-up for each byte and run length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.samples import labelled_texts
from quarry.llm.textbytes import row_blocks, text_bytes

BUCKETS = 1 << 16
WIDTH = 16
RUNS = (2, 4)
UNKNOWN = "und"
SAMPLE = 500
#: Bytes of a training example; long texts give several.
EXAMPLE = 200
#: Bytes scored at once.
BLOCK = 1 << 19


def run_buckets(data: np.ndarray) -> list[np.ndarray]:
    """For each of ``RUNS``, the bucket of the run from each position, in lower case."""
    lower = data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
    hashed, found = np.zeros(len(data), np.uint32), []
    for done in range(min(len(data), max(RUNS))):
        hashed = (hashed[: len(data) - done] + lower[done:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        if done + 1 in RUNS:
            found.append(hashed & np.uint32(BUCKETS - 1))
    return found + [np.zeros(0, np.uint32)] * (len(RUNS) - len(found))


def text_buckets(data: np.ndarray) -> np.ndarray:
    return np.concatenate(run_buckets(data))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """``table`` holds each bucket's contribution to each language's score."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    #: Divides the scores, so that probabilities match the share of right answers.
    temperature: float = 1.0
    #: Texts whose best probability is lower are rejected.
    threshold: float = 0.0

    def averages(self, texts: pa.Array) -> np.ndarray:
        """The average contribution of each text, whatever its length."""
        data, offsets = text_bytes(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        ones = np.ones(BLOCK, np.float32)
        for first, last in row_blocks(offsets, BLOCK):
            for at in range(int(offsets[first]), int(offsets[last]), BLOCK):
                block = data[at : min(at + BLOCK, int(offsets[last])) + max(RUNS) - 1]
                for run, buckets in zip(RUNS, run_buckets(block), strict=True):
                    part = self.table[buckets[:BLOCK]]
                    # A run belongs to the text that it starts and ends in.
                    starts = np.clip(offsets[first:last] - at, 0, len(part))
                    stops = np.clip(offsets[first + 1 : last + 1] - run + 1 - at, starts, len(part))
                    for i, start, stop in zip(range(first, last), starts.tolist(), stops.tolist(), strict=True):
                        sums[i] += ones[: stop - start] @ part[start:stop]
        sizes = np.diff(offsets)
        runs = sum(np.maximum(sizes - run + 1, 0) for run in RUNS)
        return sums / np.maximum(runs, 1)[:, None]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return softmax((self.averages(texts) + self.bias) / self.temperature)


def fit(examples: list[tuple[bytes, int]], languages: list[str], epochs: int = 3, rate: float = 0.5) -> LanguageModel:
    """Train both layers by stochastic gradient descent on ``(text, language number)`` examples."""
    rng = np.random.default_rng(1)
    embeddings = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    weights, bias = rng.normal(0, 0.1, (WIDTH, len(languages))), np.zeros(len(languages))
    buckets = [text_buckets(np.frombuffer(text, np.uint8)) for text, _ in examples]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(examples)):
            mean = embeddings[buckets[i]].mean(0)
            error = softmax(mean @ weights + bias)
            error[examples[i][1]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= step * error
            # Each embedding takes part once, at a rate that doesn't fall with the text's length.
            embeddings[buckets[i]] -= (step / 10 * back).astype(np.float32)
    return LanguageModel(languages, (embeddings @ weights).astype(np.float32), bias)


def calibrate(model: LanguageModel, texts: pa.Array, truth: np.ndarray, precision: float = 0.99) -> None:
    """Set the temperature with the best likelihood on unseen texts, and the rejection threshold:
    the lowest probability from which on at least ``precision`` of the answers are right."""
    scores, rows = model.averages(texts) + model.bias, np.arange(len(truth))
    fits = {t: -np.log(softmax(scores / t)[rows, truth] + 1e-12).mean() for t in np.geomspace(0.05, 5, 40)}
    model.temperature = float(min(fits, key=fits.get))
    best = softmax(scores / model.temperature)
    order = np.argsort(-best.max(1), kind="stable")
    right = np.cumsum((best.argmax(1) == truth)[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    model.threshold = float(best.max(1)[order[good[-1]]]) if len(good) else 1.0


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn the languages in ``docs.lang`` from about ``sample`` texts of each.

    Returns None if no text with a letter has a language.
    """
    known = docs.where(F.col("text").rlike(r"\p{L}"))
    rows, _ = labelled_texts(known, known.select("doc_id", F.col("lang").alias("label")), sample)
    if not rows:
        return None
    languages = sorted({lang for _, lang in rows})
    held = rows[::5] if len(rows) > 50 else rows
    examples = []
    for i, (text, lang) in enumerate(rows):
        if i % 5 or held is rows:
            data = text.encode()
            # Up to three excerpts spread over the text.
            for at in sorted({0, len(data) // 3, 2 * len(data) // 3})[: 1 + len(data) // EXAMPLE]:
                examples.append((data[at : at + EXAMPLE], languages.index(lang)))
    model = fit(examples, languages)
    calibrate(model, pa.array([t for t, _ in held]), np.array([languages.index(lang) for _, lang in held]))
    return model


def detected(text: Column, model: LanguageModel | None) -> Column:
    """``(lang, score, rejected)`` of a text: its likeliest language and the probability.

    A text that is null or has no letter gets the language ``und`` and score 0.  ``rejected``
    marks these and answers below the calibrated threshold.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))

    @F.pandas_udf("lang string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        found = model.probabilities(pa.array(texts, pa.string(), from_pandas=True))
        return pd.DataFrame({"lang": np.array(model.languages, object)[found.argmax(1)], "score": found.max(1)})

    found = best(text)
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(
        F.when(has_letter, found["lang"]).otherwise(UNKNOWN).alias("lang"),
        F.when(has_letter, found["score"]).otherwise(0.0).alias("score"),
        (~has_letter | (found["score"] < model.threshold)).alias("rejected"),
    )
