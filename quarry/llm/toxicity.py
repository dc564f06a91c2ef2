"""Toxicity scores by a subsequence string kernel.

The kernel of two short sentences counts the four-letter subsequences that they share, letters
with one other character between them included, so a word still resembles itself when characters
are inserted or exchanged.  A support vector machine is trained on sentences of labelled texts
in the space that the kernel spans with a set of landmark sentences (Nyström's method).

A text is toxic if one of its sentences is, but labels exist for whole texts only.  Training
therefore alternates: fit the machine, then take each toxic text's worst sentence as its example
and each clean text's worst sentence as a further counterexample.

The trained function is linear in the subsequences, so it becomes one table of weights, and a
text is scored by sliding a sentence-long window over all of it; its worst sentences decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.samples import fitted_curve, labelled_texts
from quarry.llm.textbytes import row_blocks, text_bytes

# Characters between the first and second, second and third, and third and fourth letter.
GAPS = tuple(product((0, 1), repeat=3))
DECAY = 0.6
#: Subsequences start at this many neighbouring places of a sentence.
SENTENCE = 10
REACH = 7
FEATURES = 1 << 20
LANDMARKS = 600
ROUNDS = 4
SAMPLE = 600
BLOCK = 1 << 19
#: A text's score depends on this many of its sentences.
WORST = 3

# Letters by their place in the alphabet; 27 digits, 28 space, 29 signs.  Other characters are 30
# and then one of the letters' numbers for each further byte.
SYMBOLS = np.full(256, 30, np.uint32)
SYMBOLS[:128] = 29
SYMBOLS[128:192] = 1 + np.arange(64) % 26
SYMBOLS[:33] = 28
SYMBOLS[48:58] = 27
SYMBOLS[65:91] = SYMBOLS[97:123] = np.arange(1, 27)


def subsequences(data: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """For each pattern of gaps its weight and the subsequence number at each position.

    ``data`` ends with ``REACH - 1`` bytes that no subsequence starts at.
    """
    symbols = SYMBOLS[data]
    n = len(data) - REACH + 1
    pairs = [symbols[: -1 - gap] << np.uint32(5) | symbols[1 + gap :] for gap in (0, 1)]
    for a, b, c in GAPS:
        second = a + b + 2
        yield DECAY ** (a + b + c), pairs[a][:n] << np.uint32(10) | pairs[c][second : second + n]


def worst_values(values: np.ndarray) -> np.ndarray:
    """The ``WORST`` highest values of sentences that don't overlap, at least 0; changes ``values``."""
    found = np.zeros(WORST)
    for i in range(WORST if len(values) else 0):
        at = int(values.argmax())
        found[i] = max(0.0, values[at])
        values[max(0, at - SENTENCE) : at + SENTENCE] = 0
    return found


@dataclass
class ToxicityModel:
    """Weights of subsequences, and the curve that turns a text's worst sentences into a probability."""

    weights: np.ndarray
    slopes: np.ndarray
    offset: float = 0.0

    def sentences(self, data: np.ndarray) -> np.ndarray:
        """The value of the sentence at each position of ``data``, which ends as for subsequences."""
        values = np.zeros(len(data) - REACH + 1, np.float32)
        for weight, numbers in subsequences(data):
            values += np.float32(weight) * self.weights[numbers]
        sums = np.cumsum(np.concatenate((np.zeros(1), values, np.zeros(SENTENCE - 1))))
        return sums[SENTENCE:] - sums[:-SENTENCE]

    def worst(self, texts: pa.Array) -> np.ndarray:
        """Values of each text's worst sentences, over the whole text."""
        data, offsets = text_bytes(texts)
        found = np.zeros((len(texts), WORST))
        # Texts are set apart by spaces; long ones are read in parts that overlap by a sentence.
        pad = np.full(SENTENCE + REACH, 32, np.uint8)
        for first, last in row_blocks(offsets, BLOCK):
            parts = [
                (row, data[at : min(at + BLOCK + len(pad), offsets[row + 1])])
                for row in range(first, last)
                for at in range(int(offsets[row]), int(offsets[row + 1]), BLOCK)
            ]
            group = BLOCK if last - first > 1 else 1
            for some in (parts[i : i + group] for i in range(0, len(parts), group)):
                values = self.sentences(np.concatenate([x for _, part in some for x in (part, pad)]))
                at = 0
                for row, part in some:
                    both = np.concatenate((found[row], worst_values(values[at : at + len(part)])))
                    found[row] = np.sort(both)[: -WORST - 1 : -1]
                    at += len(part) + len(pad)
        return found

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.worst(texts) @ self.slopes + self.offset, -30, 30)))


def sentence_features(data: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and weights of the subsequences of the sentence at position ``at``."""
    part = data[at : at + SENTENCE + REACH - 1]
    part = np.concatenate((part, np.full(SENTENCE + REACH - 1 - len(part), 32, np.uint8)))
    found = list(subsequences(part))
    return np.concatenate([n for _, n in found]), np.repeat([w for w, _ in found], SENTENCE)


def fit_machine(sentences: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Train on sentences (their features) and return the weights of all subsequences."""
    rng = np.random.default_rng(1)
    half = LANDMARKS // 2
    chosen = [rng.permutation(np.flatnonzero(toxic == label))[:half] for label in (True, False)]
    landmarks = np.concatenate(chosen)
    # Only subsequences of landmarks matter.
    used = np.unique(np.concatenate([sentences[i][0] for i in landmarks]))
    dense = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    for j, i in enumerate(landmarks):
        np.add.at(dense[:, j], np.searchsorted(used, sentences[i][0]), sentences[i][1])
    kernel = np.zeros((len(sentences), len(landmarks)), np.float32)
    for i, (numbers, weights) in enumerate(sentences):
        rows = np.minimum(np.searchsorted(used, numbers), len(used) - 1)
        rows[used[rows] != numbers] = len(used)
        kernel[i] = weights.astype(np.float32) @ dense[rows]
    values, vectors = np.linalg.eigh(kernel[landmarks].astype(float))
    good = values > 1e-6 * values.max()
    basis = vectors[:, good] / np.sqrt(values[good])
    x, y = kernel @ basis, np.where(toxic, 1.0, -1.0)
    # Both labels count alike; squared hinge loss by Newton steps on the examples inside the margin.
    share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    solution, inside = np.zeros(x.shape[1]), np.ones(len(y), bool)
    for _ in range(20):
        near = x[inside] * share[inside, None]
        solution = np.linalg.solve(near.T @ x[inside] + penalty * np.eye(x.shape[1]), near.T @ y[inside])
        before, inside = inside, y * (x @ solution) < 1
        if (before == inside).all():
            break
    table = np.zeros(FEATURES, np.float32)
    table[used] = dense[:-1] @ (basis @ solution)
    return table


def telling_subsequences(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """A first table: how much more common each subsequence is in toxic texts than in others."""
    seen = np.zeros((2, FEATURES), np.float32)
    for data, label in zip(texts, toxic, strict=True):
        seen[int(label), np.unique(next(subsequences(data))[1])] += 1
    rates = (seen + 0.5) / (np.array([[(~toxic).sum()], [toxic.sum()]]) + 1)
    return np.log(rates[1] / rates[0]).clip(0).astype(np.float32) * (seen[1] > 2)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel | None:
    """Learn from about ``sample`` texts of each label; ``labels`` has ``doc_id`` and ``label``.

    Returns None unless both labels occur.
    """
    rows, shares = labelled_texts(docs, labels, sample)
    toxic = np.array([label == 1 for _, label in rows], bool)
    if toxic.all() or not toxic.any():
        return None
    end = np.full(REACH + SENTENCE, 32, np.uint8)
    data = [np.concatenate((np.frombuffer(text.encode(), np.uint8), end)) for text, _ in rows]
    model = ToxicityModel(telling_subsequences(data, toxic), np.zeros(WORST))
    rng = np.random.default_rng(2)
    clean = [i for i in np.flatnonzero(~toxic) for _ in range(4)]
    examples = [sentence_features(data[i], rng.integers(len(data[i]) - len(end) + 1)) for i in clean]
    for _ in range(ROUNDS):
        worst = [int(model.sentences(d).argmax()) for d in data]
        found = [sentence_features(d, at) for d, at in zip(data, worst, strict=True)]
        examples += [f for f, t in zip(found, toxic, strict=True) if not t]
        shown = [f for f, t in zip(found, toxic, strict=True) if t]
        model.weights = fit_machine(shown + examples, np.arange(len(shown) + len(examples)) < len(shown))
    values = np.array([worst_values(model.sentences(d)) for d in data])
    model.slopes, model.offset = fitted_curve(values, toxic, shares.get(1, 0.5))
    return model


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """The probability that ``text`` is toxic; null counts as empty.  Without a model it is 0."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(pa.array(texts, pa.string(), from_pandas=True)))

    return score(text)
