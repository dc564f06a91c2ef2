import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import quality


def text(rng, good, n=None):
    words = ["".join(rng.choices(["an", "er", "th", "in", "ou", "sta", "lo"], k=rng.randint(1, 3))) for _ in range(n or rng.randint(20, 600))]
    if not good:  # Deliberately broken text, made up for the test.
        words = rng.choice(([w + "##" for w in words], [w.upper() + "!!" for w in words], [w for w in words for _ in range(9)]))
    return " ".join(words)


def test_unseen_texts_are_judged_right(documents):
    rng = random.Random(4)
    df = documents([(i, text(rng, i % 4 > 0)) for i in range(600)])
    labels = df.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("label"))
    model = quality.train(df.where("doc_id < 400"), labels)
    scored = df.where("doc_id >= 400").select("doc_id", quality.quality(F.col("text"), model).alias("s")).collect()
    wrong = [r for r in scored if (r["s"] >= 0.3) != (r["doc_id"] % 4 > 0)]
    assert len(wrong) <= 0.04 * len(scored)
    odd = model.probabilities(pa.array([None, "", "x", text(rng, True, 200_000)]))
    assert ((odd >= 0) & (odd <= 1)).all() and odd[3] > 0.3
    assert quality.train(df, labels.where("label = 1")) is None


def test_chunks_cover_every_byte():
    for n in (0, 1, 511, 512, 513, 960, 961, 5000):
        data = np.arange(n).astype(np.uint8)
        chunks = quality.text_chunks(data)
        joined = np.concatenate([*(c[: quality.STRIDE] for c in chunks[:-1]), chunks[-1]])
        assert (joined[:n] == data).all() and len(joined) >= n and len(joined) - n <= quality.CHUNK
