"""The texts and insults here are made up for the tests."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import toxicity

INSULTS = ["dunderhead", "nitwit", "blockhead", "scoundrel"]


def text(rng, toxic, n=None):
    words = ["".join(rng.choices(["an", "er", "th", "in", "ou", "sta", "lo", "head"], k=rng.randint(1, 3))) for _ in range(n or rng.randint(20, 300))]
    if toxic:
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return " ".join(words)


def test_unseen_and_disguised_insults_are_found(spark, documents):
    rng = random.Random(4)
    df = documents([(i, text(rng, i % 5 == 0)) for i in range(700)])
    labels = df.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("label"))
    model = toxicity.train(df.where("doc_id < 450"), labels)
    scored = df.where("doc_id >= 450").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    wrong = [r for r in scored if (r["s"] >= 0.7) != (r["doc_id"] % 5 == 0)]
    assert len(wrong) <= 0.02 * len(scored)
    clean, long = text(rng, False, 50), text(rng, False, 120_000)
    scores = model.probabilities(pa.array([clean + " du.nder.head", clean + " n.i.t.w.i.t", clean + " BLOCK-HEAD", clean, None, "", long]))
    assert scores[:3].min() > 2 * scores[3:].max()
    found = model.probabilities(pa.array([long + " scoundrel nitwit, nitwit!", "nitwit scoundrel blockhead"]))
    assert found.min() >= 0.7
    assert toxicity.train(df, labels.where("label = 0")) is None
