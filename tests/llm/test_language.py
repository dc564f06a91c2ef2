import random

from pyspark.sql import functions as F

from quarry.llm import language

# Invented languages: words made from each one's own syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["é", "eau", "que", "oi"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)).capitalize()


def test_unseen_texts_are_recognised(documents):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, rng.randint(5, 80))) for i, lang in enumerate(sorted(SYLLABLES) * 100)]
    df = documents(rows).withColumn("lang", F.element_at(F.array(*map(F.lit, sorted(SYLLABLES))), (F.col("doc_id") % 3 + 1).cast("int")))
    model = language.train(df.where("doc_id < 150"))
    got = df.select("lang", language.detected(F.col("text"), model).alias("d")).collect()
    assert sum(r["lang"] == r["d"]["lang"] for r in got) >= 0.98 * len(got)
    odd = documents([(1, None), (2, ""), (3, "12 !"), (4, text(rng, "bb", 60_000))])
    found = {r["doc_id"]: r["d"] for r in odd.select("doc_id", language.detected(F.col("text"), model).alias("d")).collect()}
    assert [found[i]["lang"] for i in (1, 2, 3, 4)] == ["und", "und", "und", "bb"]
    assert language.train(df.withColumn("lang", F.lit(None).cast("string"))) is None


def test_scores_do_not_depend_on_the_batch():
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(2)
    model = language.LanguageModel(["a", "b"], rng.normal(size=(language.BUCKETS, 2)).astype("f4"), np.zeros(2))
    texts = ["abc", None, "", "x", "é" * 5, "long text " * 250_000]
    together = model.averages(pa.array(texts))
    for i, one in enumerate(texts):
        expected = model.table[language.text_buckets(np.frombuffer((one or "").encode(), np.uint8))].astype("f8")
        assert np.allclose(together[i], expected.mean(0) if len(expected) else 0, atol=1e-4)
