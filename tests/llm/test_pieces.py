import random
from functools import cache

import pyarrow as pa
import pytest

from quarry.llm import pieces

SCHEMA = "piece_id long, piece string, score int"
VOCABULARY = [
    (1, "a", -50), (2, "b", -50), (3, "ab", -60), (4, " a", -70), (5, "ba", -60), (6, "aba", -110), (7, " ", -40), (8, " ab", -90),
    (9, "bab", -110), (10, "ab", -60), (11, "é", -80), (12, "aé", -20), (13, ",", -30), (14, "\U0001f600b", -10), (15, "b\U0001f600", -10),
    (0, "abab", -1), (16, "", -1), (17, "a b", -1), (18, None, -1), (19, "bb", None), (20, "]", -5), (21, "^-]", -9),
]


def plain(text, vocabulary):
    """The best way to cut a text, from all ways."""
    usable = [(i, p, s) for i, p, s in vocabulary if i >= 1 and p and s is not None and " " not in p[1:]]

    @cache
    def best(at):
        if at == len(text):
            return 0, 0, (), ()
        ways = [(1, 0, 1, -ord(text[at]))] + [(0, -s, len(p), i) for i, p, s in usable if text.startswith(p, at)]
        rest = [(single, cost, length, i, best(at + length)) for single, cost, length, i in ways]
        return min((single + r[0], cost + r[1], ((-length, i), *r[2]), (i, *r[3])) for single, cost, length, i, r in rest)

    return list(best(0)[3])


def test_ids_are_the_best_of_all_ways(spark, documents):
    rng = random.Random(3)
    texts = ["".join(rng.choices("aabb é,\U0001f600\n]^-x", k=rng.randint(1, 25))) for _ in range(300)]
    texts += ["", None, " ", "   ", " a  b ", "\r\n\t", "a\x00b", "ababab", texts[0], "漢字 ab"]
    vocabulary = spark.createDataFrame(VOCABULARY, SCHEMA)
    found = pieces.encoded(documents(list(enumerate(texts))), vocabulary).cache()
    ids = {r["doc_id"]: r["ids"] for r in found.collect()}
    assert ids == {i: None if t is None else plain(t, VOCABULARY) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in pieces.decoded(found, vocabulary).collect()} == dict(enumerate(texts))


@pytest.mark.parametrize("vocabulary", [VOCABULARY, []])
def test_long_words_and_empty_tables(spark, documents, vocabulary):
    table = spark.createDataFrame(vocabulary, SCHEMA)
    texts = [(1, "ab" * 10_000), (1, "x" * 50_000), (None, "ab, " * 50_000), (None, None)]
    found = pieces.encoded(documents(texts), table)
    back = pieces.decoded(found, table).collect()
    assert sorted(map(str, map(tuple, back))) == sorted(map(str, texts))
    assert pieces.encoded(documents([]), table).count() == 0


def test_texts_stay_where_they_are(spark, documents):
    found = pieces.encoded(documents([(1, "ab ab")]), spark.createDataFrame(VOCABULARY, SCHEMA))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("places", [1, 7, 1 << 19])
def test_ids_do_not_depend_on_how_many_words_are_cut_at_once(spark, monkeypatch, places):
    monkeypatch.setattr(pieces, "PLACES", places)
    rng = random.Random(5)
    texts = ["".join(rng.choices("aabb é,x", k=rng.randint(0, 20))) for _ in range(40)] + [None, ""]
    # Sums of these scores don't fit into 64 bits.
    vocabulary = [(i, p, s and s * 10**16) for i, p, s in VOCABULARY]
    known = pieces.vocabulary(spark.createDataFrame(vocabulary, "piece_id long, piece string, score long"))
    assert pieces.text_ids(pa.array(texts), known).to_pylist() == [None if t is None else plain(t, vocabulary) for t in texts]
