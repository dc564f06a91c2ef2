import hashlib
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm import fingerprints as fp


def weights(text):
    return {w: 1 + math.log(c) for w, c in Counter(text.lower().split()).items()}


def similarity(a, b):
    a, b = weights(a), weights(b)
    words = a.keys() | b.keys()
    return sum(min(a.get(w, 0), b.get(w, 0)) for w in words) / sum(max(a.get(w, 0), b.get(w, 0)) for w in words)


def edited(text, following):
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def test_every_row_is_compared_with_its_edit_and_its_successor(documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = {i * 7: " ".join(rng.choices(words, weights=range(1, 401), k=rng.randint(60, 900))) for i in range(40)}
    texts |= {3: "", 4: None, 5: "é\U0001f600 x", 600: "one two", 601: "one two"}
    got = {r["doc_id"]: r for r in fp.compared_fingerprints(documents(list(texts.items()))).collect()}
    assert got.keys() == texts.keys()
    ids = sorted(texts, reverse=True)
    errors = []
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = texts[i] or "", texts[after] or ""
        new = edited(text, following)
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(new.encode()).hexdigest()
        if len(text) > 100 and len(following) > 100:
            errors += [got[i]["near_edited"] - similarity(text, new), got[i]["near_next"] - similarity(text, following)]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) < 0.07
    assert got[600]["fingerprint"] == got[601]["fingerprint"] and got[601]["near_next"] == 1
    assert got[3]["fingerprint"] == "" and got[4]["near_next"] == 1


def test_small_and_repeated_tables(documents):
    assert fp.compared_fingerprints(documents([])).count() == 0
    one = fp.compared_fingerprints(documents([(1, "a b c")])).collect()
    assert len(one) == 1 and one[0]["near_next"] == 1
    rows = fp.compared_fingerprints(documents([(1, "a b c")] * 3 + [(None, "d"), (2, "x y z")])).collect()
    assert len(rows) == 5


def test_blocks_do_not_change_the_order(documents):
    df = documents([(i * i, f"text {i}") for i in range(50)])
    one, many = (
        {r["doc_id"]: r["next_text"] for r in fp.with_next_text(df, blocks=b).where(F.col("next_place").isNotNull()).collect()}
        for b in (1, 16)
    )
    assert one == many and one[0] == "text 49" and one[49 * 49] == "text 48"
