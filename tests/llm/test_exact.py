import hashlib
import re

from quarry.llm import exact


def expected(rows):
    norm = [(i, re.sub(r"[\x20\x09-\x0d]+", " ", t or "")) for i, t in rows]
    groups = {}
    for i, t in norm:
        groups.setdefault(t, []).append(i)
    return sorted(
        (i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in norm
    )


def sample_rows():
    long = "Ein Satz über etwas. " * 3000
    return [
        (5, "a  b\tc"), (3, "a b c"), (9, "a b\n\n c"), (4, "A b c"), (7, None), (8, ""), (2, " "), (6, "\x0b\x0c"),
        (10, long), (11, long + "x"), (12, long.replace(". ", ".\n")), (13, "e f"), (14, "e f"), (15, "é"), (15, "é"),
    ]


def test_matches_plain_grouping(documents):
    rows = sample_rows()
    assert sorted(map(tuple, exact.exact_copies(documents(rows)).collect())) == expected(rows)


def test_chunks_cover_the_text_and_resynchronise(spark, documents):
    text = " ".join(f"Sentence number {i} says little." for i in range(2000))
    rows = documents([(1, text), (2, "An insertion! " + text)]).select(exact.chunks("text").alias("c")).collect()
    first, second = (r["c"] for r in rows)
    assert "".join(first) == text and "".join(second) == "An insertion! " + text
    assert len(set(first) & set(second)) > 0.8 * len(first)


def test_colliding_hashes_do_not_merge_texts(documents, monkeypatch):
    rows = sample_rows()
    df = documents(rows)
    # Pretend that the hash of "a b c" is ambiguous.
    h = df.where("doc_id = 3").selectExpr("xxhash64(text) h").first()["h"]
    monkeypatch.setattr(exact, "ambiguous_hashes", lambda docs: [h])
    assert sorted(map(tuple, exact.exact_copies(df).collect())) == expected(rows)


def test_rows_that_stay_keep_their_columns(documents):
    df = documents(sample_rows())
    left = exact.without_copies(df)
    assert left.columns == df.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 4, 7, 10, 11, 13, 14, 15]
    assert exact.without_copies(df.limit(0)).count() == exact.exact_copies(df.limit(0)).count() == 0
