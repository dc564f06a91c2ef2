import random
import re
from collections import defaultdict

from quarry.llm import near


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent=80):
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return sorted((i, len(sets[i]), root(i), root(i) == i) for i in ids)


def corpus(seed):
    rng = random.Random(seed)
    words = [f"Wört{i}" for i in range(500)]
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(30, 200))
        for _ in range(rng.randint(1, 8)):
            text = list(base)
            for _ in range(rng.randint(0, 5)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append(" ".join(text))
    rows += [None, "", " \n", "one", "ONE", "one two", "a b c d e", rows[0].upper().replace("Ö", "ö"), rows[3]]
    rng.shuffle(rows)
    return [(i * 3, t) for i, t in enumerate(rows)]


def test_groups_match_all_pairs(documents):
    for seed, size in ((1, 4), (2, 5)):
        rows = corpus(seed)
        got = sorted(map(tuple, near.near_copies(documents(rows), size).collect()))
        assert got == expected(rows, size)


def test_chains_whose_centre_is_far_from_some_members(documents):
    # Each text shares most words with its neighbours but little with distant ones.
    # The longer texts have more shingles than the comparison of distant members reads.
    for step, length in ((12, 200), (54, 900)):
        words = [f"w{i}" for i in range(50 * step + length)]
        rows = [(i, " ".join(words[i * step : i * step + length])) for i in range(50)]
        got = near.near_copies(documents(rows), 4).collect()
        assert {r["component_id"] for r in got} == {0}


def test_one_of_each_group_stays_with_all_columns(documents):
    df = documents([(4, "a b c d e f"), (2, "a b c d e f"), (7, None), (8, None), (9, "x")])
    left = near.without_near_copies(df)
    assert left.columns == df.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 7, 8, 9]
    assert near.near_copies(df.limit(0)).count() == 0


def test_a_null_id_leaves_the_other_copies_grouped(documents):
    df = documents([(None, "a b c d e f"), (5, "a b c d e f"), (3, "a b c d e f")])
    got = {(r["doc_id"], r["component_id"], r["kept"]) for r in near.near_copies(df).collect()}
    assert got == {(None, None, True), (3, 3, True), (5, 3, False)}
    assert {r["doc_id"] for r in near.without_near_copies(df).collect()} == {None, 3}


def test_word_hashes_depend_on_the_word_alone():
    import numpy as np

    groups = defaultdict(set)
    text = b"the cat THE cat\x0bc at a\xc3\xa9 caT"
    for word, h in zip(text.lower().split(), near.word_hashes(np.frombuffer(text, np.uint8)).tolist(), strict=True):
        groups[word].add(h)
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups)
