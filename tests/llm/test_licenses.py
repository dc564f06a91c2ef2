"""License phrases and statements equal a search of every block without any filter."""

import math
import random
import re

from quarry.llm.licenses import PHRASES, STATEMENTS, licenses


def searched(text, percent=90):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    labels, score = {label for _, label in places}, float(bool(places))
    for label, statement in STATEMENTS:
        wanted = set(statement.split())
        step = 2 ** math.ceil(math.log2(len(statement.split())))
        for start in range(0, len(words), step):
            common = len(wanted & set(words[start : start + 2 * step]))
            if 100 * common >= percent * len(wanted):
                labels.add(label)
                score = max(score, common / len(wanted))
    starts = [i for i, _ in places]
    base = ",".join(sorted({label for _, label in places}))
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), base, ",".join(sorted(labels)), score)


def test_equals_unfiltered_search(documents):
    draw = random.Random(3)
    vocabulary = " ".join(text for _, text in STATEMENTS).split() + [f"word{i}" for i in range(40)]
    texts = [None, "", "...", "Under the MIT License", "under the mit licenSe\u212a", "\u212a cc-by-nc é CC BY NC 4.0", "cc by", "apache"]
    texts += [" ".join(draw.choices(vocabulary, k=draw.choice([5, 40, 300]))) for _ in range(60)]
    for _, statement in STATEMENTS:
        for lost, added in [(0, 0), (1, 0), (2, 3), (3, 0), (1, 8)]:
            parts = statement.upper().split()
            for _ in range(lost):
                parts.pop(draw.randrange(len(parts)))
            for _ in range(added):
                parts.insert(draw.randrange(len(parts)), "other")
            before = [f"word{i}" for i in range(draw.randrange(90))]
            texts.append(" ".join(before + parts + before))
    texts.append("filler " * 50_000 + "Released under the MIT License.")
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[3]), (None, None), (9, "mit")]
    found = licenses(documents(rows)).collect()
    assert sorted(map(repr, (tuple(r) for r in found))) == sorted(repr((i, *searched(t))) for i, t in rows)


def test_empty_table(documents):
    assert licenses(documents([])).count() == 0
