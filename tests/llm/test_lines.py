import random

from pyspark.sql import functions as F

from quarry.llm import lines


def test_repeated_passages_stay_once(documents):
    passage = "\n".join(f"Clause {i}: the licensee agrees to part {i}." for i in range(40))
    rows = [(i, f"Title {i}\nintro {i} a\n{passage}\nend {i} b\nlast {i}") for i in range(1, 9)]
    rows += [(20, passage + "\n" + passage), (21, None), (22, ""), (23, "single line"), (24, "single line"), (25, "\n\n\n\n")]
    got = {r["doc_id"]: r for r in lines.without_repeated_lines(documents(rows)).collect()}
    assert len(got) == len(rows)
    texts = dict(rows)
    assert got[1]["text"] == texts[1] and got[1]["removed_lines"] == 0 and got[1]["n_lines"] == 44
    for i in range(2, 9):
        assert got[i]["removed_lines"] >= 30
        left = got[i]["text"].split("\n")
        assert set(texts[i].split("\n")) - set(left) <= set(passage.split("\n"))
        assert left[0] == f"Title {i}" and left[-1] == f"last {i}"
    assert got[20]["removed_lines"] >= 70
    assert [got[i]["text"] for i in (21, 22, 23, 24, 25)] == ["", "", "single line", "single line", "\n\n\n\n"]


def test_chunks_join_to_the_text(documents):
    texts = ["", "a", "a\nb", "\n", "a\n\nb\n", "\n".join(map(str, range(100)))]
    rows = documents(list(enumerate(texts))).select("text", lines.line_chunks(F.col("text")).alias("c")).collect()
    assert all("\n".join(c["text"] for c in r["c"]) == r["text"] for r in rows)
    assert all(sum(c["lines"] for c in r["c"]) == r["text"].count("\n") + 1 for r in rows)


def plain_removal(rows):
    """Texts without the lines of every neighbouring pair that stands in an earlier place."""
    first, left = {}, {}
    for i, text in sorted(rows):
        lines, gone = text.split("\n"), set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            at = first.setdefault(pair, (i, k))
            if at[0] != i or k > at[1] + 1:
                gone |= {k, k + 1}
        left[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return left


def test_short_passages_go_in_full(documents):
    rows = []
    for n in range(2, 7):
        for case in range(10):
            passage = "\n".join(f"Part {n}.{case}, line {k}: as agreed." for k in range(n))
            rows += [(len(rows) + k, f"start {n} {case} {k}\n{passage}\nend {n} {case} {k}") for k in range(3)]
    got = {r["doc_id"]: r for r in lines.without_repeated_lines(documents(rows)).collect()}
    for i, text in rows:
        ends = text.split("\n")
        assert got[i]["text"] == (text if i % 3 == 0 else f"{ends[0]}\n{ends[-1]}")
        assert got[i]["removed_lines"] == (0 if i % 3 == 0 else len(ends) - 2)


def test_mixed_passages_match_a_plain_scan(documents):
    rng = random.Random(5)
    rows = [(i, "\n".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 12)))) for i in range(150)]
    rows += [(200, "z\nz\nz\nz"), (201, "y\ny\ny"), (202, "q\nr\nq\nr\nq")]
    got = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(documents(rows)).collect()}
    assert got == plain_removal(rows)
    assert {c for t in got.values() for c in t.split("\n")} >= {c for _, t in rows for c in t.split("\n")}


def test_blank_lines_and_rows_with_equal_or_null_ids(documents):
    rows = [(None, "\na\n\nb\nc"), (1, "x\na\nb\n\ny"), (1, "other\nwords\nx"), (2, "a\n\nz"), (None, "words\nx\nw")]
    got = sorted((r["doc_id"] or 0, r["text"]) for r in lines.without_repeated_lines(documents(rows)).collect())
    assert got == [(0, "\na\n\nb\nc"), (0, "words\nx\nw"), (1, "other"), (1, "x\ny"), (2, "a\n\nz")]


def plain_passages(rows, least=3):
    """Each text without the lines of runs that stand in a text with a lower id, and their number."""
    runs, written = {}, {}
    for i, text in rows:
        lines = [] if text is None else text.split("\n")
        written[i, text] = [k for k, line in enumerate(lines) if line]
        for k in range(len(written[i, text]) - least + 1):
            run = tuple(lines[p] for p in written[i, text][k : k + least])
            if i is not None:
                runs[run] = min(i, runs.get(run, i))
    result = []
    for i, text in rows:
        places, lines, gone = written[i, text], [] if text is None else text.split("\n"), set()
        for k in range(len(places) - least + 1):
            if i is not None and runs[tuple(lines[p] for p in places[k : k + least])] < i:
                gone.update(places[k : k + least])
        left = None if text is None else "\n".join(line for k, line in enumerate(lines) if k not in gone)
        result.append((i, left, len(gone)))
    return sorted(result, key=str)


def test_earlier_passages_match_a_plain_scan(documents):
    rng = random.Random(11)
    rows = [(i, "\n".join(rng.choices(["a", "b", "A", " ", "", "c ", "é"], k=rng.randint(1, 14)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "\n\n\n"), (203, "x\ny\nz"), (204, "x\n\ny\nz"), (205, "q\nr\ns\nq\nr\ns"), (206, "x\ny")]
    rows += [(None, "x\ny\nz"), (None, None), (203, "x\ny\nz"), (203, "w\nx\ny\nz"), (207, "k\n" * 3000), (208, "k\n" * 3000)]
    found = lines.without_earlier_passages(documents(rows))
    assert sorted(map(tuple, found.collect()), key=str) == plain_passages(rows)
    assert lines.without_earlier_passages(documents([])).count() == 0
