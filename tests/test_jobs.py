"""Job entry points write their output folders and resume after a stop."""

import os

import pytest

from quarry.plans import baskets, menu, ratings, votes


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "line_id long, line string")


def _text(spark, path):
    return [r["value"] for r in spark.read.text(path).collect()]


def test_group_average_job_writes_sorted_text(spark, scratch):
    # Made-up menu lines: 19 fields with the label in field 3 and pages in field 18.
    def line(label, pages):
        f = ["x"] * 20
        f[3], f[18] = label, pages
        return ",".join(f)

    df = _lines(spark, [line("Lunch", "4"), line("[DINNER]", "2"), line("dinner", "6"), "short,line"])
    out = os.path.join(scratch, "avg")
    menu.run_group_average(spark, df, out, denominator="valid")
    assert _text(spark, f"{out}/averages") == ["dinner\t2\t4.0", "lunch\t1\t4.0"]
    assert spark.read.parquet(f"{out}/quarantine").collect()[0]["line_id"] == 3


def test_pcy_and_son_jobs_write_itemsets(spark, scratch):
    # Made-up basket lines.
    df = _lines(spark, ["1,2,3", "1,2,3", "1,2,4", "1,3,5", "2,3,4", "1,2,3,6"])
    out = os.path.join(scratch, "pcy")
    baskets.run_pcy(spark, df, out, a=1, b=1, n_buckets=7, ratio=2 / 6)
    assert _text(spark, f"{out}/frequent") == ["1", "2", "3", "(1,2)", "(1,3)", "(2,3)"]
    assert _text(spark, f"{out}/frequent_bucket_rate") == ["0.857"]
    assert len(_text(spark, f"{out}/not_candidates")) == 12
    son = os.path.join(scratch, "son")
    baskets.run_son(spark, df, son, ratio=0.3)
    assert _text(spark, f"{son}/itemsets") == ["1", "2", "3", "4", "(1,2)", "(1,3)", "(2,3)", "(2,4)", "(1,2,3)"]


def test_hits_job_resumes(spark, scratch):
    # Made-up vote lines: a comment, tab- and space-separated edges, a malformed line.
    df = _lines(spark, ["# comment", "1\t2", "1 2", "1\t3", "2\t3", "4 3 extra", "bad line"])
    out = os.path.join(scratch, "hits")
    votes.run_hits(spark, df, out, iterations=1)
    votes.run_hits(spark, df, out, iterations=2)
    assert _text(spark, f"{out}/authorities") == ["2,0.40000", "3,1.00000"]
    assert _text(spark, f"{out}/hubs") == ["1,1.00000", "2,0.71429", "4,0.71429"]
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_uv_and_als_jobs_write_history(spark, scratch):
    # Made-up ratings; the last row has no user and is set aside.
    rows = [(1, 1, 10, 5.0), (2, 1, 20, 3.0), (3, 2, 10, 4.0), (4, 2, 30, 1.0), (5, 3, 20, 2.0), (6, 3, 30, 5.0),
            (7, None, 30, 5.0)]
    df = spark.createDataFrame(rows, "line_id long, user_id long, movie_id long, rating double")
    out = os.path.join(scratch, "uv")
    ratings.run_uv(spark, df, out, rank=2, iterations=1)
    hist = ratings.run_uv(spark, df, out, rank=2, iterations=2)
    assert [round(r["rmse"], 6) for r in hist.orderBy("iteration").collect()] == [0.90979, 0.562862]
    assert _text(spark, f"{out}/rmse") == ["0.9098", "0.5629"]
    als = os.path.join(scratch, "als")
    ratings.run_als(spark, df, als, rank=2, iterations=2)
    assert _text(spark, f"{als}/rmse") == ["2.2951", "2.2026"]
    assert spark.read.parquet(f"{als}/users").count() == 3


def test_text_lines_keep_file_order(spark, scratch):
    from quarry.sources.tables import read_text_lines

    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    # Made-up text files; the second sorts after the first by name.
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("first\nsecond\n\nsecond\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("third\n")
    got = [(r["line_id"], r["line"]) for r in read_text_lines(spark, folder).orderBy("line_id").collect()]
    assert got == [(0, "first"), (1, "second"), (2, ""), (3, "second"), (4, "third")]


def test_readers_can_fail_on_malformed_lines(spark):
    import pytest

    from quarry.sources.votes import read_edges

    df = _lines(spark, ["1 2", "x y"])
    assert read_edges(df).rows.count() == 1
    with pytest.raises(ValueError):
        read_edges(df, on_malformed="fail")


def test_a_run_with_other_settings_is_not_resumed(spark, scratch):
    rows = [(i, i % 4 + 1, i % 3 + 1, float(i % 5), None) for i in range(12)]
    table = spark.createDataFrame(rows, "line_id long, user_id long, movie_id long, rating double, rated_at timestamp")
    first = ratings.run_als(spark, table, f"{scratch}/als", iterations=1).collect()
    assert ratings.run_als(spark, table, f"{scratch}/als", iterations=1).collect() == first
    with pytest.raises(ValueError):
        ratings.run_als(spark, table, f"{scratch}/als", iterations=1, reg=5.0)
    with pytest.raises(ValueError):
        ratings.run_als(spark, table.where("line_id > 2"), f"{scratch}/als", iterations=1)


def test_full_rank_als_resumes_its_own_rounds_only(spark, scratch):
    rows = [(i, i % 4 + 1, i % 7 + 1, float(i % 5), None) for i in range(28)]
    table = spark.createDataFrame(rows, "line_id long, user_id long, movie_id long, rating double, rated_at timestamp")

    def run(folder, iterations, **other):
        options = {"rank": 3, "init": "modular", "shape": (6, 9), **other}
        return [r["rmse"] for r in ratings.run_als(spark, table, f"{scratch}/{folder}", iterations=iterations, **options).collect()]

    whole = run("whole", 3)
    assert run("parts", 1) == pytest.approx(whole[:1])
    assert run("parts", 3) == pytest.approx(whole)
    assert spark.read.parquet(f"{scratch}/parts/users").count() == 4
    for other in ({"shape": (6, 10)}, {"init": "hashed"}, {"init": "ones"}):
        with pytest.raises(ValueError):
            run("parts", 3, **other)
