"""Readers of raw files number their lines and set malformed ones aside."""

import pytest
from quarry.plans import ratings as rating_jobs
from quarry.sources.ratings import read_rating_files, read_ratings
from quarry.sources.tables import read_text_lines


def write_lines(path, lines):
    with open(path, "w") as file:
        file.write("\n".join(lines) + "\n")
    return path


def test_ratings_from_csv_files(spark, scratch):
    rows = ["userId,movieId,rating,timestamp", "1,10,4.0,99", "1,10,2.5,100", "2,10,5,101", "x,10,3,102", "2,y,3,103", "2,11,,104"]
    table = read_rating_files(spark, write_lines(f"{scratch}/ratings.csv", rows))
    parsed = read_ratings(table)
    assert sorted(r[1:] for r in parsed.rows.collect()) == [(1, 10, 2.5), (1, 10, 4.0), (2, 10, 5.0)]
    assert parsed.rejected.count() == 3
    with pytest.raises(ValueError):
        read_ratings(table, on_malformed="fail")

    # Of a repeated cell the later line counts, so the job gives what it gives for a table.
    cells = spark.createDataFrame([(0, 1, 10, 2.5), (1, 2, 10, 5.0)], "line_id long, user_id long, movie_id long, rating double")
    for job in (rating_jobs.run_als, rating_jobs.run_uv):
        from_files = job(spark, table, f"{scratch}/{job.__name__}-files", rank=2, iterations=1).collect()
        assert from_files == job(spark, cells, f"{scratch}/{job.__name__}-table", rank=2, iterations=1).collect()


def test_lines_of_several_files_and_splits_are_numbered_in_order(spark, scratch):
    lines = [[f"{name}{i}" for i in range(n)] for name, n in (("a", 4000), ("b", 1), ("c", 2500))]
    for i, part in enumerate(lines):
        write_lines(f"{scratch}/{i}.txt", ["header", *part])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # Several splits for each long file.
    try:
        plain = read_text_lines(spark, scratch).orderBy("line_id").collect()
        data = read_text_lines(spark, scratch, header=True).orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r) for r in plain] == list(enumerate(x for part in lines for x in ["header", *part]))
    assert [tuple(r) for r in data] == list(enumerate(x for part in lines for x in part))


def test_malformed_rating_lines_keep_their_number(spark, scratch):
    rows = ["h", "1,2,3", "", "1,2,inf", "1,2,1e999", "1,2,NaN", "1.0,2,3", '"4","5","4.5"', "-1,2,1e0,x,y", "1,2", "99999999999999999999,1,1"]
    parsed = read_ratings(read_rating_files(spark, write_lines(f"{scratch}/odd.csv", rows)))
    assert sorted(map(tuple, parsed.rows.collect())) == [(0, 1, 2, 3.0), (6, 4, 5, 4.5), (7, -1, 2, 1.0)]
    assert sorted(r["line_id"] for r in parsed.rejected.collect()) == [1, 2, 3, 4, 5, 8, 9]
