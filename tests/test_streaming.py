"""Streaming jobs reach the batch result across batches and restarts."""

import os

from pyspark.sql import functions as F

from quarry.plans import baskets, streams
from quarry.streaming import jobs


def _write_parts(spark, folder, rows, parts):
    df = spark.createDataFrame(rows, "line_id long, line string")
    for i in range(parts):
        df.where(F.pmod("line_id", F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_item_counts_survive_restart(spark, scratch):
    # Made-up basket lines for the test, some with junk tokens.
    rows = [(i, f"{i % 5}, {(i * 7) % 5},x,") for i in range(40)] + [(40, ""), (41, "3,3,NULL")]
    src = os.path.join(scratch, "src")
    _write_parts(spark, src, rows, 4)
    schema = "line_id long, line string"
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    # First run sees only part0 and part1 folders' files.
    stream = jobs.file_stream(spark, f"{src}/part[01]", schema, files_per_batch=1)
    jobs.start_item_counts(stream, out, ckpt).awaitTermination()
    # Restart over all parts: already-seen files must not count again.
    stream = jobs.file_stream(spark, f"{src}/part[0-3]", schema, files_per_batch=1)
    jobs.start_item_counts(stream, out, ckpt).awaitTermination()
    got = {r["item"]: r["n"] for r in jobs.current_item_counts(spark, out).collect()}
    want = {}
    for _, line in rows:
        for tok in line.split(","):
            tok = tok.strip()
            if tok.isdigit():
                want[int(tok)] = want.get(int(tok), 0) + 1
    assert got == want


def test_latest_cells_keep_largest_line(spark, scratch):
    rows = [(1, 1, 10, 3.0), (5, 1, 10, 4.0), (3, 1, 10, 5.0), (2, None, 10, 1.0), (4, 2, 10, float("nan"))]
    df = spark.createDataFrame(rows, "line_id long, user_id long, movie_id long, rating double")
    src = os.path.join(scratch, "ratings")
    df.where("line_id >= 5").write.parquet(f"{src}/a")
    df.where("line_id < 5").write.parquet(f"{src}/b")
    stream = jobs.file_stream(spark, f"{src}/*", df.schema, files_per_batch=1)
    q = jobs.start_latest_cells(stream, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    q.awaitTermination()
    q.set_aside.awaitTermination()
    got = [tuple(r) for r in jobs.current_latest_cells(spark, os.path.join(scratch, "out")).collect()]
    assert got == [(1, 10, 4.0, 5)]
    assert spark.read.parquet(os.path.join(scratch, "out", "set_aside")).count() == 2


def test_a_table_of_several_files_streams_whole(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/basket_lines.parquet")
    lines.repartition(5).write.parquet(f"{scratch}/basket_lines.parquet")
    got = streams.streaming_basket_item_counts(spark, scratch)
    expected = baskets.basket_item_counts(spark, scratch)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect())) != []
