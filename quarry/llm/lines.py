"""Removing passages of several lines that repeat across documents.

Any two neighbouring lines that stand together in an earlier place are a repeated passage, and
longer ones are made of such pairs.  So every passage of two lines or more is found in full,
wherever it begins and ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_chunks(text: Column) -> Column:
    """The text's lines in order, each with the blank lines after it: ``lines`` (their number) and ``text``.

    Blank lines at the start are a chunk of their own.  Joined by line breaks, the chunks give the text back.
    """
    return F.transform(
        F.split(text, r"\n(?=[^\n\S]*+\S)", -1),
        lambda c: F.struct((F.regexp_count(c, F.lit("\n")) + 1).alias("lines"), c.alias("text")),
    )


def written_lines(text: Column) -> Column:
    """The first line of every chunk: all lines but the blank ones, after an empty one if the text starts blank."""
    return F.transform(line_chunks(text), lambda c: F.substring_index(c["text"], "\n", 1))


def line_pairs(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``place``, ``a`` and ``b``: the hashes of every two neighbouring lines."""
    hashes = F.transform(written_lines(F.col("text")), lambda line: F.when(line.rlike(r"\S"), F.xxhash64(line)))
    pairs = F.transform(
        F.array(hashes), lambda h: F.zip_with(h, F.slice(h, 2, F.size(h)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    )
    pairs = rows.select("doc_id", "digest", F.posexplode(F.flatten(pairs)).alias("place", "pair"))
    return pairs.select("doc_id", "digest", "place", "pair.*").where("a is not null and b is not null")


def shared_hashes(rows: DataFrame) -> DataFrame:
    """``hash`` of all lines that differ in their bytes but not in their hash; hardly ever any."""
    lines = rows.select(F.explode(written_lines(F.col("text"))).alias("line")).distinct()
    return lines.groupBy(F.xxhash64("line").alias("hash")).count().where("count > 1").select("hash")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove passages of two lines or more that stand in an earlier place of the table.

    Returns one row per row of ``docs``: ``doc_id``, ``text``, ``n_lines`` and ``removed_lines``.
    Places are ordered by ``doc_id``, null first, then by line.  Every line stays where it stands
    first, so no line is lost from the table.  Blank lines don't count in comparisons and go with
    the line before them.  Null texts count as empty, and equal rows are handled alike.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    pairs = line_pairs(rows)
    shared = F.broadcast(shared_hashes(rows))
    repeated = (
        pairs.groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "digest", "place")).alias("first"))
        .where("times > 1")
        .join(shared, F.col("hash").isin(F.col("a"), F.col("b")), "left_anti")
        .select("a", "b", "first")
    )
    same_row = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))
    gone = (
        pairs.join(repeated, ["a", "b"])
        # In a run of equal lines the second pair overlaps the first, which stays.
        .where(~(same_row & (F.col("place") <= F.col("first.place") + 1)))
        .groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("of"))
        .agg(F.collect_set("place").alias("gone"))
    )
    found = rows.join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")), "left")

    def result(chunks: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(chunks) - 1)
        stay = F.array_except(places, F.concat("gone", F.transform("gone", lambda i: i + 1)))
        left = F.transform(stay, lambda i: F.get(chunks, i))
        return F.struct(
            F.array_join(F.transform(left, lambda c: c["text"]), "\n").alias("text"),
            F.aggregate(left, F.lit(0), lambda n, c: n + c["lines"]).alias("lines"),
        )

    cleaned = F.when(F.col("gone").isNotNull(), F.get(F.transform(F.array(line_chunks(F.col("text"))), result), F.lit(0)))
    n_lines = F.regexp_count("text", F.lit("\n")) + 1
    return found.select("doc_id", "text", n_lines.alias("n_lines"), cleaned.alias("cleaned")).select(
        "doc_id",
        F.coalesce("cleaned.text", "text").alias("text"),
        "n_lines",
        (F.col("n_lines") - F.coalesce("cleaned.lines", "n_lines")).alias("removed_lines"),
    )


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _written(lines: Column) -> Column:
    """The places of the lines that aren't empty."""
    return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i) != "")


def without_earlier_passages(docs: DataFrame, least: int = 3) -> DataFrame:
    """Remove passages of ``least`` or more lines that also stand in a document with a lower id.

    Returns one row per row of ``docs``: ``doc_id``, ``text`` without those lines and ``removed``,
    their number.  Empty lines are passed over in comparisons and always stay.  Earlier
    documents count with their full text, so passages may overlap.  Null texts stay null.  Rows with
    a null id or equal ids aren't earlier than each other, and a null id is neither earlier nor later
    than any other.

    Every longer passage is made of runs of ``least`` lines, so a hash that rolls over all such runs
    finds each passage in full, wherever it begins.  Runs are compared by 128 bits.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))

    def runs(lines: Column, places: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(places)), lambda k: k <= F.size(places) - least)

        def run(k: Column) -> Column:
            parts = [F.get(lines, F.get(places, k + i)) for i in range(least)]
            return F.struct(k.alias("start"), F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))

        return F.transform(starts, run)

    found = _with(F.split("text", "\n", -1), lambda lines: _with(_written(lines), lambda places: runs(lines, places)))
    passages = rows.where("doc_id is not null").select("doc_id", "digest", F.explode(found).alias("run")).select("doc_id", "digest", "run.*")
    first = passages.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    gone = (
        passages.join(first.select("a", "b", "first"), ["a", "b"])
        .where("first < doc_id")
        .groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("of"))
        .agg(F.collect_set("start").alias("gone"))
    )

    def left(lines: Column) -> Column:
        def places_left(places: Column) -> Column:
            dropped = F.flatten(F.transform("gone", lambda k: F.slice(places, k + 1, least)))
            return F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)

        stay = _with(_written(lines), places_left)
        return _with(
            stay,
            lambda places: F.struct(
                F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n").alias("text"),
                (F.size(lines) - F.size(places)).cast("long").alias("removed"),
            ),
        )

    cleaned = F.when(F.col("gone").isNotNull(), _with(F.split("text", "\n", -1), left))
    matched = rows.join(gone, (F.col("doc_id") == F.col("id")) & (F.col("digest") == F.col("of")), "left")
    return matched.select("doc_id", "text", cleaned.alias("cleaned")).select(
        "doc_id", F.coalesce("cleaned.text", "text").alias("text"), F.coalesce("cleaned.removed", F.lit(0).cast("long")).alias("removed")
    )
