"""Near-duplicate groups by min-max hashing.

A document is the set of its word shingles.  Under each of a few hash functions both the
smallest and the largest value of the set are kept, so one evaluation gives two signature
entries; four entries make a band, and sets that share a band are compared in full.

Bands shared by many documents never expand into all pairs.  Equal sets are merged first.
Then each member of a band is compared only with the band's centre, the member that shares bands
with the most others, and the links found join most of it.  What is left apart from the largest
group of its band is compared with all members of the other groups there, by the smallest
shingle hashes of both, so no link that matters to the groups is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.textbytes import mix, row_blocks, text_bytes
from quarry.operators.graphs import connected_components
from quarry.session import cut_lineage

HASHES = 64
ROWS = 4
#: Each hash gives two signature entries.
BANDS = 2 * HASHES // ROWS
#: Sets are compared by so many of their smallest shingle hashes, which are all of most sets.
SMALLEST = 512
# What larger sets may have less in common there than expected: fewer than 1 of 1000 pairs at the
# threshold fall short by more, and closer pairs far more seldom.
SLACK = 30

_BASE = 0x9E3779B97F4A7C15 | 1


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word of a text, with A-Z in lower case."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lower = data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5) + np.uint8(1)
    lower[space] = 0
    # Polynomial hashes by prefix sums: bytes times rising powers, brought back to the word's start.
    power = np.full(len(data), _BASE, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    inverse = np.full(len(data), pow(_BASE, -1, 2**64), np.uint64)
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    sums = np.add.reduceat(lower * power, starts)
    return mix(sums * inverse[starts] + (ends - starts).astype(np.uint64))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted (as unsigned) distinct hashes of all runs of ``size`` words; fewer words are one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mix(runs + words[i : i + len(runs)])
    return np.unique(runs)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """The shingle sets of all texts, in blocks of rows of bounded size."""
    data, offsets = text_bytes(texts)
    for first, last in row_blocks(offsets):
        yield [shingle_set(word_hashes(data[offsets[i] : offsets[i + 1]]), size) for i in range(first, last)]


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The ``BANDS`` keys of each of some non-empty sets."""
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.zeros((BANDS, len(sets)), np.uint64)
    for i, factor in enumerate(factors):
        hashed = values * factor
        # The smallest and the largest value of a hash go to different bands.
        for band, extreme in ((i % BANDS, np.minimum), ((i + BANDS // 2) % BANDS, np.maximum)):
            keys[band] = mix(keys[band] + mix(extreme.reduceat(hashed, starts)))
    return mix(keys + np.arange(BANDS, dtype=np.uint64)[:, None]).T


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and ``bands`` of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sets in shingle_sets(batch.column("text"), size):
                full = [s for s in sets if len(s)]
                bands = iter(np.ascontiguousarray(band_keys(full)).view(np.int64).tolist() if full else [])
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(done, len(sets)),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "set_id": pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                        "bands": pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    }
                )
                done += len(sets)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {id_type}, n_shingles long, set_id long, bands array<long>"
    )


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """``set_id`` and ``shingles`` of every non-empty text, each set once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in shingle_sets(batch.column("text"), size):
                full = [s for s in sets if len(s)]
                yield pa.record_batch(
                    {
                        "set_id": pa.array(map(set_id, full), pa.int64()),
                        "shingles": pa.array([s.view(np.int64) for s in full], pa.list_(pa.int64())),
                    }
                )

    found = docs.select("text").mapInArrow(read, "set_id long, shingles array<long>")
    return found.groupBy("set_id").agg(F.first("shingles").alias("shingles"))


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(src, dst)`` pairs with how many shingles their full sets have in ``common`` and in ``total``."""
    # The centre's set goes first: many pairs share it, and the next join deals them by member.
    both = pairs.join(sets.select(F.col("set_id").alias("dst"), F.col("shingles").alias("b")), "dst").join(
        sets.select(F.col("set_id").alias("src"), F.col("shingles").alias("a")), "src"
    )
    common = both.select("src", "dst", F.size("a").alias("a"), F.size("b").alias("b"), F.size(F.array_intersect("a", "b")).alias("common"))
    return common.select("src", "dst", "common", (F.col("a") + F.col("b") - F.col("common")).alias("total"))


def merged(linked: DataFrame, more: DataFrame) -> DataFrame:
    """The ``(node, component)`` table after the components that the links ``more`` join become one."""
    ends = more.join(linked.select(F.col("node").alias("src"), F.col("component").alias("a")), "src").join(
        linked.select(F.col("node").alias("dst"), F.col("component").alias("b")), "dst"
    )
    between = cut_lineage(ends.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    joined = between.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    names = connected_components(between, joined).select(F.col("node").alias("component"), F.col("component").alias("name"))
    return linked.join(names, "component", "left").select("node", F.coalesce("name", "component").alias("component"))


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets of a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept`` (whether the row has that id).  Words are separated
    by white space and shingles have ``size`` of them; a shorter text is one shingle.  Texts
    that are null or have no word are linked with nothing.  Neither are rows with a null id: they
    are kept, with a null ``component_id``.  Candidates come from random bands:
    a pair at the threshold is missed with a probability below 1e-5, and closer ones far less.
    """
    rows = cut_lineage(sketches(docs, size))
    nodes = cut_lineage(
        rows.where("set_id is not null and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "bands")).alias("one"), F.max("n_shingles").alias("n"))
        .select("set_id", "one.*", "n")
    )
    members = nodes.select("set_id", F.explode("bands").alias("key"))
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = cut_lineage(members.join(sizes, "key"))
    common = shared.groupBy("set_id").agg(F.sum("size").alias("common"))
    typical = cut_lineage(shared.join(common, "set_id"))
    most = typical.groupBy("key").agg(F.max("common").alias("common"))
    centres = typical.join(most, ["key", "common"]).groupBy("key").agg(F.min("set_id").alias("dst"))
    spokes = cut_lineage(shared.join(centres, "key").select("key", F.col("set_id").alias("src"), "dst", "size"))
    pairs = spokes.where("src != dst").select("src", "dst").distinct()
    wanted = spokes.select(F.col("src").alias("set_id")).distinct()
    texts = docs.select("doc_id", "text").join(nodes.join(wanted, "set_id", "left_semi").select("doc_id"), "doc_id", "left_semi")
    sets = cut_lineage(full_sets(texts, size))
    close = 100 * F.col("common") >= percent * F.col("total")
    measured = cut_lineage(compared(pairs, sets))
    linked = connected_components(measured.where(close).select("src", "dst"), nodes.select(F.col("set_id").alias("node")))

    # Members of a band outside its largest group, against all members of other groups.
    # Jaccard distance obeys the triangle inequality, so two close members are about equally far from
    # their band's centre, and most others need no comparison.
    to_centres = measured.groupBy("src").agg(
        F.map_from_entries(F.collect_list(F.struct("dst", F.col("common") / F.col("total")))).alias("to_centres")
    )
    placed = (
        spokes.where("size > 2")
        .join(linked.withColumnRenamed("node", "src").join(to_centres, "src", "left"), "src")
        .select("key", "src", "component", F.coalesce(F.try_element_at("to_centres", F.col("dst")), F.lit(1.0)).alias("likeness"))
    )
    main = (
        placed.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(F.max_by("component", "count").alias("main"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1")
    )
    smallest = F.transform(F.slice("shingles", 1, SMALLEST), lambda s: s.bitwiseAND(2**31 - 1).cast("int"))
    details = nodes.join(sets.select("set_id", smallest.alias("smallest")), "set_id").withColumnRenamed("set_id", "src")
    apart = placed.join(main, "key").join(details.select("src", "bands", "n", "smallest"), "src")
    a, b = apart.where("component != main").alias("a"), apart.alias("b")
    larger = F.greatest("a.n", "b.n")
    common = F.size(F.array_intersect("a.smallest", "b.smallest")) + F.when(larger > SMALLEST, SLACK).otherwise(0)
    again = (
        a.join(
            b,
            (F.col("a.key") == F.col("b.key"))
            & (F.col("a.component") != F.col("b.component"))
            & (F.abs(F.col("a.likeness") - F.col("b.likeness")) <= 1 - percent / 100 + 1e-9)
            & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
            # A pair counts in the first band that it shares.
            & (F.get(F.array_intersect("a.bands", "b.bands"), F.lit(0)) == F.col("a.key"))
            & ((F.col("b.component") == F.col("b.main")) | (F.col("a.src") < F.col("b.src")))
            & ((100 + percent) * common * larger >= percent * (F.col("a.n") + F.col("b.n")) * F.least(larger, F.lit(SMALLEST))),
        )
        .select(F.least("a.src", "b.src").alias("src"), F.greatest("a.src", "b.src").alias("dst"))
        .distinct()
    )
    more = cut_lineage(compared(again, sets).where(close).select("src", "dst"))
    if not more.isEmpty():
        linked = merged(linked, more)

    groups = nodes.join(linked.withColumnRenamed("node", "set_id"), "set_id").select("set_id", "component", "doc_id")
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(least, "component").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def without_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near copies, in all their columns."""
    gone = near_copies(docs, size, percent).where("not kept").select(F.col("doc_id").alias("gone"))
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
