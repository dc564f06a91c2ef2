"""Cutting texts into the pieces of a vocabulary, and putting them together again.

A text falls into words, runs of characters whose borders no piece can cross.  The substrings of all
words in a batch are looked up in the vocabulary together, and those found are the edges of a lattice
for each word.  The best path is folded from the words' ends, for all words at once.  Every task does
this with its own texts, so only the vocabulary is sent around.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters whose lattices are held at once; only a longer word takes more.
PLACES = 1 << 19


class Vocabulary(NamedTuple):
    """Pieces and their beginnings, numbered from 1; a beginning is found from the one before it.

    The last number stands for a single character that is no piece.
    """

    #: For each beginning: the number of the one without its last character, and that character.
    steps: pa.Array
    #: 0 for beginnings that are no pieces.
    ids: np.ndarray
    costs: np.ndarray
    #: By code point: characters that a piece goes on after, and those that it goes on with.
    inner: np.ndarray
    longest: int


def usable_pieces(pieces: DataFrame) -> DataFrame:
    """``piece``, ``id`` and ``score`` of every piece that texts are cut into, each string once.

    Left out are ids below 1, nulls, empty pieces and those with a space after the first character.
    Of equal strings the one with the highest score counts, then the one with the lowest id.
    """
    usable = pieces.where("piece_id >= 1 and piece != '' and score is not null and instr(substring(piece, 2), ' ') = 0")
    best = F.min(F.struct((-F.col("score").cast("long")).alias("cost"), F.col("piece_id").cast("long").alias("id")))
    return usable.groupBy("piece").agg(best.alias("best")).select("piece", "best.id", (-F.col("best.cost")).alias("score"))


def vocabulary(pieces: DataFrame) -> Vocabulary:
    """The usable pieces of ``pieces``, one bounded table for all texts."""
    rows = usable_pieces(pieces).collect()
    numbers = {"": 0}
    inner = np.zeros((2, 0x110000), bool)
    for row in rows:
        codes = [ord(c) for c in row["piece"]]
        inner[0, codes[:-1]] = inner[1, codes[1:]] = True
        for end in range(1, len(codes) + 1):
            numbers.setdefault(row["piece"][:end], len(numbers))
    steps = [numbers[start[:-1]] << 21 | ord(start[-1]) for start in numbers if start]
    ids, costs = np.zeros((2, len(numbers) + 1), np.int64)
    at = [numbers[row["piece"]] for row in rows]
    ids[at], costs[at] = [row["id"] for row in rows], [-row["score"] for row in rows]
    return Vocabulary(pa.array(steps, pa.int64()), ids, costs, inner, max((len(row["piece"]) for row in rows), default=1))


def lattice(chars: np.ndarray, left: np.ndarray, slots: np.ndarray, known: Vocabulary) -> np.ndarray:
    """The number of the piece of each length, the longest first, in the slot of each place; 0 for none.

    ``left`` counts the characters up to the word's end.  Only beginnings of pieces are looked up further.
    """
    found = np.zeros((known.longest, slots.max() + 1), np.int32)
    at, number = np.arange(len(chars)), 0
    for length in range(1, known.longest + 1):
        keys = pa.array(number << 21 | chars[at + (length - 1)])
        number = pc.fill_null(pc.index_in(keys, value_set=known.steps), -1).to_numpy()
        begun = np.flatnonzero(number >= 0)
        at, number = at[begun], number[begun].astype(np.int64) + 1
        whole = np.flatnonzero(known.ids[number])
        found[-length, slots[at[whole]]] = number[whole]
        more = np.flatnonzero(left[at] > length)
        at, number = at[more], number[more]
    found[-1, found[-1] == 0] = len(known.ids) - 1
    return found


def best_paths(chars: np.ndarray, begins: np.ndarray, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The places where the parts of the best paths begin, and the parts' ids.

    ``begins`` marks the first character of each word.  Single characters cost more than all scores
    together, and the first of equally good parts, the longest, is taken.
    """
    starts = np.flatnonzero(begins)
    sizes = np.diff(starts, append=len(chars))
    left = np.repeat(starts + sizes, sizes) - np.arange(len(chars))
    # Places with as many characters left have neighbouring slots, those of longer words first.
    # The first slots are the words' ends.
    reaching = np.append(len(sizes), len(sizes) - np.cumsum(np.bincount(sizes))[:-1])
    first_slot = np.append(0, np.cumsum(reaching))
    rank = np.empty(len(sizes), np.int64)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
    slots = first_slot[left] + np.repeat(rank, sizes)
    found = lattice(chars, left, slots, known)

    single = 2 * (len(reaching) + 1) * (int(np.abs(known.costs).max()) + 1)
    never = single * (len(reaching) + 2)
    exact = np.int64 if 2 * never < 2**63 else object
    costs = np.where(known.ids > 0, known.costs.astype(exact), never).astype(exact)
    costs[-1] = single
    best, taken = np.zeros(found.shape[1], exact), np.zeros(found.shape[1], np.int32)
    words = np.arange(len(sizes))
    for length in range(1, len(reaching)):
        here = slice(first_slot[length], first_slot[length + 1])
        reach, these = min(length, known.longest), words[: reaching[length]]
        sums = costs[found[-reach:, here]] + best[first_slot[length - reach : length][:, None] + these]
        choice = sums.argmin(axis=0)
        best[here] = sums[choice, these]
        taken[here] = reach - choice

    on_path, at, last, taken = np.zeros(len(chars), bool), starts, np.append(begins, True), taken[slots]
    while len(at):
        on_path[at] = True
        at = at + taken[at]
        at = at[~last[at]]
    places = np.flatnonzero(on_path)
    numbers = found[-taken[places], slots[places]]
    return places, np.where(numbers == len(known.ids) - 1, -chars[places], known.ids[numbers])


def text_ids(texts: pa.Array, known: Vocabulary) -> pa.ListArray:
    """The ids of each text; null for null."""
    ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy().astype(np.int64))
    chars = np.frombuffer("".join(t or "" for t in texts.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    begins = np.ones(len(chars) + 1, bool)
    begins[1:-1] = ~(known.inner[0, chars[:-1]] & known.inner[1, chars[1:]])
    begins[ends] = True
    starts = np.flatnonzero(begins)
    # Whole words, up to the first border after every so many characters.
    cuts = np.unique(starts[np.searchsorted(starts, np.append(np.arange(0, len(chars), PLACES), len(chars)))])
    places, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in zip(cuts, cuts[1:]):
        at, found = best_paths(chars[a:b], begins[a:b], known)
        places.append(at + a)
        ids.append(found)
    offsets = np.append(0, np.searchsorted(np.concatenate(places), ends)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)), mask=texts.is_null())


def encoded(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Cut every text into pieces or single characters: ``doc_id`` and ``ids``, one row per row.

    ``pieces`` has ``piece_id``, ``piece`` and ``score``.  Of all ways to cut a text, the one with
    the fewest single characters counts, then the highest sum of scores, then the longer part where
    two ways first differ.  A single character has its negated code point as id.  A null text
    has null ids and an empty one none; equal texts have equal ids, and without any usable piece
    all ids are characters.  Memory for a word grows with its length times the longest piece's.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
            # Rows whose texts begin within the same stretch of bytes are cut together.
            cuts = np.flatnonzero(np.diff(np.append(0, sizes[:-1]) // PLACES, prepend=-1, append=-1))
            for a, b in zip(cuts, cuts[1:]):
                rows = batch.slice(a, b - a)
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "ids": text_ids(rows.column("text"), shared.value)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<bigint>")


def decoded(rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``ids``, each id's piece or character in its place; null for null."""
    names = {r["id"]: r["piece"] for r in usable_pieces(pieces).select("id", "piece").collect()}
    shared = rows.sparkSession.sparkContext.broadcast(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                None if ids is None else "".join(shared.value[i] if i > 0 else chr(-i) for i in ids)
                for ids in batch.column("ids").to_pylist()
            ]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_type}, text string")
