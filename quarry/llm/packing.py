"""Packing tokenised documents into training sequences of fixed length.

Documents become runs of token ids; runs longer than a sequence are cut.  The pieces are dealt
evenly over tasks, and each task packs its share by bounded-space best fit: a piece goes to the
open sequence with the least free space that holds it, found in a bitset with one bit for each
amount of free space.  When too many sequences are open, the fullest is closed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

SEQUENCE = 4096
OPEN_SEQUENCES = 8192
END_ID = 1
# Words whose ids a worker remembers; it takes about 220 bytes for each.
REMEMBERED = 1_000_000

# These count as white space when Python splits words, but not for the tokenizer.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
# Letters and then ASCII signs, apart from those that can join with letters: ' and <.
_WORD = re.compile(r"([^\W\d_]+)([!-&(-/:;=-@\[-`{-~]*)")

# Capitals whose lower case depends on the word or is two characters.
_ODD_CASE = re.compile("[\u0130\u03a3]")


class WordIds:
    """Token ids of texts, for byte-level tokenizers that fold case and split at white space and
    between letters and signs.

    Each distinct word is tokenised once and remembered as little-endian 32-bit ids.  Words of
    letters and trailing signs share the ids of their letters, which skip the tokenizer's own
    splitting and normalisation.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def _learn(self, words: set[str]) -> None:
        split, whole, letters = {}, set(), set()
        for word in words:
            match = _WORD.fullmatch(word)
            if match and match[1].isalpha() and is_normalized("NFC", word) and not _ODD_CASE.search(word):
                split[word] = match[1].lower(), match[2]
                letters.add(split[word][0])
                whole.add(match[2])
            else:
                whole.add(word)
        for tokenizer, texts in ((self.letters, letters), (self.tokenizer, whole)):
            new = [t for t in texts if t not in self.parts]
            for text, found in zip(new, tokenizer.encode_batch(new, add_special_tokens=False), strict=True):
                self.parts[text] = np.array(found.ids, "<u4").tobytes()
        for word in words:
            letters_ids, signs = split.get(word, (word, ""))
            self.known[word] = self.parts[letters_ids] + self.parts[signs]

    def encode(self, text: str) -> bytes:
        if any(c in text for c in _SEPARATORS):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = text.split()
        if new := {w for w in words if w not in self.known}:
            if len(self.known) + len(new) > REMEMBERED:
                self.known, self.parts, new = {}, {"": b""}, set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@cache
def _word_ids(definition: str) -> WordIds:
    """One instance for all tasks of a worker."""
    return WordIds(definition)


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and cut it into pieces.

    ``tokenizer`` is the path of a tokenizer definition that splits at white space.  Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit).  A null text counts as empty: one piece with
    ``end_id`` alone.  Repeated rows give repeated pieces.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    definition = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_ids(definition.value).encode
        end, width = np.array([end_id], "<u4").tobytes(), 4 * sequence
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    rows.append((doc_id.as_py(), piece, at // 4, ids[at : at + width]))
                held += len(ids)
                if held > 8 << 20:
                    yield _pieces(rows, batch)
                    rows, held = [], 0
            yield _pieces(rows, batch)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def _pieces(rows: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
    doc_id, piece, start, ids = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_id, batch.schema.field("doc_id").type),
            "piece": pa.array(piece, pa.int32()),
            "start": pa.array(start, pa.int64()),
            "length": pa.array([len(i) // 4 for i in ids], pa.int64()),
            "ids": pa.array(ids, pa.binary()),
        }
    )


class OpenSequences:
    """Bounded-space best fit of pieces into sequences."""

    def __init__(self, sequence: int, most: int, first: int = 0):
        self.sequence, self.most, self.next = sequence, most, first
        self.open = 0
        self.by_free: list[list[int]] = [[] for _ in range(sequence + 1)]
        self.free = 0  # Bit f is set while a sequence with f free places is open.

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free ^= 1 << free
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset for a piece of ``length``."""
        if not 0 < length <= self.sequence:
            raise ValueError(f"a piece of {length} ids does not fit a sequence of {self.sequence}")
        if fitting := self.free >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            free, number = self.sequence, self.next
            self.next += 1
        left = free - length
        if left:
            self.by_free[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.sequence - free


def placed(batches: Iterator[pa.RecordBatch], bins: OpenSequences, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The batches with two more columns, the sequence and the offset of each piece."""
    # The worker may have tokenised before. The words it remembers would only take memory here.
    _word_ids.cache_clear()
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        order = np.argsort(-lengths, kind="stable")
        spots = np.zeros((2, len(order)), np.int64)
        for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
            spots[:, i] = bins.place(length)
        yield pa.record_batch([*batch.columns, pa.array(spots[0]), pa.array(spots[1])], names)


def packed(pieces: DataFrame, sequence: int = SEQUENCE, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each is placed at.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``; other columns are carried along.  Pieces
    of one sequence leave in the same partition.  Each Arrow batch is placed longest first.
    """
    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return placed(batches, OpenSequences(sequence, most_open, TaskContext.get().partitionId() << 33), schema.names)

    # A fixed pseudo-random order: a task that runs again packs its share in the same way.
    mixed = F.xxhash64("doc_id", "piece")
    return pieces.repartition(mixed).sortWithinPartitions(mixed, "doc_id", "piece", "length").mapInArrow(place, schema)


def packed_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Every piece of every document with its ids and its place in a sequence."""
    return packed(token_pieces(docs, tokenizer, sequence), sequence)
