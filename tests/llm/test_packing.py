import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TEXTS = [
    None, "", " \t\n", "Hello, world! It's 2024.", "é́ éa  wide\xa0space İstanbul ΣΑΣ", "a\x1cb \x1f c", "<|endoftext|> x<|startoftext|>",
    "THOR.*** it's#% x²½ a_b c_ ﬁn! Ǆ ²x 漢字, e\u0301. \u00c5ngstro\u0308m (x) a<b A.b.", "don't  stop" * 50, "x" * 9000, "many words here " * 5000,
]


def test_pieces_hold_the_ids_of_the_whole_text(documents, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    rows = defaultdict(list)
    for r in packing.packed_documents(documents(list(enumerate(TEXTS))), tokenizer, 512).collect():
        rows[r["doc_id"]].append(r)
    for i, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(rows[i], key=lambda r: r["piece"])
        assert np.concatenate([np.frombuffer(p["ids"], "<u4") for p in pieces]).tolist() == ids
        assert [p["start"] for p in pieces] == list(range(0, len(ids), 512))


def check_places(rows, sequence):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= sequence
    return len(by_sequence)


def test_sequences_are_gapless_and_nearly_full(spark):
    rng = random.Random(1)
    rows = [(i, 0, min(4096, int(rng.lognormvariate(6, 1)) + 1)) for i in range(20_000)]
    df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    used = check_places(packing.packed(df).collect(), 4096)
    assert used <= 1.01 * sum(r[2] for r in rows) / 4096 + 8


def test_the_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, most=2)
    assert [bins.place(n) for n in (6, 7, 8, 3, 2, 10)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8), (3, 0)]
    with pytest.raises(ValueError):
        bins.place(11)


def test_empty_table(documents, tokenizer):
    assert packing.packed_documents(documents([]), tokenizer).count() == 0


def test_remembered_words_are_released_before_packing(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        packing._word_ids(file.read()).encode("some words")
    assert packing._word_ids.cache_info().currsize == 1
    batch = pa.record_batch({"length": [3, 4]})
    rows = [b.to_pydict() for b in packing.placed(iter([batch]), packing.OpenSequences(8, most=2), ["length", "sequence_id", "offset"])]
    assert rows == [{"length": [3, 4], "sequence_id": [0, 0], "offset": [4, 0]}]
    assert packing._word_ids.cache_info().currsize == 0
