"""Packing of tokenized documents, against the tokenizer itself and the best packing of small sets."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from backlogflow.llm.sequence_packing import best_fit_decreasing, document_pieces, fewest_sequences, pack_sequences


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# made up for the test: odd texts beside plain ones
TEXTS = [
    None, "", " \t\n", "One two, two. TWO!? don't DON'T l'été ÉTÉ. Σας ΣΑΣ 12,5 3rd", "a\x1cb c d\x01e \x01", "ẖ H̱. İ é ́x",
    "<|endoftext|>. x<|startoftext|>y <|ENDOFTEXT|>! <|", "汉字 漢字。 дурак ДУРАК!", "word " * 5000, "x" * 3000 + ".", "one", "one", "'s 'S. it's' s.'",
]


def test_pieces_hold_the_ids_of_the_tokenizer(spark, vocabulary):
    docs = spark.createDataFrame([(i, text, 0, "clash") for i, text in enumerate(TEXTS)], "doc_id long, text string, piece int, length string")
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = set()
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[start : start + 2048], "<u4")
            expected.add((i, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert {tuple(row) for row in document_pieces(docs, vocabulary).collect()} == expected


def check(packed, pieces, capacity) -> int:
    """Every piece is there once and sequences are filled from 0 without gaps; returns their number."""
    rows = packed.collect()
    assert sorted((row["doc_id"], row["length"]) for row in rows) == sorted(pieces)
    rows.sort(key=lambda row: (row["sequence_id"], row["offset"]))
    used = {}
    for row in rows:
        assert row["offset"] == used.get(row["sequence_id"], 0)
        used[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(used.values()) <= capacity
    return len(used)


@pytest.mark.parametrize("low, high", [(1, 100), (30, 70), (40, 41)])
def test_packing_comes_near_the_bound(spark, low, high):
    draw = random.Random(low)
    pieces = [(i, draw.randint(low, high)) for i in range(3000)]
    packed = pack_sequences(spark.createDataFrame(pieces, "doc_id long, length long").repartition(9), 100)
    count = np.bincount([length for _, length in pieces], minlength=101)
    least = fewest_sequences(count, 100)
    alone = best_fit_decreasing(np.array([length for _, length in pieces]), 100)[0].max() + 1
    assert least <= check(packed, pieces, 100) <= max(least, alone) * 1.02 + 1


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The true optimum, by trying every assignment."""
    return min(
        len(set(places)) for places in itertools.product(range(len(lengths)), repeat=len(lengths))
        if all(sum(l for l, p in zip(lengths, places) if p == place) <= capacity for place in set(places))
    )


def test_bound_is_never_above_the_best_packing():
    draw = random.Random(3)
    for _ in range(60):
        lengths = tuple(draw.randint(1, 12) for _ in range(5))
        least = fewest_sequences(np.bincount(lengths, minlength=13), 12)
        assert least <= fewest(lengths, 12) <= best_fit_decreasing(np.array(lengths), 12)[0].max() + 1
    assert fewest_sequences(np.bincount([7, 7, 7], minlength=13), 12) == 3


def test_no_pieces_give_no_sequences(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    packed = pack_sequences(document_pieces(docs, vocabulary))
    assert packed.count() == 0 and packed.columns[-2:] == ["sequence_id", "offset"]
