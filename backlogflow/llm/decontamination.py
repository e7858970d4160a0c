"""Finds passages of benchmark items in documents, also when slightly changed.

Windows as long as an item slide over each document.  A window and an item are
compared by 64-bit SimHash fingerprints of their weighted word shingles: the
fingerprint is cut into blocks, and within the radius at least one block differs
in no more than its share of bits, so looking up each block's near values misses
nothing.  Pairs within the radius are compared exactly.  Windows that share no
shingle with any item cannot be similar and get no fingerprint.  A text shorter
than an item is one window, compared exactly with the items it shares a shingle with.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlogflow.llm.words import shingles, slices, split_words, strings, text_bytes

BLOCKS = 8
RADIUS = 20
PART_BYTES = 16 << 20
MATCHES = "array<struct<item_id: long, similarity: double, first_word: long>>"

_NEAR = [x for x in range(256) if x.bit_count() <= RADIUS // BLOCKS]


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """One 64-bit number per row of 64 sums: which of them are positive."""
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


def signed_bits(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A row of 64 numbers per hash: its weight, negative where the hash has a zero bit."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return np.where(bits == 1, weights[:, None], -weights[:, None])


class _Length:
    """The items with one number of words, and for each block and value the items whose block is near it."""

    def __init__(self, size: int, items: list[int], prints: np.ndarray):
        self.size, self.items, self.prints = size, np.array(items), prints
        blocks = prints.view(np.uint8).reshape(-1, BLOCKS)
        self.near = []
        for block in range(BLOCKS):
            values = (blocks[:, block, None] ^ np.array(_NEAR, np.uint8)).ravel()
            order = np.argsort(values, kind="stable")
            self.near.append((order // len(_NEAR), np.searchsorted(values[order], np.arange(257))))

    def candidates(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and an item (by place) whose fingerprints differ in at most ``RADIUS`` bits."""
        pairs = []
        for block, (items, begins) in enumerate(self.near):
            values = prints.view(np.uint8).reshape(-1, BLOCKS)[:, block].astype(np.int64)
            counts = begins[values + 1] - begins[values]
            window = np.repeat(np.arange(len(prints)), counts)
            place = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[values[window]]
            item = items[place]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            pairs.append(window[close] * len(self.prints) + item[close])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))


class ItemIndex:
    """Benchmark items prepared for the search; shingles that fewer items share weigh more."""

    def __init__(self, rows: list[tuple[int, str | None]], words: int, least: float):
        self.least = least
        self.ids = np.array([number for number, _ in rows], np.int64)
        texts = strings(pa.array([text for _, text in rows], pa.string()))
        split = split_words(*text_bytes(texts))
        lengths = np.diff(split.first)
        self.groups: dict[int, tuple[np.ndarray, np.ndarray, list[_Length]]] = {}
        self.counts: dict[int, Counter] = {}
        for size in sorted({min(words, int(length)) for length in lengths if length}):
            hashes, first = shingles(split, size)
            members = [item for item, length in enumerate(lengths) if length and min(words, length) == size]
            for item in members:
                self.counts[item] = Counter(hashes[first[item] : first[item + 1]].tolist())
            shared = Counter(value for item in members for value in self.counts[item])
            known = np.array(sorted(shared), np.uint64)
            weights = np.array([1 + np.log(len(members) / shared[value]) for value in known.tolist()])
            by_length = defaultdict(list)
            for item in members:
                by_length[int(first[item + 1] - first[item])].append(item)
            index = []
            for length, items in by_length.items():
                sums = [signed_bits(h := hashes[first[item] : first[item + 1]], weights[np.searchsorted(known, h)]).sum(axis=0) for item in items]
                index.append(_Length(length, items, fingerprints(np.array(sums))))
            self.groups[size] = (known, np.append(weights, 1 + np.log(len(members))), index)
        self.bits = {size: self._filter(known) for size, (known, _, _) in self.groups.items()}
        self.holders = {size: self._holders(size, known, weights, index) for size, (known, weights, index) in self.groups.items()}

    def _holders(self, size: int, known: np.ndarray, weights: np.ndarray, index: list[_Length]) -> tuple[np.ndarray, ...]:
        """The items with each known shingle, where those of each shingle begin, and every item's length and weight."""
        lengths, totals = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids))
        places, items = [], []
        for length in index:
            for item in length.items.tolist():
                own = np.searchsorted(known, np.array([*self.counts[item]], np.uint64))
                lengths[item], totals[item] = length.size, weights[own] @ np.array([*self.counts[item].values()])
                places.append(own)
                items.append(np.full(len(own), item))
        place = np.concatenate(places)
        order = np.argsort(place, kind="stable")
        return np.concatenate(items)[order], np.searchsorted(place[order], np.arange(len(known) + 1)), lengths, totals

    @staticmethod
    def _filter(known: np.ndarray) -> np.ndarray:
        present = np.zeros(1 << 22, bool)
        present[(known >> np.uint64(42)).astype(np.int64)] = True
        return present

    def similarity(self, item: int, window: np.ndarray, weight: dict[int, float], rare: float) -> float:
        """Weighted Jaccard similarity of an item's shingles and a window's, repeats counted."""
        own, other = self.counts[item], Counter(window.tolist())
        both = sum(weight.get(x, rare) * min(n, other[x]) for x, n in own.items() if x in other)
        total = sum(weight.get(x, rare) * n for x, n in own.items()) + sum(weight.get(x, rare) * n for x, n in other.items())
        return both / (total - both)

    def search(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """``(text, item)`` to the best similarity and the first word of that window."""
        found: dict[tuple[int, int], tuple[float, int]] = {}
        words = split_words(data, offsets)
        for size, (known, weights, lengths) in self.groups.items():
            hashes, first = shingles(words, size)
            hits = np.flatnonzero(self.bits[size][(hashes >> np.uint64(42)).astype(np.int64)])
            hits = hits[known[np.minimum(np.searchsorted(known, hashes[hits]), len(known) - 1)] == hashes[hits]]
            if not len(hits):
                continue
            text = np.searchsorted(first, hits, "right") - 1
            widest = max(length.size for length in lengths)
            near = np.unique(np.clip(hits[:, None] + np.arange(1 - widest, widest), first[text][:, None], first[text + 1][:, None] - 1))
            place = np.minimum(np.searchsorted(known, hashes[near]), len(known) - 1)
            weight = np.where(known[place] == hashes[near], weights[place], weights[-1])
            sums = np.zeros((len(near) + 1, 64))
            np.cumsum(signed_bits(hashes[near], weight), axis=0, out=sums[1:])
            table = dict(zip(known.tolist(), weights.tolist()))
            holders, begins, sizes, totals = self.holders[size]
            for row in np.unique(text[np.diff(first)[text] < widest]).tolist():
                whole = hashes[first[row] : first[row + 1]]
                shared = np.searchsorted(known, np.unique(hashes[hits[text == row]]))
                items = np.unique(np.concatenate([holders[begins[x] : begins[x + 1]] for x in shared]))
                most = sum(table.get(x, float(weights[-1])) for x in whole.tolist())
                for number in items[(sizes[items] > len(whole)) & (self.least * totals[items] <= most * (1 + 1e-9))].tolist():
                    value = self.similarity(number, whole, table, float(weights[-1]))
                    if value >= self.least:
                        found[row, number] = (value, 0)
            for length in lengths:
                start = np.unique(hits[:, None] - np.arange(length.size))
                owner = np.searchsorted(first, np.maximum(start, 0), "right") - 1
                start = start[(start >= 0) & (start + length.size <= first[owner + 1]) & np.isin(start, near)]
                if not len(start):
                    continue
                at = np.searchsorted(near, start)
                inside = np.minimum(at + length.size - 1, len(near) - 1)
                at, start = (x[near[inside] == start + length.size - 1] for x in (at, start))
                for window, item in zip(*length.candidates(fingerprints(sums[at + length.size] - sums[at]))):
                    begin, number = int(start[window]), int(length.items[item])
                    value = self.similarity(number, hashes[begin : begin + length.size], table, float(weights[-1]))
                    row = int(np.searchsorted(first, begin, "right")) - 1
                    if value >= self.least and value > found.get((row, number), (0.0, 0))[0]:
                        found[row, number] = (value, begin - int(first[row]))
        return found


def _searching(shared: Broadcast[ItemIndex]) -> Callable[[Column | str], Column]:
    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        index, texts = shared.value, strings(texts)
        result: list[list[dict]] = [[] for _ in range(len(texts))]
        for begin, end in slices(texts):
            for (row, item), (value, first) in index.search(*text_bytes(texts[begin:end])).items():
                result[begin + row].append({"item_id": int(index.ids[item]), "similarity": value, "first_word": first})
        return pa.array(result, pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())])))

    return search


def item_matches(items: DataFrame, words: int, least: float, id_column: str, text_column: str) -> list[Callable[[Column | str], Column]]:
    """Column functions that list the items found in a text; each one holds a part of the items of bounded size.

    Usually one part holds the whole benchmark.  The parts of a larger one are
    read, sent to the executors and searched one after the other.
    """
    rows = items.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    volume = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + volume // PART_BYTES
    functions = []
    for part in range(parts):
        chosen = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).distinct().orderBy("id", "text").collect()
        functions.append(_searching(items.sparkSession.sparkContext.broadcast(ItemIndex([tuple(row) for row in chosen], words, least))))
    return functions


def benchmark_matches(
    docs: DataFrame, items: DataFrame, words: int = 5, least: float = 0.8, id_column: str = "doc_id", text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """One row per document and item found in it: ids, ``similarity`` and ``first_word`` of the best window.

    Items of fewer than ``words`` words are compared as one shingle; a document
    shorter than an item is compared as a whole; empty and null texts match nothing.  Repeated documents are answered row by row.
    """
    found = F.concat(*[search(text_column) for search in item_matches(items, words, least, item_id_column, item_text_column)])
    return docs.select(F.col(id_column), F.explode(found).alias("match")).select(id_column, "match.*")


def without_benchmark(
    docs: DataFrame, items: DataFrame, words: int = 5, least: float = 0.8, text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """The documents in which no item is found."""
    for search in item_matches(items, words, least, item_id_column, item_text_column):
        docs = docs.where(F.size(search(text_column)) == 0)
    return docs
