"""Words, word shingles and their 64-bit hashes, computed over whole Arrow batches.

The functions work on the bytes of a string column at once, so a batch costs a
fixed number of array operations instead of a Python step per word.  UTF-8
keeps every byte of a non-ASCII character above 0x7F, hence character classes
that name ASCII characters only can be applied byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 19
LONG_WORD = 1 << 16

_random = np.random.default_rng(20240229)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_FILLER = np.uint64(0x5851F42D4C957F2D)
_PLACE = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[48:58] = LETTERS_AND_DIGITS[65:91] = LETTERS_AND_DIGITS[97:123] = True
LETTERS_AND_DIGITS[128:] = True


def _powers(base: int) -> np.ndarray:
    steps = np.full(SLICE_BYTES + LONG_WORD, base & (2**64 - 1), dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class _Tables:
    """Powers of the hash base and of its inverse, built at the first use in a process."""

    power: np.ndarray | None = None
    inverse: np.ndarray | None = None

    @classmethod
    def load(cls) -> tuple[np.ndarray, np.ndarray]:
        if cls.power is None:
            cls.power, cls.inverse = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
        return cls.power, cls.inverse


class Words(NamedTuple):
    """Words of several texts: hashes, byte spans, and each text's first word (one more at the end)."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    return _LOWER[data]


def strings(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one array of strings, null read as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    return column.cast(pa.large_string()).fill_null("")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array from :func:`strings` and where each text begins (one more at the end)."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text; a longer text gets a range of its own."""
    _, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end
        row = end


def span_hashes(symbols: np.ndarray, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span of ``symbols``, equal for equal content; ``values`` has a random number per symbol.

    Spans follow each other without overlap.  Sums over powers of one base are
    taken once per slice, so a span costs two lookups; a very long span is
    hashed on its own.
    """
    power, inverse = _Tables.load()
    hashes = np.empty(len(start), np.uint64)
    span = 0
    while span < len(start):
        base = start[span]
        last = max(span + 1, int(np.searchsorted(end, base + SLICE_BYTES, "right")))
        if end[last - 1] - base <= SLICE_BYTES:
            piece = symbols[base : end[last - 1]]
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(values[piece] * power[: len(piece)], out=sums[1:])
            here = start[span:last] - base
            hashes[span:last] = (sums[end[span:last] - base] - sums[here]) * inverse[here]
        span = last
    for span in np.flatnonzero(end - start > LONG_WORD):
        hashes[span] = xxhash.xxh64_intdigest(symbols[start[span] : end[span]].tobytes())
    return mix(hashes)


def split_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> Words:
    """Runs of bytes of the class ``inside``; A-Z and a-z hash alike."""
    member = inside[data]
    begin, stop = member.copy(), member.copy()
    begin[1:] &= ~member[:-1]
    stop[:-1] &= ~member[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begin[heads], stop[tails] = member[heads], member[tails]
    start, end = np.flatnonzero(begin), np.flatnonzero(stop) + 1
    hashes = span_hashes(lower_case(data), _BYTE_VALUE, start, end)
    return Words(hashes, start, end, np.searchsorted(start, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each text's first one (one more at the end).

    A text with fewer words gives one shingle of all its words, a text without
    words none.
    """
    hashes, first = words.hashes, words.first
    counts = np.diff(first)
    missing = np.where(counts > 0, np.maximum(size - counts, 0), 0)
    if missing.any():
        hashes = np.insert(hashes, np.repeat(first[1:], missing), _FILLER)
        counts = counts + missing
    taken = np.maximum(counts - size + 1, 0)
    whole = len(hashes) - size + 1
    if whole <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(first), np.int64)
    joined = hashes[:whole] * _PLACE[0]
    for place in range(1, size):
        joined += hashes[place : place + whole] * _PLACE[place]
    ends = np.cumsum(counts)
    valid = np.ones(len(hashes), bool)
    for place in range(1, size):
        valid[ends[counts > 0] - place] = False
    return mix(joined[valid[:whole]]), np.concatenate([[0], np.cumsum(taken)])


def distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted and without repeats, and where each text's begin."""
    hashes = hashes.copy()
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin > 1:
            hashes[begin:end].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[first[:-1][first[:-1] < first[1:]]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of an array from :func:`strings`."""
    parts, counts = [], []
    for begin, end in slices(texts):
        data, offsets = text_bytes(texts[begin:end])
        hashes, first = distinct(*shingles(split_words(data, offsets), size))
        parts.append(hashes)
        counts.append(np.diff(first))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
