"""Exact token counts of a byte-level BPE vocabulary without a tokenizer call per text.

Texts are cut into pre-tokens by array operations on their code points.  Each
distinct pre-token not seen before joins a batch of ragged symbol arrays, in
which every sequence applies its lowest-ranked pair at the same time until no
pair is left; what survives are its tokens.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlogflow.llm.words import slices, span_hashes, strings, text_bytes

KNOWN_LIMIT = 400_000

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_NO_RANK = np.int64(1 << 40)


@functools.cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """The class of every code point, and a random number for it."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(code))[0], _OTHER) for code in range(0x110000)], np.uint8)
    classes[_WHITE_SPACE] = _SPACE
    return classes, np.random.default_rng(11).integers(1, 1 << 63, 0x110000, dtype=np.uint64)


class MergeTable:
    """The merges of a ``tokenizers`` file with byte-level pre-tokens, as arrays.

    ``special`` holds the added tokens, each of which counts as one token
    wherever its string occurs.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, model = spec["pre_tokenizer"], spec["model"]
        if split["type"] != "ByteLevel" or not split["use_regex"] or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only vocabularies with plain byte-level pre-tokens are supported")
        vocabulary = model["vocab"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = dict(zip(printable, map(chr, printable)))
        shown |= {byte: chr(256 + place) for place, byte in enumerate(b for b in range(256) if b not in shown)}
        self.byte_ids = np.array([vocabulary[shown[byte]] for byte in range(256)], np.int64)
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.width = np.int64(max(vocabulary.values()) + 1)
        keys = np.array([vocabulary[a] * int(self.width) + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.special = [token["content"] for token in spec["added_tokens"]]
        self.known: dict[int, int] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.width + right
        place = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[place] == pairs, self.ranks[place], _NO_RANK)


def merged_lengths(pieces: list[bytes], table: MergeTable) -> np.ndarray:
    """How many tokens each byte string becomes."""
    result = np.array([len(piece) for piece in pieces], np.int64)
    symbols = table.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    owner = np.repeat(np.arange(len(pieces)), result)
    while len(symbols) > 1:
        ranks = np.append(table.pair_ranks(symbols[:-1], symbols[1:]), _NO_RANK)
        ranks[:-1][owner[1:] != owner[:-1]] = _NO_RANK
        heads = np.flatnonzero(np.diff(owner, prepend=-1))
        counts = np.diff(np.append(heads, len(owner)))
        lowest = np.minimum.reduceat(ranks, heads)
        ended = lowest == _NO_RANK
        result[owner[heads[ended]]] = counts[ended]
        chosen = np.flatnonzero((ranks == np.repeat(lowest, counts)) & (ranks != _NO_RANK))
        if len(chosen):
            order = np.arange(len(chosen))
            run = np.maximum.accumulate(np.where(np.diff(chosen, prepend=-2) != 1, order, 0))
            chosen = chosen[(order - run) % 2 == 0]
            symbols[chosen] = table.merged[ranks[chosen]]
        keep = np.repeat(~ended, counts)
        keep[chosen + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    result[owner] = 1 if len(owner) else result[owner]
    return result


def pre_tokens(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pre-tokens of texts that lie one after the other in ``codes``.

    A pre-token is a contraction ('s 't 're 've 'm 'll 'd), or a run of letters,
    of numbers or of other characters with one space before it, or white space;
    the last space of a run goes with what follows.
    """
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = _characters()[0][codes]
    first = np.zeros(len(codes) + 1, bool)
    first[0], first[ends] = True, True
    start = first.copy()
    start[1:-1] |= kind[1:] != kind[:-1]
    last_space = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~first[1:-1])
    start[last_space] = True
    start[last_space[codes[last_space] == 32] + 1] = False
    padded = np.append(codes, [0, 0])
    quote = np.flatnonzero((codes == 39) & start[:-1])
    after, then = padded[quote + 1], padded[quote + 2]
    one = np.isin(after, [ord(c) for c in "stmd"])
    two = np.zeros(len(quote), bool)
    for pair in ("re", "ve", "ll"):
        two |= (after == ord(pair[0])) & (then == ord(pair[1]))
    one &= ~first[quote + 1]
    two &= ~first[quote + 1] & ~first[np.minimum(quote + 2, len(codes))]
    start[quote[one | two] + 1] = False
    start[quote[one] + 2] = True
    start[quote[two] + 3] = True
    places = np.flatnonzero(start[:-1])
    return places, np.append(places[1:], len(codes))


def count_tokens(texts: pa.Array, table: MergeTable) -> np.ndarray:
    """Tokens of each text of an array from :func:`~backlogflow.llm.words.strings`."""
    result = np.zeros(len(texts), np.int64)
    special = re.compile("|".join(re.escape(s) for s in sorted(table.special, key=len, reverse=True)) or r"(?!)")
    for begin, end in slices(texts):
        piece = texts[begin:end]
        data, offsets = text_bytes(piece)
        text = data.tobytes().decode()
        owner = np.arange(begin, end)
        if special.search(text):
            parts = [special.split(value) for value in piece.to_pylist()]
            result[begin:end] = [len(part) - 1 for part in parts]
            owner = np.repeat(owner, [len(part) for part in parts])
            text = "".join("".join(part) for part in parts)
            ends = np.cumsum([len(value) for part in parts for value in part])
        else:
            ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets[1:]]
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        start, stop = pre_tokens(codes, ends)
        hashes, sample, place = np.unique(span_hashes(codes, _characters()[1], start, stop), return_index=True, return_inverse=True)
        lengths = np.array([table.known.get(value, 0) for value in hashes.tolist()], np.int64)
        new = np.flatnonzero(lengths == 0)
        if len(new):
            rows = sample[new]
            lengths[new] = merged_lengths([text[a:b].encode() for a, b in zip(start[rows].tolist(), stop[rows].tolist())], table)
            if len(table.known) + len(new) > KNOWN_LIMIT:
                table.known.clear()
            table.known.update(zip(hashes[new].tolist(), lengths[new].tolist()))
        sums = np.concatenate([[0], np.cumsum(lengths[place])])
        bounds = np.searchsorted(start, np.concatenate([[0], ends]))
        np.add.at(result, owner, sums[bounds[1:]] - sums[bounds[:-1]])
    return result


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_tokens`` and whether these exceed ``limit``.

    ``tokenizer`` is the path of a ``tokenizers`` file; it is read once, by the
    calling process.  A null text counts as empty, repeated rows are answered row
    by row, further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(MergeTable(tokenizer))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = strings(batch.column("text"))
            sizes = np.diff(text_bytes(texts)[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(count_tokens(texts, shared.value))],
                names=["id", "n_bytes", "n_tokens"],
            )

    counted = rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
