"""Packing tokenized documents into as few sequences of a fixed length as possible.

Every partition of the documents is packed on its own by best-fit decreasing.
Dual-feasible functions give a number of sequences that no packing of the same
pieces can go below; a partition that reaches it is certified.  Partitions with a
gap exchange the pieces of their least filled sequences and pack them again.
Only the lengths of pieces move between partitions, never texts.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from backlogflow.llm.words import slices, strings
from backlogflow.session import materialize

KNOWN_WORDS = 500_000
LONG_WORD = 100
SLICE_BYTES = 1 << 21
PIECES_PER_PARTITION = 100_000
EXCHANGES = 6
GIVEN_BACK = 8

_MARK = "\x01"
_ENDS = ".,;:!?"


class WordIds:
    """Token ids of texts for a vocabulary that drops white space, with the ids of words seen before kept.

    White space never joins a token in such a vocabulary, so a text's ids are
    those of its words one after the other.  At most ``KNOWN_WORDS`` words of up
    to ``LONG_WORD`` characters are kept at a time.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        if len(self._encode(f"a {_MARK} b")) != 3 or len(self._encode(" \t\r\n\f\v")):
            raise ValueError("the vocabulary must drop white space")
        self.mark = self._encode(_MARK)[0]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = Split(" ", "removed")
        self.known: dict[str, bytes] = {"": b""}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        begin = 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self.known[word] = ids[begin:end].tobytes()
            begin = end + gap

    def _learn(self, words: list[str]) -> None:
        """Look up many words in one call.

        Words of a-z need no normalization, and each of them ends with a token
        that says so; between other words a marker shows where ids end.
        """
        plain, other = [], []
        for word in words:
            if _MARK in word:
                self.known[word] = self._encode(word).tobytes()
            else:
                (plain if word.isascii() and word.isalpha() and word.islower() else other).append(word)
        if plain:
            ids = np.array(self.letters.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            self._keep(plain, ids, np.flatnonzero(self.ends_word[ids]) + 1, 0)
        if other:
            ids = self._encode(f" {_MARK} ".join(other))
            self._keep(other, ids, np.append(np.flatnonzero(ids == self.mark), len(ids)), 1)

    def of_words(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, each as little-endian unsigned 32-bit numbers."""
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {"": b""}
            new = words
        self._learn(new)
        ids = [self.known[word] for word in words]
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]
        return ids

    def of_texts(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, as :meth:`of_words` gives them.

        ASCII words are looked up in lower case, and apart from the punctuation
        behind their last letter, which never shares a token with it.
        """
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        spelled = coded.dictionary
        core = pc.ascii_rtrim(spelled, _ENDS)
        apart = pc.and_(pc.string_is_ascii(spelled), pc.match_substring_regex(core, "[A-Za-z]$"))
        apart = pc.and_(apart, pc.invert(pc.match_substring(spelled, "<|")))
        core = pc.if_else(apart, pc.ascii_lower(core), spelled)
        tail = pc.if_else(apart, pc.replace_substring_regex(spelled, "(?s)^.*[A-Za-z]", ""), "")
        parts = pa.concat_arrays([core, tail]).dictionary_encode()
        ids = self.of_words(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        halves = parts.indices.to_numpy().tolist()
        ids = [ids[a] + ids[b] for a, b in zip(halves[: len(spelled)], halves[len(spelled) :])]
        word = coded.indices.to_numpy().tolist()
        first = words.offsets.to_numpy()
        first = (first - first[0]).tolist()
        for begin, end in zip(first, first[1:]):
            yield b"".join([ids[place] for place in word[begin:end]])


@functools.cache
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of every document: its id, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its token ids without special tokens, then one id 0 that ends
    it.  Only documents of more than ``capacity`` ids are cut, every ``capacity``
    ids.  ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit
    numbers.  ``tokenizer`` is the path of a ``tokenizers`` file whose vocabulary
    drops white space; it is read once, by the calling process.  A null or empty
    text is the id 0 alone; repeated rows are answered row by row; further
    columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(definition.value)
        for batch in batches:
            texts = strings(batch.column("text"))
            for begin, end in slices(texts, SLICE_BYTES):
                owner, start, length, check = [], [], [], []
                for row, ids in enumerate(known.of_texts(texts[begin:end]), begin):
                    ids += bytes(4)
                    for place in range(0, len(ids), 4 * capacity):
                        piece = ids[place : place + 4 * capacity]
                        owner.append(row)
                        start.append(place // 4)
                        length.append(len(piece) // 4)
                        check.append(zlib.crc32(piece))
                places = np.array(start, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(owner, pa.int64())), pa.array(places // capacity, pa.int32()), pa.array(places),
                     pa.array(length, pa.int64()), pa.array(check, pa.int64())],
                    names=["id", "piece", "start", "length", "ids_crc32"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_column)


def fewest_sequences(count: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below; ``count`` has the number of pieces of each length from 0 to ``capacity``.

    The largest bound of three families of dual-feasible functions: the sum of
    lengths; pieces above ``capacity - t`` counted whole and pieces below ``t``
    left out, for every ``t``; and lengths rounded to multiples of ``1/k``.
    """
    size = np.arange(capacity + 1)
    whole = np.append(0, np.cumsum(count))
    filled = np.append(0, np.cumsum(count * size))
    least = np.arange(capacity // 2 + 1)
    large = whole[-1] - whole[capacity - least + 1]
    middle = filled[capacity - least + 1] - filled[least]
    best = int((large - -middle // capacity).max())
    for k in range(1, 33):
        steps = (k + 1) * size
        value = np.where(steps % capacity == 0, size * k, steps // capacity * capacity)
        best = max(best, -(-int(count @ value) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it of every piece.

    Pieces go from the longest to the shortest into the fullest sequence that
    has room.  The bits of ``rooms`` tell which amounts of room exist, so that
    the smallest sufficient one is found without a search.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0
    order = np.argsort(-lengths, kind="stable")
    for place, length in zip(order.tolist(), lengths[order].tolist()):
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            chosen = waiting[room].pop()
            if not waiting[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        sequence[place], offset[place] = chosen, capacity - room
        if room > length:
            waiting[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return sequence, offset


def room_before(sequence: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """For each sequence how many sequences' worth of room the less filled ones have together."""
    free = capacity - np.bincount(sequence, lengths).astype(np.int64)
    order = np.argsort(-free, kind="stable")
    before = np.empty(len(free), np.int64)
    before[order] = (np.cumsum(free[order]) - free[order]) // capacity
    return np.where(free > 0, before, np.iinfo(np.int64).max)


def _packed(pieces: DataFrame, capacity: int, exchange: int) -> DataFrame:
    """Pack every partition of ``pieces``; adds ``sequence_id``, ``offset`` and the columns that an exchange looks at.

    ``gap`` is by how many sequences the partition exceeds its bound, and
    ``rank`` is :func:`room_before` of the piece's sequence.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if batch.num_rows]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        lengths = table.column("length").to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        gap = int(sequence.max()) + 1 - fewest_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
        number = (exchange << 60) + (TaskContext.get().partitionId() << 32) + sequence
        rank = room_before(sequence, lengths, capacity)[sequence]
        added = {"sequence_id": number, "offset": offset, "gap": np.full(len(lengths), gap), "rank": rank}
        for name, values in added.items():
            table = table.append_column(name, pa.array(values, pa.int64()))
        yield from table.to_batches(max_chunksize=10_000)

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return pieces.mapInArrow(pack, f"{fields}, sequence_id long, offset long, gap long, rank long")


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """The pieces with the ``sequence_id`` they go to and their ``offset`` there, sequences filled without gaps.

    ``pieces`` has a column ``length`` from 1 to ``capacity`` and none of the
    names added here.  The first round packs the partitions as they are.  If
    there are more sequences than the bound for all pieces allows, partitions
    give back their least filled sequences, with ``GIVEN_BACK`` times the room of
    their own gap or of their share of what all partitions have too many.  The pieces of these are dealt
    to partitions of about ``PIECES_PER_PARTITION`` and packed again, at most
    ``EXCHANGES`` times.  An empty table gives an empty result.
    """
    settled, kept, bound = None, 0, 0
    for exchange in range(EXCHANGES + 1):
        packed = materialize(_packed(pieces, capacity, exchange))
        if not exchange:
            count = np.zeros(capacity + 1, np.int64)
            for length, number in packed.groupBy("length").count().collect():
                count[length] = number
            bound = fewest_sequences(count, capacity)
        made, parts = packed.where("offset = 0").agg(F.count("*"), F.count_distinct(F.expr("sequence_id >> 32"))).first()
        excess = kept + made - bound
        final = excess <= 0 or parts <= 1 or exchange == EXCHANGES
        given = F.lit(False) if final else F.col("rank") <= GIVEN_BACK * F.greatest(F.col("gap"), F.lit(-(-excess // parts)))
        stay = packed.where(~given).drop("gap", "rank")
        settled = stay if settled is None else settled.unionByName(stay)
        if final:
            return settled
        kept += stay.where("offset = 0").count()
        again = packed.where(given).drop("gap", "rank", "sequence_id", "offset")
        number = max(1, again.count() // PIECES_PER_PARTITION)
        pieces = again.repartition(number, F.xxhash64(*again.columns))
