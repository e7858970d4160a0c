"""Passages that repeat within or across documents, wherever they stand in a line.

Texts are cut into paragraphs of about nine words where the hash of two
neighbouring words is the smallest around, so a passage is cut alike in every
document.  Paragraphs with a common pair of MinHashes of their word shingles are
candidates; those of them that share one of their rarest shingles, as similar
ones always do, are compared exactly.  Paragraphs similar enough form clusters, and
neighbouring repeated paragraphs are joined into passages again, whose ends are
then found word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backlogflow.llm.components import connected_components
from backlogflow.llm.membership import BitFilter, key_filter
from backlogflow.llm.near_duplicates import confirm_links, deal_groups
from backlogflow.llm.words import Words, distinct, mix, shingles, slices, split_words, strings, text_bytes
from backlogflow.session import materialize

RADIUS = 4
BANDS = 6
LEAST_WORDS = 20
FILTER_SLOTS = 16
MOST_SLOTS = 1 << 30
KEY_BITS = 40
KEYS_AT_ONCE = 1 << 22

_SALTS = (np.arange(1, 2 * BANDS + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).tolist()


def paragraph_starts(words: Words) -> np.ndarray:
    """The first words of all paragraphs: each text's first word, and words whose hash with the one before is a local minimum.

    Where up to ``RADIUS`` words are said over and over, no hash stands out; such a run is a paragraph of its own.
    """
    counts = np.diff(words.first)
    shift = np.repeat(np.arange(len(counts)), counts) * RADIUS + RADIUS
    place = np.arange(len(words.hashes)) + shift
    pairs = mix(words.hashes * np.uint64(3) + np.roll(words.hashes, 1))
    heads = words.first[:-1][counts > 0]
    pairs[heads] = np.iinfo(np.uint64).max
    padded = np.full(len(pairs) + (len(counts) + 2) * RADIUS, np.iinfo(np.uint64).max, np.uint64)
    padded[place] = pairs
    lowest = np.ones(len(pairs), bool)
    for step in range(1, RADIUS + 1):
        lowest &= (pairs < padded[place - step]) & (pairs <= padded[place + step])
    since_head = place - shift - np.repeat(words.first[:-1], counts)
    for period in range(1, RADIUS + 1):
        again = np.zeros(len(pairs) + 2, np.int8)
        again[period + 1 : -1] = (words.hashes[period:] == words.hashes[:-period]) & (since_head[period:] >= period)
        edges = np.flatnonzero(np.diff(again))
        begin, end = edges[::2], edges[1::2]
        long = end - begin >= 2 * RADIUS
        lowest[begin[long] - period] = True
        lowest[end[long & (end < len(pairs))]] = True
    lowest[heads] = True
    return np.flatnonzero(lowest)


def band_keys(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """``BANDS`` keys per set of shingles, each of two MinHashes; two sets of similarity 0.8 have one in common with a chance of 99.8%."""
    lowest = [mix(np.minimum.reduceat(mix(hashes ^ np.uint64(salt)), first[:-1]) + np.uint64(salt)) for salt in _SALTS[:-1]]
    return [mix(one * np.uint64(3) + other).view(np.int64) for one, other in zip(lowest[::2], lowest[1::2])]


class _Cut(NamedTuple):
    """The paragraphs of a slice of texts: where each begins in the words, its distinct shingles and their digest."""

    rows: slice
    words: Words
    bounds: np.ndarray
    shingles: np.ndarray
    first: np.ndarray
    ids: np.ndarray

    def text(self, chosen: np.ndarray) -> np.ndarray:
        """The text, counted from the start of the slice, of each chosen paragraph."""
        return np.searchsorted(self.words.first, self.bounds[chosen], "right") - 1


def _cuts(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, _Cut]]:
    for batch in batches:
        texts = strings(batch.column("text"))
        for begin, end in slices(texts):
            split = split_words(*text_bytes(texts[begin:end]))
            starts = paragraph_starts(split)
            if len(starts):
                bounds = np.append(starts, len(split.hashes))
                hashes, first = distinct(*shingles(Words(split.hashes, split.start, split.end, bounds), words))
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(_SALTS[-1])))])
                yield batch, _Cut(slice(begin, end), split, bounds, hashes, first, (sums[first[1:]] - sums[first[:-1]]).view(np.int64))


def _lists(values: np.ndarray, first: np.ndarray, end: np.ndarray, step: int = 1) -> pa.ListArray:
    """``values[first:end]`` for each pair of bounds, cut to 32 bits; backwards if ``step`` is -1."""
    lengths = end - first
    ends = np.concatenate([[0], np.cumsum(lengths)])
    inside = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
    inside = np.repeat(first, lengths) + inside if step == 1 else np.repeat(end, lengths) - 1 - inside
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array((values[inside] >> np.uint64(32)).astype(np.uint32).view(np.int32)))


def _table(part: _Cut, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The paragraphs of at least ``words`` words, and the keys of every paragraph."""
    return np.flatnonzero(np.diff(part.bounds) >= words), np.stack(band_keys(part.shingles, part.first), axis=1)


def packed_keys(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, int, bytes]]:
    """Sorted keys as steps from one to the next, for each of ``ranges`` (a power of two) equal parts: its number, size and bytes.

    Equal places of all steps lie together, so the upper ones, nearly all zero,
    vanish when Spark compresses them.  A key occurs twice at most.
    """
    keys = np.sort(keys & ((1 << KEY_BITS) - 1))
    keys = keys[np.append([True, True], keys[2:] != keys[:-2])[: len(keys)]]
    width = (1 << KEY_BITS) // ranges
    bounds = np.searchsorted(keys, np.arange(ranges + 1) * width)
    for number in np.flatnonzero(np.diff(bounds)).tolist():
        inside = keys[bounds[number] : bounds[number + 1]]
        steps = np.diff(inside, prepend=number * width).astype("<u8")
        yield number, len(inside), steps.view(np.uint8).reshape(-1, 8)[:, : KEY_BITS // 8].T.tobytes()


def unpacked_keys(number: int, count: int, steps: bytes, ranges: int) -> np.ndarray:
    """The keys of one part of :func:`packed_keys`."""
    wide = np.zeros((count, 8), np.uint8)
    wide[:, : KEY_BITS // 8] = np.frombuffer(steps, np.uint8).reshape(-1, count).T
    return np.cumsum(wide.view("<u8").ravel().astype(np.int64)) + number * ((1 << KEY_BITS) // ranges)


def _shared_keys(docs: DataFrame, words: int) -> DataFrame:
    """The lower ``KEY_BITS`` bits of every ``key`` that at least two paragraphs have.

    Each task sends its keys packed by ranges, and each range is merged on its
    own; there are as many ranges as keep one about as large as a task's input.
    """
    ranges = 1 << (2 * docs.rdd.getNumPartitions()).bit_length()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def packed() -> pa.RecordBatch:
            columns = list(zip(*packed_keys(np.concatenate(waiting), ranges))) or [[], [], []]
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], names=["part", "n", "steps"])

        for _, cut in _cuts(batches, words):
            rows, table = _table(cut, words)
            waiting.append(table[rows].ravel())
            size += waiting[-1].size
            if size >= KEYS_AT_ONCE:
                yield packed()
                size = 0
        if waiting:
            yield packed()

    def merge(table: pa.Table) -> pa.Table:
        parts = zip(*(table.column(name).to_pylist() for name in ("part", "n", "steps")))
        keys = np.sort(np.concatenate([unpacked_keys(*part, ranges) for part in parts]))
        return pa.table({"key": pa.array(np.unique(keys[1:][keys[1:] == keys[:-1]]))})

    return docs.mapInArrow(collect, "part long, n long, steps binary").groupBy("part").applyInArrow(merge, "key long")


def _paragraphs(docs: DataFrame, words: int, shared: Broadcast[BitFilter]) -> DataFrame:
    """The distinct paragraphs of parts of the texts that may have a shared key: ``id`` (a digest of all shingles), ``n``, those ``keys``, and ``shingles``, cut to 32 bits."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in _cuts(batches, words):
            hashes, first = part.shingles, part.first
            rows, table = _table(part, words)
            rows = rows[shared.value.may_have(table[rows]).any(axis=1)]
            ids, one, counts = np.unique(part.ids[rows], return_index=True, return_counts=True)
            rows = rows[one]
            possible = shared.value.may_have(table[rows])
            ends = np.append(0, np.cumsum(possible.sum(axis=1))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(table[rows][possible]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(counts), lists, _lists(hashes, first[:-1][rows], first[1:][rows])], names=["id", "n", "keys", "shingles"]
            )

    return docs.mapInArrow(cut, "id long, n long, keys array<long>, shingles array<int>")


def _places(docs: DataFrame, words: int, chosen: Broadcast[BitFilter]) -> DataFrame:
    """Where the paragraphs stand whose ``id`` may be chosen: ``doc``, ``place``, ``first_word``, ``n_words``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in _cuts(batches, words):
            rows = np.flatnonzero((np.diff(part.bounds) >= words) & chosen.value.may_have(part.ids))
            text = part.text(rows)
            heads = part.words.first[text]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc")[part.rows].take(pa.array(text)), pa.array(rows - np.searchsorted(part.bounds, heads)),
                    pa.array(part.bounds[rows] - heads), pa.array(np.diff(part.bounds)[rows]), pa.array(part.ids[rows]),
                ],
                names=["doc", "place", "first_word", "n_words", "id"],
            )

    return docs.mapInArrow(find, f"doc {docs.schema['doc'].dataType.simpleString()}, place long, first_word long, n_words long, id long")


def _surroundings(docs: DataFrame, words: int, chosen: Broadcast[BitFilter]) -> DataFrame:
    """The words ``around`` paragraphs, going away from them: before them (``side`` -1, if ``~id`` may be chosen) and after (1, ``id``).

    They reach past the neighbouring paragraph by as many words as can move a
    cut.  What two texts share beyond that has a common cut, and so a common
    paragraph of its own.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in _cuts(batches, words):
            for side, keys in ((-1, ~part.ids), (1, part.ids)):
                rows = np.flatnonzero((np.diff(part.bounds) >= words) & chosen.value.may_have(keys))
                text = part.text(rows)
                heads, tails = part.words.first[text], part.words.first[text + 1]
                if side == 1:
                    begin = part.bounds[rows + 1]
                    end = np.minimum(part.bounds[np.minimum(rows + 2, len(part.bounds) - 1)] + 3 * RADIUS, tails)
                else:
                    begin, end = np.maximum(part.bounds[np.maximum(rows - 1, 0)] - 3 * RADIUS, heads), part.bounds[rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc")[part.rows].take(pa.array(text)), pa.array(rows - np.searchsorted(part.bounds, heads)),
                        pa.array(np.full(len(rows), side)), pa.array(part.ids[rows]), _lists(part.words.hashes, begin, end, side),
                    ],
                    names=["doc", "place", "side", "id", "around"],
                )

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc {kind}, place long, side long, id long, around array<int>").where(F.size("around") > 0)


def _candidates(classes: DataFrame, shared: Broadcast[BitFilter]) -> DataFrame:
    """``id`` and ``shingles`` of the paragraphs that may have a shared key."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            owner = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy())
            rows = pa.array(np.unique(owner[shared.value.may_have(keys.flatten().to_numpy())]))
            yield pa.RecordBatch.from_arrays([batch.column(name).take(rows) for name in ("id", "shingles")], names=["id", "shingles"])

    return classes.select("id", "keys", "shingles").mapInArrow(choose, "id long, shingles array<int>")


def _with_common_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The ``sets`` (``id``, ``shingles``) of whose shingles at least ``percent`` percent may be in other sets too, as in all similar ones."""
    often = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    common = _filter(materialize(often), "shingle")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shingles")
            sizes = lists.value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            found = np.bincount(owner[common.value.may_have(lists.flatten().to_numpy())], minlength=len(sizes))
            yield batch.filter(pa.array(100 * found >= percent * sizes.astype(np.int64)))

    return sets.select("id", "shingles").mapInArrow(choose, "id long, shingles array<int>")


def _by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The ``sets`` (``id``, ``shingles``), each once for every shingle (``group``) by which similar sets can find it.

    In any fixed order of all shingles, the first one that two similar sets have in
    common is among the first few of both.  Rare ones come first here, so few
    sets meet; those of one set only come before all others and lead nowhere.
    """
    possible = materialize(_with_common_shingles(sets, percent))
    single = possible.select("id", F.explode("shingles").alias("group"))
    counts = materialize(single.groupBy("group").agg(F.count("*").alias("n")).where("n > 1"))
    common = single.join(counts, "group").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "group"))).alias("common"))
    least_common = F.ceil(F.size("shingles") * percent / 100)
    return (
        possible.join(common, "id").withColumn("first", (F.size("common") - least_common + 1).cast("int")).where("first > 0")
        .select(F.explode(F.slice("common.group", 1, F.col("first"))).alias("group"), "id", "shingles")
    )


def _similar(classes: DataFrame, percent: int) -> DataFrame:
    """Clusters of the paragraphs (``id``, ``keys``, ``shingles``) with a common key and enough shingles in common."""
    banded = classes.select("id", F.explode("keys").alias("key"))
    shared = materialize(banded.groupBy("key").agg(F.min("id").alias("lowest"), F.max("id").alias("highest")).where("lowest < highest").select("key"))
    members = materialize(_by_rare_shingles(materialize(_candidates(classes, _filter(shared, "key"))), percent))

    def compare(table: pa.Table) -> pa.Table:
        ids, lists = table.column("id").to_numpy(), table.column("shingles").combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        links = confirm_links(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)]), table.column("side").to_numpy(), percent)
        return pa.table({"one": pa.array([ids[a] for a, _ in links], pa.int64()), "other": pa.array([ids[b] for _, b in links], pa.int64())})

    dealt = deal_groups(members, F.lit(1))
    links = materialize(dealt.groupBy("group", "low", "high").applyInArrow(compare, "one long, other long"))
    return connected_components(links, "one", "other")


def _filter(keys: DataFrame, key: str) -> Broadcast[BitFilter]:
    """A filter with ``FILTER_SLOTS`` slots or more per key, ``MOST_SLOTS`` at most; with more keys than suit these more rows pass, never fewer."""
    slots = min(MOST_SLOTS, max(1 << 16, 1 << (FILTER_SLOTS * keys.count() - 1).bit_length()))
    return keys.sparkSession.sparkContext.broadcast(BitFilter(key_filter(keys, F.col(key), slots), slots))


def _agreeing(one: str, other: Column) -> Column:
    """How many words two arrays have in common from their start on; none with a null."""
    differs = F.array_position(F.zip_with(one, other, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(other.isNull(), 0).when(differs > 0, differs - 1).otherwise(F.size(one)).cast("long")


def _extensions(docs: DataFrame, words: int, runs: DataFrame, repeated: DataFrame) -> DataFrame:
    """By how many words (``more``) each end (``doc``, ``place``, ``side``) of the runs goes on as at another place of its cluster.

    Among the sorted surroundings of a cluster, the one that agrees longest is
    a neighbour.
    """
    ends = materialize(
        runs.select("doc", F.explode(F.array(
            F.struct(F.lit(-1).cast("long").alias("side"), F.col("head.place").alias("place"), F.col("head.cluster").alias("cluster")),
            F.struct(F.lit(1).cast("long").alias("side"), F.col("tail.place").alias("place"), F.col("tail.cluster").alias("cluster")),
        )).alias("end")).select("doc", "end.*")
    )
    wanted = repeated.join(ends.select("cluster", "side").distinct(), "cluster").select(F.when(F.col("side") < 0, F.bitwise_not("id")).otherwise(F.col("id")).alias("key"))
    around = materialize(_surroundings(docs, words, _filter(wanted, "key")).join(repeated, "id").drop("id"))
    kinds = around.groupBy("cluster", "side", "around").agg(F.count("*").alias("n"))
    sorted_kinds = Window.partitionBy("cluster", "side", F.col("around")[0]).orderBy("around")
    agreeing = kinds.select(
        "cluster", "side", F.xxhash64("around").alias("words"),
        F.when(F.col("n") > 1, F.size("around").cast("long")).otherwise(
            F.greatest(*[_agreeing("around", near("around").over(sorted_kinds)) for near in (F.lag, F.lead)])
        ).alias("more"),
    ).where("more > 0")
    own = around.select("doc", "place", "side", "cluster", F.xxhash64("around").alias("words")).join(ends.drop("cluster"), ["doc", "place", "side"])
    return own.join(agreeing, ["cluster", "side", "words"]).groupBy("doc", "place", "side").agg(F.max("more").alias("more"))


def repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80, least_words: int = LEAST_WORDS
) -> DataFrame:
    """One row per passage that also stands elsewhere: id, ``first_word``, ``n_words``, ``cluster`` and ``removed``.

    Paragraphs repeat when the Jaccard similarity of their ``words``-word
    shingles is at least ``percent`` / 100.  A row of neighbouring repeated
    paragraphs is extended at both ends, word by word, as far as the text goes on
    as at another place of the same cluster; a passage is what then touches,
    with at least ``least_words`` words in all.  Where the paragraphs at an end are
    similar but not equal, a few words can be missing there.  ``cluster`` names
    the cluster of its first paragraph, ``removed`` is false where all its
    paragraphs are the first of their clusters by document and place.  Texts without words have no passages; rows without an id are
    left out; a row that is repeated with its id repeats its passages.
    """
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).where("doc is not null")
    classes = materialize(
        _paragraphs(rows, words, _filter(materialize(_shared_keys(rows, words)), "key"))
        .groupBy("id").agg(F.sum("n").alias("n"), F.first("keys").alias("keys"), F.first("shingles").alias("shingles"))
    )
    clusters = materialize(
        classes.select("id", "n").join(_similar(classes, percent).withColumnRenamed("node", "id"), "id", "left")
        .select("id", "n", F.coalesce("component", "id").alias("cluster"))
    )
    repeated = materialize(clusters.join(clusters.groupBy("cluster").agg(F.sum("n").alias("members")).where("members > 1"), "cluster").select("id", "cluster"))
    placed = materialize(_places(rows, words, _filter(repeated, "id")).join(repeated, "id").drop("id"))
    kept = materialize(placed.groupBy("cluster").agg(F.min(F.struct("doc", "place")).alias("kept")))
    by_place = Window.partitionBy("doc").orderBy("place", "cluster")
    runs = materialize(
        placed.join(kept, "cluster").withColumn("first", F.col("kept") == F.struct("doc", "place"))
        .withColumn("step", (F.col("place") - F.lag("place", 1, -9).over(by_place) > 1).cast("int"))
        .withColumn("run", F.sum("step").over(by_place))
        .groupBy("doc", "run").agg(
            F.min("first_word").alias("begin"), F.max(F.col("first_word") + F.col("n_words")).alias("end"),
            F.min(F.struct("place", "cluster")).alias("head"), F.max(F.struct("place", "cluster")).alias("tail"), (~F.bool_and("first")).alias("removed"),
        )
    )
    more = materialize(_extensions(rows, words, runs, repeated))
    before, after = (
        more.where(F.col("side") == side).select("doc", F.col("place").alias(f"{end}_place"), F.col("more").alias(f"{end}_more"))
        for side, end in ((-1, "head"), (1, "tail"))
    )
    extended = (
        runs.withColumn("head_place", F.col("head.place")).withColumn("tail_place", F.col("tail.place"))
        .join(before, ["doc", "head_place"], "left").join(after, ["doc", "tail_place"], "left")
        .select(
            "doc", (F.col("begin") - F.coalesce("head_more", F.lit(0))).alias("begin"), (F.col("end") + F.coalesce("tail_more", F.lit(0))).alias("end"),
            F.col("head.cluster").alias("cluster"), "removed",
        )
    )
    by_begin = Window.partitionBy("doc").orderBy("begin", "end", "cluster")
    reached = F.max("end").over(by_begin.rowsBetween(Window.unboundedPreceding, -1))
    return (
        extended.withColumn("step", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("int")).withColumn("passage", F.sum("step").over(by_begin))
        .groupBy("doc", "passage").agg(
            F.min("begin").alias("first_word"), (F.max("end") - F.min("begin")).alias("n_words"),
            F.min_by("cluster", "begin").alias("cluster"), F.bool_or("removed").alias("removed"),
        )
        .where(F.col("n_words") >= least_words).select(F.col("doc").alias(id_column), "first_word", "n_words", "cluster", "removed")
    )
