"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Every document gets the set of its word shingles, a sketch of that set and
   band keys made of groups of sketch coordinates.
2. Documents with equal sets form a class; one member stands for all.
3. Classes that share a band key are candidates.  Each is tied to the smallest
   class of its band only, which joins candidates into groups without listing
   pairs.
4. Within a group all texts are compared exactly.  A large group is dealt out
   as pairs of blocks whose number and size both grow with the square root of
   the group, so no task holds a whole group.
5. The confirmed links give the final components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlogflow.llm.components import connected_components
from backlogflow.llm.membership import key_filter, with_possible
from backlogflow.llm.words import mix, shingle_sets, slices, strings
from backlogflow.session import materialize

BANDS = 24
BAND_ROWS = 5
BLOCK_CHARS = 8_000_000

_EMPTY = np.uint64(2**64 - 1)


def similarity_sketch(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketches, one row of ``size`` coordinates per set.

    Round by round every element is hashed into one of ``size`` bins, where the
    smallest value stays; values of later rounds are larger.  A set is done
    when all its bins are filled.  After ``size`` rounds each further round
    fills one fixed bin with all elements, so that every coordinate is filled
    at last.  An empty set keeps the largest value everywhere.
    """
    sets = len(first) - 1
    sketch = np.full(sets * size, _EMPTY, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(first))
    for step in range(2 * size):
        if not len(hashes):
            break
        value = mix(hashes + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = ((value & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32) if step < size else step - size
        np.minimum.at(sketch, owner * size + np.asarray(place, np.int64), (value >> np.uint64(9)) | np.uint64(step << 55))
        owners = np.unique(owner)
        open_sets = np.zeros(sets, bool)
        open_sets[owners] = (sketch.reshape(sets, size)[owners] == _EMPTY).any(axis=1)
        left = open_sets[owner]
        hashes, owner = hashes[left], owner[left]
    return sketch.reshape(sets, size)


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of equally many neighbouring coordinates."""
    parts = mix(sketch).reshape(len(sketch), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for row in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, row])
    return keys.view(np.int64)


def set_digests(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of each set, independent of the order of its elements."""
    digests = []
    for salt in (0x2545F4914F6CDD1D, 0xD6E8FEB86659FD93):
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes ^ np.uint64(salt)), out=sums[1:])
        digests.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
    return digests[0], digests[1]


def shingle_sketches(docs: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """``id``, ``n_shingles``, the set's digests ``set_a`` and ``set_b``, and ``bands`` of every document."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = strings(batch.column("text"))
            for begin, end in slices(texts):
                hashes, first = shingle_sets(texts[begin:end], words)
                keys = band_keys(similarity_sketch(hashes, first, BANDS * BAND_ROWS), BANDS)
                set_a, set_b = set_digests(hashes, first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id")[begin:end],
                        pa.array(np.diff(first)),
                        pa.array(set_a),
                        pa.array(set_b),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel())),
                    ],
                    names=["id", "n_shingles", "set_a", "set_b", "bands"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sketch, f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>")


def confirm_links(hashes: np.ndarray, first: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected by pairs of similar sets.

    Sets are compared across ``side`` 0 and 1, or with each other when all are
    on one side.  A pair whose ends are connected already adds no link.
    """
    sizes = np.diff(first)
    across = side.any() and not side.all()
    _, codes = np.unique(hashes, return_inverse=True)
    marked = np.zeros(len(hashes), np.uint8)
    label = np.arange(len(sizes))
    links = []
    for one in np.flatnonzero(side == 0) if across else range(len(sizes)):
        begin, end = first[one], first[one + 1]
        other = (label != label[one]) & ((side == 1) if across else True)
        other &= 100 * np.minimum(sizes, sizes[one]) >= percent * np.maximum(sizes, sizes[one])
        if not other.any():
            continue
        marked[codes[begin:end]] = 1
        shared = np.add.reduceat(marked[codes], first[:-1], dtype=np.int64)
        marked[codes[begin:end]] = 0
        similar = other & (100 * shared >= percent * (sizes + sizes[one] - shared))
        for near in np.flatnonzero(similar):
            if label[near] != label[one]:
                links.append((one, near))
                label[label == label[near]] = label[one]
    return links


def deal_groups(members: DataFrame, least_blocks: Column) -> DataFrame:
    """Repeat the members (``group``, ``id``, ...) so that each pair of a group meets in some (``group``, ``low``, ``high``).

    Members fall into blocks by the hash of their id, every pair of blocks is
    one task's work, and ``side`` tells the two blocks of a pair apart.  The
    number of blocks grows with the square root of the group and is at least
    the aggregate ``least_blocks``.  A group of one has no pairs and is left out.
    """
    sizes = materialize(
        members.groupBy("group").agg(F.greatest(F.ceil(F.sqrt(F.count("*")) / 4), least_blocks).alias("blocks"), F.count("*").alias("members"))
        .where("members > 1").drop("members")
    )
    own = F.pmod(F.xxhash64("id"), "blocks")
    return (
        members.join(sizes, "group").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
        .withColumn("side", (F.col("own") > F.col("other")).cast("int")).drop("own", "other", "blocks")
    )


def _confirmed(groups: DataFrame, words: int, percent: int, kind: str) -> DataFrame:
    """Links among the texts of each ``group``, ``low``, ``high``."""

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").combine_chunks()
        hashes, first = shingle_sets(strings(table.column("text")), words)
        set_a, set_b = set_digests(hashes, first)
        same = (set_a == table.column("set_a").to_numpy()) & (set_b == table.column("set_b").to_numpy())
        rows = np.flatnonzero(same & (np.diff(first) > 0))
        kept = np.concatenate([np.arange(first[row], first[row + 1]) for row in rows]) if len(rows) else np.zeros(0, np.int64)
        starts = np.concatenate([[0], np.cumsum(np.diff(first)[rows])])
        links = confirm_links(hashes[kept], starts, table.column("side").to_numpy()[rows], percent) if len(rows) > 1 else []
        return pa.table({
            "one": ids.take(pa.array([rows[a] for a, _ in links], pa.int64())),
            "other": ids.take(pa.array([rows[b] for _, b in links], pa.int64())),
        })

    return groups.groupBy("group", "low", "high").applyInArrow(compare, f"one {kind}, other {kind}")


def near_duplicate_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` / 100.  ``component_id`` is
    the smallest id reachable over links, ``kept`` marks the document that has
    it.  A null or empty text has an empty set and is linked with nothing; a row
    without an id takes no part in linking others, has the component of the
    documents with its very set, if any, and is never marked as kept.  Repeated
    rows are answered row by row.  Further columns are ignored.
    """
    sketches = materialize(shingle_sketches(docs, id_column, text_column, words))
    kind = sketches.schema["id"].dataType.simpleString()
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = materialize(
        sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("class"), F.first("bands").alias("bands"))
    )
    banded = classes.where("class is not null").select("class", F.explode("bands").alias("band"))
    shared = materialize(
        banded.groupBy("band").agg(F.min("class").alias("lowest"), F.max("class").alias("highest"))
        .where("lowest < highest").select("band", "lowest")
    )
    candidates = connected_components(banded.join(shared, "band"), "class", "lowest")
    groups = candidates.select(F.col("node").alias("class"), F.col("component").alias("group"))
    groups = materialize(groups.union(groups.select("group", "group").distinct()))
    texts = docs.select(F.col(id_column).alias("class"), F.length(text_column).alias("chars"), F.col(text_column).alias("text"))
    possible = with_possible(texts, F.xxhash64("class"), materialize(key_filter(groups, F.xxhash64("class"))), "possible")
    members = materialize(
        possible.where("possible").drop("possible").join(groups, "class").join(classes.select("class", "set_a", "set_b"), "class")
    )
    dealt = deal_groups(members.withColumnRenamed("class", "id"), F.ceil(F.sum("chars") / BLOCK_CHARS))
    links = materialize(_confirmed(dealt, words, percent, kind))
    found = connected_components(links, "one", "other")
    components = materialize(
        classes.drop("bands").join(found.withColumnRenamed("node", "class"), "class", "left")
        .select(*same_set, F.coalesce("component", "class").alias("component"))
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return (
        sketches.drop("bands").join(components, same_set, "left")
        .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False)))
    )


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies, and of each group of near copies the one with the smallest id.

    Of rows with the same id one stays.  Rows without an id cannot be named in
    a group and stay as they are.
    """
    found = materialize(near_duplicate_components(docs, id_column, text_column, words, percent).select(F.col(id_column).alias("id"), "kept"))
    judged = materialize(
        found.where("id is not null").groupBy("id").agg(F.bool_or("kept").alias("stays"), F.count("*").alias("rows"))
        .where("not stays or rows > 1").select("id", "stays")
    )
    packed = docs.select(F.col(id_column).alias("id"), F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"))
    split = with_possible(packed, F.xxhash64("id"), materialize(key_filter(judged, F.xxhash64("id"))), "possible")
    split = split.withColumn("possible", F.col("possible") & F.col("id").isNotNull())
    checked = split.where("possible").join(judged, "id", "left").where("coalesce(stays, true)").dropDuplicates(["id"])
    return split.where("not possible").select("doc.*").unionByName(checked.select("doc.*"))
