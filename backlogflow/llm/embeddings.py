"""Near-duplicate embedding vectors by cosine similarity within one label.

Random hyperplanes give every vector a short sign code per hash table; vectors
of one label that share a code in some table are compared exactly.  Equal
vectors are compared once, through one member.  Buckets are dealt out as pairs
of blocks that grow with the square root of the bucket, and many small buckets
share a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlogflow.llm.components import connected_components
from backlogflow.session import materialize

TABLES = 32
BITS = 16
ROWS_PER_TASK = 8000


def sign_codes(vectors: np.ndarray, tables: int = TABLES, bits: int = BITS) -> np.ndarray:
    """For each vector and hash table, on which side of ``bits`` random hyperplanes the vector lies."""
    planes = np.random.default_rng(7).standard_normal((tables * bits, vectors.shape[1]))
    above = (vectors @ planes.T > 0).reshape(len(vectors), tables, bits)
    return above @ (1 << np.arange(bits))


def smallest_reachable(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` places the smallest place reachable over the links ``left``-``right``."""
    label = np.arange(count)
    while len(left):
        lowest = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], lowest)
        np.minimum.at(label, label[right], lowest)
        label = label[label]
        apart = label[left] != label[right]
        left, right = left[apart], right[apart]
    while (label[label] != label).any():
        label = label[label]
    return label


def _coded(vectors: DataFrame) -> DataFrame:
    """Adds the vector's length, two digests of its values and its sign codes; null for a vector without direction."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[int, list[int]] = {}
            values = [None if v is None or None in v else np.asarray(v, float) for v in batch.column("vector").to_pylist()]
            for row, vector in enumerate(values):
                if vector is not None and np.isfinite(vector).all() and vector.any():
                    rows.setdefault(len(vector), []).append(row)
            size, digest_a, digest_b, codes = ([None] * batch.num_rows for _ in range(4))
            for length, places in rows.items():
                block = np.stack([values[row] / np.abs(values[row]).max() for row in places])
                for row, code_row in zip(places, sign_codes(block).tolist()):
                    size[row], codes[row] = length, code_row
                    both = xxhash.xxh3_128_intdigest((values[row] + 0.0).tobytes())
                    digest_a[row], digest_b[row] = (both >> 65), both & (2**63 - 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(size, pa.int32()), pa.array(digest_a, pa.int64()), pa.array(digest_b, pa.int64()), pa.array(codes, pa.list_(pa.int32()))],
                names=[*batch.schema.names, "size", "digest_a", "digest_b", "codes"],
            )

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(code, f"{fields}, size int, digest_a long, digest_b long, codes array<int>")


def compare_buckets(
    bucket: np.ndarray, side: np.ndarray, across: np.ndarray, vectors: np.ndarray, codes: np.ndarray, table: np.ndarray,
    copies: np.ndarray, least: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Similar pairs inside each bucket, as the number of linked copies per row and links that connect them.

    Rows are sorted by ``bucket``.  Where ``across`` is set only pairs of
    different ``side`` count.  A pair that also shares the code of an earlier
    table is left to that table.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = np.zeros(len(bucket), np.int64)
    left, right = [], []
    step = 1
    while step < len(bucket):
        one = np.flatnonzero(bucket[step:] == bucket[:-step])
        if not len(one):
            break
        one = one[~across[one] | (side[one] != side[one + step])]
        one = one[np.einsum("ij,ij->i", unit[one], unit[one + step]) >= least]
        same = codes[one] == codes[one + step]
        one = one[same.argmax(axis=1) == table[one]]
        found[one] += copies[one + step]
        found[one + step] += copies[one]
        left.append(one)
        right.append(one + step)
        step += 1
    ends = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right)]
    return found, *ends


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", least: float = 0.93
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal label are linked when their cosine similarity is at least
    ``least`` and they share a code in some hash table: nearly all pairs do, at
    a cosine of 0.93 about 98.8% of them.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the vector that has it.  Vectors that are null, zero or hold null or
    non-finite values, and those without a label, are linked with nothing;
    vectors of different length are never linked.  Rows without an id are
    answered but link nothing.  Further columns are ignored.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    coded = materialize(_coded(rows))
    key = ["label", "size", "digest_a", "digest_b"]
    usable = F.col("size").isNotNull() & F.col("label").isNotNull() & F.col("id").isNotNull()
    classes = materialize(
        coded.where(usable).groupBy(*key)
        .agg(F.min("id").alias("class"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("codes").alias("codes"))
        .withColumn("place", F.xxhash64(*key))
    )
    hashed = classes.select("place", "label", "size", F.posexplode("codes").alias("table", "code")).select(
        "place", "table", F.xxhash64("label", "size", "table", "code").alias("bucket")
    )
    shared = materialize(
        hashed.groupBy("bucket").count().where("count > 1").select("bucket", F.ceil(F.sqrt("count") / 4).alias("blocks"))
    )
    block = F.pmod(F.xxhash64("place"), "blocks")
    dealt = materialize(
        hashed.join(shared, "bucket")
        .select("place", "table", "bucket", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
        .select(
            "place", "table", (F.col("block") > F.col("with")).alias("side"), (F.col("block") != F.col("with")).alias("across"),
            F.xxhash64("bucket", F.least("block", "with"), F.greatest("block", "with")).alias("bucket"),
        )
    )
    tasks = 1 + dealt.count() // ROWS_PER_TASK
    kind = classes.schema["class"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        arrays = {name: table.column(name).to_numpy() for name in ("bucket", "side", "across", "table", "copies")}
        sizes = table.column("size").to_numpy()
        widest = int(sizes.max())
        values = np.zeros((len(sizes), widest))
        values[np.arange(widest) < sizes[:, None]] = table.column("vector").combine_chunks().flatten().to_numpy()
        codes = table.column("codes").combine_chunks().flatten().to_numpy().reshape(len(sizes), -1)
        found, left, right = compare_buckets(vectors=values, codes=codes, least=least, **arrays)
        root = smallest_reachable(len(sizes), left, right)
        some = np.flatnonzero(found)
        ids = table.column("class").combine_chunks()
        return pa.table({"class": ids.take(pa.array(some)), "linked": ids.take(pa.array(root[some])), "found": found[some]})

    found = materialize(
        dealt.join(classes.select("place", "class", "size", "copies", "vector", "codes"), "place")
        .groupBy(F.pmod("bucket", F.lit(tasks)).alias("task")).applyInArrow(compare, f"class {kind}, linked {kind}, found long")
    )
    components = connected_components(found, "class", "linked")
    counts = found.groupBy("class").agg(F.sum("found").alias("found"))
    answers = materialize(
        classes.select(*key, "class", "copies").join(counts, "class", "left")
        .join(components.withColumnRenamed("node", "class"), "class", "left")
        .select(
            *key, (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("component")
        )
    )
    known = F.col("id").isNotNull()
    return (
        coded.select("id", *key).join(answers, key, "left")
        .select(
            F.col("id").alias(id_column), F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
            F.when(known, F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False)))
    )
