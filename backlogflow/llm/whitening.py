"""Whitening of embedding vectors: their leading principal components, scaled to variance 1.

Spark computes the covariance of the distinct vectors in passes over blocks of
rows; only sums and one matrix of dimension x dimension reach the calling
process.  There the spectrum is sliced: the signs of an LDLᵀ factorization of the
shifted covariance count the eigenvalues above a shift, which isolates each
leading eigenvalue in an interval of its own, Rayleigh quotient iteration finds
it, and counts on both sides of the result certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlogflow.session import materialize

PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    By Sylvester's law these are the positive pivots of LDLᵀ of
    ``matrix - shift * I``.  Pivots are single numbers or 2 x 2 blocks, chosen so
    that entries stay bounded; such a block has one eigenvalue of each sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        column = np.abs(rest[:, 0])
        column[0] = 0
        low, largest = int(column.argmax()), column.max()
        chosen = [0]
        if abs(rest[0, 0]) < PIVOT * largest:
            other = np.abs(rest[:, low])
            other[low] = 0
            if abs(rest[0, 0]) * other.max() < PIVOT * largest**2:
                chosen = [low] if abs(rest[low, low]) >= PIVOT * other.max() else [0, low]
        pivot = rest[np.ix_(chosen, chosen)]
        above += 1 if len(chosen) == 2 else int(pivot[0, 0] > 0)
        side = np.delete(rest[:, chosen], chosen, axis=0)
        rest = np.delete(np.delete(rest, chosen, axis=0), chosen, axis=1)
        if pivot.any():
            rest = rest - side @ np.linalg.solve(pivot, side.T)
    return above


def isolate(matrix: np.ndarray, number: int, low: float, high: float, narrow: float) -> tuple[float, float]:
    """Halve ``low``..``high`` until only the eigenvalue ``number`` (1: the largest) lies in it, or it is ``narrow``."""
    below, above = eigenvalues_above(matrix, low), eigenvalues_above(matrix, high)
    while (below, above) != (number, number - 1) and high - low > narrow:
        middle = (low + high) / 2
        count = eigenvalues_above(matrix, middle)
        if count >= number:
            low, below = middle, count
        else:
            high, above = middle, count
    return low, high


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    An iteration that leaves the interval of its eigenvalue starts again from a
    narrower one.  Components of equal eigenvalues are orthogonal to each other.
    The larger half of each eigenvector's weight has a positive sum.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    values, vectors = np.zeros(count), np.eye(size)[:, :count]
    if not scale:
        return values, vectors
    error = 8 * size * np.finfo(float).eps * scale
    for place in range(count):
        earlier = vectors[:, :place]
        low, high = -error, scale + error
        while True:
            low, high = isolate(matrix, place + 1, low, high, error)
            value, vector = (low + high) / 2, np.random.default_rng(place).standard_normal(size)
            for _ in range(30):
                shifted = matrix - value * np.eye(size)
                try:
                    vector = np.linalg.solve(shifted, vector)
                except np.linalg.LinAlgError:
                    vector = np.linalg.solve(shifted + error * np.eye(size), vector)
                for _ in range(2):
                    vector = vector - earlier @ (earlier.T @ vector)
                    vector /= np.linalg.norm(vector)
                value = float(vector @ matrix @ vector)
                if np.linalg.norm(matrix @ vector - value * vector) <= error / 4 or not low - error <= value <= high + error:
                    break
            certified = eigenvalues_above(matrix, value - error) > place >= eigenvalues_above(matrix, value + error)
            if certified or high - low <= error:
                break
            low, high = isolate(matrix, place + 1, *_half(matrix, place + 1, low, high), error)
        values[place], vectors[:, place] = max(value, 0.0), vector * np.sign((vector * np.abs(vector)).sum() or 1.0)
    return values, vectors


def _half(matrix: np.ndarray, number: int, low: float, high: float) -> tuple[float, float]:
    middle = (low + high) / 2
    return (middle, high) if eigenvalues_above(matrix, middle) >= number else (low, middle)


class Whitening(NamedTuple):
    """A fitted whitening; ``directions`` has a column per component, each over the root of its eigenvalue."""

    count: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray


def whole_numbers(vector: str, scale: int) -> Column:
    """``floor(scale * entry)`` of every entry as whole numbers, null unless all entries are finite."""
    entries = F.transform(vector, lambda entry: entry.cast("double"))
    finite = F.forall(entries, lambda entry: entry.isNotNull() & (F.abs(entry) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(entries, lambda entry: F.floor(entry * scale).cast("long")))


def _block(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def _summed(rows: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of a table of numbers that ``partial`` takes from each block of vectors.

    A task adds up its own blocks and sends one table; Spark adds these entry by entry.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(_block(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            lines = pa.array(total.tolist(), pa.list_(pa.int64() if kind == "long" else pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), lines], names=["line", "entries"])

    parts = rows.select("x").mapInArrow(add, f"line int, entries array<{kind}>")
    cells = parts.select("line", F.posexplode("entries").alias("place", "entry")).groupBy("line", "place").agg(F.sum("entry"))
    found = cells.collect()
    result = np.zeros((1 + max(row[0] for row in found), 1 + max(row[1] for row in found)), np.int64 if kind == "long" else float)
    for line, place, entry in found:
        result[line, place] = entry
    return result


def fit_whitening(fit: DataFrame, components: int) -> tuple[Whitening, float]:
    """The whitening of the distinct vectors ``x`` of ``fit``, and the largest error of its covariance against the identity.

    Products are summed around the means rounded to whole numbers, so that the
    sums are exact (up to 2**53) and do not depend on the order of tasks; the
    rest of the mean is taken off afterwards.
    """
    count = fit.count()
    sums = [int(entry) for entry in _summed(fit, lambda x: x.sum(axis=0)[None, :], "long")[0]]
    centre = np.array([(2 * entry + count) // (2 * count) for entry in sums])
    rest = np.array([entry - count * int(c) for entry, c in zip(sums, centre)], float) / count

    def products(x: np.ndarray) -> np.ndarray:
        block = (x - centre).astype(float)
        return block.T @ block

    covariance = _summed(fit, products, "double") / count - np.outer(rest, rest)
    values, vectors = leading_components(covariance, min(components, len(sums)))
    total = float(np.trace(covariance))
    varied = values > 1e-12 * total
    directions = np.where(varied, vectors / np.sqrt(np.where(varied, values, 1.0)), np.nan)
    model = Whitening(count, sums, directions, np.where(varied, values, 0.0) / (total or 1.0))
    if not varied.any():
        return model, float("nan")
    kept = directions[:, varied]
    moments = _summed(fit, lambda x: (w := np.column_stack([np.ones(len(x)), (x - centre - rest) @ kept])).T @ w, "double") / count
    spread = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return model, float(np.abs(spread - np.eye(len(spread))).max())


def exact_deviation(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """The sum of ``(count * x - sum)**2`` over the dimensions of each row; null where it needs more than 63 bits."""
    largest = count * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) + max(map(abs, sums), default=0)
    if largest**2 * max(1, len(sums)) < 2**63:
        return ((count * x - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    found = ((count * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [int(value) if value < 2**63 else None for value in found]


def whitened_vectors(
    vectors: DataFrame, components: int = 4, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The leading principal components of every vector, each scaled to variance 1.

    Entries are first turned into whole numbers ``x = floor(scale * entry)``; the
    means and the covariance are those of the distinct ``x``.  One row per vector
    and component: the id, ``component`` (1: most variance), ``n`` (distinct
    vectors), ``deviation`` (:func:`exact_deviation`), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (the largest absolute difference between the covariance of
    ``whitened`` and the identity).

    A vector that is null or holds a null or an entry that is not finite is left
    out.  Shorter vectors are read as if zeros followed.  A component without
    variance has ``whitened`` null and ``explained`` 0; without any variance
    ``identity_error`` is null.  Repeated rows are answered row by row, further
    columns are ignored and an empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).alias("id"), whole_numbers(vector_column, scale).alias("x")).where("x IS NOT NULL")
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not width:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    model, identity_error = fit_whitening(materialize(rows.select("x").distinct()), components)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, directions, explained = shared.value
        number = len(explained)
        mean = np.array([entry / count for entry in sums])
        for batch in batches:
            x = _block(batch.column("x"))
            each = np.repeat(np.arange(len(x)), number)
            whitened = ((x - mean) @ directions).ravel() if len(x) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, number + 1), len(x)), pa.int32()),
                    pa.array(np.full(len(each), count), pa.int64()),
                    pa.array(exact_deviation(x, count, sums) if len(x) else [], pa.int64()).take(pa.array(each)),
                    pa.array(whitened, pa.float64(), from_pandas=True),
                    pa.array(np.tile(explained, len(x)), pa.float64()),
                    pa.array(np.full(len(each), identity_error), pa.float64(), from_pandas=True),
                ],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_column)
