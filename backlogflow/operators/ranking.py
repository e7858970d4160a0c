"""Numbering the rows of a table in order without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlogflow.session import materialize

# monotonically_increasing_id keeps a row's number inside its partition in so many low bits.
PLACE_BITS = 33


def number_rows(rows: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``rows`` with their 1-based number ``name`` in a total ``order``.

    Spark sorts the rows by ranges, each task numbers those of its range, and
    the sizes of the ranges before it (one number per task) are added.  The
    sorted rows are written once, so that both steps see the same ranges.
    """
    placed = materialize(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    task = F.shiftright("_place", PLACE_BITS)
    sizes = sorted(placed.groupBy(task).agg(F.count(F.lit(1))).collect())
    starts, before = [], 0
    for number, size in sizes:
        starts.append((number, before))
        before += size
    offsets = rows.sparkSession.createDataFrame(starts, "_task long, _before long")
    inside = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.withColumn("_task", task).join(F.broadcast(offsets), "_task").select(
        *rows.columns, (F.col("_before") + inside + 1).cast("int").alias(name)
    )
