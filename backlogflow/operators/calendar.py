"""Business calendar: each snapshot date's predecessor, and gaps between snapshots.

The predecessor of day d is the day before, unless an override names another
day (for example when no extract was produced over a weekend).  Two dates can
share a predecessor.  A predecessor without rows is an empty snapshot.

Every table here has at most one row per calendar day, so it is small by
construction (a century is under 40,000 rows) and safe to broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlogflow.schema import CALENDAR_OVERRIDES, DATE

# Predecessor overrides of the original backlog calendar: day -> previous day.
DEFAULT_OVERRIDES = {
    dt.date(2025, 12, 16): dt.date(2025, 12, 13),
    dt.date(2026, 2, 1): dt.date(2026, 1, 29),
}


def overrides_frame(spark: SparkSession, overrides=None) -> DataFrame:
    """Overrides as a ``(day, previous_day, reason)`` DataFrame.

    ``overrides`` may already be such a DataFrame, a mapping of day to
    previous day, or None for :data:`DEFAULT_OVERRIDES`.
    """
    if isinstance(overrides, DataFrame):
        return overrides.select("day", "previous_day")
    mapping = DEFAULT_OVERRIDES if overrides is None else overrides
    if not isinstance(mapping, Mapping):
        raise TypeError("overrides must be a DataFrame, a mapping or None")
    rows = [(_as_date(k), _as_date(v), "") for k, v in mapping.items()]
    return spark.createDataFrame(rows, CALENDAR_OVERRIDES).select("day", "previous_day")


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def observed_dates(rows: DataFrame) -> DataFrame:
    """Distinct snapshot dates that have rows (one row per calendar day)."""
    return rows.select(DATE).where(F.col(DATE).isNotNull()).distinct()


def with_predecessor(dates: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``overridden`` to a table of distinct dates."""
    o = overrides.select(
        F.col("day").alias(DATE), F.col("previous_day").alias("_override")
    )
    return dates.join(F.broadcast(o), DATE, "left").select(
        "*",
        F.coalesce("_override", F.date_sub(F.col(DATE), 1)).alias("previous_date"),
        F.col("_override").isNotNull().alias("overridden"),
    ).drop("_override")


def previous_snapshot_date(spark: SparkSession, day, overrides=None) -> dt.date:
    """The business predecessor of one day (a driver-side scalar for parameters)."""
    d = _as_date(day)
    if isinstance(overrides, DataFrame):
        found = overrides.where(F.col("day") == F.lit(d)).select("previous_day").limit(1).collect()
        return found[0][0] if found else d - dt.timedelta(days=1)
    mapping = DEFAULT_OVERRIDES if overrides is None else {
        _as_date(k): _as_date(v) for k, v in overrides.items()
    }
    return mapping.get(d, d - dt.timedelta(days=1))


def snapshot_predecessors(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Each observed date, its predecessor, whether that has rows, whether overridden."""
    dates = observed_dates(rows)
    present = dates.select(F.col(DATE).alias("previous_date"), F.lit(True).alias("_p"))
    return (
        with_predecessor(dates, overrides)
        .join(F.broadcast(present), "previous_date", "left")
        .select(
            DATE,
            "previous_date",
            F.coalesce("_p", F.lit(False)).alias("previous_present"),
            "overridden",
        )
    )


def with_previous_date(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add each row's business predecessor date as ``previous_date``.

    A broadcast lookup into the overrides (one row per overridden day), so no
    pass over the data is needed to list its dates.
    """
    o = overrides.select(F.col("day").alias("_pday"), F.col("previous_day").alias("_pover"))
    return rows.join(F.broadcast(o), rows[DATE] == o["_pday"], "left").select(
        *[rows[c] for c in rows.columns],
        F.coalesce("_pover", F.date_sub(rows[DATE], 1)).alias("previous_date"),
    )


_TARGETS = "array<struct<_target:date,_is_current:boolean>>"


def successor_adjustments(overrides: DataFrame) -> DataFrame:
    """Dates whose business successors differ from "the next day".

    ``_extra``: the (target, is-current) entries for override days whose
    predecessor is this date; ``_blocked``: the next day is an override day,
    so it does not follow this date.  At most two rows per override; the
    entries are built here, once, so rows only concatenate them.
    """
    extra = overrides.groupBy(F.col("previous_day").alias("_source")).agg(
        F.collect_list(F.struct(F.col("day").alias("_target"), F.lit(False).alias("_is_current"))).alias("_extra")
    )
    blocked = overrides.select(F.date_sub("day", 1).alias("_source"), F.lit(True).alias("_blocked")).distinct()
    return extra.join(blocked, "_source", "full")


def tag_comparisons(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Repeat each row once per comparison it takes part in.

    Adds ``_target`` and ``_is_current``: a row dated d is the current
    snapshot of d, and the predecessor snapshot of each business successor of
    d (the next day unless that day is overridden, plus every override day
    whose predecessor is d).  The successors come from a broadcast table of
    the overrides, so the data is read once; targets without rows of their own
    simply never show a current row.  Per row this is a hash probe and a
    small array, all inside generated code.
    """
    adj = F.broadcast(successor_adjustments(overrides))
    joined = rows.join(adj, rows[DATE] == adj["_source"], "left")
    d = rows[DATE]
    current = F.array(F.struct(d.alias("_target"), F.lit(True).alias("_is_current")))
    following = F.array(F.struct(F.date_add(d, 1).alias("_target"), F.lit(False).alias("_is_current")))
    targets = F.when(F.col("_source").isNull(), F.concat(current, following)).otherwise(
        F.concat(
            current,
            F.when(F.col("_blocked").isNull(), following).otherwise(F.array().cast(_TARGETS)),
            F.coalesce(F.col("_extra"), F.array().cast(_TARGETS)),
        )
    )
    return joined.select(*[rows[c] for c in rows.columns], F.inline(targets))


def snapshot_gaps(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Calendar days strictly inside the data's range that have no rows.

    ``bridged`` tells whether an override whose day has rows jumps over the
    gap (its previous_day is before the gap and its day after it).
    """
    dates = observed_dates(rows)
    bounds = dates.agg(F.min(DATE).alias("_lo"), F.max(DATE).alias("_hi"))
    inside = bounds.select(
        F.explode(
            F.when(
                F.datediff("_hi", "_lo") >= 2,
                F.sequence(F.date_add("_lo", 1), F.date_sub("_hi", 1)),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("missing_date")
    )
    missing = inside.join(
        F.broadcast(dates.withColumnRenamed(DATE, "missing_date")), "missing_date", "left_anti"
    )
    used = overrides.join(
        F.broadcast(dates.withColumnRenamed(DATE, "day")), "day", "left_semi"
    )
    bridged = used.select(
        F.explode(
            F.when(
                F.datediff("day", "previous_day") >= 2,
                F.sequence(F.date_add("previous_day", 1), F.date_sub("day", 1)),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("missing_date")
    ).distinct().withColumn("bridged", F.lit(True))
    return missing.join(F.broadcast(bridged), "missing_date", "left").select(
        "missing_date", F.coalesce("bridged", F.lit(False)).alias("bridged")
    )
