"""Exception categories: counts, rankings, trends, date matrices and series.

Exceptions are compared as exact text (case, spaces, accents and Unicode form
count).  Rankings order counts descending and break ties by exception text
ascending, which in Spark's binary string order is code-point order.

Free text may hold very many distinct exceptions, so full rankings are sorted by
ranges (:func:`~backlogflow.operators.ranking.number_rows`); windows without a
partition key only number a top-N.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlogflow.functions.dates import date_label
from backlogflow.functions.text import short_label
from backlogflow.operators.flow import as_date
from backlogflow.operators.ranking import number_rows
from backlogflow.operators.snapshots import filter_exceptions
from backlogflow.schema import DATE, EXCEPTION
from backlogflow.session import materialize

TOP_N = 10


def exception_counts(rows: DataFrame, name: str = "occurrences") -> DataFrame:
    """Rows per non-NULL exception, copies included."""
    return (
        rows.where(F.col(EXCEPTION).isNotNull())
        .groupBy(EXCEPTION)
        .agg(F.count(F.lit(1)).alias(name))
    )


def _rank_order(value: str):
    return [F.col(value).desc(), F.col(EXCEPTION).asc()]


def rank_exceptions(counts: DataFrame, value: str = "occurrences", name: str = "rank") -> DataFrame:
    """Number every exception by ``value`` descending, then text ascending (1-based)."""
    return number_rows(counts, _rank_order(value), name)


def top_counts(counts: DataFrame, n: int = TOP_N, value: str = "occurrences") -> DataFrame:
    """The ``n`` largest counts with their rank; fewer when fewer exceptions exist."""
    top = counts.orderBy(*_rank_order(value)).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order(value))).cast("int"))


def top_exceptions(last_rows: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` exceptions among tickets' last rows, with short label and pie share.

    ``share`` is a fraction of the top-``n`` total (the pie has no "other"
    slice).
    """
    top = top_counts(exception_counts(last_rows), n)
    return top.select(
        "rank",
        EXCEPTION,
        "occurrences",
        short_label(EXCEPTION).alias("label"),
        (F.col("occurrences") / F.sum("occurrences").over(Window.partitionBy())).alias("share"),
    )


def restrict_to_top_exceptions(rows: DataFrame, top: DataFrame) -> DataFrame:
    """Rows whose full exception text is one of ``top`` (at most N rows, broadcast)."""
    return rows.join(F.broadcast(top.select(EXCEPTION)), EXCEPTION, "left_semi")


def top_exception_trend(last_rows: DataFrame, n: int = TOP_N) -> DataFrame:
    """Tickets per last-seen date and short label for the top ``n``; equal labels merge.

    Sparse: no zero rows.
    """
    top = top_counts(exception_counts(last_rows), n)
    return (
        restrict_to_top_exceptions(last_rows, top)
        .where(F.col(DATE).isNotNull())
        .groupBy(DATE, short_label(EXCEPTION).alias("label"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def selection_total(series: DataFrame, values: Sequence[str], column: str = "label",
                    value: str = "occurrences") -> DataFrame:
    """One row: the sum of ``value`` over rows whose ``column`` is selected; 0 when none."""
    picked = filter_exceptions(series, values, column)
    return picked.agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("total"))


def distinct_labels(series: DataFrame, column: str = "label", order: str = "label",
                    value: str = "occurrences") -> DataFrame:
    """Distinct values of ``column`` with their 1-based ``position``.

    ``order="label"`` numbers them in ascending code-point order (the trend's
    picker); ``order="total"`` by the sum of ``value`` descending, then text
    (the period's single-exception picker), with that sum as ``total``.
    """
    present = series.where(F.col(column).isNotNull())
    if order == "label":
        return number_rows(present.select(column).distinct(), [F.col(column).asc()], "position")
    if order == "total":
        totals = present.groupBy(column).agg(F.sum(value).cast("long").alias("total"))
        return number_rows(totals, [F.col("total").desc(), F.col(column).asc()], "position")
    raise ValueError(f"unknown order {order!r}")


def exception_day_counts(rows: DataFrame) -> DataFrame:
    """Rows per (non-NULL exception, date): at most one row per exception and calendar day."""
    return (
        rows.where(F.col(EXCEPTION).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(EXCEPTION, DATE)
        .agg(F.count(F.lit(1)).alias("_n"))
    )


_LONG_SCHEMA = f"{EXCEPTION} string, {DATE} date, occurrences bigint, total bigint, rank int"


def pivot_counts(counts: DataFrame, dates: Sequence) -> DataFrame:
    """Dense (exception, date) grid of per-day counts over ``dates``, with totals and rank.

    Each exception row (one per exception) is expanded over the literal list
    of dates and left-joined to its per-day counts, so the zero-filled grid
    needs neither a cross join nor a wide pivot.  ``total`` is the sum over the
    grid's dates.
    """
    dates = [as_date(d) for d in dates]
    if not dates:
        return counts.sparkSession.createDataFrame([], _LONG_SCHEMA)
    counts = counts.where(F.col(DATE).isin(dates))
    totals = counts.groupBy(EXCEPTION).agg(F.sum("_n").cast("long").alias("total"))
    ranked = rank_exceptions(totals, "total")
    grid = ranked.select(
        EXCEPTION, "total", "rank", F.explode(F.array(*[F.lit(d) for d in dates])).alias(DATE)
    )
    return grid.join(counts, [EXCEPTION, DATE], "left").select(
        EXCEPTION,
        DATE,
        F.coalesce("_n", F.lit(0)).cast("long").alias("occurrences"),
        "total",
        "rank",
    )


def exception_pivot_long(rows: DataFrame, dates: Sequence | None = None) -> DataFrame:
    """Exception-by-date row counts, zero-filled, with totals and rank.

    One row per (non-NULL exception, date in ``dates``); ``dates`` defaults to
    the dates carrying any exception.  The per-day counts are computed once
    and checkpointed (they are bounded by exceptions x calendar days), then
    both the date list and the grid read them instead of the rows.
    """
    counts = materialize(exception_day_counts(rows))
    if dates is None:
        dates = sorted(r[0] for r in counts.select(DATE).distinct().collect())
    return pivot_counts(counts, dates)


def pivot_date_headers(rows: DataFrame) -> DataFrame:
    """Header per pivot date: ``dd-MM``, or ISO when another date has the same ``dd-MM``."""
    dates = (
        rows.where(F.col(EXCEPTION).isNotNull() & F.col(DATE).isNotNull())
        .select(DATE).distinct()
        .select(DATE, date_label(DATE, "short").alias("short"), date_label(DATE, "iso").alias("iso"))
    )
    same = Window.partitionBy("short")
    return dates.select(
        "*",
        F.when(F.count(F.lit(1)).over(same) == 1, F.col("short")).otherwise(F.col("iso")).alias("header"),
    )


def exception_pivot_wide(long: DataFrame) -> DataFrame:
    """The report shape of a long pivot: one row per exception, one column per date, total.

    Column names are ``dd-MM`` unless two dates share one, then ISO.  Rows are
    ordered by total descending, then exception.
    """
    dates = sorted(
        r[0] for r in long.select(DATE).distinct().collect()
    )
    short = [d.strftime("%d-%m") for d in dates]
    use_short = len(set(short)) == len(short)
    names = short if use_short else [d.isoformat() for d in dates]
    pivot = long.groupBy(EXCEPTION, "total").pivot(DATE, dates).agg(F.first("occurrences"))
    cols = [F.col(f"`{d.isoformat()}`").alias(n) for d, n in zip(dates, names)]
    return pivot.orderBy(*_rank_order("total")).select(EXCEPTION, *cols, "total")


def exception_daily_series(rows: DataFrame, exception: str, start, end) -> DataFrame:
    """One exception's row count for every calendar day of the period, 0 on days without it."""
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"period start {s} is after its end {e}")
    spark = rows.sparkSession
    days = (e - s).days + 1
    calendar = spark.range(days).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(DATE))
    counts = (
        rows.where((F.col(EXCEPTION) == F.lit(exception)) & F.col(DATE).between(F.lit(s), F.lit(e)))
        .groupBy(DATE)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return calendar.join(counts, DATE, "left").select(
        DATE, F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences")
    )


def top_period_exceptions(period_rows: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` exceptions with most rows in the period: rank, exception, total."""
    top = top_counts(exception_counts(period_rows, "total"), n, "total")
    return top.select("rank", EXCEPTION, "total")


def disambiguate_labels(top: DataFrame, rank: str = "rank") -> DataFrame:
    """Add ``name``: the short label, numbered ' (k)' in rank order when labels collide."""
    labelled = top.withColumn("_short", short_label(EXCEPTION))
    same = Window.partitionBy("_short")
    k = F.row_number().over(same.orderBy(rank))
    return labelled.select(
        *top.columns,
        F.when(F.count(F.lit(1)).over(same) == 1, F.col("_short"))
        .otherwise(F.concat(F.col("_short"), F.lit(" ("), k.cast("string"), F.lit(")")))
        .alias("name"),
    )


def top_period_series(period_rows: DataFrame, n: int = TOP_N) -> DataFrame:
    """Daily counts of the period's top ``n`` under unique legend names.

    Covers every period date carrying any non-NULL exception, zero-filled.
    """
    counts = materialize(exception_day_counts(period_rows))
    dates = sorted(r[0] for r in counts.select(DATE).distinct().collect())
    totals = counts.groupBy(EXCEPTION).agg(F.sum("_n").alias("total"))
    top = disambiguate_labels(top_counts(totals, n, "total"))
    long = pivot_counts(restrict_to_top_exceptions(counts, top), dates)
    return long.join(F.broadcast(top.select(EXCEPTION, "name")), EXCEPTION).select(
        "name", EXCEPTION, DATE, "occurrences"
    )


def period_exception_list(period_rows: DataFrame) -> DataFrame:
    """Exceptions present in the period with their total, positioned by total then text."""
    counts = exception_counts(period_rows, "total")
    return rank_exceptions(counts, "total", "position")


def exception_short_labels(raw: DataFrame) -> DataFrame:
    """Every distinct exception with its short label, its length, and how many share the label."""
    distinct = raw.select(EXCEPTION).where(F.col(EXCEPTION).isNotNull()).distinct()
    return distinct.select(
        EXCEPTION,
        short_label(EXCEPTION).alias("label"),
        F.length(EXCEPTION).cast("int").alias("length"),
    ).withColumn("shared", F.count(F.lit(1)).over(Window.partitionBy("label")))


def surge_scores(rows: DataFrame, days: int = 14) -> DataFrame:
    """Each exception's rows per snapshot date, scored against its own ``days`` preceding snapshots.

    One row per non-NULL exception and snapshot date with at least ``days``
    earlier ones, zeros included.  ``baseline`` is the mean of the preceding
    counts and ``score`` the distance from it in (population) standard
    deviations, of which less than 1 counts as 1.  Both come from whole sums, so
    equal counts have no deviation at all.
    """
    counts = materialize(rows.groupBy(EXCEPTION, DATE).agg(F.count(F.lit(1)).alias("_n")))
    dates = sorted(row[0] for row in counts.select(DATE).distinct().collect())
    known = counts.where(F.col(EXCEPTION).isNotNull())
    if len(dates) <= days:
        return known.select(EXCEPTION, DATE, F.col("_n").alias("occurrences"), F.lit(0.0).alias("baseline"), F.lit(0.0).alias("score")).where("false")
    grid = known.select(EXCEPTION).distinct().select(EXCEPTION, F.explode(F.array(*map(F.lit, dates))).alias(DATE))
    series = grid.join(known, [EXCEPTION, DATE], "left").select(EXCEPTION, DATE, F.coalesce("_n", F.lit(0)).cast("long").alias("occurrences"))
    before = Window.partitionBy(EXCEPTION).orderBy(DATE).rowsBetween(-days, -1)
    total, squares = F.sum("occurrences").over(before), F.sum(F.col("occurrences") * F.col("occurrences")).over(before)
    moving = series.select("*", (total / days).alias("baseline"), (F.sqrt(days * squares - total * total) / days).alias("_spread"))
    score = (F.col("occurrences") - F.col("baseline")) / F.greatest("_spread", F.lit(1.0))
    return moving.where(F.col(DATE) >= F.lit(dates[days])).select(EXCEPTION, DATE, "occurrences", "baseline", score.alias("score"))
