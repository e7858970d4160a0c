"""Approximate summaries for very large histories: sketches instead of exact sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlogflow.operators.categories import exception_counts
from backlogflow.schema import DATE, TICKET


def approx_daily_ticket_counts(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL tickets per date.

    Each date keeps a fixed-size register array instead of its set of
    tickets, so memory does not grow with the backlog.  ``rsd`` is the
    relative standard deviation (0.01 keeps a 5% bound at five sigma).
    """
    return rows.groupBy(DATE).agg(
        F.approx_count_distinct(TICKET, rsd).cast("double").alias("approx_ticket_count")
    )


def frequent_exceptions(rows: DataFrame, support: float = 0.005) -> DataFrame:
    """Exceptions holding at least ``support`` of the dated rows with an exception.

    Counting uses Spark's map-side combine, so each map task ships one
    counter per distinct exception and the shuffle is independent of the row
    count; the support filter keeps the answer small for a dashboard.  The
    total is a window over the per-exception counts (one row per exception).
    """
    counts = exception_counts(rows, "_n")
    total = F.sum("_n").over(Window.partitionBy())
    return counts.select("*", total.alias("_total")).where(
        F.col("_n") >= F.lit(support) * F.col("_total")
    ).select("exception", F.col("_n").cast("double").alias("approx_occurrences"))


def approx_quantiles(values: DataFrame, column: str, probabilities=(0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """One row of approximate quantiles (Greenwald-Khanna summary, mergeable per task)."""
    q = F.percentile_approx(F.col(column), list(probabilities), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return values.agg(q.alias("_q")).select(
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )
