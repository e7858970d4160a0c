"""Answer the analyses users asked for, all requests of a kind in one Spark job.

Requests are answered together rather than one job each: the distinct
(day, predecessor) pairs or the per-exception counts are computed once and
joined back to every request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backlogflow.operators import categories, snapshots
from backlogflow.plans.common import overrides, snapshot
from backlogflow.schema import DATE, EXCEPTION, TICKET
from backlogflow.session import materialize, run_folder
from backlogflow.sinks.reports import write_selection_reports, write_table
from backlogflow.sources.tables import read_table

ROW_COLUMNS = (DATE, TICKET, EXCEPTION, "extract_file", "sheet_row", "loaded_at")


def requests_of_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Requests whose kind matches ``kind`` ignoring case."""
    return requests.where(F.lower(F.col("kind")) == kind.lower())


def answer_daily_requests(requests: DataFrame, rows: DataFrame, overrides_df: DataFrame) -> DataFrame:
    """One summary row per daily request.

    j is the request's day; its predecessor is the request's previous_day
    when given, else the calendar rule.  Status 'empty' (NULL counts) when j
    is NULL or neither snapshot has rows.  ``overridden`` marks a given
    previous_day that differs from the rule.
    """
    o = overrides_df.select(F.col("day"), F.col("previous_day").alias("_rule_override"))
    req = requests_of_kind(requests, "daily").join(F.broadcast(o), "day", "left")
    rule = F.when(F.col("day").isNotNull(), F.coalesce("_rule_override", F.date_sub("day", 1)))
    req = req.select(
        "request_id",
        "day",
        F.coalesce("previous_day", rule).alias("_p"),
        (F.col("previous_day").isNotNull() & ~F.col("previous_day").eqNullSafe(rule)).alias("overridden"),
    )
    pairs = req.where(F.col("day").isNotNull()).select(F.col("day").alias("_j"), "_p").distinct()
    roles = pairs.select(F.col("_j").alias(DATE), "_j", "_p", F.lit(True).alias("_cur")).unionByName(
        pairs.select(F.col("_p").alias(DATE), "_j", "_p", F.lit(False).alias("_cur"))
    )
    asked = F.broadcast(roles.select(DATE).distinct())  # one row per calendar day
    # A ticket's dates (an entry per calendar day) answer every pair on the spot,
    # so tickets are not repeated for each pair before they are counted.
    seen = rows.select(DATE, TICKET).join(asked, DATE, "left_semi").distinct()
    dates = seen.groupBy(TICKET).agg(F.collect_set(DATE).alias("_dates"))
    tagged = dates.select("_dates", F.explode("_dates").alias(DATE)).join(F.broadcast(roles), DATE)
    current, both = F.col("_cur"), F.array_contains("_dates", F.when(F.col("_cur"), F.col("_p")).otherwise(F.col("_j")))
    counts = tagged.groupBy(F.col("_j").alias("day"), F.col("_p").alias("_p")).agg(
        F.count_if(~current & ~both).alias("treated_count"),
        F.count_if(current & ~both).alias("new_count"),
        F.count_if(current).alias("ticket_count"),
    )
    joined = req.join(counts, ["day", "_p"], "left")
    return joined.select(
        "request_id",
        "day",
        F.col("_p").alias("previous_day"),
        "treated_count",
        "new_count",
        "ticket_count",
        F.when(F.col("ticket_count").isNotNull(), "ok").otherwise("empty").alias("status"),
        "overridden",
    )


def period_inputs(requests: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Period requests with resolved bounds, and rows per exception and date with (``_dedup``) and without keep-last.

    Deduplicated requests use each ticket's last row, chosen before any period
    filter.  Missing bounds are the first or last date of the rows in use.
    """
    rows = rows.select(*ROW_COLUMNS)
    sets = rows.withColumn("_dedup", F.lit(False)).unionByName(
        snapshots.latest_per_ticket(rows, "date").withColumn("_dedup", F.lit(True))
    )
    counts = sets.where(F.col(EXCEPTION).isNotNull()).groupBy("_dedup", EXCEPTION, DATE).agg(
        F.count(F.lit(1)).alias("_n")
    )
    bounds = sets.groupBy("_dedup").agg(F.min(DATE).alias("_first"), F.max(DATE).alias("_last"))
    req = requests_of_kind(requests, "period").withColumn(
        "_dedup", F.coalesce("dedup", F.lit(False))
    )
    req = req.join(F.broadcast(bounds), "_dedup", "left").select(
        "request_id",
        "_dedup",
        "selected",
        F.coalesce("period_start", "_first").alias("period_start"),
        F.coalesce("period_end", "_last").alias("period_end"),
    )
    return req, counts


def answer_period_requests(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of each period request's selected exceptions within its period.

    Deduplicated requests use each ticket's last row (before the period
    filter).  Missing bounds are the first or last date of the rows in use.
    Status 'invalid' (NULL total) when the start follows the end.
    """
    req, counts = period_inputs(requests, rows)
    picks = req.select(
        "request_id", "_dedup", "period_start", "period_end",
        F.explode(F.array_distinct("selected")).alias(EXCEPTION),
    )
    hits = picks.join(counts, ["_dedup", EXCEPTION]).where(
        F.col(DATE).between(F.col("period_start"), F.col("period_end"))
    )
    totals = hits.groupBy("request_id").agg(F.sum("_n").cast("long").alias("_total"))
    invalid = F.col("period_start") > F.col("period_end")
    return req.join(totals, "request_id", "left").select(
        "request_id",
        "period_start",
        "period_end",
        F.when(invalid, F.lit(None).cast("long")).otherwise(F.coalesce("_total", F.lit(0)).cast("long")).alias("total"),
        F.when(invalid, "invalid").otherwise("ok").alias("status"),
    )


def period_selections(req: DataFrame, counts: DataFrame) -> DataFrame:
    """The selection export of every period request: its chosen exceptions by date, zero-filled, with totals.

    Dates are those of the period that carry any exception.  A start after the
    end, an empty choice and exceptions without rows in the period give nothing.
    Counts are computed once for all requests; each request only looks up its
    own exceptions and the list of dates (one entry per calendar day).
    ``req`` and ``counts`` come from :func:`period_inputs`.
    """
    counts = materialize(counts)
    dates = counts.groupBy("_dedup").agg(F.array_sort(F.collect_set(DATE)).alias("_dates"))
    inside = F.filter("_dates", lambda day: day.between(F.col("period_start"), F.col("period_end")))
    picks = req.join(F.broadcast(dates), "_dedup").select(
        "request_id", "_dedup", "period_start", "period_end", inside.alias("_dates"), F.explode(F.array_distinct("selected")).alias(EXCEPTION)
    )
    cells = picks.select("*", F.explode("_dates").alias(DATE)).drop("_dates").join(counts, ["_dedup", EXCEPTION, DATE], "left")
    total = F.sum("_n").over(Window.partitionBy("request_id", EXCEPTION))
    return cells.withColumn("total", total).where("total > 0").select(
        "request_id", "period_start", "period_end", EXCEPTION, DATE, F.coalesce("_n", F.lit(0)).cast("long").alias("occurrences"), "total"
    )


def answer_dashboard_requests(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Trend total of each dashboard request's selected exceptions within its top_n."""
    last = snapshots.latest_per_ticket(rows.select(*ROW_COLUMNS), "date")
    ranked = categories.rank_exceptions(categories.exception_counts(last))
    req = requests_of_kind(requests, "dashboard").select("request_id", "top_n", "selected")
    picks = req.select("request_id", "top_n", F.explode(F.array_distinct("selected")).alias(EXCEPTION))
    hits = picks.join(ranked, EXCEPTION).where(F.col("rank") <= F.col("top_n"))
    totals = hits.groupBy("request_id").agg(F.sum("occurrences").cast("long").alias("_total"))
    return req.join(totals, "request_id", "left").select(
        "request_id", "top_n", F.coalesce("_total", F.lit(0)).cast("long").alias("total")
    )


def run_daily_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of treated, new and open tickets for every daily request."""
    return answer_daily_requests(
        read_table(spark, tables_dir, "analysis_requests"),
        snapshot(spark, tables_dir),
        overrides(spark, tables_dir),
    )


def run_period_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected-exception row totals for every period request."""
    return answer_period_requests(
        read_table(spark, tables_dir, "analysis_requests"), snapshot(spark, tables_dir)
    )


def run_dashboard_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend totals of the selected exceptions for every dashboard request."""
    return answer_dashboard_requests(
        read_table(spark, tables_dir, "analysis_requests"), snapshot(spark, tables_dir)
    )


def export_period_selections(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the selection export of every period request and return all of them in long form.

    Writes under ``out_dir``, or a new folder for this run: ``selections`` (a wide
    report per request), ``selections_long`` (what is returned) and
    ``invalid_requests`` (period requests whose start is after their end).
    """
    requests = read_table(spark, tables_dir, "analysis_requests")
    out = (out_dir or run_folder(spark, "selection-exports")).rstrip("/")
    req, counts = period_inputs(requests, snapshot(spark, tables_dir))
    req = materialize(req)
    cells = spark.read.parquet(write_table(period_selections(req, counts), f"{out}/selections_long"))
    write_selection_reports(cells, out)
    write_table(req.where("period_start > period_end").drop("_dedup"), f"{out}/invalid_requests")
    return cells
