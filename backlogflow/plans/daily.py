"""Daily analysis: compare a day's snapshot with its business predecessor.

Also the all-dates flow (every observed date against its predecessor), in the
report's shifted form and unshifted, and its per-queue and per-exception
breakdowns.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlogflow.functions.text import queue_of
from backlogflow.operators import calendar, extracts, flow
from backlogflow.operators.flow import as_date
from backlogflow.plans.common import ROW_COLUMNS, overrides, raw_rows, snapshot
from backlogflow.schema import DATE, EXCEPTION, TICKET
from backlogflow.session import materialize, run_folder
from backlogflow.sinks.reports import write_daily_archive, write_daily_report, write_table


def _pair_days(spark, tables_dir, day, previous=None):
    j = as_date(day)
    rule = calendar.previous_snapshot_date(spark, j, overrides(spark, tables_dir))
    p = as_date(previous) if previous is not None else rule
    for message in flow.check_pair(j, p, rule):
        warnings.warn(message, stacklevel=3)
    return j, p


def clean_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows projected to the snapshot schema; rows without a date are dropped.

    Copies stay; ``ticket_id`` is the reference unchanged; the arrival
    position (file, line, load time) is kept for ordering.
    """
    return snapshot(spark, tables_dir).select(
        "extract_file", "sheet_row", "loaded_at", DATE,
        F.col(TICKET).alias("ticket_id"), EXCEPTION,
    )


def snapshot_pair_rows(spark: SparkSession, tables_dir: str, day="2026-02-01",
                       previous=None) -> DataFrame:
    """Rows of day j (side 'current') and of its predecessor (side 'previous')."""
    j, p = _pair_days(spark, tables_dir, day, previous)
    prev, cur = flow.pair_rows(snapshot(spark, tables_dir), j, p)
    cols = [DATE, TICKET, EXCEPTION, "extract_file", "sheet_row", "loaded_at"]
    return prev.select(F.lit("previous").alias("side"), *cols).unionByName(
        cur.select(F.lit("current").alias("side"), *cols)
    )


def _changed_rows(rows: DataFrame, j, p) -> DataFrame:
    """Rows of new and treated tickets with ``change`` and ``occurrences``, the other columns of ``rows`` last."""
    changed = flow.with_exception_frequency(flow.ticket_changes(rows, j, p), by=["change"])
    first = ["change", DATE, TICKET, EXCEPTION, "occurrences"]
    return changed.select(*first, *[name for name in rows.columns if name not in first])


def _detail(spark, tables_dir, day, previous, change: str) -> DataFrame:
    j, p = _pair_days(spark, tables_dir, day, previous)
    rows = snapshot(spark, tables_dir).where(F.col(DATE).isin(F.lit(j), F.lit(p))).select(*ROW_COLUMNS)
    return _changed_rows(materialize(rows), j, p).where(F.col("change") == change).drop("change")


def new_ticket_rows(spark: SparkSession, tables_dir: str, day="2026-01-16",
                    previous=None) -> DataFrame:
    """Rows of day j whose ticket is absent from its predecessor, with exception frequency."""
    return _detail(spark, tables_dir, day, previous, "new")


def treated_ticket_rows(spark: SparkSession, tables_dir: str, day="2025-12-16",
                        previous=None) -> DataFrame:
    """Rows of the predecessor whose ticket is gone on day j, with exception frequency."""
    return _detail(spark, tables_dir, day, previous, "treated")


def ticket_id_diff(spark: SparkSession, tables_dir: str, day="2026-02-01",
                   previous=None) -> DataFrame:
    """Distinct tickets that appeared ('new') or disappeared ('treated') on day j."""
    j, p = _pair_days(spark, tables_dir, day, previous)
    return flow.ticket_id_diff(snapshot(spark, tables_dir), j, p)


def day_summary(spark: SparkSession, tables_dir: str, day="2026-02-01",
                previous=None) -> DataFrame:
    """One row: distinct treated, new and open tickets on day j, unshifted."""
    j, p = _pair_days(spark, tables_dir, day, previous)
    return flow.day_summary(snapshot(spark, tables_dir), j, p)


def daily_flow_unshifted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treated, new and open tickets for every observed date against its predecessor."""
    return flow.daily_flow(snapshot(spark, tables_dir), overrides(spark, tables_dir), shift=False)


def all_dates_flow_report(spark: SparkSession, tables_dir: str, shift: bool = True,
                          out_dir: str | None = None, day_overrides=None) -> DataFrame:
    """The all-dates flow as the daily report shows it (shifted one observed date).

    Writes the table to ``all_dates_flow`` in ``out_dir``, or in a new folder
    for this run, and returns it read back.  ``day_overrides`` (a table or a
    mapping of day to predecessor) replaces the calendar_overrides table.
    """
    known = overrides(spark, tables_dir) if day_overrides is None else calendar.overrides_frame(spark, day_overrides)
    result = flow.daily_flow(snapshot(spark, tables_dir), known, shift=shift)
    out = out_dir or run_folder(spark, "flow-report")
    return spark.read.parquet(write_table(result, f"{out.rstrip('/')}/all_dates_flow"))


def snapshot_predecessors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observed date, its business predecessor, and whether that has rows."""
    return calendar.snapshot_predecessors(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def snapshot_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without a snapshot inside the data's range, and whether an override bridges them."""
    return calendar.snapshot_gaps(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def flow_by_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unshifted flow computed inside each queue's own extracts."""
    rows = snapshot(spark, tables_dir).withColumn("queue", queue_of("extract_file"))
    result = flow.daily_flow(rows, overrides(spark, tables_dir), shift=False, by=["queue"])
    return result.select("queue", *flow.FLOW_COLUMNS)


def flow_by_exception(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and treated tickets per date and exception."""
    return flow.flow_by_exception(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def weekly_backlog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unshifted flow per ISO week: snapshots, new and treated sums, open tickets at week end."""
    return flow.weekly_flow(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def exception_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open tickets per date and exception, for a stacked backlog chart."""
    return flow.exception_backlog(snapshot(spark, tables_dir))


def run_daily_analysis(spark: SparkSession, rows: DataFrame, overrides_df: DataFrame, day,
                       out_dir: str, previous=None, rule_previous=None,
                       fmt: str = "parquet") -> dict[str, DataFrame]:
    """The daily analysis of day j, written as ``analyse_tickets_<j>`` under ``out_dir``.

    ``previous`` overrides the calendar predecessor (with a warning when it
    differs from the rule).  Writes the one-row summary, the new and treated
    rows with all their columns sorted by exception frequency, and the shifted
    all-dates summary (always under the calendar rule).  Fails when both snapshots are empty.
    Returns the written tables, read back.
    """
    j = as_date(day)
    rule = as_date(rule_previous) if rule_previous is not None else \
        calendar.previous_snapshot_date(spark, j, overrides_df)
    p = as_date(previous) if previous is not None else rule
    for message in flow.check_pair(j, p, rule):
        warnings.warn(message, stacklevel=2)
    pair = materialize(rows.where(F.col(DATE).isin(F.lit(j), F.lit(p))))
    if not pair.take(1):
        raise ValueError(f"no rows dated {j} nor {p}: nothing to compare")
    summary = flow.day_summary(pair, j, p)
    changed = materialize(_changed_rows(pair, j, p))
    new, treated = (
        flow.sort_by_frequency(changed.where(F.col("change") == change).drop("change")) for change in ("new", "treated")
    )
    all_dates = flow.daily_flow(rows, overrides_df, shift=True)
    folder = write_daily_report(summary, new, treated, all_dates, out_dir, j, fmt)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "true")
    return {
        "folder": folder,
        "summary": reader.load(f"{folder}/summary"),
        "new": reader.load(f"{folder}/new_tickets"),
        "treated": reader.load(f"{folder}/treated_tickets"),
        "all_dates": reader.load(f"{folder}/all_dates_summary"),
    }


def daily_ticket_analysis(spark: SparkSession, tables_dir: str, day="2025-12-16",
                          previous=None, out_dir: str | None = None) -> DataFrame:
    """Run the daily analysis of day j and return its new and treated rows.

    ``change`` is 'new' or 'treated'; ``occurrences`` counts rows with the
    same change and exception.  The report set is written under ``out_dir``
    (a fresh folder in the shared folder when omitted).
    """
    out = out_dir or run_folder(spark, "daily-analysis")
    result = run_daily_analysis(
        spark, snapshot(spark, tables_dir), overrides(spark, tables_dir), day, out, previous
    )
    cols = [DATE, TICKET, EXCEPTION, "occurrences", "extract_file", "sheet_row", "loaded_at"]
    return result["new"].select(F.lit("new").alias("change"), *cols).unionByName(
        result["treated"].select(F.lit("treated").alias("change"), *cols)
    )


__all__ = [
    "all_dates_flow_report",
    "clean_snapshot_rows",
    "daily_flow_unshifted",
    "daily_ticket_analysis",
    "day_summary",
    "flow_by_exception",
    "flow_by_queue",
    "new_ticket_rows",
    "run_daily_analysis",
    "snapshot_gap_report",
    "snapshot_pair_rows",
    "snapshot_predecessors",
    "ticket_id_diff",
    "treated_ticket_rows",
]


def flow_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each date's flow as first reported, from deliveries on time, beside the flow from all data."""
    return flow.flow_restatements(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def exception_flow_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, new, treated and reclassified tickets per date and exception, with the net change."""
    return flow.exception_flow_balance(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def flow_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unshifted flow per priority of the tickets' rows."""
    return flow.flow_by_priority(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def daily_report_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily report of every observed date: its new and treated rows with all ticket columns.

    All reports are written together, one folder per date (see
    :func:`~backlogflow.sinks.reports.write_daily_archive`), under ``out_dir`` or
    a new folder for this run; the rows are returned as read back.
    """
    rows, known = snapshot(spark, tables_dir).drop("date_cell"), overrides(spark, tables_dir)
    out = out_dir or run_folder(spark, "daily-reports")
    archive = write_daily_archive(flow.report_rows(rows, known), flow.daily_flow(rows, known), out)
    return spark.read.parquet(archive).select(
        "report_date", "change", DATE, TICKET, EXCEPTION, "occurrences", "opened_at", "updated_at", "summary",
        "assignee_group", "priority", "comment", "extract_file", "sheet_row", "loaded_at",
    )


def renumbered_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets counted as treated that are back the same day under another reference."""
    return flow.renumbered_tickets(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def propose_calendar_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A predecessor for each day after a gap, with the flow figures it would give."""
    return flow.proposed_overrides(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def bridged_daily_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily flow in which tickets missing only with their queue's extract count as still open."""
    return extracts.bridged_flow(raw_rows(spark, tables_dir), snapshot(spark, tables_dir), overrides(spark, tables_dir))
