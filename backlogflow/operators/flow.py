"""Backlog flow: tickets that arrived ("new") or left ("treated") between snapshots.

Tickets are compared by reference exactly (case and spaces count) and every
NULL reference counts as one and the same ticket.  Grouping treats NULL as a
key of its own, and the joins use null-safe equality, so both agree.

The all-dates flow is computed with one pass and one wide shuffle: each row is
tagged, through a broadcast table of the calendar overrides, with the dates
whose comparison it feeds; a partial (map-side) aggregation then reduces the
rows to one per (date, ticket) before anything crosses the network.  A
placeholder reference holding a large share of all rows therefore never
reaches one task as more than one row per map partition and date.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backlogflow.llm.membership import key_filter, with_possible
from backlogflow.operators.calendar import observed_dates, previous_snapshot_date, tag_comparisons, with_previous_date
from backlogflow.schema import ARRIVAL, DATE, EXCEPTION, TICKET
from backlogflow.session import materialize

FLOW_COLUMNS = (DATE, "treated_count", "new_count", "ticket_count")
# Most slots of the filter that tells rows of changed tickets from others.
MOST_SLOTS = 1 << 28


def ticket_status(rows: DataFrame, overrides: DataFrame, by=(), ticket: str = TICKET, extra=None) -> DataFrame:
    """One row per (``by``..., date, ticket) that takes part in a comparison.

    ``present``: the ticket has a row on the date; ``was_present``: it has a
    row on the date's business predecessor.  Dates are the observed dates.
    ``extra`` maps further column names to conditions, true if any of the
    ticket's rows meets them.
    """
    by, extra = list(by), extra or {}
    tagged = tag_comparisons(rows if extra else rows.select(*by, DATE, ticket), overrides)
    return tagged.groupBy(*by, F.col("_target").alias(DATE), ticket).agg(
        F.bool_or("_is_current").alias("present"),
        F.bool_or(~F.col("_is_current")).alias("was_present"),
        *[F.bool_or(condition).alias(name) for name, condition in extra.items()],
    )


def daily_flow(rows: DataFrame, overrides: DataFrame, shift: bool = True, by=(),
               ticket: str = TICKET) -> DataFrame:
    """Treated, new and open ticket counts for every observed date.

    ``ticket_count``: distinct tickets on d; ``new_count``: those absent on
    pred(d); ``treated_count``: distinct tickets on pred(d) absent on d.  With
    ``by`` columns (a queue, say) the comparison runs inside each group.
    ``shift`` applies :func:`shift_flow` as the daily report shows it.
    """
    by = list(by)
    status = ticket_status(rows, overrides, by=by, ticket=ticket)
    present, was = F.col("present"), F.col("was_present")
    flow = (
        status.groupBy(*by, DATE)
        .agg(
            F.count_if(~present & was).alias("treated_count"),
            F.count_if(present & ~was).alias("new_count"),
            F.count_if(present).alias("ticket_count"),
        )
        .where(F.col("ticket_count") > 0)
    )
    return shift_flow(flow, by=by) if shift else flow


def shift_flow(summary: DataFrame, by=()) -> DataFrame:
    """Move treated and new counts up to the previous observed date.

    With dates ascending, each date takes the next date's treated and new
    counts and keeps its own ticket count; the last date is dropped.  A
    single-date summary is left alone.  The window holds one row per date (per
    ``by`` group), so its lack of a partition key is harmless.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy(DATE)
    whole = Window.partitionBy(*by)
    return (
        summary.select(
            *by,
            DATE,
            F.coalesce(F.lead("treated_count").over(w), F.col("treated_count")).alias("treated_count"),
            F.coalesce(F.lead("new_count").over(w), F.col("new_count")).alias("new_count"),
            "ticket_count",
            F.lead(DATE).over(w).alias("_next"),
            F.count(F.lit(1)).over(whole).alias("_n"),
        )
        .where(F.col("_next").isNotNull() | (F.col("_n") == 1))
        .drop("_next", "_n")
    )


def snapshot_pair(rows: DataFrame, day, previous=None, overrides=None) -> tuple[DataFrame, DataFrame]:
    """Rows of the predecessor snapshot and of day j, duplicates kept.

    ``previous`` defaults to the calendar predecessor of ``day`` under
    ``overrides`` (a DataFrame, a mapping, or None for the defaults); a given
    ``previous`` that breaks the calendar rule is used, with a warning.  On a
    table partitioned by date the two equality filters prune to two
    partitions.
    """
    j = as_date(day)
    rule = previous_snapshot_date(rows.sparkSession, j, overrides)
    p = as_date(previous) if previous is not None else rule
    for message in check_pair(j, p, rule):
        warnings.warn(message, stacklevel=2)
    return pair_rows(rows, j, p)


def pair_rows(rows: DataFrame, day, previous) -> tuple[DataFrame, DataFrame]:
    """Rows dated ``previous`` and rows dated ``day``, with both days already decided."""
    return (
        rows.where(F.col(DATE) == F.lit(as_date(previous))),
        rows.where(F.col(DATE) == F.lit(as_date(day))),
    )


def new_tickets(previous: DataFrame, current: DataFrame, ticket: str = TICKET) -> DataFrame:
    """Rows of ``current`` whose ticket has no row in ``previous`` (null-safe)."""
    known = previous.select(F.col(ticket).alias("_known")).distinct()
    return current.join(known, F.col(ticket).eqNullSafe(F.col("_known")), "left_anti")


def treated_tickets(previous: DataFrame, current: DataFrame, ticket: str = TICKET) -> DataFrame:
    """Rows of ``previous`` whose ticket has no row in ``current``; they keep their date."""
    return new_tickets(current, previous, ticket)


def ticket_changes(rows: DataFrame, day, previous) -> DataFrame:
    """Rows of day j and its predecessor whose ticket is on one of the two only, with ``change``: 'new' or 'treated'.

    One grouping by ticket decides both directions.  A ticket on both days (a
    placeholder reference, say) leaves before the join, which is an inner one
    so that AQE can split a skewed partition.
    """
    changed = ticket_id_diff(rows, day, previous).withColumnRenamed(TICKET, "_ticket")
    pair = rows.where(F.col(DATE).isin(F.lit(day).cast("date"), F.lit(previous).cast("date")))
    return pair.join(changed, F.col(TICKET).eqNullSafe(F.col("_ticket"))).drop("_ticket")


def with_exception_frequency(rows: DataFrame, exception: str = EXCEPTION, by=()) -> DataFrame:
    """Add ``occurrences``: rows of ``rows`` sharing the row's exception (and ``by`` columns), copies included.

    A NULL exception gets a NULL count.  The counts (one row per distinct
    exception) are joined back rather than computed with a window by
    exception, so the dominant exception never lands in a single task; AQE
    broadcasts the counts after measuring them.
    """
    keys = [*by, exception]
    counts = rows.where(F.col(exception).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return rows.join(counts, keys, "left")


def sort_by_frequency(rows: DataFrame) -> DataFrame:
    """Order detail rows by occurrences descending (NULL last), then date, then arrival."""
    return rows.orderBy(
        F.col("occurrences").desc_nulls_last(), F.col(DATE).asc(),
        *[F.col(c).asc() for c in ARRIVAL if c in rows.columns],
    )


def day_summary(rows: DataFrame, day, previous) -> DataFrame:
    """One row for day j: distinct treated, new and open tickets against ``previous``.

    Always exactly one row, zeros when both snapshots are empty.
    """
    j, p = F.lit(day).cast("date"), F.lit(previous).cast("date")
    per_ticket = (
        rows.where(F.col(DATE).isin(j, p))
        .groupBy(TICKET)
        .agg(F.bool_or(F.col(DATE) == j).alias("_cur"), F.bool_or(F.col(DATE) == p).alias("_prev"))
    )
    cur, prev = F.col("_cur"), F.col("_prev")
    return per_ticket.agg(
        F.count_if(prev & ~cur).alias("treated_count"),
        F.count_if(cur & ~prev).alias("new_count"),
        F.count_if(cur).alias("ticket_count"),
    ).select(j.alias(DATE), "treated_count", "new_count", "ticket_count")


def ticket_id_diff(rows: DataFrame, day, previous) -> DataFrame:
    """Distinct tickets present on j but not on its predecessor ('new') and the reverse ('treated')."""
    j, p = F.lit(day).cast("date"), F.lit(previous).cast("date")
    per_ticket = (
        rows.where(F.col(DATE).isin(j, p))
        .groupBy(TICKET)
        .agg(F.bool_or(F.col(DATE) == j).alias("_cur"), F.bool_or(F.col(DATE) == p).alias("_prev"))
    )
    return per_ticket.where(F.col("_cur") != F.col("_prev")).select(
        TICKET, F.when(F.col("_cur"), "new").otherwise("treated").alias("change")
    )


def _exception_presence(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """One row per (date, ticket, exception) on the date or its predecessor.

    ``_on_day``, ``_on_prev``: the ticket carries the exception there;
    ``_present``, ``_was_present``: it has any row there.
    """
    keyed = (
        tag_comparisons(rows.select(DATE, TICKET, EXCEPTION), overrides)
        .groupBy(F.col("_target").alias(DATE), TICKET, EXCEPTION)
        .agg(
            F.bool_or("_is_current").alias("_on_day"),
            F.bool_or(~F.col("_is_current")).alias("_on_prev"),
        )
    )
    per_ticket = Window.partitionBy(DATE, TICKET)
    return keyed.select(
        "*",
        F.bool_or("_on_day").over(per_ticket).alias("_present"),
        F.bool_or("_on_prev").over(per_ticket).alias("_was_present"),
    )


def flow_by_exception(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """New and treated tickets per date, broken down by the exception they carry.

    A new ticket on d counts under every exception of its rows on d; a
    treated ticket counts under every exception of its rows on pred(d).  NULL
    is an exception group of its own.
    """
    flagged = _exception_presence(rows, overrides)
    counts = flagged.groupBy(DATE, EXCEPTION).agg(
        F.count_if(F.col("_on_prev") & ~F.col("_present")).alias("treated_count"),
        F.count_if(F.col("_on_day") & ~F.col("_was_present")).alias("new_count"),
        F.bool_or("_on_day").alias("_has_rows"),
    )
    # Keep dates that have rows of their own; the window runs over the small
    # per-(date, exception) result, never over ticket rows.
    observed = F.bool_or("_has_rows").over(Window.partitionBy(DATE))
    return (
        counts.select("*", observed.alias("_observed"))
        .where(F.col("_observed") & ((F.col("treated_count") > 0) | (F.col("new_count") > 0)))
        .select(DATE, EXCEPTION, "treated_count", "new_count")
    )


def exception_flow_balance(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Open, new, treated and reclassified tickets per date and exception.

    ``moved_in`` and ``moved_out`` are tickets on both dates that carry the
    exception only on d or only on pred(d).  They close the balance:
    ``net_change = new_count - treated_count + moved_in - moved_out``.
    """
    on_day, on_prev, present, was = (F.col(name) for name in ("_on_day", "_on_prev", "_present", "_was_present"))
    counts = _exception_presence(rows, overrides).groupBy(DATE, EXCEPTION).agg(
        F.count_if(on_day).alias("open_count"),
        F.count_if(on_day & ~was).alias("new_count"),
        F.count_if(on_prev & ~present).alias("treated_count"),
        F.count_if(on_day & was & ~on_prev).alias("moved_in"),
        F.count_if(on_prev & present & ~on_day).alias("moved_out"),
        (F.count_if(on_day) - F.count_if(on_prev)).alias("net_change"),
    )
    observed = F.max("open_count").over(Window.partitionBy(DATE)) > 0
    return counts.withColumn("_observed", observed).where("_observed").drop("_observed")


def flow_by_priority(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """The unshifted flow per priority of the tickets' rows, in upper case; NULL is a group of its own.

    New and treated mean without any row on the other date, whatever its
    priority, so a ticket that only changes priority is neither.
    """
    by_priority = rows.select(DATE, TICKET, F.upper("priority").alias(EXCEPTION))
    counts = exception_flow_balance(by_priority, overrides).where("open_count + new_count + treated_count > 0")
    return counts.select(DATE, F.col(EXCEPTION).alias("priority"), "treated_count", "new_count", F.col("open_count").alias("ticket_count"))


def flow_restatements(rows: DataFrame, overrides: DataFrame, due_days: int = 1) -> DataFrame:
    """The flow of every date as first reported beside the flow from all data.

    First reported means from rows loaded at most ``due_days`` days after the
    date, for the date and its predecessor alike; these figures are NULL when
    none of the date's rows had been loaded by then.  Both states of knowledge
    come from one pass and one grouping by date and ticket.
    """
    loaded = rows.select(DATE, TICKET, F.to_date("loaded_at").alias("_loaded"))
    tagged = tag_comparisons(loaded, overrides)
    current, early = F.col("_is_current"), F.col("_loaded") <= F.date_add("_target", due_days)
    status = tagged.groupBy(F.col("_target").alias(DATE), TICKET).agg(
        F.bool_or(current).alias("_on_day"), F.bool_or(~current).alias("_on_prev"),
        F.bool_or(current & early).alias("_first_on_day"), F.bool_or(~current & early).alias("_first_on_prev"),
    )

    def counts(prefix: str, on_day: str, on_prev: str) -> list[Column]:
        day, prev = F.col(on_day), F.col(on_prev)
        return [
            F.count_if(day).alias(f"{prefix}ticket_count"), F.count_if(day & ~prev).alias(f"{prefix}new_count"),
            F.count_if(prev & ~day).alias(f"{prefix}treated_count"),
        ]

    flow = status.groupBy(DATE).agg(*counts("first_", "_first_on_day", "_first_on_prev"), *counts("", "_on_day", "_on_prev"))
    first = [F.when(F.col("first_ticket_count") > 0, F.col(name)).alias(name) for name in ("first_ticket_count", "first_new_count", "first_treated_count")]
    return flow.where("ticket_count > 0").select(DATE, *first, "ticket_count", "new_count", "treated_count")


def changed_tickets(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """New and treated tickets of every observed date: ``report_date``, ``change``, the ticket and the date of the rows that show it."""
    status = ticket_status(rows, overrides).where(F.col("present") != F.col("was_present"))
    status = status.join(F.broadcast(observed_dates(rows)), DATE, "left_semi")
    shown = F.when(F.col("present"), F.col(DATE)).otherwise(F.col("previous_date"))
    return materialize(with_previous_date(status, overrides).select(
        F.col(DATE).alias("report_date"), F.when(F.col("present"), "new").otherwise("treated").alias("change"),
        shown.alias("_shown"), F.col(TICKET).alias("_ticket"),
    ))


def possibly_shown(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows without most of those that show no ticket of :func:`changed_tickets`.

    Most tickets stay from one date to the next.  A filter that is sent to every
    task takes their rows out before any join would shuffle them.
    """
    slots = min(MOST_SLOTS, 1 << max(16, (8 * changed.count()).bit_length()))
    shown = materialize(key_filter(changed, F.xxhash64("_shown", "_ticket"), slots))
    return with_possible(rows, F.xxhash64(DATE, TICKET), shown, "_possible", slots).where("_possible").drop("_possible")


def rows_of_reports(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows that show the tickets of :func:`changed_tickets`, each with the report and change it serves."""
    same = (rows[DATE] == changed["_shown"]) & rows[TICKET].eqNullSafe(changed["_ticket"])
    return rows.join(changed, same).drop("_shown", "_ticket")


def report_rows(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """The new and treated rows of every date's report, with all their columns.

    Adds ``report_date``, ``change`` ('new': rows of the date; 'treated': rows of
    its predecessor) and ``occurrences`` (rows of the same report, change and
    exception; NULL without exception).  A row may serve several reports.

    The changed tickets are found first, each with the date of the rows that
    show it, so that a full row moves once however many reports it serves and
    rows of tickets that stay do not move at all.  The counts are a written table,
    whose known size lets Spark send them to the rows.
    """
    changed = changed_tickets(rows, overrides)
    rows = possibly_shown(rows, changed)
    keys = ["report_date", "change", EXCEPTION]
    named = rows_of_reports(rows.select(DATE, TICKET, EXCEPTION).where(F.col(EXCEPTION).isNotNull()), changed)
    counts = materialize(named.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")))
    return rows_of_reports(rows, changed).join(counts, keys, "left")


def renumbered_tickets(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Treated and new tickets of the same date that agree in ``opened_at`` and ``summary``: one ticket under two references.

    ``spelling_only``: the references differ only by case or surrounding white
    space.  Only rows of changed tickets are compared, by equality.
    """
    known = rows.where(F.col(TICKET).isNotNull())
    same = ["report_date", "opened_at", "summary"]
    details = known.where("opened_at IS NOT NULL AND summary IS NOT NULL").select(DATE, TICKET, "opened_at", "summary")
    found = materialize(rows_of_reports(details, changed_tickets(known, overrides)).select(*same, "change", TICKET).distinct())
    old = found.where("change = 'treated'").select(*same, F.col(TICKET).alias("old_ref"))
    new = found.where("change = 'new'").select(*same, F.col(TICKET).alias("new_ref"))
    spelled = lambda ref: F.lower(F.regexp_replace(ref, r"^\s+|\s+$", ""))
    return old.join(new, same).select(
        F.col("report_date").alias(DATE), "old_ref", "new_ref", (spelled("old_ref") == spelled("new_ref")).alias("spelling_only")
    ).distinct()


def proposed_overrides(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """A predecessor for every date after a gap, with the flow it would give.

    After a gap a date's predecessor has no rows, so every ticket counts as new.
    ``previous_day`` is the latest earlier date with rows; the flow is computed
    under these proposals and only over the dates they compare.
    """
    days = with_previous_date(observed_dates(rows), overrides)
    dates = [(row[0], row[1]) for row in days.orderBy(DATE).collect()]  # one row per calendar day
    known = {day for day, _ in dates}
    gaps = [(day, rule, before) for (day, rule), (before, _) in zip(dates[1:], dates) if rule not in known]
    proposals = rows.sparkSession.createDataFrame(gaps, "day date, current_previous_day date, previous_day date")
    compared = rows.where(F.col(DATE).isin(sorted({day for gap in gaps for day in (gap[0], gap[2])})))
    counts = daily_flow(compared, proposals.select("day", "previous_day"), shift=False)
    return proposals.join(counts, F.col("day") == F.col(DATE)).select(*proposals.columns, "ticket_count", "new_count", "treated_count")


def check_pair(day, previous, rule_previous) -> list[str]:
    """Warnings for a caller-chosen predecessor that differs from the calendar rule."""
    if previous is not None and previous != rule_previous:
        return [
            f"previous day {previous} differs from the calendar predecessor "
            f"{rule_previous} of {day}; using {previous}"
        ]
    return []


def as_date(value) -> dt.date:
    """A ``date`` from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value)[:10])
    except ValueError as exc:
        raise ValueError(f"invalid date {value!r}") from exc


def weekly_flow(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """The unshifted flow rolled up per ISO week (weeks start on Monday).

    ``snapshots``: observed dates in the week; ``treated_count`` and
    ``new_count``: sums of the daily counts; ``open_at_end``: distinct tickets
    on the week's last observed date.  One row per week with rows, built from
    the per-date flow (one row per date).
    """
    daily = daily_flow(rows, overrides, shift=False)
    week = F.date_trunc("week", F.col(DATE)).cast("date")
    return daily.groupBy(week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("treated_count").cast("long").alias("treated_count"),
        F.sum("new_count").cast("long").alias("new_count"),
        F.max_by("ticket_count", DATE).cast("long").alias("open_at_end"),
        F.max(DATE).alias("last_snapshot"),
    )


def exception_backlog(rows: DataFrame) -> DataFrame:
    """Open tickets per date and exception: distinct tickets with a row carrying it.

    NULL references count as one ticket and NULL exceptions are a group of
    their own, so the chart's stacks add up to the backlog when each ticket
    has one exception per day.
    """
    return rows.groupBy(DATE, EXCEPTION, TICKET).agg(F.count(F.lit(1)).alias("_n")).groupBy(
        DATE, EXCEPTION
    ).agg(F.count(F.lit(1)).alias("open_tickets"))
