"""Ticket histories: stays in the backlog, returns, ages, exception changes.

A ticket's stay (episode) follows business predecessors: date d continues
from pred(d) when the ticket also has a row on pred(d).  Since two dates can
share a predecessor, stays form trees over the calendar, not just runs of
consecutive days.

Per-ticket work runs on the ticket's distinct dates, which number at most one
per calendar day; the rows behind them are reduced map-side first, so a
placeholder reference carried by millions of rows costs no more than any
other ticket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlogflow.functions.text import queue_of
from backlogflow.operators.calendar import observed_dates, tag_comparisons, with_previous_date
from backlogflow.operators.flow import ticket_status
from backlogflow.schema import ARRIVAL, DATE, EXCEPTION, TICKET
from backlogflow.session import materialize


def presence_roots(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """One row per (ticket, date with a row): ``episode_start`` of the stay it belongs to.

    The ticket's dates, each with its predecessor, are folded in ascending
    order into a map date -> start: a date whose predecessor is already in the
    map inherits that start, any other date starts a stay.  Predecessors are
    always earlier, so one pass suffices.
    """
    days = with_previous_date(rows.select(TICKET, DATE).distinct(), overrides)
    per_ticket = days.groupBy(TICKET).agg(
        F.array_sort(F.collect_list(F.struct(DATE, "previous_date"))).alias("_days")
    )
    empty = F.create_map().cast("map<date,date>")
    starts = F.aggregate(
        "_days",
        empty,
        lambda acc, x: F.map_concat(
            acc,
            F.create_map(
                x[DATE],
                F.coalesce(F.try_element_at(acc, x["previous_date"]), x[DATE]),
            ),
        ),
    )
    return per_ticket.select(TICKET, F.explode(starts).alias(DATE, "episode_start"))


def presence_episodes(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """One row per (ticket, stay start): its latest date and number of distinct dates."""
    return presence_roots(rows, overrides).groupBy(TICKET, "episode_start").agg(
        F.max(DATE).alias("episode_end"),
        F.count(F.lit(1)).alias("dates_present"),
    )


def returning_tickets(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Tickets with at least two separate stays."""
    return (
        presence_episodes(rows, overrides)
        .groupBy(TICKET)
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.min("episode_start").alias("first_seen"),
            F.max("episode_end").alias("last_seen"),
        )
        .where(F.col("episodes") >= 2)
    )


def age_at_treatment(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """For each ticket treated on a date: when its stay began and how long it lasted."""
    status = ticket_status(rows, overrides)
    treated = (
        status.where(~F.col("present") & F.col("was_present"))
        .join(F.broadcast(observed_dates(rows)), DATE, "left_semi")
        .select(TICKET, F.col(DATE).alias("treated_date"))
    )
    roots = presence_roots(rows, overrides).withColumnRenamed(DATE, "last_present")
    left = with_previous_date(treated.withColumnRenamed("treated_date", DATE), overrides).select(
        TICKET, F.col(DATE).alias("treated_date"), F.col("previous_date").alias("last_present")
    )
    joined = left.join(
        roots,
        left[TICKET].eqNullSafe(roots[TICKET]) & (left["last_present"] == roots["last_present"]),
    )
    return joined.select(
        left[TICKET],
        "treated_date",
        left["last_present"],
        "episode_start",
        F.datediff(left["last_present"], F.col("episode_start")).cast("int").alias("age_days"),
    )


def longest_open_tickets(rows: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` non-NULL tickets present on the most dates, ties by reference."""
    per_ticket = (
        rows.where(F.col(TICKET).isNotNull())
        .groupBy(TICKET)
        .agg(
            F.count_distinct(DATE).alias("dates_present"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
        )
    )
    order = [F.col("dates_present").desc(), F.col(TICKET).asc()]
    top = per_ticket.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        TICKET, "dates_present", "first_date", "last_date",
    )


def _pair_with_predecessor(per_day: DataFrame, overrides: DataFrame, value: str) -> DataFrame:
    """Line up a per-(ticket, date) value with the same ticket's value on pred(date).

    Returns ``(snapshot_date, ticket_ref, before, after)`` for tickets present
    on both.  A date feeding two successors is tagged twice through a
    broadcast table of the overrides; the pairing is a grouping, not a join.
    """
    tagged = tag_comparisons(per_day, overrides)
    grouped = tagged.groupBy(F.col("_target").alias(DATE), TICKET).agg(
        F.bool_or("_is_current").alias("_cur"),
        F.bool_or(~F.col("_is_current")).alias("_prev"),
        F.first(F.when(~F.col("_is_current"), F.struct(F.col(value).alias("v"))), True).alias("_before"),
        F.first(F.when(F.col("_is_current"), F.struct(F.col(value).alias("v"))), True).alias("_after"),
    )
    return grouped.where(F.col("_cur") & F.col("_prev")).select(
        DATE, TICKET, F.col("_before.v").alias("before"), F.col("_after.v").alias("after")
    )


def exception_changes(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Tickets on a date and its predecessor whose sets of exceptions differ."""
    per_day = rows.groupBy(DATE, TICKET).agg(
        F.array_sort(F.collect_set(EXCEPTION)).alias("_set")
    )
    paired = _pair_with_predecessor(per_day, overrides, "_set")
    return paired.where(F.col("before") != F.col("after")).select(DATE, TICKET, "before", "after")


def last_exception_per_day(rows: DataFrame) -> DataFrame:
    """Each ticket's exception on each date: that of its last row in arrival order."""
    return rows.groupBy(DATE, TICKET).agg(
        F.max(F.struct(*ARRIVAL, EXCEPTION))[EXCEPTION].alias(EXCEPTION)
    )


def exception_transitions(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Counts of (exception on pred(d), exception on d) over tickets present on both."""
    paired = _pair_with_predecessor(last_exception_per_day(rows), overrides, EXCEPTION)
    return paired.groupBy(
        F.col("before").alias("from_exception"), F.col("after").alias("to_exception")
    ).agg(F.count(F.lit(1)).alias("moves"))


def new_ticket_alerts(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """(date, ticket) pairs where the ticket is new, with its smallest non-NULL exception."""
    status = ticket_status(rows, overrides)
    new = status.where(F.col("present") & ~F.col("was_present")).select(DATE, TICKET)
    smallest = rows.groupBy(DATE, TICKET).agg(F.min(EXCEPTION).alias(EXCEPTION))
    return new.join(
        smallest, (new[DATE] == smallest[DATE]) & new[TICKET].eqNullSafe(smallest[TICKET])
    ).select(new[DATE], new[TICKET], smallest[EXCEPTION])


def queue_transfers(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Tickets that moved from one queue's extract to another's between snapshots.

    A ticket moves from queue a to queue b on date d when all its rows on
    pred(d) are in a's extracts and all its rows on d are in b's, a != b.
    One row per (date, from_queue, to_queue) with the number of tickets.
    """
    per_day = rows.groupBy(DATE, TICKET).agg(
        F.array_sort(F.collect_set(queue_of("extract_file"))).alias("_queues")
    )
    paired = _pair_with_predecessor(per_day, overrides, "_queues")
    moved = paired.where(
        (F.size("before") == 1) & (F.size("after") == 1) & (F.col("before")[0] != F.col("after")[0])
    )
    return moved.groupBy(
        DATE, F.col("before")[0].alias("from_queue"), F.col("after")[0].alias("to_queue")
    ).agg(F.count(F.lit(1)).alias("tickets"))


STATE = (EXCEPTION, "priority", "assignee_group")


def ticket_versions(rows: DataFrame, state=STATE) -> DataFrame:
    """The history of every non-NULL ticket: one row per unbroken run of snapshots with the same ``state``.

    The state on a date is that of the ticket's last row in arrival order.
    Snapshot dates are numbered, and in a run the date's number grows as fast as
    the row's number among the ticket's dates in that state, so their difference
    names the run.  Days without any snapshot have no number and end nothing.
    Every (ticket, date) with rows lies in exactly one version.
    """
    in_order = Window.orderBy(DATE)  # one row per calendar day
    dates = observed_dates(rows).select(
        DATE, F.row_number().over(in_order).alias("_number"), F.lead(DATE).over(in_order).isNull().alias("_latest")
    )
    last = rows.where(F.col(TICKET).isNotNull()).groupBy(DATE, TICKET).agg(F.max(F.struct(*ARRIVAL, *state)).alias("_last"))
    daily = last.select(DATE, TICKET, *[F.col(f"_last.{name}").alias(name) for name in state]).join(F.broadcast(dates), DATE)
    among = F.row_number().over(Window.partitionBy(TICKET, *state).orderBy("_number"))
    return daily.withColumn("_run", F.col("_number") - among).groupBy(TICKET, *state, "_run").agg(
        F.min(DATE).alias("valid_from"), F.max(DATE).alias("valid_to"), F.count(F.lit(1)).alias("snapshots"), F.bool_or("_latest").alias("is_current"),
    ).select(TICKET, "valid_from", "valid_to", *state, "snapshots", "is_current")


def survival_by_exception(rows: DataFrame) -> DataFrame:
    """Kaplan-Meier survival of tickets in the backlog per exception of their last row.

    A ticket's age is the days from its first to its last date; it is treated
    unless that is the last date of all, in which case it counts as still open
    at its age.  Tickets first seen on the first date of all are left out, since
    their start is unknown.  One row per exception (NULL is a group of its own)
    and age at which a ticket was treated: ``at_risk`` tickets reached that age.
    """
    tickets = rows.where(F.col(TICKET).isNotNull())
    last = F.max(F.struct(DATE, *ARRIVAL, EXCEPTION))
    spans = materialize(tickets.groupBy(TICKET).agg(F.min(DATE).alias("_first"), last.alias("_last")).select("_first", F.col(f"_last.{DATE}").alias("_end"), f"_last.{EXCEPTION}"))
    start, end = spans.agg(F.min("_first"), F.max("_end")).first()
    by_age = spans.where(F.col("_first") > F.lit(start)).groupBy(EXCEPTION, F.datediff("_end", "_first").alias("age_days")).agg(
        F.count(F.lit(1)).alias("_tickets"), F.count_if(F.col("_end") < F.lit(end)).alias("treated")
    )
    older = Window.partitionBy(EXCEPTION).orderBy(F.col("age_days").desc())
    younger = Window.partitionBy(EXCEPTION).orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = by_age.select("*", F.sum("_tickets").over(older).alias("at_risk")).where("treated > 0")
    survival = F.product(1 - F.col("treated") / F.col("at_risk")).over(younger)
    return at_risk.select(EXCEPTION, "age_days", "at_risk", "treated", survival.alias("survival"))
