"""Extracts that should be there: every queue exports its backlog on every day that has extracts.

A queue's file for a day is missing when no row of it was delivered although
other queues have one for that day and the queue has files before and after.
The flow then counts the queue's tickets as treated by mistake.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlogflow.functions.text import file_day_of, queue_of
from backlogflow.operators.calendar import with_previous_date
from backlogflow.operators.flow import ticket_status
from backlogflow.schema import DATE, TICKET
from backlogflow.session import materialize


def missing_extracts(raw: DataFrame) -> DataFrame:
    """``queue`` and ``missing_date`` of every file that is missing among the delivered rows ``raw``, and the days of the queue's files around it.

    The expected days of a queue are the days of all files between its first and
    last; what it has is taken off.  Both lists hold one entry per calendar day.
    """
    files = raw.select("extract_file").distinct().select(queue_of("extract_file").alias("queue"), file_day_of("extract_file").alias("_day"))
    own = files.where(F.col("_day").isNotNull()).groupBy("queue").agg(F.collect_set("_day").alias("_own"))
    days = own.select(F.explode("_own").alias("_day")).distinct().agg(F.collect_set("_day").alias("_days"))
    every = F.lit(days.first()[0] or []).cast("array<date>")
    inside = F.filter(every, lambda day: (day > F.array_min("_own")) & (day < F.array_max("_own")))
    return own.select("queue", "_own", F.explode(F.array_except(inside, "_own")).alias("missing_date")).select(
        "queue", "missing_date",
        F.array_max(F.filter("_own", lambda day: day < F.col("missing_date"))).alias("file_before"),
        F.array_min(F.filter("_own", lambda day: day > F.col("missing_date"))).alias("file_after"),
    )


def missing_extract_impact(raw: DataFrame, rows: DataFrame, deliveries: DataFrame, overrides: DataFrame) -> DataFrame:
    """Each missing file with its cause and the tickets that the flow wrongly counts as treated.

    ``cause`` is 'not delivered', 'unreadable' (no delivery could be opened) or
    'no rows'.  ``treated_count``: tickets in the queue's rows of the preceding
    snapshot without a row of any queue on the missing day; ``returned_count``:
    those seen again later.  One grouping by ticket gathers its dates and the
    missing files it may be affected by, each at most one per calendar day and
    queue, so a placeholder reference costs no more than other tickets.
    """
    missing = missing_extracts(raw)
    name = F.concat("queue", F.lit("/backlog_"), F.date_format("missing_date", "yyyyMMdd"), F.lit(".xlsx"))
    opened = deliveries.groupBy("extract_file").agg(F.bool_or(F.col("headers").isNotNull()).alias("_opened"))
    cause = F.when(F.col("_opened").isNull(), "not delivered").when(~F.col("_opened"), "unreadable").otherwise("no rows")
    missing = materialize(missing.withColumn("extract_file", name).join(opened, "extract_file", "left").select("queue", "missing_date", cause.alias("cause")))
    before = with_previous_date(missing.select("queue", F.col("missing_date").alias(DATE)), overrides).select(
        F.col("queue").alias("_queue"), F.col(DATE).alias("_missing"), F.col("previous_date").alias("_before")
    )
    seen = rows.select(DATE, TICKET, queue_of("extract_file").alias("_of")).distinct()
    seen = seen.join(before, (F.col("_of") == F.col("_queue")) & (F.col(DATE) == F.col("_before")), "left")
    gap = F.when(F.col("_missing").isNotNull(), F.struct("_queue", "_missing"))
    tickets = seen.groupBy(TICKET).agg(F.collect_set(DATE).alias("_dates"), F.collect_set(gap).alias("_gaps"))
    affected = tickets.select("_dates", F.inline("_gaps")).where(~F.array_contains("_dates", F.col("_missing")))
    counts = affected.groupBy(F.col("_queue").alias("queue"), F.col("_missing").alias("missing_date")).agg(
        F.count(F.lit(1)).alias("treated_count"), F.count_if(F.array_max("_dates") > F.col("_missing")).alias("returned_count")
    )
    return missing.join(counts, ["queue", "missing_date"], "left").select(
        "queue", "missing_date", "cause", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("treated_count", "returned_count")]
    )


def bridged_flow(raw: DataFrame, rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """The unshifted flow in which tickets of missing extracts count as still open.

    A ticket is open on a date with a row of that date, or if a queue's file for
    the date is missing and the ticket is in the queue's nearest files before and
    after.  ``bridged_count``: open tickets of the second kind only.
    """
    around = materialize(missing_extracts(raw)).select(
        "queue", "missing_date", F.explode(F.array("file_before", "file_after")).alias("_day"), (F.col("_day") > F.col("missing_date")).alias("_after")
    )
    listed = raw.select(queue_of("extract_file").alias("queue"), file_day_of("extract_file").alias("_day"), TICKET).distinct()
    bridged = listed.join(around, ["queue", "_day"]).groupBy("queue", "missing_date", TICKET).agg(
        F.bool_or("_after").alias("_later"), F.bool_or(~F.col("_after")).alias("_earlier")
    ).where("_later AND _earlier").select(F.col("missing_date").alias(DATE), TICKET)
    seen = rows.select(DATE, TICKET, F.lit(True).alias("_seen")).unionByName(bridged.withColumn("_seen", F.lit(False)))
    status = ticket_status(seen, overrides, extra={"_listed": F.col("_is_current") & F.col("_seen")})
    present, was = F.col("present"), F.col("was_present")
    return status.groupBy(DATE).agg(
        F.count_if(~present & was).alias("treated_count"), F.count_if(present & ~was).alias("new_count"),
        F.count_if(present).alias("ticket_count"), F.count_if(present & ~F.col("_listed")).alias("bridged_count"),
    ).where("ticket_count > 0")


def overdue_extracts(earliest: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Extracts that had not arrived by the end of the day after the one they are for.

    ``earliest`` has one row per ``queue`` and ``file_day`` with its
    ``first_delivered_at``.  A queue owes an extract for a day on which another
    queue has one, once it has delivered for an earlier day.  With ``today`` only
    extracts due before that date are listed; without it all are, as if every due
    day had passed.  ``first_delivered_at`` and ``days_overdue`` are null while
    nothing has arrived.

    Each queue is spread over the calendar days since its first extract and
    meets the days that have extracts by equality, so the work grows with the
    expected files.
    """
    days = earliest.groupBy("file_day").agg(F.count("queue").alias("_queues"), F.min("queue").alias("_one"))
    last = F.lit(earliest.agg(F.max("file_day").alias("_last")).first()["_last"]).cast("date")
    owed = earliest.groupBy("queue").agg(F.min("file_day").alias("_first")).where(F.col("_first") < last).select(
        "queue", F.explode(F.sequence(F.date_add("_first", 1), last)).alias("file_day")
    )
    expected = owed.join(days, "file_day").where((F.col("_queues") > 1) | (F.col("_one") != F.col("queue")))
    due = F.date_add("file_day", 1)
    late = F.date_diff(F.to_date("first_delivered_at"), due)
    listed = expected.join(earliest, ["queue", "file_day"], "left").where(F.coalesce(late > 0, F.lit(True)))
    if today is not None:
        listed = listed.where(due < F.lit(today))
    return listed.select("queue", "file_day", "first_delivered_at", late.alias("days_overdue"))
