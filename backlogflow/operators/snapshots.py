"""Row-level operators on snapshot rows: projection, filters, keep-last, counts.

A snapshot row has ``snapshot_date``, ``ticket_ref``, ``exception`` and its
arrival position ``(loaded_at, extract_file, sheet_row)``; other columns are
carried along unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlogflow.functions.dates import parse_date_cell, to_snapshot_date
from backlogflow.functions.text import file_day_of, queue_of, ticket_key
from backlogflow.operators.flow import as_date
from backlogflow.schema import ARRIVAL, DATE, EXCEPTION, TICKET

# Columns the snapshot schema requires, in the order a missing one is reported.
REQUIRED = (DATE, TICKET, EXCEPTION)


def select_snapshot_columns(df: DataFrame, mapping: Mapping[str, str] | None = None,
                            keep_extra: bool = True, date_formats=()) -> DataFrame:
    """Rename source columns to the snapshot schema, check and type the required ones.

    ``mapping`` maps source column names to snapshot names.  All missing
    required columns are reported together, in date, ticket, exception order.
    The date becomes a calendar date (:func:`to_snapshot_date`, trying
    ``date_formats`` for text) and the ticket reference text
    (:func:`ticket_key`).  ``keep_extra=False`` keeps only the snapshot
    columns and any arrival columns.
    """
    mapping = dict(mapping or {})
    names = [mapping.get(c, c) for c in df.columns]
    missing = [c for c in REQUIRED if c not in names]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    types = dict(zip(names, (f.dataType for f in df.schema.fields)))
    cols = []
    for source, name in zip(df.columns, names):
        c = F.col(f"`{source}`")
        if name == DATE:
            c = to_snapshot_date(c, types[name], date_formats)
        elif name == TICKET:
            c = ticket_key(c, types[name])
        cols.append(c.alias(name))
    out = df.select(*cols)
    if not keep_extra:
        out = out.select(*REQUIRED, *[c for c in ARRIVAL if c in names])
    return out


def drop_undated(rows: DataFrame) -> DataFrame:
    """Rows whose ``snapshot_date`` is not NULL."""
    return rows.where(F.col(DATE).isNotNull())


def filter_period(rows: DataFrame, start=None, end=None) -> DataFrame:
    """Rows dated within the inclusive period; a start after the end is an error.

    A missing bound leaves that side open.  The comparison is on the date
    column, so on a table partitioned by date it prunes partitions.
    """
    s = as_date(start) if start is not None else None
    e = as_date(end) if end is not None else None
    if s is not None and e is not None and s > e:
        raise ValueError(f"period start {s} is after its end {e}")
    cond = F.col(DATE).isNotNull()
    if s is not None:
        cond = cond & (F.col(DATE) >= F.lit(s))
    if e is not None:
        cond = cond & (F.col(DATE) <= F.lit(e))
    return rows.where(cond)


def filter_exceptions(rows: DataFrame, values: Sequence[str], column: str = EXCEPTION) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly; none for an empty list."""
    values = list(values or [])
    if not values:
        return rows.where(F.lit(False))
    return rows.where(F.col(column).isin(values))


def latest_per_ticket(rows: DataFrame, order: str = "date") -> DataFrame:
    """Each ticket's last row, kept whole even when its exception is NULL.

    ``order="date"``: latest date, then latest arrival.  ``order="arrival"``:
    latest arrival whatever the date (undated rows take part).  The last row
    is the maximum of a struct led by the ordering columns, an aggregation
    that Spark combines map-side, so a ticket with millions of rows costs one
    row per map partition in the shuffle, unlike a window by ticket.
    """
    if order == "date":
        keys = [DATE, *ARRIVAL]
    elif order == "arrival":
        keys = list(ARRIVAL)
    else:
        raise ValueError(f"unknown order {order!r}")
    rest = [c for c in rows.columns if c not in keys and c != TICKET]
    last = rows.groupBy(TICKET).agg(F.max(F.struct(*keys, *rest)).alias("_last"))
    return last.select(TICKET, *[F.col(f"_last.{c}").alias(c) for c in rows.columns if c != TICKET])


def sort_rows(rows: DataFrame, by: str = DATE, limit: int | None = None) -> DataFrame:
    """Rows ascending by ``by`` (NULL last) then arrival, optionally the first ``limit``.

    With a limit Spark keeps a bounded top-k per partition
    (TakeOrderedAndProject), never a global sort.
    """
    order = [F.col(by).asc_nulls_last(), *[F.col(c).asc() for c in ARRIVAL if c != by]]
    out = rows.orderBy(*order)
    return out.limit(limit) if limit is not None else out


def preview(rows: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` dated rows in date then arrival order, numbered from 1."""
    first = sort_rows(rows, DATE, n)
    w = Window.orderBy(F.col(DATE).asc_nulls_last(), *[F.col(c).asc() for c in ARRIVAL])
    return first.select(F.row_number().over(w).cast("int").alias("position"), *first.columns)


def daily_ticket_counts(rows: DataFrame, by=()) -> DataFrame:
    """Distinct non-NULL ticket references per date (per ``by`` group); NULL refs are not counted."""
    return rows.groupBy(*by, DATE).agg(F.count_distinct(TICKET).alias("ticket_count"))


def date_bounds(rows: DataFrame) -> DataFrame:
    """One row: first and last date (both NULL without dated rows)."""
    return rows.agg(F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"))


def duplicate_stats(rows: DataFrame) -> DataFrame:
    """Distinct tickets (NULL counting once) and rows that keep-last would remove."""
    per_ticket = rows.groupBy(TICKET).agg(F.count(F.lit(1)).alias("_n"))
    return per_ticket.agg(
        F.count(F.lit(1)).alias("distinct_tickets"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("_rows"),
    ).select("distinct_tickets", (F.col("_rows") - F.col("distinct_tickets")).alias("duplicate_rows"))


def backlog_ageing(rows: DataFrame) -> DataFrame:
    """How old the open tickets of every date are.

    A ticket opened on the date of the earliest ``opened_at`` among all its rows;
    ``unknown_count`` tickets have none.  ``median_age``, ``p90_age`` and
    ``oldest_age`` are ages in days: the smallest that half and nine tenths of the
    tickets don't exceed, and the greatest.  One grouping by ticket gathers its
    dates (one entry per calendar day); ages are then counted per date, and the
    quantiles are read off these counts.
    """
    tickets = rows.where(F.col(TICKET).isNotNull()).groupBy(TICKET).agg(F.collect_set(DATE).alias("_dates"), F.min("opened_at").alias("_opened"))
    aged = tickets.select("_opened", F.explode("_dates").alias(DATE))
    counts = aged.groupBy(DATE, F.datediff(DATE, F.to_date("_opened")).alias("_age")).agg(F.count(F.lit(1)).alias("_n"))
    known = Window.partitionBy(DATE, F.col("_age").isNull())
    reached = F.sum("_n").over(known.orderBy("_age")) / F.sum("_n").over(known)
    age = F.col("_age")
    return counts.withColumn("_reached", reached).groupBy(DATE).agg(
        F.sum("_n").cast("long").alias("ticket_count"),
        F.coalesce(F.sum(F.when(age.isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("unknown_count"),
        F.min(F.when(F.col("_reached") >= 0.5, age)).alias("median_age"),
        F.min(F.when(F.col("_reached") >= 0.9, age)).alias("p90_age"),
        F.max(age).alias("oldest_age"),
    )


CUBE = ("queue", EXCEPTION, "priority")


def backlog_cube(rows: DataFrame) -> DataFrame:
    """Distinct open tickets per date for every combination of queue, exception and priority, with all subtotals.

    ``by_<column>`` tells whether a column takes part; others are NULL.  The rows
    are gathered once by date and ticket.  Most tickets are in one part a day and
    count once in each subtotal; the subtotals of the others are made distinct
    where their rows already are.
    """
    named = rows.where(F.col(TICKET).isNotNull()).select(
        DATE, TICKET, queue_of("extract_file").alias("queue"), EXCEPTION, F.upper("priority").alias("priority")
    )
    tickets = named.repartition(DATE, TICKET).groupBy(DATE, TICKET).agg(F.collect_set(F.struct(*CUBE)).alias("_parts"))
    subsets = [[bool(number >> place & 1) for place in range(len(CUBE))] for number in range(8)]

    def totals(chosen: DataFrame) -> DataFrame:
        """The ``chosen`` tickets once per part and subset of the columns."""
        parts = chosen.select(DATE, TICKET, F.inline("_parts"))
        return parts.select(DATE, TICKET, F.inline(F.array(*[
            F.struct(
                *[F.lit(used).alias(f"by_{name}") for name, used in zip(CUBE, subset)],
                *[(F.col(name) if used else F.lit(None).cast("string")).alias(name) for name, used in zip(CUBE, subset)],
            )
            for subset in subsets
        ])))

    several = totals(tickets.where(F.size("_parts") > 1)).distinct()
    every = totals(tickets.where(F.size("_parts") == 1)).unionByName(several)
    return every.groupBy(DATE, *[f"by_{name}" for name in CUBE], *CUBE).agg(F.count(F.lit(1)).alias("ticket_count"))


# Stands for unknown references, so its rows do not belong to one ticket.
UNKNOWN_TICKET = "INC0000000"


def repaired_history(raw: DataFrame) -> DataFrame:
    """All delivered rows with lost dates and exceptions filled in where the data tells them.

    A row without a readable date takes the day in its workbook's name.  A NULL
    exception is taken from the same ticket's latest snapshot up to the row's date
    that has one, else from its earliest later one; within a date the last row in
    arrival order counts.  Missing and placeholder references stay as they are.
    Only rows that lack an exception are joined, to one short list per ticket
    (an entry per calendar day).
    """
    found = parse_date_cell("date_cell")
    rows = raw.select(*ARRIVAL, TICKET, F.coalesce(found, file_day_of("extract_file")).alias(DATE), EXCEPTION, (found.isNull() & file_day_of("extract_file").isNotNull()).alias("date_repaired"))
    real = F.col(TICKET).isNotNull() & (F.col(TICKET) != UNKNOWN_TICKET)
    lost = F.col(EXCEPTION).isNull() & F.coalesce(real, F.lit(False))
    daily = rows.where(real & F.col(EXCEPTION).isNotNull() & F.col(DATE).isNotNull()).groupBy(TICKET, DATE).agg(F.max(F.struct(*ARRIVAL, EXCEPTION))[EXCEPTION].alias("_text"))
    donors = daily.groupBy(TICKET).agg(F.collect_list(F.struct(DATE, "_text")).alias("_known"))
    earlier = F.array_max(F.filter("_known", lambda x: x[DATE] <= F.col(DATE)))["_text"]
    later = F.array_min(F.filter("_known", lambda x: x[DATE] > F.col(DATE)))["_text"]
    filled = rows.where(lost).join(donors, TICKET, "left").withColumn(EXCEPTION, F.coalesce(earlier, later)).drop("_known")
    columns = ["extract_file", "sheet_row", "loaded_at", TICKET, DATE, EXCEPTION, "date_repaired"]
    return rows.where(~lost).select(*columns, F.lit(False).alias("exception_repaired")).unionByName(
        filled.select(*columns, F.col(EXCEPTION).isNotNull().alias("exception_repaired"))
    )
