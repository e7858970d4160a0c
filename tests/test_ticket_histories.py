"""Hand-worked backlogs for versions, survival, restatements, missing extracts, balances and surges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from backlogflow.operators import categories, extracts, flow, history
from backlogflow.operators.calendar import overrides_frame
from backlogflow.plans.common import overrides, snapshot
from backlogflow.schema import EXTRACT_FILES, SNAPSHOT_ROWS
from backlogflow.sources.tables import dated_rows


def day(number: int) -> dt.date:
    return dt.date(2025, 12, number)


def table(spark, rows):
    """Raw rows made up for the test from (day, ticket, exception, priority, queue, file day, days until loading)."""
    full = []
    for line, row in enumerate(rows):
        on, ticket, exception, priority, queue, file_day, late = (*row, *("P1", "q", None, 0)[len(row) - 3 :])
        named = file_day or on
        loaded = dt.datetime(2025, 12, named, 6) + dt.timedelta(days=late)
        full.append((f"{queue}/backlog_202512{named:02d}.xlsx", line, loaded, str(day(on)), ticket, exception, None, None, None, "team", priority, None))
    return spark.createDataFrame(full, SNAPSHOT_ROWS)


@pytest.fixture(scope="module")
def no_overrides(spark):
    return overrides_frame(spark, {})


def tuples(frame, *columns):
    return sorted((tuple(row) for row in frame.select(*columns).collect()), key=str)


def test_versions_end_with_a_change_an_absence_or_the_data(spark):
    rows = dated_rows(table(spark, [
        (1, "A", "x"), (2, "A", "x"), (4, "A", "x"),  # no snapshot on the 3rd: one version
        (5, "A", "y"), (6, "A", "x"), (6, "A", "y"),  # the day's last row counts
        (1, "B", None), (2, "B", None), (5, "B", None), (4, None, "x"), (2, "A", "x"),
    ]))
    assert tuples(history.ticket_versions(rows), "ticket_ref", "valid_from", "valid_to", "exception", "snapshots", "is_current") == sorted([
        ("A", day(1), day(4), "x", 3, False), ("A", day(5), day(6), "y", 2, True),
        ("B", day(1), day(2), None, 2, False), ("B", day(5), day(5), None, 1, False),
    ], key=str)


def test_every_ticket_day_lies_in_one_version(spark, tables_root):
    rows = snapshot(spark, f"{tables_root}/odd")
    versions = history.ticket_versions(rows)
    days = rows.where("ticket_ref IS NOT NULL").select("ticket_ref", "snapshot_date").distinct()
    inside = days.join(versions, "ticket_ref").where("snapshot_date BETWEEN valid_from AND valid_to")
    assert inside.count() == days.count() == versions.agg(F.sum("snapshots")).first()[0]


def test_survival_counts_open_tickets_as_at_risk(spark):
    spans = {"old": (1, 3), "A": (2, 3), "B": (2, 4), "C": (2, 4), "D": (3, 9), "E": (5, 9)}  # first and last day; the 9th is the last
    rows = [(on, ticket, "x") for ticket, ends in spans.items() for on in ends] + [(9, "F", "y"), (3, "G", None), (4, None, "x")]
    got = tuples(history.survival_by_exception(dated_rows(table(spark, rows))), "exception", "age_days", "at_risk", "treated", "survival")
    assert got == sorted([("x", 1, 5, 1, 0.8), ("x", 2, 4, 2, 0.8 * 0.5), (None, 0, 1, 1, 0.0)], key=str)


def test_restatements_show_late_deliveries(spark, no_overrides):
    rows = dated_rows(table(spark, [
        (1, "A", "x"), (1, "B", "x"), (2, "A", "x"), (2, "C", "x", "P1", "late", 2, 3), (2, "C", "x", "P1", "late", 2, 3),
        (3, "C", "x", "P1", "q", 3, 1), (4, "C", "x", "P1", "q", 4, 2),
    ]))
    assert tuples(flow.flow_restatements(rows, no_overrides), "*") == [
        (day(1), 2, 2, 0, 2, 2, 0), (day(2), 1, 0, 1, 2, 1, 1), (day(3), 1, 1, 1, 1, 0, 1), (day(4), None, None, None, 1, 0, 0),
    ]


def test_missing_extracts_and_their_tickets(spark, no_overrides):
    raw = table(spark, [
        *[(on, "A", "x", "P1", "north") for on in (1, 2, 3, 4, 5)],
        (1, "B", "x", "P1", "south"), (1, "C", "x", "P1", "south"), (1, "D", "x", "P1", "south"), (1, "D", "x", "P1", "south"),
        (2, "C", "x", "P1", "north"),  # on another queue's list: not treated
        (4, "B", "x", "P1", "south"), (2, "E", "x", "P1", "east"), (3, "E", "x", "P1", "east"),
    ])
    delivered = spark.createDataFrame([
        ("south/backlog_20251202.xlsx", "south", day(2), dt.datetime(2025, 12, 2), 1, "c", None, None),
        ("south/backlog_20251203.xlsx", "south", day(3), dt.datetime(2025, 12, 3), 1, "c", None, None),
        ("south/backlog_20251203.xlsx", "south", day(3), dt.datetime(2025, 12, 4), 1, "c", ["s"], ["Date"]),
    ], EXTRACT_FILES)
    impact = extracts.missing_extract_impact(raw, dated_rows(raw), delivered, no_overrides)
    assert tuples(impact, "*") == [("south", day(2), "unreadable", 2, 1), ("south", day(3), "no rows", 0, 0)]
    assert tuples(extracts.missing_extract_impact(raw, dated_rows(raw), delivered.where("false"), no_overrides), "cause") == [("not delivered",)] * 2


def test_balance_closes_with_reclassified_tickets(spark, no_overrides):
    rows = dated_rows(table(spark, [
        (1, "A", "x"), (1, "B", "x"), (1, "C", "y"), (1, "D", "y"), (2, "A", "x"), (2, "B", "y"), (2, "C", "y"), (2, "C", None), (2, "E", "x"),
    ]))
    got = flow.exception_flow_balance(rows, no_overrides).where(F.col("snapshot_date") == F.lit(day(2)))
    assert tuples(got.drop("snapshot_date"), "*") == sorted([("x", 2, 1, 0, 0, 1, 0), ("y", 2, 0, 1, 1, 0, 0), (None, 1, 0, 0, 1, 0, 1)], key=str)


def test_balance_law_holds(spark, tables_root):
    tables = f"{tables_root}/odd"
    balance = flow.exception_flow_balance(snapshot(spark, tables), overrides(spark, tables))
    assert balance.where("net_change <> new_count - treated_count + moved_in - moved_out").isEmpty()


def test_priorities_ignore_case_and_changes(spark, no_overrides):
    rows = dated_rows(table(spark, [(1, "A", "x", "P1"), (1, "B", "x", "p2"), (2, "A", "x", "P2"), (2, "C", "x", "p2"), (2, "C", "x", None)]))
    got = flow.flow_by_priority(rows, no_overrides).where(F.col("snapshot_date") == F.lit(day(2)))
    assert tuples(got, "priority", "treated_count", "new_count", "ticket_count") == sorted([("P2", 1, 1, 2), (None, 0, 1, 1)], key=str)


def test_surges_are_scored_against_the_preceding_snapshots(spark):
    rows = [(on, f"T{n}", "steady") for on in range(1, 5) for n in range(2)] + [(4, f"S{n}", "sudden") for n in range(5)] + [(2, "W", "sudden")] * 3 + [(5, "N", None)]
    got = tuples(categories.surge_scores(dated_rows(table(spark, rows)), days=3), "*")
    spread = 2 ** 0.5  # of the counts 0, 3, 0
    assert [row[:4] for row in got] == [("steady", day(4), 2, 2.0), ("steady", day(5), 0, 2.0), ("sudden", day(4), 5, 1.0), ("sudden", day(5), 0, 8 / 3)]
    assert [row[4] for row in got] == pytest.approx([0.0, -2.0, 4 / spread, -8 / 3 / (38 / 9) ** 0.5])
    assert categories.surge_scores(dated_rows(table(spark, rows)), days=5).isEmpty()
