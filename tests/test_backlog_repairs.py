"""Hand-worked backlogs, made up for the test: ageing, subtotals, renumbered tickets, gaps, missing extracts and lost values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from backlogflow.operators import extracts, flow, snapshots
from backlogflow.operators.calendar import overrides_frame
from backlogflow.schema import SNAPSHOT_ROWS
from backlogflow.sources.tables import dated_rows


def day(number: int) -> dt.date:
    return dt.date(2025, 12, number)


def table(spark, rows):
    """Raw rows from (file day, ticket) and any other columns by name; the Date cell is the file day unless given."""
    full = []
    for line, (on, ticket, given) in enumerate(rows):
        values = {"extract_file": f"{given.pop('queue', 'q')}/backlog_202512{on:02d}.xlsx", "sheet_row": line, "loaded_at": dt.datetime(2025, 12, on, 6),
                  "date_cell": str(day(on)), "ticket_ref": ticket, **given}
        full.append(tuple(values.get(name) for name in SNAPSHOT_ROWS.names))
    return spark.createDataFrame(full, SNAPSHOT_ROWS)


@pytest.fixture(scope="module")
def no_overrides(spark):
    return overrides_frame(spark, {})


def tuples(frame, *columns):
    return sorted((tuple(row) for row in frame.select(*columns).collect()), key=str)


def test_ages_count_each_ticket_once(spark):
    opened = lambda number: {"opened_at": dt.datetime(2025, 12, number, 23)}
    rows = dated_rows(table(spark, [
        (10, "A", opened(1)), (10, "A", opened(4)), (10, "B", opened(8)), (10, "C", opened(11)), (10, "D", {}), (10, None, opened(1)), (11, "D", {}), (12, "B", {}),
    ]))
    assert tuples(snapshots.backlog_ageing(rows), "*") == [
        (day(10), 4, 1, 2, 9, 9), (day(11), 1, 1, None, None, None), (day(12), 1, 0, 4, 4, 4),
    ]


def test_subtotals_count_a_ticket_once(spark):
    rows = dated_rows(table(spark, [
        (1, "A", {"exception": "x", "priority": "p1"}), (1, "A", {"exception": "y", "priority": "P1"}), (1, "B", {"exception": None, "priority": "P1", "queue": "r"}),
    ]))
    cube = snapshots.backlog_cube(rows)
    assert cube.count() == 1 + 2 + 3 + 1 + 3 + 2 + 3 + 3
    assert tuples(cube.where("by_priority AND NOT by_queue AND NOT by_exception"), "priority", "ticket_count") == [("P1", 2)]
    assert tuples(cube.where("by_exception AND NOT by_queue AND NOT by_priority"), "exception", "ticket_count") == sorted([("x", 1), ("y", 1), (None, 1)], key=str)


def test_renumbered_tickets_agree_in_opening_and_summary(spark, no_overrides):
    same = lambda text="Printer": {"opened_at": dt.datetime(2025, 11, 1), "summary": text}
    rows = dated_rows(table(spark, [
        (1, "INC1", same()), (1, "INC2", same("Mail")), (1, "INC3", same("Phone")), (1, "INC4", {}),
        (2, "inc1 ", same()), (2, "INC9", same()), (2, "INC3", same("Phone")), (2, "INC8", same("Phone")), (2, "INC7", {}),
    ]))
    assert tuples(flow.renumbered_tickets(rows, no_overrides), "*") == sorted([(day(2), "INC1", "inc1 ", True), (day(2), "INC1", "INC9", False)], key=str)


def test_gaps_get_a_proposed_predecessor(spark):
    known = overrides_frame(spark, {day(8): day(6)})
    rows = dated_rows(table(spark, [(1, "A", {}), (1, "B", {}), (4, "A", {}), (4, "C", {}), (4, "D", {}), (5, "A", {}), (6, "A", {}), (8, "Z", {})]))
    assert tuples(flow.proposed_overrides(rows, known), "*") == [(day(4), day(3), day(1), 3, 2, 1)]
    assert flow.proposed_overrides(rows.where(F.col("snapshot_date") > F.lit(day(4))), known).isEmpty()


def test_tickets_of_missing_extracts_stay_open(spark, no_overrides):
    other = {"queue": "other"}
    raw = table(spark, [
        (1, "A", {}), (1, "B", {}), (3, "A", {}), (3, "C", {}), (1, "X", dict(other)), (2, "X", dict(other)), (3, "X", dict(other)),
    ])
    assert tuples(extracts.bridged_flow(raw, dated_rows(raw), no_overrides), "*") == [(day(1), 0, 3, 3, 0), (day(2), 1, 0, 2, 1), (day(3), 0, 1, 3, 0)]


def test_lost_dates_and_exceptions_come_back(spark):
    raw = table(spark, [
        (1, "A", {}), (2, "A", {"exception": "x"}), (2, "A", {"exception": "y"}), (4, "A", {"date_cell": "?"}), (5, "A", {"exception": "z"}),
        (1, "INC0000000", {"exception": "x"}), (2, "INC0000000", {}), (2, None, {}), (3, "B", {}),
    ])
    got = snapshots.repaired_history(raw)
    assert tuples(got, "sheet_row", "snapshot_date", "exception", "date_repaired", "exception_repaired") == sorted([
        (0, day(1), "y", False, True), (1, day(2), "x", False, False), (2, day(2), "y", False, False), (3, day(4), "y", True, True), (4, day(5), "z", False, False),
        (5, day(1), "x", False, False), (6, day(2), None, False, False), (7, day(2), None, False, False), (8, day(3), None, False, False),
    ], key=str)


def test_extracts_are_overdue_after_the_following_day(spark):
    at = lambda number, hour=6: dt.datetime(2025, 12, number, hour)
    earliest = spark.createDataFrame([
        ("a", day(1), at(1)), ("a", day(2), at(3, 23)), ("a", day(3), at(5)), ("a", day(9), at(20)),
        ("b", day(1), at(9)), ("b", day(3), at(3)), ("b", day(6), at(6)), ("c", day(6), at(30)),
    ], "queue string, file_day date, first_delivered_at timestamp_ntz")
    always = [("a", day(3), at(5), 1), ("a", day(6), None, None), ("b", day(2), None, None)]
    later = [("b", day(9), None, None), ("c", day(9), None, None)]
    assert tuples(extracts.overdue_extracts(earliest), "*") == sorted(always + later, key=str)
    assert tuples(extracts.overdue_extracts(earliest, today=day(10)), "*") == sorted(always, key=str)
    assert extracts.overdue_extracts(earliest.where("false")).count() == 0
