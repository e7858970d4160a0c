"""Golden tests on small hand-built snapshots with worked-out expected values."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import warnings

import pytest
from pyspark.sql import functions as F

from backlogflow.operators import categories, flow, snapshots
from backlogflow.operators.calendar import overrides_frame
from backlogflow.plans import daily, period
from backlogflow.sources.tables import dated_rows

D = dt.date
SCHEMA = "sheet_row int, date_cell string, ticket_ref string, exception string"

# made up for the test: a small backlog with an override, a gap, a duplicate row,
# a changed exception, a returning ticket and a missing exception
CORE = [
    (1, "2025-12-12", "T1", "Timeout"), (2, "2025-12-12", "T2", "Auth"), (3, "2025-12-12", "T3", "Timeout"),
    (4, "2025-12-13", "T2", "Auth"), (5, "2025-12-13", "T3", "Timeout"), (6, "2025-12-13", "T4", "Disk"),
    (7, "2025-12-13", "T4", "Disk"), (8, "2025-12-16", "T3", "Auth"), (9, "2025-12-16", "T5", "Timeout"),
    (10, "2025-12-16", "T6", "Timeout"), (11, "2025-12-16", "T7", None), (12, "2025-12-16", "T1", "Disk"),
    (13, "2025-12-17", "T5", "Timeout"), (14, "2025-12-19", "T5", "Timeout"), (15, "2025-12-19", "T8", "Auth"),
]


def frame(spark, rows):
    raw = spark.createDataFrame(rows, SCHEMA).select(
        F.lit("q/backlog.xlsx").alias("extract_file"), "sheet_row",
        F.lit(dt.datetime(2026, 3, 1)).cast("timestamp_ntz").alias("loaded_at"),
        "date_cell", "ticket_ref", "exception",
    )
    return raw


def dated(spark, rows):
    return dated_rows(frame(spark, rows))


def triples(df):
    return [(r["snapshot_date"], r["treated_count"], r["new_count"], r["ticket_count"])
            for r in df.orderBy("snapshot_date").collect()]


@pytest.fixture(scope="module")
def core(spark):
    return dated(spark, CORE).cache()


@pytest.fixture(scope="module")
def cal(spark):
    return overrides_frame(spark)


def test_core_flow_unshifted_and_shifted(core, cal):
    assert triples(flow.daily_flow(core, cal, shift=False)) == [
        (D(2025, 12, 12), 0, 3, 3), (D(2025, 12, 13), 1, 1, 3), (D(2025, 12, 16), 2, 4, 5),
        (D(2025, 12, 17), 4, 0, 1), (D(2025, 12, 19), 0, 2, 2),
    ]
    assert triples(flow.daily_flow(core, cal)) == [
        (D(2025, 12, 12), 1, 1, 3), (D(2025, 12, 13), 2, 4, 3), (D(2025, 12, 16), 4, 0, 5),
        (D(2025, 12, 17), 0, 2, 1),
    ]


def test_core_day_analysis(core):
    j, p = D(2025, 12, 16), D(2025, 12, 13)
    assert triples(flow.day_summary(core, j, p)) == [(j, 2, 4, 5)]
    prev, cur = flow.snapshot_pair(core, j, p)
    new = flow.sort_by_frequency(flow.with_exception_frequency(flow.new_tickets(prev, cur)))
    assert [(r["ticket_ref"], r["exception"], r["occurrences"]) for r in new.collect()] == [
        ("T5", "Timeout", 2), ("T6", "Timeout", 2), ("T1", "Disk", 1), ("T7", None, None)]
    treated = flow.sort_by_frequency(flow.with_exception_frequency(flow.treated_tickets(prev, cur)))
    assert [(r["ticket_ref"], r["exception"], r["occurrences"]) for r in treated.collect()] == [
        ("T4", "Disk", 2), ("T4", "Disk", 2), ("T2", "Auth", 1)]
    diff = {(r[0], r[1]) for r in flow.ticket_id_diff(core, j, p).collect()}
    assert diff == {("T5", "new"), ("T6", "new"), ("T7", "new"), ("T1", "new"), ("T4", "treated"),
                    ("T2", "treated")}


def test_core_dashboard(core):
    counts = [r["ticket_count"] for r in snapshots.daily_ticket_counts(core).orderBy("snapshot_date").collect()]
    assert counts == [3, 3, 5, 1, 2]
    last = snapshots.latest_per_ticket(core)
    assert sorted(r["sheet_row"] for r in last.collect()) == [4, 7, 8, 10, 11, 12, 14, 15]
    top = [(r["exception"], r["occurrences"], round(r["share"], 6))
           for r in categories.top_exceptions(last).orderBy("rank").collect()]
    assert top == [("Auth", 3, round(3 / 7, 6)), ("Disk", 2, round(2 / 7, 6)), ("Timeout", 2, round(2 / 7, 6))]
    trend = sorted((r[0].day, r[1], r[2]) for r in categories.top_exception_trend(last).collect())
    assert trend == [(13, "Auth", 1), (13, "Disk", 1), (16, "Auth", 1), (16, "Disk", 1), (16, "Timeout", 1),
                     (19, "Auth", 1), (19, "Timeout", 1)]
    total = categories.selection_total(categories.top_exception_trend(last), ["Auth", "Disk"])
    assert total.first()["total"] == 5


def test_core_period(core):
    long = categories.exception_pivot_long(core)
    grid = {(r["exception"], r["snapshot_date"].day): r["occurrences"] for r in long.collect()}
    assert [grid[("Timeout", d)] for d in (12, 13, 16, 17, 19)] == [2, 1, 2, 1, 1]
    assert [grid[("Auth", d)] for d in (12, 13, 16, 17, 19)] == [1, 1, 1, 0, 1]
    assert [grid[("Disk", d)] for d in (12, 13, 16, 17, 19)] == [0, 2, 1, 0, 0]
    ranks = {r["exception"]: (r["total"], r["rank"]) for r in long.collect()}
    assert ranks == {"Timeout": (7, 1), "Auth": (4, 2), "Disk": (3, 3)}
    dedup = categories.exception_pivot_long(period.prepared_rows(core, dedup=True))
    grid = {(r["exception"], r["snapshot_date"].day): r["occurrences"] for r in dedup.collect()}
    assert sorted({d for _, d in grid}) == [13, 16, 19]
    assert [grid[("Auth", d)] for d in (13, 16, 19)] == [1, 1, 1]
    assert [grid[("Disk", d)] for d in (13, 16, 19)] == [1, 1, 0]
    assert [grid[("Timeout", d)] for d in (13, 16, 19)] == [0, 1, 1]
    early = period.prepared_rows(core, D(2025, 12, 12), D(2025, 12, 13), dedup=True)
    assert sorted(r["sheet_row"] for r in early.collect()) == [4, 7]
    stats = snapshots.duplicate_stats(core).first()
    assert (stats["distinct_tickets"], stats["duplicate_rows"]) == (8, 7)
    series = categories.exception_daily_series(core, "Timeout", "2025-12-12", "2025-12-19")
    assert [r["occurrences"] for r in series.orderBy("snapshot_date").collect()] == [2, 1, 0, 0, 2, 1, 0, 1]
    top_series = categories.top_period_series(core)
    assert categories.selection_total(top_series, ["Auth", "Disk"], "name").first()["total"] == 7


def test_two_dates_share_a_predecessor(spark, cal):
    rows = dated(spark, [(1, "2026-01-29", "A", "X"), (2, "2026-01-29", "B", "X"), (3, "2026-01-30", "A", "X"),
                         (4, "2026-02-01", "A", "X"), (5, "2026-02-01", "B", "X"), (6, "2026-02-01", "C", "X")])
    assert triples(flow.daily_flow(rows, cal, shift=False)) == [
        (D(2026, 1, 29), 0, 2, 2), (D(2026, 1, 30), 1, 0, 1), (D(2026, 2, 1), 0, 1, 3)]


DIRTY = [(1, "2026-01-02 00:00:00", "T1", "X"), (2, "2026-01-01 00:00:00", "T1", "Y"),
         (3, "2026-01-01 00:00:00", None, "X"), (4, "2026-01-01 00:00:00", None, "X"),
         (5, "not a date", "T2", "Z"), (6, "2026-01-02 15:30:00", "T3", "X")]


def test_dirty_input(spark, cal):
    rows = dated(spark, DIRTY)
    assert sorted(r["sheet_row"] for r in rows.collect()) == [1, 2, 3, 4, 6]
    assert triples(flow.daily_flow(rows, cal, shift=False)) == [
        (D(2026, 1, 1), 0, 2, 2), (D(2026, 1, 2), 1, 1, 2)]
    counts = [r["ticket_count"] for r in snapshots.daily_ticket_counts(rows).orderBy("snapshot_date").collect()]
    assert counts == [1, 2]
    stats = snapshots.duplicate_stats(rows).first()
    assert (stats["distinct_tickets"], stats["duplicate_rows"]) == (3, 2)
    top = categories.top_exceptions(snapshots.latest_per_ticket(rows))
    assert [(r["exception"], r["occurrences"]) for r in top.collect()] == [("X", 3)]
    from backlogflow.sources.tables import snapshot_rows_with_date
    everything = snapshot_rows_with_date(frame(spark, DIRTY))
    by_arrival = categories.top_exceptions(snapshots.latest_per_ticket(everything, "arrival"))
    assert [(r["exception"], r["occurrences"]) for r in by_arrival.orderBy("rank").collect()] == [
        ("X", 2), ("Y", 1), ("Z", 1)]


@pytest.mark.parametrize("letter", ["x", "é", "😀"])
def test_label_collisions(spark, letter):
    p = letter * 60
    rows = dated(spark, [(i + 1, "2026-01-05", f"T{i}", e) for i, e in enumerate(
        [p + "A", p + "A", p + "A", p + "B", p + "B", p])])
    last = snapshots.latest_per_ticket(rows)
    trend = sorted((r["label"], r["occurrences"]) for r in categories.top_exception_trend(last).collect())
    assert trend == sorted([(p + "...", 5), (p, 1)])
    series = sorted((r["name"], r["occurrences"]) for r in categories.top_period_series(rows).collect())
    assert series == sorted([(p + "... (1)", 3), (p + "... (2)", 2), (p, 1)])


def test_ties_break_by_text(spark):
    rows = dated(spark, [(i, "2026-01-05", f"T{i}", f"E{i:02d}") for i in range(1, 13)])
    last = snapshots.latest_per_ticket(rows)
    assert [r["exception"] for r in categories.top_exceptions(last).orderBy("rank").collect()] == [
        f"E{i:02d}" for i in range(1, 11)]
    assert [r["exception"] for r in categories.top_period_exceptions(rows).orderBy("rank").collect()] == [
        f"E{i:02d}" for i in range(1, 11)]


def test_repeated_day_month_headers_use_iso(spark):
    rows = dated(spark, [(1, "2025-02-01", "T1", "X"), (2, "2026-02-01", "T1", "X")])
    headers = {r["snapshot_date"]: r["header"] for r in categories.pivot_date_headers(rows).collect()}
    assert headers == {D(2025, 2, 1): "2025-02-01", D(2026, 2, 1): "2026-02-01"}
    wide = categories.exception_pivot_wide(categories.exception_pivot_long(rows))
    assert wide.columns == ["exception", "2025-02-01", "2026-02-01", "total"]


def test_degenerate_inputs(spark, cal, core):
    empty = dated(spark, [])
    assert flow.daily_flow(empty, cal).count() == 0
    assert triples(flow.daily_flow(dated(spark, CORE[:3]), cal)) == [(D(2025, 12, 12), 0, 3, 3)]
    assert triples(flow.day_summary(core, D(2025, 12, 18), D(2025, 12, 17))) == [(D(2025, 12, 18), 1, 0, 0)]
    out = tempfile.mkdtemp(prefix="daily-")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        result = daily.run_daily_analysis(spark, core, cal, "2025-12-16", out, previous="2025-12-12")
    assert any("differs from the calendar predecessor" in str(w.message) for w in caught)
    assert triples(result["summary"]) == [(D(2025, 12, 16), 1, 3, 5)]
    assert os.path.isdir(os.path.join(out, "analyse_tickets_2025-12-16", "new_tickets"))
    with pytest.raises(ValueError, match="nothing to compare"):
        daily.run_daily_analysis(spark, core, cal, "2025-12-25", out)
    only_date = spark.createDataFrame([(D(2026, 1, 1),)], "Date date")
    with pytest.raises(ValueError, match="ticket_ref, exception"):
        snapshots.select_snapshot_columns(only_date, {"Date": "snapshot_date"})
    with pytest.raises(ValueError, match="after its end"):
        snapshots.filter_period(core, "2025-12-19", "2025-12-12")
    nothing = snapshots.filter_exceptions(core, [])
    assert nothing.count() == 0 and nothing.columns == core.columns
    export = tempfile.mkdtemp(prefix="export-")
    chosen = period.run_selection_export(spark, core, export, "2025-12-12", "2025-12-19", [])
    assert chosen.count() == 0 and os.listdir(export) == []


def test_pair_defaults_to_the_calendar_and_warns_on_other_days(core):
    prev, cur = flow.snapshot_pair(core, "2025-12-16")
    assert {r["snapshot_date"] for r in prev.collect()} == {D(2025, 12, 13)}
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        prev, _ = flow.snapshot_pair(core, "2025-12-16", "2025-12-12")
    assert caught and {r["snapshot_date"] for r in prev.collect()} == {D(2025, 12, 12)}


def test_label_lists_by_text_and_by_total(core):
    counts = categories.exception_counts(core)
    by_text = [r["exception"] for r in categories.distinct_labels(counts, "exception").orderBy("position").collect()]
    assert by_text == ["Auth", "Disk", "Timeout"]
    by_total = categories.distinct_labels(counts, "exception", order="total").orderBy("position").collect()
    assert [(r["exception"], r["total"]) for r in by_total] == [("Timeout", 7), ("Auth", 4), ("Disk", 3)]
