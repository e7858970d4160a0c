"""Property tests: the flow against brute-force sets on generated snapshots."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from backlogflow.operators import categories, flow, snapshots
from backlogflow.operators.calendar import overrides_frame

BASE = dt.date(2026, 1, 1)
TICKETS = st.sampled_from(["A", "B", "C", "a", "A ", None])
EXCEPTIONS = st.sampled_from(["X", "Y", "x", None])
ROWS = st.lists(st.tuples(st.integers(0, 9), TICKETS, EXCEPTIONS), min_size=0, max_size=40)
OVERRIDES = st.dictionaries(st.integers(2, 9), st.integers(0, 8), max_size=3)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [(i, BASE + dt.timedelta(days=d), t, e) for i, (d, t, e) in enumerate(rows)]
    return spark.createDataFrame(
        data, "sheet_row int, snapshot_date date, ticket_ref string, exception string"
    ).select(
        "snapshot_date", "ticket_ref", "exception", F.lit("f").alias("extract_file"), "sheet_row",
        F.lit(dt.datetime(2026, 3, 1)).cast("timestamp_ntz").alias("loaded_at"),
    )


def _pred(day, overrides):
    return overrides.get(day, day - dt.timedelta(days=1))


def _brute_force(rows, overrides):
    days = {}
    for d, t, _ in rows:
        days.setdefault(BASE + dt.timedelta(days=d), set()).add(t)
    out = {}
    for day, current in days.items():
        before = days.get(_pred(day, overrides), set())
        out[day] = (len(before - current), len(current - before), len(current))
    return out


@SLOW
@given(rows=ROWS, raw_overrides=OVERRIDES)
def test_flow_matches_brute_force(spark, rows, raw_overrides):
    overrides = {
        BASE + dt.timedelta(days=k): BASE + dt.timedelta(days=min(v, k - 1)) for k, v in raw_overrides.items()
    }
    df = _frame(spark, rows)
    cal = overrides_frame(spark, overrides)
    got = {r[0]: (r[1], r[2], r[3]) for r in flow.daily_flow(df, cal, shift=False).collect()}
    assert got == _brute_force(rows, overrides)
    again = {r[0]: (r[1], r[2], r[3]) for r in flow.daily_flow(df.repartition(3), cal, shift=False).collect()}
    assert again == got
    for day, (treated, new, total) in got.items():
        previous = got.get(_pred(day, overrides), (0, 0, 0))[2]
        assert total == previous - treated + new


@SLOW
@given(rows=ROWS)
def test_row_operators_agree_with_counts(spark, rows):
    df = _frame(spark, rows)
    cal = overrides_frame(spark, {})
    if rows:
        day = BASE + dt.timedelta(days=rows[0][0])
        prev = day - dt.timedelta(days=1)
        before, current = flow.snapshot_pair(df, day, prev)
        summary = flow.day_summary(df, day, prev).first()
        new_ids = flow.new_tickets(before, current).select("ticket_ref").distinct().count()
        gone_ids = flow.treated_tickets(before, current).select("ticket_ref").distinct().count()
        assert (summary["new_count"], summary["treated_count"]) == (new_ids, gone_ids)
    last = snapshots.latest_per_ticket(df)
    assert Counter(map(tuple, snapshots.latest_per_ticket(last).collect())) == Counter(map(tuple, last.collect()))
    pivot = categories.exception_pivot_long(df)
    with_exception = sum(1 for _, _, e in rows if e is not None)
    totals = {r["exception"]: r["total"] for r in pivot.collect()}
    assert sum(totals.values()) == with_exception
    assert sum(r["occurrences"] for r in pivot.collect()) == with_exception
    series = categories.exception_daily_series(df, "X", BASE, BASE + dt.timedelta(days=9))
    assert series.count() == 10
    assert sum(r["occurrences"] for r in series.collect()) == sum(1 for _, _, e in rows if e == "X")
    assert cal.count() == 0


def _brute_force_roots(rows, overrides):
    dates = {}
    for d, t, _ in rows:
        dates.setdefault(t, set()).add(BASE + dt.timedelta(days=d))
    roots = {}
    for t, ds in dates.items():
        for d in ds:
            r = d
            while _pred(r, overrides) in ds:
                r = _pred(r, overrides)
            roots[(t, d)] = r
    return roots


@SLOW
@given(rows=ROWS, raw_overrides=OVERRIDES)
def test_stay_starts_match_a_backward_walk(spark, rows, raw_overrides):
    from backlogflow.operators.history import presence_roots

    overrides = {
        BASE + dt.timedelta(days=k): BASE + dt.timedelta(days=min(v, k - 1)) for k, v in raw_overrides.items()
    }
    got = {(r[0], r[1]): r[2] for r in presence_roots(_frame(spark, rows), overrides_frame(spark, overrides)).collect()}
    assert got == _brute_force_roots(rows, overrides)
