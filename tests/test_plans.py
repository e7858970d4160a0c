"""Physical plans: one pass over the source, no Python in the hot path, no cross
joins, keep-last without windows, and pruning on a date-partitioned table."""

from __future__ import annotations

import re
import tempfile

from backlogflow.operators import categories, flow, quality, snapshots
from backlogflow.plans import daily, dashboard, history, period, requests
from backlogflow.plans.common import overrides, raw_rows, snapshot


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flow_reads_the_source_once_with_pruned_columns(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    plan = plan_of(daily.daily_flow_unshifted(spark, tables))
    scans = re.findall(r"FileScan parquet [^\n]*snapshot_rows[^\n]*", plan)
    assert len(scans) == 1
    assert "ReadSchema: struct<date_cell:string,ticket_ref:string>" in scans[0]
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_keep_last_is_an_aggregation(spark, tables_root):
    plan = plan_of(dashboard.latest_per_ticket(spark, f"{tables_root}/sf0.001"))
    assert "Window" not in plan
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan


def test_no_cross_joins_in_jobs(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    jobs = [
        daily.flow_by_exception(spark, tables),
        period.exception_pivot_long(spark, tables),
        period.top_period_series(spark, tables),
        requests.run_daily_requests(spark, tables),
        requests.run_period_requests(spark, tables),
        history.ticket_age_at_treatment(spark, tables),
        history.exception_changes(spark, tables),
        daily.snapshot_gap_report(spark, tables),
    ]
    for df in jobs:
        plan = final_plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_windows_over_ticket_rows_are_partitioned(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    rows, cal = snapshot(spark, tables), overrides(spark, tables)
    plan = final_plan(flow.flow_by_exception(rows, cal))
    windows = re.findall(r"windowspecdefinition\(([^,]*)", plan)
    assert windows and all(re.fullmatch(r"snapshot_date#\d+", first) for first in windows), windows


def test_daily_report_keeps_every_ticket_column(spark, tables_root, tmp_path):
    tables = f"{tables_root}/sf0.001"
    rows = snapshot(spark, tables)
    report = daily.run_daily_analysis(spark, rows, overrides(spark, tables), "2026-01-16", str(tmp_path))
    for name in ("new", "treated"):
        assert set(report[name].columns) == {*rows.columns, "occurrences"}


def test_ticket_changes_match_the_two_anti_joins(spark, tables_root):
    rows = snapshot(spark, f"{tables_root}/odd").select("snapshot_date", "ticket_ref", "exception", "extract_file", "sheet_row")
    previous, current = flow.snapshot_pair(rows, "2026-01-15", "2026-01-14")
    changes = flow.ticket_changes(rows, "2026-01-15", "2026-01-14")
    for change, expected in (("new", flow.new_tickets(previous, current)), ("treated", flow.treated_tickets(previous, current))):
        found = changes.where(changes.change == change).drop("change")
        assert found.count() == expected.count()
        assert found.exceptAll(expected).isEmpty()


def test_partitioned_table_prunes_dates(spark, tables_root):
    rows = snapshot(spark, f"{tables_root}/sf0.001").select(
        "snapshot_date", "ticket_ref", "exception", "extract_file", "sheet_row", "loaded_at"
    )
    path = tempfile.mkdtemp(prefix="by-date-") + "/table"
    rows.write.partitionBy("snapshot_date").parquet(path)
    table = spark.read.parquet(path)
    pair = plan_of(snapshots.filter_period(table, "2026-01-01", "2026-01-31"))
    assert "PartitionFilters: [isnotnull(snapshot_date" in pair
    prev, cur = flow.snapshot_pair(table, "2026-01-16", "2026-01-15")
    assert "PartitionFilters" in plan_of(flow.new_tickets(prev, cur))
    assert categories.exception_counts(table).count() > 0


def test_cube_does_not_multiply_rows_before_they_are_shuffled(spark, tables_root):
    plan = plan_of(snapshots.backlog_cube(snapshot(spark, f"{tables_root}/sf0.001")))
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert "Expand" not in plan
    assert all("ticket_ref" not in keys or re.fullmatch(r"snapshot_date#\d+, ticket_ref#\d+, \d+", keys) for keys in shuffles), shuffles


def test_requests_do_not_repeat_tickets_for_every_pair_of_days(spark, tables_root):
    plan = plan_of(requests.run_daily_requests(spark, f"{tables_root}/sf0.001"))
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any("ticket_ref" in keys for keys in shuffles)
    assert not any("ticket_ref" in keys and "_j" in keys for keys in shuffles), shuffles


def test_column_profile_groups_one_column_at_a_time(spark, tables_root):
    raw = raw_rows(spark, f"{tables_root}/sf0.001")
    plan = plan_of(quality.column_profile(raw))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert sorted(scans) == sorted(f"{name}:{kind}" for name, kind in raw.dtypes)
    empty = quality.column_profile(raw.limit(0)).collect()
    assert {(row["rows"], row["nulls"], row["distinct_values"]) for row in empty} == {(0, 0, 0)} and len(empty) == len(raw.columns)
