"""Rankings without a single task, and reports of many dates or requests written together."""

from __future__ import annotations

import csv
import glob
import os
import random
import re

from pyspark.sql import functions as F

from backlogflow.operators import categories, flow
from backlogflow.operators.ranking import number_rows
from backlogflow.plans import daily, dashboard, period, requests
from backlogflow.plans.common import overrides, snapshot
from backlogflow.plans.ingest import load_renamed_export
from backlogflow.schema import DATE, EXCEPTION

import pytest


def test_rows_are_numbered_over_many_ranges(spark):
    values = [(random.Random(n).randint(0, 50), f"t{n}") for n in range(500)]
    rows = spark.createDataFrame(values, "total long, exception string").repartition(7)
    numbered = number_rows(rows, [F.col("total").desc(), F.col("exception").asc()])
    expected = sorted(values, key=lambda row: (-row[0], row[1]))
    assert [tuple(row) for row in numbered.orderBy("rank").collect()] == [(*row, place) for place, row in enumerate(expected, 1)]
    assert number_rows(rows.where("false"), [F.col("total")]).count() == 0


def test_rankings_of_all_exceptions_use_no_single_task(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    for frame in (period.exception_pivot_long(spark, tables), period.period_exception_list(spark, tables), dashboard.trend_labels(spark, tables)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"^[^\n]*Window \[", plan, re.M), plan


def test_every_date_gets_a_sorted_report(spark, tables_root, tmp_path):
    tables = f"{tables_root}/odd"
    archive = daily.daily_report_archive(spark, tables, out_dir=str(tmp_path))
    dates = {row[0] for row in archive.select("report_date").distinct().collect()}
    assert {name for name in os.listdir(tmp_path / "daily_reports") if name[0] == "r"} == {f"report=analyse_tickets_{date}" for date in dates}
    report = tmp_path / "daily_reports" / "report=analyse_tickets_2026-01-16"
    one = daily.daily_ticket_analysis(spark, tables, day="2026-01-16", out_dir=str(tmp_path / "one"))
    for change in ("new", "treated"):
        files = sorted(glob.glob(f"{report}/change={change}/*.parquet"))
        rows = [row for file in files for row in spark.read.parquet(file).collect()]
        assert [row["exception"] or "" for row in rows] == sorted(row["exception"] or "" for row in rows)
        assert len(rows) == one.where(F.col("change") == change).count()
    summary = spark.read.parquet(str(tmp_path / "all_dates_summary"))
    assert summary.count() == daily.all_dates_flow_report(spark, tables).count()


def test_rows_of_staying_tickets_leave_before_the_join(spark, tables_root):
    tables = f"{tables_root}/sf0.01"
    rows = snapshot(spark, tables)
    changed = flow.changed_tickets(rows, overrides(spark, tables))
    left = flow.possibly_shown(rows, changed)
    shown = rows.join(changed, (F.col(DATE) == F.col("_shown")) & F.col("ticket_ref").eqNullSafe(F.col("_ticket")), "left_semi")
    assert shown.exceptAll(left).isEmpty()
    assert left.count() - shown.count() < 0.2 * (rows.count() - shown.count())


def test_every_request_gets_its_wide_report(spark, tables_root, tmp_path):
    tables = f"{tables_root}/sf0.01"
    cells = requests.export_period_selections(spark, tables, out_dir=str(tmp_path))
    asked = {tuple(row) for row in cells.select("period_start", "period_end", "request_id").distinct().collect()}
    reports = glob.glob(f"{tmp_path}/selections/report=*")
    assert {os.path.basename(path) for path in reports} == {f"report=exceptions_selectionnees_{s}_{e}_{number}" for s, e, number in asked}
    for path in reports:
        (file,) = glob.glob(f"{path}/*.txt")
        with open(file, encoding="utf-8", newline="") as lines:
            header, *rows = csv.reader(lines)
        assert header[0] == "exception" and header[-1] == "total" and len(set(header)) == len(header)
        own = cells.where(F.col("request_id") == int(path.rsplit("_", 1)[1]))
        expected = {row[0]: (row[1], row[2]) for row in own.groupBy(EXCEPTION).agg(F.count(DATE), F.first("total")).collect()}
        assert {row[0]: (len(row) - 2, int(row[-1])) for row in rows} == expected
        assert all(sum(map(int, row[1:-1])) == int(row[-1]) for row in rows)
        assert [int(row[-1]) for row in rows] == sorted((int(row[-1]) for row in rows), reverse=True)
    assert spark.read.parquet(f"{tmp_path}/invalid_requests").where("period_start <= period_end").isEmpty()


def test_selection_export_can_count_last_rows_only(spark, tables_root):
    tables = f"{tables_root}/sf0.01"
    once = period.exception_selection_export(spark, tables, dedup=True).agg(F.sum("occurrences")).first()[0]
    last = dashboard.latest_per_ticket(spark, tables).where(F.col(DATE).between("2026-01-01", "2026-01-31") & F.col(EXCEPTION).isin(*period.DEFAULT_EXPORT_SELECTION))
    assert once == last.count() < period.exception_selection_export(spark, tables).agg(F.sum("occurrences")).first()[0]


def test_renamed_export_is_loaded(spark, tmp_path):
    rows = [(7, "2025-12-01 10:30:00", 12345678.0, "Error ", 1.5), (8, None, 1.0, "x", 0.0), (9, "2025-12-02 00:00:00", None, None, None)]
    export = spark.createDataFrame(rows, "event_id long, ts string, user_id double, event_type string, value double").withColumn("ts", F.col("ts").cast("timestamp"))
    export.write.parquet(f"{tmp_path}/events.parquet")
    got = load_renamed_export(spark, str(tmp_path))
    assert got.columns == ["snapshot_date", "ticket_id", "exception", "event_id", "value"]
    assert {(str(row[0]), *row[1:]) for row in got.collect()} == {("2025-12-01", "12345678", "Error ", 7, 1.5), ("2025-12-02", None, None, 9, None)}
    export.drop("ts", "event_type").write.parquet(f"{tmp_path}/short.parquet")
    with pytest.raises(ValueError, match="snapshot_date, exception"):
        load_renamed_export(spark, str(tmp_path), "short")
