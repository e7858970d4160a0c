"""Report sinks write named folders that read back to the same rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from backlogflow.plans import daily
from backlogflow.session import materialize, run_folder, shared_dir
from backlogflow.sinks.reports import write_daily_report, write_exception_report, write_table, write_tables
from tests.compare import spark_rows


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_daily_report_round_trip(spark, fmt):
    out = tempfile.mkdtemp(prefix="report-")
    summary = spark.createDataFrame([(dt.date(2025, 12, 16), 2, 4, 5)],
                                    "snapshot_date date, treated_count long, new_count long, ticket_count long")
    rows = spark.createDataFrame([("T5", "Timeout", 2), ("T7", None, None)],
                                 "ticket_ref string, exception string, occurrences long")
    folder = write_daily_report(summary, rows, rows.limit(1), summary, out, dt.date(2025, 12, 16), fmt)
    assert folder.endswith("analyse_tickets_2025-12-16")
    assert sorted(os.listdir(folder)) == ["all_dates_summary", "new_tickets", "summary", "treated_tickets"]
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").schema(rows.schema)
    assert spark_rows(reader.load(f"{folder}/new_tickets")) == spark_rows(rows)


def test_exception_report_names_and_formats(spark):
    out = tempfile.mkdtemp(prefix="report-")
    wide = spark.createDataFrame([("Auth", 1, 1)], "exception string, `16-12` long, total long")
    assert write_exception_report(wide, out, "2025-12-01", "2025-12-31").endswith("exceptions_2025-12-01_2025-12-31")
    chosen = write_exception_report(wide, out, dt.date(2025, 12, 1), dt.date(2025, 12, 31), selected=True)
    assert chosen.endswith("exceptions_selectionnees_2025-12-01_2025-12-31")
    assert spark_rows(spark.read.parquet(chosen)) == spark_rows(wide)
    with pytest.raises(ValueError):
        write_table(wide, f"{out}/x", "xlsx")


def test_concurrent_writes_and_materialize(spark):
    out = tempfile.mkdtemp(prefix="report-")
    a = spark.range(100).toDF("n")
    paths = write_tables({f"{out}/a": a, f"{out}/b": a.where("n < 10")})
    assert spark.read.parquet(paths[f"{out}/b"]).count() == 10
    folder = run_folder(spark, "check")
    assert folder.startswith(shared_dir(spark)) and folder != run_folder(spark, "check")
    stored = materialize(a.selectExpr("n * 2 AS m"))
    assert stored.agg({"m": "sum"}).first()[0] == 9900


def test_all_dates_report_is_written_and_takes_overrides(spark, tables_root, tmp_path):
    tables = f"{tables_root}/sf0.001"
    default = daily.all_dates_flow_report(spark, tables, shift=False, out_dir=str(tmp_path / "default"))
    assert spark.read.parquet(str(tmp_path / "default" / "all_dates_flow")).count() == default.count()
    day, previous = dt.date(2026, 1, 15), dt.date(2026, 1, 12)
    report = daily.all_dates_flow_report(spark, tables, shift=False, day_overrides={day: previous})
    expected = daily.day_summary(spark, tables, day, previous).first()
    row = report.where(f"snapshot_date = date'{day}'").first()
    assert (row["treated_count"], row["new_count"]) == (expected["treated_count"], expected["new_count"])
