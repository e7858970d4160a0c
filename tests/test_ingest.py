"""Ingestion and incremental flow: stopping and resuming gives the same tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from backlogflow.plans import daily, incremental, ingest
from backlogflow.schema import SNAPSHOT_ROWS
from backlogflow.sources.tables import dated_rows, read_table
from tests.compare import spark_rows


def test_deliveries_of_a_loaded_period_are_not_missed(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    raw = read_table(spark, tables, "snapshot_rows")
    files = read_table(spark, tables, "extract_files")
    stepwise = tempfile.mkdtemp(prefix="ingest-steps-")
    # The first run sees the workbooks of some queues up to the middle of a batch of load time.
    early = raw.where("loaded_at < timestamp_ntz'2025-12-24 12:00:00' and crc32(extract_file) % 3 > 0")
    ingest.ingest_deliveries(spark, early, files, stepwise, batch_days=60)
    resumed = ingest.ingest_deliveries(spark, raw, files, stepwise, batch_days=60)
    at_once = ingest.ingest_deliveries(spark, raw, files, tempfile.mkdtemp(prefix="ingest-once-"), batch_days=200)
    assert spark_rows(resumed) == spark_rows(at_once)
    assert resumed.groupBy("extract_file", "sheet_row").count().where("count > 1").count() == 0


def test_undated_redelivery_replaces_the_rows_of_its_workbook(spark):
    # Three deliveries made up for the test.
    columns = "extract_file string, sheet_row int, loaded_at timestamp_ntz, date_cell string, ticket_ref string"
    day = lambda number: dt.datetime(2026, 1, number, 8)
    rows = [("q/a.xlsx", 2, day(5), "2026-01-05", "INC1"), ("q/b.xlsx", 2, day(5), "2026-01-05", "INC2")]
    missing = [field for field in SNAPSHOT_ROWS.fields if field.name not in columns]
    frame = lambda data: spark.createDataFrame(data, columns).select(
        "*", *[F.lit(None).cast(field.dataType).alias(field.name) for field in missing]
    )
    out = tempfile.mkdtemp(prefix="ingest-undated-")
    assert ingest.ingest_deliveries(spark, frame(rows), None, out).count() == 2
    again = frame([*rows, ("q/a.xlsx", 2, day(6), "?", "INC1")])
    assert [r["ticket_ref"] for r in ingest.ingest_deliveries(spark, again, None, out).collect()] == ["INC2"]
    assert spark.read.parquet(f"{out}/table").count() == 1
    moved = frame([*rows, ("q/a.xlsx", 2, day(6), "?", "INC1"), ("q/b.xlsx", 2, day(7), "2026-01-07", "INC3")])
    assert [r["ticket_ref"] for r in ingest.ingest_deliveries(spark, moved, None, out).collect()] == ["INC3"]
    assert [(r["ticket_ref"], r["snapshot_date"]) for r in spark.read.parquet(f"{out}/table").collect()] == [("INC3", dt.date(2026, 1, 7))]


def test_ingest_quarantine_and_table_split_the_latest_deliveries(spark, tables_root):
    tables = f"{tables_root}/odd"
    raw = read_table(spark, tables, "snapshot_rows")
    out = tempfile.mkdtemp(prefix="ingest-odd-")
    table = ingest.ingest_deliveries(spark, raw, None, out, batch_days=31)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    latest = ingest.latest_delivery_rows(raw)
    assert table.count() + quarantined.count() == latest.count()


def test_incremental_flow_equals_full_flow_after_a_restart(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    raw = read_table(spark, tables, "snapshot_rows")
    overrides = read_table(spark, tables, "calendar_overrides")
    out = tempfile.mkdtemp(prefix="flow-steps-")
    early = raw.where("loaded_at < timestamp_ntz'2025-12-24 12:00:00'")
    incremental.update_flow(spark, early, overrides, out, batch_days=60)
    final = incremental.update_flow(spark, raw, overrides, out, batch_days=60)
    assert spark_rows(final) == spark_rows(daily.daily_flow_unshifted(spark, tables))


def test_full_rows_are_shuffled_once_on_their_way_to_the_table(spark, tables_root, tmp_path):
    raw = read_table(spark, f"{tables_root}/sf0.001", "snapshot_rows")
    # Every row twice, as after a double load.
    ingest.ingest_batch(spark, raw.union(raw), str(tmp_path), 0)
    stored = ingest._deliveries(spark, str(tmp_path))
    plan = ingest.by_date(stored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    ingest.compact(spark, str(tmp_path))
    table = ingest.read_clean_table(spark, str(tmp_path))
    assert "Exchange hashpartitioning" not in table._jdf.queryExecution().executedPlan().toString()
    assert table.count() == ingest.latest_delivery_rows(dated_rows(raw)).count() > 0


def test_each_batch_reads_its_own_rows_only(spark, tables_root, tmp_path):
    raw = read_table(spark, f"{tables_root}/sf0.001", "snapshot_rows")
    read, sizes = set(), []
    for label, rows, deliveries in ingest.new_batches(spark, raw, str(tmp_path), "batches", 30):
        files = set(rows.where("true").inputFiles())
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(start" in plan and files.isdisjoint(raw.inputFiles())
        read.add(label)
        sizes.append(rows.count())
        ingest.commit_batch(spark, str(tmp_path), "batches", label, deliveries)
    assert len(read) > 2 and min(sizes) > 0 and sum(sizes) == raw.count()
