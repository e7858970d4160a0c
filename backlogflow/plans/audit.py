"""Audits of the delivered extracts and of the snapshot table's quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backlogflow.operators import categories, extracts, quality
from backlogflow.plans.common import overrides, raw_rows, snapshot
from backlogflow.session import run_folder
from backlogflow.sinks.reports import write_table
from backlogflow.sources.tables import read_table


def validate_extract_headers(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Deliveries that cannot be read or lack a required header, written as a table."""
    report = quality.header_problems(read_table(spark, tables_dir, "extract_files"))
    out = out_dir or run_folder(spark, "header-check")
    path = write_table(report, f"{out.rstrip('/')}/extract_header_problems")
    return spark.read.parquet(path)


def quarantine_undated_rows(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Rows without a readable date, written to their own table for correction."""
    rows = quality.quarantine_undated(raw_rows(spark, tables_dir))
    out = out_dir or run_folder(spark, "quarantine")
    path = write_table(rows, f"{out.rstrip('/')}/undated_rows")
    return spark.read.parquet(path)


def date_cell_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct Date cell with the date it yields and how many rows carry it."""
    return quality.date_cell_parsing(raw_rows(spark, tables_dir))


def exception_short_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exception with its short label and how many exceptions share the label."""
    return categories.exception_short_labels(raw_rows(spark, tables_dir))


def delivery_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between each delivery and the day its file names."""
    return quality.delivery_lateness(read_table(spark, tables_dir, "extract_files"))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks delivered more than once, and whether their content changed."""
    return quality.redelivered_files(read_table(spark, tables_dir, "extract_files"))


def double_loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row copies per delivery."""
    return quality.double_loaded_rows(raw_rows(spark, tables_dir))


def late_dated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows dated differently from the day in their file name."""
    return quality.late_dated_rows(snapshot(spark, tables_dir))


def exception_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception texts that differ only by case, surrounding spaces or Unicode form."""
    return quality.exception_text_variants(raw_rows(spark, tables_dir))


def ticket_ref_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket references that differ only by case or surrounding spaces."""
    return quality.ticket_ref_variants(raw_rows(spark, tables_dir))


def snapshot_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs and distinct values of every snapshot_rows column."""
    return quality.column_profile(raw_rows(spark, tables_dir))


def missing_extract_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracts that are missing, why, and how many of their tickets the flow wrongly counts as treated."""
    return extracts.missing_extract_impact(
        raw_rows(spark, tables_dir), snapshot(spark, tables_dir), read_table(spark, tables_dir, "extract_files"), overrides(spark, tables_dir)
    )
