"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backlogflow.sources.tables import dated_rows, read_table
from backlogflow.schema import DATE, TICKET, EXCEPTION

# Columns of a row-level result: the row's date, ticket, exception and arrival position.
ROW_COLUMNS = (DATE, TICKET, EXCEPTION, "extract_file", "sheet_row", "loaded_at")


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered snapshot row, as decoded."""
    return read_table(spark, tables_dir, "snapshot_rows")


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated snapshot rows, copies kept, with ``snapshot_date``."""
    return dated_rows(raw_rows(spark, tables_dir))


def overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar's predecessor overrides."""
    return read_table(spark, tables_dir, "calendar_overrides")
