"""Reading the backlog tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlogflow.functions.dates import parse_date_cell
from backlogflow.schema import DATE, TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the declared schema.

    A declared schema skips schema inference over every file footer and makes
    a drifted file fail loudly instead of silently changing column types.
    """
    schema = TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def snapshot_rows_with_date(raw: DataFrame) -> DataFrame:
    """Raw snapshot rows with ``snapshot_date`` read from the Date cell (NULL if unreadable)."""
    return raw.withColumn(DATE, parse_date_cell("date_cell"))


def dated_rows(raw: DataFrame) -> DataFrame:
    """Raw snapshot rows that carry a readable date, with ``snapshot_date``.

    Repeated rows are kept: every operator decides for itself whether a copy
    counts.
    """
    return snapshot_rows_with_date(raw).where(F.col(DATE).isNotNull())
