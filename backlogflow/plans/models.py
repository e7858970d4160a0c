"""Jobs that learn from the backlog history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backlogflow.operators import history, models
from backlogflow.plans.common import overrides, raw_rows, snapshot
from backlogflow.session import materialize


def exception_label_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceptions grouped with their case, accent, spacing and symbol variants."""
    return models.exception_label_clusters(raw_rows(spark, tables_dir))


def exception_transition_steady_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run share of the staying backlog per exception."""
    moves = history.exception_transitions(snapshot(spark, tables_dir), overrides(spark, tables_dir))
    return models.steady_state(materialize(moves))


def backlog_forecast(spark: SparkSession, tables_dir: str, horizon: int = 14) -> DataFrame:
    """Open tickets per day for the next ``horizon`` days."""
    return models.backlog_forecast(snapshot(spark, tables_dir), horizon)


def treatment_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of each ticket open on the last date to be treated by the next snapshot."""
    return models.treatment_likelihood(snapshot(spark, tables_dir), overrides(spark, tables_dir))
