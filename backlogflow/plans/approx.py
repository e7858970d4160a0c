"""Approximate monitoring jobs for very large histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backlogflow.operators import approx, history
from backlogflow.plans.common import overrides, snapshot


def approx_daily_ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tickets per snapshot date."""
    return approx.approx_daily_ticket_counts(snapshot(spark, tables_dir))


def approx_top_exceptions(spark: SparkSession, tables_dir: str, support: float = 0.005) -> DataFrame:
    """Frequent exceptions over all dated rows, with their row counts."""
    return approx.frequent_exceptions(snapshot(spark, tables_dir), support)


def approx_episode_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stay lengths in dates present."""
    episodes = history.presence_episodes(snapshot(spark, tables_dir), overrides(spark, tables_dir))
    return approx.approx_quantiles(episodes, "dates_present")
