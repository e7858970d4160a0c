"""Ticket histories over all snapshots: stays, returns, ages, exception moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backlogflow.operators import history
from backlogflow.plans.common import overrides, snapshot
from backlogflow.schema import TICKET
from backlogflow.session import run_folder
from backlogflow.sinks.reports import write_table


def ticket_presence_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's unbroken stays: start, end and number of dates present."""
    return history.presence_episodes(snapshot(spark, tables_dir), overrides(spark, tables_dir)).select(
        TICKET, "episode_start", "episode_end", "dates_present"
    )


def returning_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets that left the backlog and came back, with their number of stays."""
    return history.returning_tickets(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def ticket_age_at_treatment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each treated ticket and date, how long its stay lasted."""
    return history.age_at_treatment(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def exception_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose set of exceptions differs between a date and its predecessor."""
    return history.exception_changes(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def longest_open_tickets(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` tickets present on the most snapshot dates."""
    return history.longest_open_tickets(snapshot(spark, tables_dir), n)


def exception_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How staying tickets move between exceptions from one snapshot to the next."""
    return history.exception_transitions(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def new_ticket_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (date, ticket) where the ticket is new, with its smallest exception."""
    return history.new_ticket_alerts(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def queue_transfer_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets moving from one queue's extract to another's, per date and pair of queues."""
    return history.queue_transfers(snapshot(spark, tables_dir), overrides(spark, tables_dir))


def ticket_version_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each ticket's history as versions with unchanged exception, priority and group.

    Writes the table to ``ticket_versions`` in ``out_dir``, or in a new folder
    for this run, and returns it read back.
    """
    out = out_dir or run_folder(spark, "ticket-history")
    versions = history.ticket_versions(snapshot(spark, tables_dir))
    return spark.read.parquet(write_table(versions, f"{out.rstrip('/')}/ticket_versions"))


def ticket_survival_by_exception(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tickets still open after a number of days, per exception."""
    return history.survival_by_exception(snapshot(spark, tables_dir))
