"""Dashboard: backlog size per day and the exceptions that dominate when each
ticket counts once (its last known row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backlogflow.functions.text import queue_of
from backlogflow.operators import categories, snapshots
from backlogflow.plans.common import raw_rows, snapshot
from backlogflow.schema import DATE, EXCEPTION, TICKET
from backlogflow.session import materialize, run_folder
from backlogflow.sinks.reports import write_table, write_tables
from backlogflow.sources.tables import snapshot_rows_with_date

LAST_ROW_COLUMNS = (TICKET, DATE, EXCEPTION, "extract_file", "sheet_row", "loaded_at")

# Example selections used when a caller gives none.
DEFAULT_TREND_LABELS = (
    "Anomalie de rapprochement entre le référentiel client et la ...",
    "Contrôle IBAN en échec",
)


def _last_rows(spark, tables_dir, reused: bool = True) -> DataFrame:
    """Tickets' last rows; checkpointed when the job reads them more than once."""
    rows = snapshot(spark, tables_dir).select(*LAST_ROW_COLUMNS)
    last = snapshots.latest_per_ticket(rows, "date")
    return materialize(last) if reused else last


def daily_ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL ticket references per snapshot date."""
    return snapshots.daily_ticket_counts(snapshot(spark, tables_dir))


def queue_backlog_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL ticket references per queue and snapshot date."""
    rows = snapshot(spark, tables_dir).withColumn("queue", queue_of("extract_file"))
    return snapshots.daily_ticket_counts(rows, by=["queue"]).select("queue", DATE, "ticket_count")


def latest_per_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's last row: latest date, then latest arrival."""
    return _last_rows(spark, tables_dir, reused=False).select(*LAST_ROW_COLUMNS)


def latest_per_ticket_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's last row in arrival order, whatever its date, undated rows included."""
    rows = snapshot_rows_with_date(raw_rows(spark, tables_dir)).select(*LAST_ROW_COLUMNS)
    return snapshots.latest_per_ticket(rows, "arrival").select(*LAST_ROW_COLUMNS)


def exception_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exception over all dated rows."""
    return categories.exception_counts(snapshot(spark, tables_dir))


def top_exceptions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` exceptions among tickets' last rows, with label and pie share."""
    return categories.top_exceptions(_last_rows(spark, tables_dir, reused=False), n)


def top_exceptions_by_arrival(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` exceptions among last rows in arrival order, undated rows kept."""
    return categories.top_exceptions(latest_per_ticket_by_arrival(spark, tables_dir), n)


def top_exception_trend(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Tickets per last-seen date and short label for the top ``n`` exceptions."""
    return categories.top_exception_trend(_last_rows(spark, tables_dir), n)


def top_exception_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Tickets' last rows whose full exception text is in the top ``n``."""
    last = _last_rows(spark, tables_dir)
    top = categories.top_counts(categories.exception_counts(last), n)
    return categories.restrict_to_top_exceptions(last, top).select(*LAST_ROW_COLUMNS)


def dashboard_selection_total(spark: SparkSession, tables_dir: str,
                              labels=DEFAULT_TREND_LABELS, n: int = 10) -> DataFrame:
    """Total of the top-``n`` trend over the chosen short labels."""
    trend = categories.top_exception_trend(_last_rows(spark, tables_dir), n)
    return categories.selection_total(trend, list(labels), "label")


def trend_labels(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Labels offered on the trend chart, in code-point order."""
    trend = categories.top_exception_trend(_last_rows(spark, tables_dir), n)
    return categories.distinct_labels(trend, "label")


def dashboard_report(spark: SparkSession, tables_dir: str, n: int = 10,
                     out_dir: str | None = None) -> DataFrame:
    """Write the dashboard tables and return the top-``n`` exceptions.

    Writes ``backlog`` (distinct tickets per date), ``top_exceptions`` and
    ``trend`` (tickets per last-seen date and label) under ``out_dir``.
    """
    out = (out_dir or run_folder(spark, "dashboard")).rstrip("/")
    rows = snapshot(spark, tables_dir)
    last = materialize(snapshots.latest_per_ticket(rows.select(*LAST_ROW_COLUMNS), "date"))
    write_tables({
        f"{out}/backlog": snapshots.daily_ticket_counts(rows),
        f"{out}/top_exceptions": categories.top_exceptions(last, n),
        f"{out}/trend": categories.top_exception_trend(last, n),
    })
    return spark.read.parquet(f"{out}/top_exceptions")


def backlog_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old the open tickets of every date are."""
    return snapshots.backlog_ageing(snapshot(spark, tables_dir))


def backlog_cube(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Open tickets per date by queue, exception and priority with all subtotals, written as the table ``backlog_cube``."""
    out = out_dir or run_folder(spark, "backlog-cube")
    return spark.read.parquet(write_table(snapshots.backlog_cube(snapshot(spark, tables_dir)), f"{out.rstrip('/')}/backlog_cube"))
