"""Exceptions over a period: date matrices, series, rankings and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlogflow.operators import categories, snapshots
from backlogflow.operators.flow import as_date
from backlogflow.plans.common import snapshot
from backlogflow.schema import DATE, EXCEPTION, TICKET
from backlogflow.session import materialize, run_folder
from backlogflow.sinks.reports import write_exception_report, write_table

ROW_COLUMNS = (DATE, TICKET, EXCEPTION, "extract_file", "sheet_row", "loaded_at")

# Example choices used when a caller gives none.
DEFAULT_SERIES_EXCEPTION = "Contrôle IBAN en échec"
DEFAULT_EXPORT_SELECTION = ("Contrôle IBAN en échec", "Champ SIRET manquant")
DEFAULT_PERIOD_SELECTION = (
    "Contrôle IBAN en échec",
    "Anomalie de rapprochement entre le référentiel client et la facturation mensuelle (lot A)",
)
DEFAULT_ROW_SELECTION = ("Autre", "Contrôle IBAN en échec")


def prepared_rows(rows: DataFrame, start=None, end=None, dedup: bool = False) -> DataFrame:
    """The rows a period analysis uses.

    With ``dedup`` each ticket keeps only its last row, before the period
    filter, so a ticket last seen after the period drops out of it.  Missing
    bounds leave that side open.
    """
    if dedup:
        rows = snapshots.latest_per_ticket(rows.select(*ROW_COLUMNS), "date")
    return snapshots.filter_period(rows, start, end)


def exception_pivot_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception-by-date counts over the whole range, zero-filled, with totals and rank."""
    return categories.exception_pivot_long(snapshot(spark, tables_dir))


def exception_pivot_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix in report shape: one row per exception, one column per date, total."""
    return categories.exception_pivot_wide(categories.exception_pivot_long(snapshot(spark, tables_dir)))


def exception_pivot_deduplicated(spark: SparkSession, tables_dir: str, start="2025-12-01",
                                 end="2025-12-31") -> DataFrame:
    """Period pivot over each ticket's last row, deduplicated before the period filter."""
    rows = prepared_rows(snapshot(spark, tables_dir), start, end, dedup=True)
    return categories.exception_pivot_long(rows)


def duplicate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tickets among dated rows and rows a keep-last would remove."""
    return snapshots.duplicate_stats(snapshot(spark, tables_dir))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last snapshot date: the default period."""
    return snapshots.date_bounds(snapshot(spark, tables_dir))


def exception_daily_series(spark: SparkSession, tables_dir: str,
                           exception: str = DEFAULT_SERIES_EXCEPTION,
                           start="2025-12-10", end="2026-01-10") -> DataFrame:
    """One exception's rows on every calendar day of the period."""
    return categories.exception_daily_series(snapshot(spark, tables_dir), exception, start, end)


def top_period_exceptions(spark: SparkSession, tables_dir: str, start="2026-01-01",
                          end="2026-01-31", n: int = 10, dedup: bool = False) -> DataFrame:
    """The ``n`` exceptions with most rows in the period."""
    rows = prepared_rows(snapshot(spark, tables_dir), start, end, dedup)
    return categories.top_period_exceptions(rows, n)


def top_period_series(spark: SparkSession, tables_dir: str, start="2026-01-01",
                      end="2026-01-31", n: int = 10, dedup: bool = False) -> DataFrame:
    """Daily series of the period's top ``n`` under unique legend names."""
    rows = prepared_rows(snapshot(spark, tables_dir), start, end, dedup)
    return categories.top_period_series(rows, n)


def period_selection_total(spark: SparkSession, tables_dir: str, start="2026-01-01",
                           end="2026-01-31", selected=DEFAULT_PERIOD_SELECTION,
                           n: int = 10, dedup: bool = False) -> DataFrame:
    """Rows in the period of the chosen exceptions that are in the top ``n``."""
    rows = prepared_rows(snapshot(spark, tables_dir), start, end, dedup)
    top = categories.top_period_exceptions(rows, n)
    chosen = categories.restrict_to_top_exceptions(
        snapshots.filter_exceptions(rows, list(selected)), top
    )
    return chosen.agg(F.count(F.lit(1)).alias("total"))


def period_exception_list(spark: SparkSession, tables_dir: str, start="2025-11-15",
                          end="2025-12-15", dedup: bool = False) -> DataFrame:
    """Exceptions in the period by total, for a single-exception picker."""
    rows = prepared_rows(snapshot(spark, tables_dir), start, end, dedup)
    return categories.period_exception_list(rows)


def period_rows(spark: SparkSession, tables_dir: str, start="2026-01-29",
                end="2026-02-02") -> DataFrame:
    """Raw rows dated within the inclusive period; a reversed period fails."""
    return snapshots.filter_period(snapshot(spark, tables_dir), start, end).select(*ROW_COLUMNS)


def selected_exception_rows(spark: SparkSession, tables_dir: str,
                            selected=DEFAULT_ROW_SELECTION) -> DataFrame:
    """Dated rows whose exception is one of the chosen texts."""
    rows = snapshots.filter_exceptions(snapshot(spark, tables_dir), list(selected))
    return rows.select(*ROW_COLUMNS)


def load_preview(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` dated rows in date then arrival order, numbered."""
    return snapshots.preview(snapshot(spark, tables_dir).select(*ROW_COLUMNS), n)


def pivot_date_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column headers of the date pivot, ISO where day-month text would repeat."""
    return categories.pivot_date_headers(snapshot(spark, tables_dir))


def run_period_report(spark: SparkSession, rows: DataFrame, out_dir: str, start=None,
                      end=None, dedup: bool = False, fmt: str = "parquet") -> dict:
    """The period report: pivot with totals and rank, written as ``exceptions_<start>_<end>``.

    Also writes ``duplicate_stats`` (distinct tickets and removable rows of the
    dated input, before deduplication).  Missing bounds default to the first
    and last date of the rows in use; a start after the end is an error.
    """
    dated = snapshots.drop_undated(rows)
    used = prepared_rows(dated, None, None, dedup)
    if start is None or end is None:
        bounds = snapshots.date_bounds(used).first()
        start = start if start is not None else bounds["first_date"]
        end = end if end is not None else bounds["last_date"]
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"period start {s} is after its end {e}")
    long = categories.exception_pivot_long(snapshots.filter_period(used, s, e))
    long_path = write_table(long, f"{out_dir.rstrip('/')}/exceptions_long_{s}_{e}")
    long = spark.read.parquet(long_path)
    wide_path = write_exception_report(categories.exception_pivot_wide(long), out_dir, s, e, fmt=fmt)
    stats_path = write_table(snapshots.duplicate_stats(dated), f"{out_dir.rstrip('/')}/duplicate_stats")
    return {"long": long, "wide_path": wide_path, "stats_path": stats_path}


def exception_period_report(spark: SparkSession, tables_dir: str, start="2025-12-01",
                            end="2025-12-31", dedup: bool = False,
                            out_dir: str | None = None) -> DataFrame:
    """Write the period report and return its long form (exception, date, counts, rank)."""
    out = out_dir or run_folder(spark, "period-report")
    result = run_period_report(spark, snapshot(spark, tables_dir), out, start, end, dedup)
    return result["long"]


def run_selection_export(spark: SparkSession, rows: DataFrame, out_dir: str, start, end,
                         selected, dedup: bool = False, fmt: str = "parquet") -> DataFrame:
    """Export the chosen exceptions' rows of the period pivot.

    An empty choice writes nothing and returns an empty table.  Dates are
    those of the period carrying any exception, so the selection lines up
    with the full report.
    """
    selected = list(selected or [])
    s, e = as_date(start), as_date(end)
    used = prepared_rows(rows, s, e, dedup)
    counts = materialize(categories.exception_day_counts(used))
    dates = sorted(r[0] for r in counts.select(DATE).distinct().collect())
    long = categories.pivot_counts(snapshots.filter_exceptions(counts, selected), dates)
    chosen = long.select(EXCEPTION, DATE, "occurrences", "total")
    if not selected:
        return chosen
    path = write_table(chosen, f"{out_dir.rstrip('/')}/selection_long_{s}_{e}")
    chosen = spark.read.parquet(path)
    write_exception_report(categories.exception_pivot_wide(chosen), out_dir, s, e,
                           selected=True, fmt=fmt)
    return chosen


def exception_selection_export(spark: SparkSession, tables_dir: str, start="2026-01-01",
                               end="2026-01-31", selected=DEFAULT_EXPORT_SELECTION,
                               dedup: bool = False, out_dir: str | None = None) -> DataFrame:
    """Write the chosen exceptions' pivot rows and return them in long form.

    ``dedup`` counts only each ticket's last row, as in the period report.
    """
    out = out_dir or run_folder(spark, "selection-export")
    return run_selection_export(spark, snapshot(spark, tables_dir), out, start, end, selected, dedup)


def exception_surge_scores(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """Each exception's count per date against its own preceding snapshots, to spot sudden rises."""
    return categories.surge_scores(snapshot(spark, tables_dir), days)
