"""Every job that has a DuckDB statement returns exactly the same rows as it.

The statements state each result independently of the Spark code (set
differences, recursive walks).  The comparison runs on the small scale, on
the medium scale, and on the copy with NULLs, repeated rows and keys.
"""

from __future__ import annotations

import pytest

from backlogflow.plans import approx, audit, daily, dashboard, history, incremental, ingest, period, requests
from backlogflow.plans import sql as plan_sql
from tests.compare import diff, duck, duck_rows, spark_rows

JOBS = {
    "validate_extract_headers": audit.validate_extract_headers,
    "quarantine_undated_rows": audit.quarantine_undated_rows,
    "daily_ticket_analysis": daily.daily_ticket_analysis,
    "all_dates_flow_report": daily.all_dates_flow_report,
    "dashboard_report": dashboard.dashboard_report,
    "exception_period_report": period.exception_period_report,
    "exception_selection_export": period.exception_selection_export,
    "run_daily_requests": requests.run_daily_requests,
    "run_period_requests": requests.run_period_requests,
    "run_dashboard_requests": requests.run_dashboard_requests,
    "clean_snapshot_rows": daily.clean_snapshot_rows,
    "snapshot_pair_rows": daily.snapshot_pair_rows,
    "new_ticket_rows": daily.new_ticket_rows,
    "treated_ticket_rows": daily.treated_ticket_rows,
    "ticket_id_diff": daily.ticket_id_diff,
    "day_summary": daily.day_summary,
    "daily_flow_unshifted": daily.daily_flow_unshifted,
    "snapshot_predecessors": daily.snapshot_predecessors,
    "snapshot_gap_report": daily.snapshot_gap_report,
    "flow_by_queue": daily.flow_by_queue,
    "flow_by_exception": daily.flow_by_exception,
    "date_bounds": period.date_bounds,
    "daily_ticket_counts": dashboard.daily_ticket_counts,
    "latest_per_ticket": dashboard.latest_per_ticket,
    "latest_per_ticket_by_arrival": dashboard.latest_per_ticket_by_arrival,
    "exception_counts": dashboard.exception_counts,
    "top_exceptions_by_arrival": dashboard.top_exceptions_by_arrival,
    "top_exception_trend": dashboard.top_exception_trend,
    "top_exception_rows": dashboard.top_exception_rows,
    "dashboard_selection_total": dashboard.dashboard_selection_total,
    "trend_labels": dashboard.trend_labels,
    "queue_backlog_counts": dashboard.queue_backlog_counts,
    "exception_pivot_long": period.exception_pivot_long,
    "exception_pivot_deduplicated": period.exception_pivot_deduplicated,
    "duplicate_stats": period.duplicate_stats,
    "exception_daily_series": period.exception_daily_series,
    "top_period_exceptions": period.top_period_exceptions,
    "top_period_series": period.top_period_series,
    "period_selection_total": period.period_selection_total,
    "period_exception_list": period.period_exception_list,
    "period_rows": period.period_rows,
    "selected_exception_rows": period.selected_exception_rows,
    "load_preview": period.load_preview,
    "pivot_date_headers": period.pivot_date_headers,
    "date_cell_parsing": audit.date_cell_parsing,
    "exception_short_labels": audit.exception_short_labels,
    "delivery_lateness": audit.delivery_lateness,
    "redelivered_files": audit.redelivered_files,
    "double_loaded_rows": audit.double_loaded_rows,
    "late_dated_rows": audit.late_dated_rows,
    "exception_text_variants": audit.exception_text_variants,
    "ticket_ref_variants": audit.ticket_ref_variants,
    "snapshot_column_profile": audit.snapshot_column_profile,
    "ticket_presence_episodes": history.ticket_presence_episodes,
    "returning_tickets": history.returning_tickets,
    "ticket_age_at_treatment": history.ticket_age_at_treatment,
    "exception_changes": history.exception_changes,
    "longest_open_tickets": history.longest_open_tickets,
    "exception_transitions": history.exception_transitions,
    "ingest_extract_deliveries": ingest.ingest_extract_deliveries,
    "incremental_flow_update": incremental.incremental_flow_update,
    "weekly_backlog_summary": daily.weekly_backlog_summary,
    "exception_backlog": daily.exception_backlog,
    "queue_transfer_flow": history.queue_transfer_flow,
    "ticket_version_history": history.ticket_version_history,
    "ticket_survival_by_exception": history.ticket_survival_by_exception,
    "flow_restatements": daily.flow_restatements,
    "flow_by_priority": daily.flow_by_priority,
    "exception_flow_balance": daily.exception_flow_balance,
    "daily_report_archive": daily.daily_report_archive,
    "missing_extract_impact": audit.missing_extract_impact,
    "exception_surge_scores": period.exception_surge_scores,
    "export_period_selections": requests.export_period_selections,
    "backlog_ageing": dashboard.backlog_ageing,
    "backlog_cube": dashboard.backlog_cube,
    "renumbered_tickets": daily.renumbered_tickets,
    "propose_calendar_overrides": daily.propose_calendar_overrides,
    "bridged_daily_flow": daily.bridged_daily_flow,
    "repair_snapshot_history": ingest.repair_snapshot_history,
}

# Statements of the stream jobs; those jobs are checked where their arrivals are staged.
STREAMS = {
    "stream_ingest_extracts",
    "stream_daily_ticket_counts",
    "stream_daily_flow",
    "stream_exception_day_counts",
    "stream_new_ticket_alerts",
    "stream_overdue_extract_alerts",
}
BATCH_STATEMENTS = sorted(set(plan_sql.available()) - STREAMS)

SCALES = ("sf0.001", "sf0.01", "odd")


def test_every_statement_has_a_job():
    assert set(BATCH_STATEMENTS) <= set(JOBS)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", BATCH_STATEMENTS)
def test_job_matches_statement(spark, tables_root, name, scale):
    tables_dir = f"{tables_root}/{scale}"
    con = duck(tables_dir)
    names, expected = duck_rows(con, plan_sql.statement(name))
    result = JOBS[name](spark, tables_dir)
    assert result.columns == names
    got = spark_rows(result)
    assert got == expected, diff(got, expected)


def test_approx_jobs_run(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.001"
    assert approx.approx_daily_ticket_counts(spark, tables_dir).count() > 0
    assert approx.approx_top_exceptions(spark, tables_dir).count() > 0
    assert approx.approx_episode_length_quantiles(spark, tables_dir).count() == 1
