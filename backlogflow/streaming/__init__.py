"""Structured Streaming jobs over arriving snapshot rows and deliveries.

Rows may arrive weeks after their date and none is dropped as late, so no
watermark can bound state; every job instead keeps its results in tables it
merges into from ``foreachBatch`` (keyed by the micro-batch id, so a replayed
micro-batch rewrites the same folders), or in Spark's checkpointed state
store.  A restart resumes from the checkpoint without loss or duplicates.
"""

from backlogflow.streaming.jobs import (
    delivery_stream,
    overdue_extract_alerts,
    run_daily_flow_stream,
    run_exception_day_count_stream,
    run_ingest_stream,
    run_new_ticket_alert_stream,
    run_overdue_extract_stream,
    run_ticket_count_stream,
    snapshot_row_stream,
)

__all__ = [
    "delivery_stream",
    "overdue_extract_alerts",
    "run_daily_flow_stream",
    "run_exception_day_count_stream",
    "run_ingest_stream",
    "run_new_ticket_alert_stream",
    "run_overdue_extract_stream",
    "run_ticket_count_stream",
    "snapshot_row_stream",
]
