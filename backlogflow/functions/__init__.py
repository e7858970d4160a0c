"""Column expressions applied to whole tables (JVM-side, inside codegen)."""

from backlogflow.functions.dates import date_label, had_time, parse_date_cell, to_snapshot_date
from backlogflow.functions.text import file_day_of, queue_of, short_label, ticket_key

__all__ = [
    "date_label",
    "file_day_of",
    "had_time",
    "parse_date_cell",
    "queue_of",
    "short_label",
    "ticket_key",
    "to_snapshot_date",
]
