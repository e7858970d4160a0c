"""Readers of the backlog tables."""

from backlogflow.sources.tables import (
    dated_rows,
    read_table,
    snapshot_rows_with_date,
)

__all__ = ["dated_rows", "read_table", "snapshot_rows_with_date"]
