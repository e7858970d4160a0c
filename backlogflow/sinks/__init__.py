"""Writers for report tables."""

from backlogflow.sinks.reports import (
    write_daily_report,
    write_exception_report,
    write_table,
    write_tables,
)

__all__ = ["write_daily_report", "write_exception_report", "write_table", "write_tables"]
