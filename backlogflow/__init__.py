"""Spark analytics for daily snapshots of an open-ticket backlog.

A snapshot row says "this ticket was open on this date with this exception".
The library compares snapshots (which tickets appeared or left), measures the
daily backlog flow under a business calendar, ranks exception categories,
builds exception-by-date matrices, audits the delivered extracts, and keeps
the snapshot table and its flow current as deliveries arrive.

Every operator is a DataFrame-in, DataFrame-out function that Spark plans and
runs; nothing gathers a table on the driver.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's Python functions (UDF bodies, the workbook decoder)
    to executors by value, so workers need not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
