"""Report sinks: each report is a folder of named tables written by Spark.

The spreadsheet download of an interactive tool becomes a set of Parquet (or
CSV) tables that any engine can read; every table is written in parallel by
the executors, so no report passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMATS = ("parquet", "csv")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by=None) -> str:
    """Write ``df`` to ``path`` and return the path."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_tables(tables: dict[str, DataFrame], fmt: str = "parquet", parallel: int = 4) -> dict[str, str]:
    """Write several independent tables at once, ``{path: df}``.

    Each write is its own Spark job; submitting them from a few driver threads
    lets the scheduler run their tasks side by side instead of one report
    table after the other.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        futures = {path: pool.submit(write_table, df, path, fmt) for path, df in tables.items()}
        return {path: f.result() for path, f in futures.items()}


def _day(value) -> str:
    return value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)


def write_daily_report(summary: DataFrame, new: DataFrame, treated: DataFrame,
                       all_dates: DataFrame, out_dir: str, day, fmt: str = "parquet") -> str:
    """Write the daily analysis set ``analyse_tickets_<day>`` and return its folder.

    Tables: ``summary`` (one row for the day), ``new_tickets`` and
    ``treated_tickets`` (in the order given), ``all_dates_summary`` (the
    shifted flow of every date).
    """
    folder = f"{out_dir.rstrip('/')}/analyse_tickets_{_day(day)}"
    write_tables({
        f"{folder}/summary": summary,
        f"{folder}/new_tickets": new,
        f"{folder}/treated_tickets": treated,
        f"{folder}/all_dates_summary": all_dates,
    }, fmt)
    return folder


def write_exception_report(wide: DataFrame, out_dir: str, start, end, selected: bool = False,
                           fmt: str = "parquet") -> str:
    """Write a period pivot as ``exceptions_<start>_<end>``.

    With ``selected`` the name is ``exceptions_selectionnees_<start>_<end>``.
    """
    prefix = "exceptions_selectionnees" if selected else "exceptions"
    path = f"{out_dir.rstrip('/')}/{prefix}_{_day(start)}_{_day(end)}"
    return write_table(wide, path, fmt)


def write_daily_archive(changes: DataFrame, all_dates: DataFrame, out_dir: str) -> str:
    """Write the daily reports of all dates in one job and return their folder.

    ``changes`` has ``report_date``, ``change`` and ``exception``.  Each report is
    the folder ``report=analyse_tickets_<date>`` with one table per change
    (``change=new``, ``change=treated``), its files sorted by exception.  Rows are
    dealt out by ranges, so a large report is written by several tasks.  The
    flow of all dates goes to ``all_dates_summary`` beside them.
    """
    folder = f"{out_dir.rstrip('/')}/daily_reports"
    order = ["report", "change", "exception", "extract_file", "sheet_row"]
    named = changes.withColumn("report", F.concat(F.lit("analyse_tickets_"), F.col("report_date").cast("string")))
    write_table(named.repartitionByRange(*order).sortWithinPartitions(*order), folder, partition_by=["report", "change"])
    write_table(all_dates, f"{out_dir.rstrip('/')}/all_dates_summary")
    return folder


def write_selection_reports(cells: DataFrame, out_dir: str) -> str:
    """Write the wide selection report of many requests in one job and return their folder.

    ``cells`` has ``request_id``, ``period_start``, ``period_end``, ``exception``,
    ``snapshot_date``, ``occurrences`` and ``total``.  Each request gets a CSV file
    in ``report=exceptions_selectionnees_<start>_<end>_<request>``: a row per
    exception by falling total, a column per date (``dd-MM``, or ISO when two dates
    share that), then the total.  As every report has columns of its own, its
    lines are made by Spark and written as text.
    """
    quoted = F.concat(F.lit('"'), F.regexp_replace("exception", '"', '""'), F.lit('"'))
    in_order = F.array_sort(F.collect_list(F.struct("snapshot_date", "occurrences")))
    keys = ["request_id", "period_start", "period_end"]
    lines = cells.groupBy(*keys, "exception", "total").agg(in_order.alias("cells")).select(
        *keys, F.lit(1).alias("line"), "total", "exception", F.col("cells.snapshot_date").alias("dates"),
        F.concat_ws(",", quoted, F.array_join(F.col("cells.occurrences").cast("array<string>"), ","), F.col("total").cast("string")).alias("value"),
    )
    short = F.transform("dates", lambda day: F.date_format(day, "dd-MM"))
    names = F.when(F.size(F.array_distinct(short)) == F.size(short), short).otherwise(F.col("dates").cast("array<string>"))
    headers = lines.groupBy(*keys).agg(F.first("dates").alias("dates")).select(
        *keys, F.lit(0).alias("line"), F.concat_ws(",", F.lit("exception"), F.array_join(names, ","), F.lit("total")).alias("value")
    )
    report = F.concat_ws("_", F.lit("exceptions_selectionnees"), *[F.col(name).cast("string") for name in ("period_start", "period_end", "request_id")])
    every = lines.drop("dates").unionByName(headers, allowMissingColumns=True).withColumn("report", report)
    ordered = every.repartition("report").sortWithinPartitions("report", "line", F.col("total").desc(), "exception")
    folder = f"{out_dir.rstrip('/')}/selections"
    ordered.select("report", "value").write.mode("overwrite").partitionBy("report").text(folder)
    return folder
