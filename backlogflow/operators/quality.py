"""Audits of the delivered extracts: dates, copies, deliveries, text variants."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from backlogflow.functions.dates import had_time, parse_date_cell
from backlogflow.functions.text import file_day_of
from backlogflow.schema import DATE, EXCEPTION, REQUIRED_HEADERS, TICKET


def quarantine_undated(raw: DataFrame) -> DataFrame:
    """Raw rows whose Date cell gives no date, copies kept, with file, line and cell."""
    return raw.where(parse_date_cell("date_cell").isNull()).select(
        "extract_file", "sheet_row", "loaded_at", "date_cell", TICKET
    )


def date_cell_parsing(raw: DataFrame) -> DataFrame:
    """Each distinct Date cell (NULL included once) with its date, time flag and row count."""
    counts = raw.groupBy("date_cell").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "date_cell",
        parse_date_cell("date_cell").alias(DATE),
        had_time("date_cell").alias("had_time"),
        "rows",
    )


def double_loaded_rows(raw: DataFrame) -> DataFrame:
    """Per delivery, how many rows are extra whole copies of another row.

    Copies share file, load time and sheet line, so rows are grouped on those
    three plus a 64-bit hash of every other column and its NULL flag:
    the shuffle carries four narrow columns instead of whole rows, which
    matters when a free-text comment runs to thousands of characters.
    """
    key = ["extract_file", "loaded_at", "sheet_row"]
    rest = [c for c in raw.columns if c not in key]
    digest = F.xxhash64(*[x for c in rest for x in (F.col(c), F.col(c).isNull())]) if rest else F.lit(0)
    copies = (
        raw.select(*key, digest.alias("_h"))
        .groupBy(*key, "_h")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return copies.groupBy("extract_file", "loaded_at").agg(
        F.sum(F.col("_n") - 1).cast("long").alias("copied_rows")
    )


def late_dated_rows(rows: DataFrame) -> DataFrame:
    """Dated rows whose date differs from the day named in their file, with the gap in days."""
    with_day = rows.withColumn("file_day", file_day_of("extract_file"))
    return with_day.where(
        F.col("file_day").isNotNull() & (F.col(DATE) != F.col("file_day"))
    ).select(
        "extract_file", "sheet_row", "loaded_at", "file_day", DATE,
        F.datediff("file_day", DATE).cast("int").alias("days_behind"),
    )


def delivery_lateness(files: DataFrame) -> DataFrame:
    """Per delivery, days between the named day and arrival, and whether it came first."""
    deliveries = files.select("extract_file", "delivered_at", "file_day").distinct()
    first = F.min("delivered_at").over(Window.partitionBy("extract_file"))
    return deliveries.select(
        "extract_file", "delivered_at", "file_day",
        F.datediff(F.to_date("delivered_at"), F.col("file_day")).cast("int").alias("days_late"),
        (F.col("delivered_at") == first).alias("first_delivery"),
    )


def redelivered_files(files: DataFrame) -> DataFrame:
    """Workbooks delivered at two or more distinct times, with how often the content changed."""
    return (
        files.groupBy("extract_file")
        .agg(
            F.count_distinct("delivered_at").alias("deliveries"),
            F.count_distinct("checksum").alias("checksums"),
            F.min("delivered_at").alias("first_at"),
            F.max("delivered_at").alias("last_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


def header_problems(files: DataFrame, required=REQUIRED_HEADERS) -> DataFrame:
    """Deliveries that cannot be read, or whose header lacks a required column.

    Header names match after surrounding spaces are removed; case and accents
    must match.  ``missing`` lists the absent names in the required order.
    """
    deliveries = files.select("extract_file", "delivered_at", "headers").distinct()
    cleaned = F.transform("headers", lambda h: F.trim(h))
    wanted = F.array(*[F.lit(h) for h in required])
    missing = F.filter(wanted, lambda h: ~F.coalesce(F.array_contains(cleaned, h), F.lit(False)))
    checked = deliveries.select(
        "extract_file", "delivered_at",
        F.when(F.col("headers").isNull(), F.lit("unreadable"))
        .when(F.size(missing) > 0, F.lit("missing_columns")).alias("problem"),
        F.when(F.col("headers").isNotNull(), missing).alias("missing"),
    )
    return checked.where(F.col("problem").isNotNull())


@pandas_udf(T.StringType())
def _fold_exception(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower()
    )


def _fold_reference(text: Column) -> Column:
    return F.upper(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def _variants(raw: DataFrame, column: str, fold) -> DataFrame:
    counts = raw.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    folded = counts.withColumn("normalized", fold(F.col(column)))
    return (
        folded.groupBy("normalized")
        .agg(
            F.array_sort(F.collect_list(column)).alias("variants"),
            F.sum("_n").cast("long").alias("rows"),
        )
        .where(F.size("variants") >= 2)
    )


def exception_text_variants(raw: DataFrame) -> DataFrame:
    """Exception texts equal after NFC, trimming and lower-casing, grouped.

    The folding needs Unicode normalization, which Spark lacks, so it runs in
    an Arrow-batched pandas UDF, but only over the distinct texts.
    """
    return _variants(raw, EXCEPTION, _fold_exception)


def ticket_ref_variants(raw: DataFrame) -> DataFrame:
    """Ticket references equal after trimming and upper-casing, grouped."""
    return _variants(raw, TICKET, _fold_reference)


def column_profile(raw: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column, one row per column.

    Each column is read and grouped on its own, by 128-bit digests, so that a task
    holds the distinct values of one column only and long texts stay out of the
    shuffle.
    """
    def profile(name: str) -> DataFrame:
        digest = F.unhex(F.md5(F.col(name).cast("string").cast("binary"))).alias("_digest")
        values = raw.select(digest).groupBy("_digest").agg(F.count(F.lit(1)).alias("_n"))
        return values.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_digest").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulls"),
            F.count("_digest").alias("distinct_values"),
        ).select(F.lit(name).alias("column_name"), "rows", "nulls", "distinct_values")

    return reduce(DataFrame.unionByName, map(profile, raw.columns))
