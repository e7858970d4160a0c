"""Load delivered workbook rows into the clean snapshot table, safely rerunnable.

A run takes the deliveries (workbook and load time) that no earlier run has
processed, in batches of load time.  Each batch is written to its own folders
(rows with a date, quarantined rows without one) and then committed by one file
that lists its deliveries and their dates; a batch that was stopped before that
is written again, so no row is lost or duplicated, and a delivery that arrives
late is loaded by the next run whatever its load time.  The clean table,
partitioned by snapshot date, is then brought up to date for the dates the new
batches touch: for every workbook only the rows of its latest delivery are kept
(a re-delivery replaces, never adds), and whole-row copies from a double load
appear once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backlogflow.functions.dates import parse_date_cell
from backlogflow.operators import snapshots
from backlogflow.operators.quality import header_problems
from backlogflow.schema import DATE, EXCEPTION, SNAPSHOT_ROWS, TICKET
from backlogflow.session import materialize, run_folder
from backlogflow.sinks.reports import write_table
from backlogflow.sources.tables import read_table

# Columns of the clean snapshot table, in order.
TABLE_COLUMNS = (
    "extract_file", "sheet_row", "loaded_at", DATE, "ticket_ref", "exception",
    "opened_at", "updated_at", "summary", "assignee_group", "priority", "comment",
)
COPY_KEY = ("extract_file", "loaded_at", "sheet_row")
DELIVERY = ["extract_file", "loaded_at"]
# Most files that one write adds to a date of a table.
FILES_PER_DATE = 16
_EPOCH = dt.date(1970, 1, 1)

PROGRESS = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("extract_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("dates", T.ArrayType(T.DateType())),
])

DELIVERY_SCHEMA = T.StructType(
    [f for f in SNAPSHOT_ROWS.fields if f.name != "date_cell"]
    + [T.StructField("batch", T.StringType()), T.StructField(DATE, T.DateType())]
)


def batch_start(loaded_at, batch_days: int):
    """First day of the load-time batch of a timestamp column (batches of ``batch_days`` days)."""
    day = F.to_date(loaded_at)
    return F.date_sub(day, (F.datediff(day, F.lit(_EPOCH)) % batch_days).cast("int"))


def replaced_deliveries(deliveries: DataFrame) -> DataFrame:
    """The deliveries that a later one of the same workbook replaces.

    They are few, and as a written table their size is known, so that Spark can
    take their rows out of a large table without shuffling it.
    """
    newest = deliveries.groupBy("extract_file").agg(F.max("loaded_at").alias("newest"))
    return materialize(deliveries.join(newest, "extract_file").where("loaded_at < newest").select(DELIVERY).distinct())


def latest_delivery_rows(rows: DataFrame) -> DataFrame:
    """Rows of each workbook's latest delivery among ``rows``, whole copies once.

    Rows equal in file, load time and sheet line are copies, so keeping one
    per key is exact.
    """
    replaced = replaced_deliveries(rows.select(DELIVERY).distinct())
    return rows.join(replaced, DELIVERY, "left_anti").dropDuplicates(list(COPY_KEY))


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path``, on any file system Spark reads."""
    try:
        spark.read.schema("batch string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_progress(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The committed batches of a job, one row per delivery they processed."""
    path = f"{out_dir}/_progress/{name}"
    if not _exists(spark, path):
        return spark.createDataFrame([], PROGRESS)
    return spark.read.schema(PROGRESS).parquet(path)


def last_batch(spark: SparkSession, out_dir: str, name: str, before: str | None = None) -> str | None:
    """The label of the last committed batch of a job, or of the last one ``before`` a label."""
    done = read_progress(spark, out_dir, name)
    if before is not None:
        done = done.where(F.col("batch") < before)
    return done.agg(F.max("batch")).first()[0]


def batch_label(batch: int | str) -> str:
    """Folder label of a batch number; labels sort like the numbers."""
    return f"{int(batch):012d}"


def commit_batch(spark: SparkSession, out_dir: str, name: str, batch: int | str, deliveries: DataFrame | None = None) -> None:
    """Record a batch of a job as done, with the deliveries it processed, as one file that appears at once."""
    if deliveries is None:
        deliveries = spark.createDataFrame([(None, None, None)], T.StructType(PROGRESS.fields[1:]))
    if "dates" not in deliveries.columns:
        deliveries = deliveries.withColumn("dates", F.lit(None).cast("array<date>"))
    rows = deliveries.withColumn("batch", F.lit(batch_label(batch))).select(PROGRESS.names)
    rows.coalesce(1).write.mode("append").parquet(f"{out_dir}/_progress/{name}")


def by_batch(rows: DataFrame, batch_days: int) -> DataFrame:
    """The rows as a written table with their batch's ``start``, one folder per start, so that a batch reads its own rows only."""
    spark = rows.sparkSession
    dealt = rows.withColumn("start", batch_start("loaded_at", batch_days))
    path = run_folder(spark, "stage")
    dealt.write.partitionBy("start").parquet(path)
    return spark.read.schema(dealt.schema).parquet(path)


def new_batches(spark: SparkSession, raw: DataFrame, out_dir: str, name: str,
                batch_days: int) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """Label, rows and deliveries of each batch of ``raw`` that the job has not processed yet.

    A batch holds the new deliveries of ``batch_days`` days of load time.
    Commit each batch before taking the next.  Several batches are dealt out in one
    pass first, so ``raw`` is not read again for each of them.
    """
    done = materialize(read_progress(spark, out_dir, name).select(DELIVERY))
    found = raw.select(DELIVERY).distinct().join(done, DELIVERY, "left_anti")
    new = materialize(found.withColumn("start", batch_start("loaded_at", batch_days)))
    starts = [row[0] for row in new.select("start").distinct().sort("start").collect()]
    if len(starts) > 1:
        raw = by_batch(raw.where(batch_start("loaded_at", batch_days).isin(starts)), batch_days)
    for start in starts:
        begin = dt.datetime.combine(start, dt.time())
        inside = (F.col("loaded_at") >= F.lit(begin)) & (F.col("loaded_at") < F.lit(begin + dt.timedelta(days=batch_days)))
        deliveries = new.where(F.col("start") == F.lit(start)).drop("start")
        rows = raw.where(F.col("start") == F.lit(start)).drop("start") if len(starts) > 1 else raw.where(inside)
        processed = materialize(done.where(inside))
        if not processed.isEmpty():
            rows = rows.join(processed, DELIVERY, "left_anti")
        last = last_batch(spark, out_dir, name)
        yield batch_label(0 if last is None else int(last) + 1), rows, deliveries


def by_date(rows: DataFrame) -> DataFrame:
    """Rows gathered by date before a write partitioned by it, a large date over several tasks; whole copies once.

    Copies share their date and file, so they meet in this one shuffle.
    """
    dealt = rows.withColumn("_file", F.pmod(F.xxhash64("extract_file", "sheet_row"), F.lit(FILES_PER_DATE)))
    return dealt.repartition(DATE, "_file").dropDuplicates([DATE, "_file", *COPY_KEY]).drop("_file")


def ingest_batch(spark: SparkSession, rows: DataFrame, out_dir: str, batch: int | str) -> None:
    """Write one batch of delivered rows (dated and quarantined ones) and commit it.

    ``rows`` are raw snapshot rows of the batch.  Every output goes to a
    folder named after the batch and is overwritten as a whole, so writing
    the same batch twice gives the same result.  Dated rows are stored as they
    arrive; :func:`compact` gathers them by date and drops copies.
    """
    label = batch_label(batch)
    parsed = rows.select("*", parse_date_cell("date_cell").alias(DATE))
    deliveries = materialize(parsed.select(*DELIVERY, DATE).distinct().groupBy(DELIVERY).agg(F.collect_set(DATE).alias("dates")))
    kept = parsed.join(replaced_deliveries(deliveries), DELIVERY, "left_anti")
    kept.where(F.col(DATE).isNotNull()).select(
        *[f.name for f in DELIVERY_SCHEMA.fields if f.name != "batch"]
    ).write.mode("overwrite").parquet(f"{out_dir}/deliveries/batch={label}")
    kept.where(F.col(DATE).isNull()).select(
        "extract_file", "sheet_row", "loaded_at", "date_cell", "ticket_ref"
    ).dropDuplicates(list(COPY_KEY)).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={label}")
    commit_batch(spark, out_dir, "batches", label, deliveries)


def _deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(DELIVERY_SCHEMA).option("basePath", f"{out_dir}/deliveries").parquet(
        f"{out_dir}/deliveries"
    )


def _replaced(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested deliveries that a later one replaces, also when none of its rows has a date."""
    return replaced_deliveries(read_progress(spark, out_dir, "batches").select(DELIVERY))


def compact(spark: SparkSession, out_dir: str) -> None:
    """Rewrite the clean table's dates touched by the batches since the last call.

    Touched dates are those of any delivery (old or new) of a workbook
    delivered in those batches, as the committed batches list them; each is
    rewritten from the latest deliveries with dynamic partition overwrite,
    leaving every other date untouched.  That overwrite skips dates without
    rows, so a date that only replaced deliveries had is emptied by itself.
    """
    done = read_progress(spark, out_dir, "batches")
    newest, compacted = last_batch(spark, out_dir, "batches"), last_batch(spark, out_dir, "compacted")
    if newest is None or newest == compacted:
        return
    files = done.where(F.col("batch") > (compacted or "")).select("extract_file").distinct()
    touched = done.join(files, "extract_file", "left_semi").select(F.explode("dates").alias(DATE)).distinct()
    dates = [r[0] for r in touched.collect()]
    if dates:
        replaced = _replaced(spark, out_dir)
        holding = done.select("batch", F.explode("dates").alias(DATE)).where(F.col(DATE).isin(dates)).select("batch").distinct()
        rows = _deliveries(spark, out_dir).where(F.col("batch").isin([r[0] for r in holding.collect()]) & F.col(DATE).isin(dates))
        (
            by_date(rows.join(replaced, DELIVERY, "left_anti").select(*TABLE_COLUMNS))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DATE)
            .parquet(f"{out_dir}/table")
        )
        kept = done.join(replaced, DELIVERY, "left_anti").select(F.explode("dates").alias(DATE))
        nothing = spark.createDataFrame([], T.StructType([f for f in DELIVERY_SCHEMA.fields if f.name not in ("batch", DATE)]))
        for (date,) in touched.join(kept, DATE, "left_anti").collect():
            nothing.write.mode("overwrite").parquet(f"{out_dir}/table/{DATE}={date}")
    commit_batch(spark, out_dir, "compacted", newest)


def read_clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean snapshot table, restricted to each workbook's latest delivery.

    The restriction hides replaced rows while a stopped :func:`compact` waits to
    be run again.
    """
    schema = T.StructType(
        [f for f in DELIVERY_SCHEMA.fields if f.name not in ("batch", DATE)]
        + [T.StructField(DATE, T.DateType())]
    )
    if not _exists(spark, f"{out_dir}/table"):
        return spark.createDataFrame([], schema).select(*TABLE_COLUMNS)
    table = spark.read.schema(schema).parquet(f"{out_dir}/table")
    return table.join(_replaced(spark, out_dir), DELIVERY, "left_anti").select(*TABLE_COLUMNS)


def ingest_deliveries(spark: SparkSession, raw: DataFrame, files: DataFrame | None, out_dir: str,
                      batch_days: int = 7) -> DataFrame:
    """Ingest every delivery of ``raw`` not processed yet, then update and return the clean table.

    With ``files``, the deliveries whose header lacks required columns are
    written to ``header_problems``.
    """
    out_dir = out_dir.rstrip("/")
    if files is not None:
        header_problems(files).write.mode("overwrite").parquet(f"{out_dir}/header_problems")
    for label, rows, _ in new_batches(spark, raw, out_dir, "batches", batch_days):
        ingest_batch(spark, rows, out_dir, label)
    compact(spark, out_dir)
    return read_clean_table(spark, out_dir)


def ingest_extract_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              batch_days: int = 14) -> DataFrame:
    """Ingest snapshot_rows (with extract_files for header checks) into a clean table."""
    out = out_dir or run_folder(spark, "ingest")
    return ingest_deliveries(
        spark,
        read_table(spark, tables_dir, "snapshot_rows"),
        read_table(spark, tables_dir, "extract_files"),
        out,
        batch_days,
    )


# Column names of the event export that load_renamed_export reads by default.
EVENT_COLUMNS = {"ts": DATE, "user_id": TICKET, "event_type": EXCEPTION}


def load_renamed_export(spark: SparkSession, tables_dir: str, table: str = "events", mapping=None) -> DataFrame:
    """Another tool's ticket export in the snapshot schema, its other columns kept.

    ``mapping`` gives the snapshot name of each source column.  Missing ones are
    reported together before anything is read; rows without a date are dropped
    and numeric references become plain digits.
    """
    export = spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")
    rows = snapshots.drop_undated(snapshots.select_snapshot_columns(export, EVENT_COLUMNS if mapping is None else mapping))
    rest = [name for name in rows.columns if name not in snapshots.REQUIRED]
    return rows.select(DATE, F.col(TICKET).alias("ticket_id"), EXCEPTION, *rest)


def repair_snapshot_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All delivered rows with lost dates and exceptions filled in, written as the table ``repaired_history``."""
    out = out_dir or run_folder(spark, "repaired-history")
    repaired = snapshots.repaired_history(read_table(spark, tables_dir, "snapshot_rows"))
    return spark.read.parquet(write_table(repaired, f"{out.rstrip('/')}/repaired_history"))
