"""Streaming jobs: ingestion, backlog counts, flow, exception counts, alerts on new tickets and overdue extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backlogflow.functions.dates import parse_date_cell
from backlogflow.operators.calendar import overrides_frame, tag_comparisons, with_previous_date
from backlogflow.operators.extracts import overdue_extracts
from backlogflow.plans.incremental import affected_dates, update_flow_batch
from backlogflow.plans.ingest import (
    PROGRESS,
    batch_label,
    commit_batch,
    compact,
    ingest_batch,
    last_batch,
    read_clean_table,
    read_progress,
)
from backlogflow.schema import DATE, EXCEPTION, EXTRACT_FILES, FLOW, SNAPSHOT_ROWS, TICKET
from backlogflow.session import materialize


def snapshot_row_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1000) -> DataFrame:
    """Raw snapshot rows arriving as Parquet files in ``landing_dir`` (oldest file first)."""
    return (
        spark.readStream.schema(SNAPSHOT_ROWS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def delivery_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1000) -> DataFrame:
    """Descriptions of delivered workbooks arriving as Parquet files in ``landing_dir``."""
    return (
        spark.readStream.schema(EXTRACT_FILES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def _run(query_writer, checkpoint: str, available_now: bool):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _versioned_merge(spark: SparkSession, out_dir: str, name: str, schema: T.StructType,
                     updates: DataFrame, keys: list[str], batch) -> None:
    """Write version ``batch`` of a small keyed table: the last committed version with
    ``updates`` replacing rows of the same keys, then commit it."""
    label = batch_label(batch)
    previous = last_batch(spark, out_dir, name, before=label)
    base = (
        spark.read.schema(schema).parquet(f"{out_dir}/{name}/version={previous}")
        if previous else spark.createDataFrame([], schema)
    )
    merged = base.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(*schema.names))
    merged.write.mode("overwrite").parquet(f"{out_dir}/{name}/version={label}")
    commit_batch(spark, out_dir, name, label)


def read_version(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """The latest committed version of a table kept by a stream."""
    latest = last_batch(spark, out_dir, name)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/{name}/version={latest}")


def run_ingest_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = True):
    """Continuously load arriving rows into the clean snapshot table.

    Each micro-batch is written as an ingestion batch named after its id
    (dated rows, quarantined rows), then the dates it touches are rebuilt
    from each workbook's latest delivery, whatever order deliveries arrive
    in.  Returns the streaming query.
    """
    spark = stream.sparkSession
    out_dir = out_dir.rstrip("/")

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, out_dir, batch_id)
        compact(spark, out_dir)

    return _run(stream.writeStream.foreachBatch(load), checkpoint, available_now)


def ingested_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean table kept by :func:`run_ingest_stream`."""
    return read_clean_table(spark, out_dir.rstrip("/")).select(
        "extract_file", "sheet_row", "loaded_at", DATE, TICKET, EXCEPTION
    )


COUNTS = T.StructType([T.StructField(DATE, T.DateType()), T.StructField("ticket_count", T.LongType())])


def run_ticket_count_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True):
    """Distinct non-NULL tickets per date, updated as rows (late ones included) arrive.

    Streaming deduplication of (date, ticket) keeps its state in the
    checkpointed state store; the per-date counts it updates are merged into
    a small versioned table.
    """
    spark = stream.sparkSession
    out_dir = out_dir.rstrip("/")
    dated = stream.select(parse_date_cell("date_cell").alias(DATE), TICKET).where(F.col(DATE).isNotNull())
    counts = dated.dropDuplicates([DATE, TICKET]).groupBy(DATE).agg(F.count(TICKET).alias("ticket_count"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        _versioned_merge(spark, out_dir, "counts", COUNTS, batch, [DATE], batch_id)

    return _run(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


EXCEPTION_COUNTS = T.StructType([
    T.StructField(DATE, T.DateType()),
    T.StructField(EXCEPTION, T.StringType()),
    T.StructField("occurrences", T.LongType()),
])


def run_exception_day_count_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                                   available_now: bool = True):
    """Rows per (date, exception), kept current by a streaming aggregation."""
    spark = stream.sparkSession
    out_dir = out_dir.rstrip("/")
    counts = (
        stream.select(parse_date_cell("date_cell").alias(DATE), EXCEPTION)
        .where(F.col(DATE).isNotNull() & F.col(EXCEPTION).isNotNull())
        .groupBy(DATE, EXCEPTION)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        _versioned_merge(spark, out_dir, "exception_counts", EXCEPTION_COUNTS, batch,
                         [DATE, EXCEPTION], batch_id)

    return _run(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def run_daily_flow_stream(stream: DataFrame, overrides, out_dir: str, checkpoint: str,
                          available_now: bool = True):
    """Unshifted daily flow maintained as rows arrive.

    Each micro-batch adds its (date, ticket) pairs to a presence store and
    recomputes the dates it changed and their successors; the changed rows
    are appended to ``updates`` as they are emitted.
    """
    spark = stream.sparkSession
    out_dir = out_dir.rstrip("/")
    overrides = overrides_frame(spark, overrides)
    pairs = stream.select(parse_date_cell("date_cell").alias(DATE), TICKET).where(F.col(DATE).isNotNull())

    def fold(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        changed = update_flow_batch(spark, batch.select(DATE, TICKET).distinct(), overrides, out_dir, label)
        changed.withColumn("batch", F.lit(label)).write.mode("overwrite").parquet(
            f"{out_dir}/updates/batch={label}"
        )
        commit_batch(spark, out_dir, "flow", label)

    return _run(pairs.writeStream.foreachBatch(fold), checkpoint, available_now)


ALERT_PRESENCE = T.StructType([
    T.StructField(TICKET, T.StringType()),
    T.StructField("min_exception", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField(DATE, T.DateType()),
])
ALERTS = T.StructType([
    T.StructField(DATE, T.DateType()),
    T.StructField(TICKET, T.StringType()),
    T.StructField(EXCEPTION, T.StringType()),
])


def _alerts(spark: SparkSession, out_dir: str, before: str | None = None) -> DataFrame:
    """Alerts as of the last committed micro-batch, or the last one ``before`` a label: each date's from the batch that last touched it."""
    done = read_progress(spark, out_dir, "alerts")
    if before is not None:
        done = done.where(F.col("batch") < before)
    last = done.select("batch", F.explode("dates").alias(DATE)).groupBy(DATE).agg(F.max("batch").alias("batch"))
    if last.isEmpty():
        return spark.createDataFrame([], ALERTS)
    stored = spark.read.schema(T.StructType([*ALERTS.fields, T.StructField("batch", T.StringType())])).parquet(f"{out_dir}/alerts")
    return stored.join(last, [DATE, "batch"], "left_semi").select(ALERTS.names)


def run_new_ticket_alert_stream(stream: DataFrame, overrides, out_dir: str, checkpoint: str,
                                available_now: bool = True):
    """Alerts on tickets new on a date, with withdrawals when late rows disprove them.

    A ticket is new on d when it has a row on d and none on pred(d); its
    alert names the smallest non-NULL exception of its rows on d.  Each
    micro-batch recomputes the alerts of the dates it touched and of their
    successors, appends the differences to ``events`` ('alert' or
    'withdrawal') and writes the alerts of these dates only, which from then on
    stand for the dates.
    """
    spark = stream.sparkSession
    out_dir = out_dir.rstrip("/")
    overrides = overrides_frame(spark, overrides)
    rows = stream.select(parse_date_cell("date_cell").alias(DATE), TICKET, EXCEPTION).where(
        F.col(DATE).isNotNull()
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        keyed = batch.groupBy(DATE, TICKET).agg(F.min(EXCEPTION).alias("min_exception"))
        keyed.write.mode("overwrite").partitionBy(DATE).parquet(f"{out_dir}/presence/batch={label}")
        store_path = f"{out_dir}/presence"
        store = spark.read.schema(ALERT_PRESENCE).option("basePath", store_path).parquet(store_path).where(
            F.col("batch") <= label
        )
        changed = sorted(r[0] for r in keyed.select(DATE).distinct().collect())
        touched = affected_dates(changed, overrides)
        if touched:
            days = spark.createDataFrame([(d,) for d in touched], f"{DATE} date")
            needed = sorted(
                {r[0] for r in with_previous_date(days, overrides).select("previous_date").collect()}
                | set(touched)
            )
            current = (
                store.where(F.col(DATE).isin(needed))
                .groupBy(DATE, TICKET)
                .agg(F.min("min_exception").alias(EXCEPTION))
            )
            tagged = tag_comparisons(current, overrides).where(F.col("_target").isin(touched))
            fresh = materialize(
                tagged.groupBy(F.col("_target").alias("_d"), TICKET)
                .agg(
                    F.bool_or("_is_current").alias("_on_day"),
                    F.bool_or(~F.col("_is_current")).alias("_on_prev"),
                    F.min(F.when(F.col("_is_current"), F.col(EXCEPTION))).alias(EXCEPTION),
                )
                .where(F.col("_on_day") & ~F.col("_on_prev"))
                .select(F.col("_d").alias(DATE), TICKET, EXCEPTION)
            )
            old = _alerts(spark, out_dir, before=label).where(F.col(DATE).isin(touched))
            added = fresh.exceptAll(old).withColumn("event", F.lit("alert"))
            withdrawn = old.exceptAll(fresh).withColumn("event", F.lit("withdrawal"))
            added.unionByName(withdrawn).withColumn("batch", F.lit(label)).write.mode("overwrite").parquet(
                f"{out_dir}/events/batch={label}"
            )
            fresh.repartition(DATE).write.mode("overwrite").partitionBy(DATE).option("partitionOverwriteMode", "static").parquet(
                f"{out_dir}/alerts/batch={label}"
            )
        commit_batch(spark, out_dir, "alerts", label, spark.createDataFrame(
            [(None, None, touched)], T.StructType(PROGRESS.fields[1:])
        ))

    return _run(rows.writeStream.foreachBatch(fold), checkpoint, available_now)


FIRST_DELIVERIES = T.StructType([
    T.StructField("queue", T.StringType()),
    T.StructField("file_day", T.DateType()),
    T.StructField("first_delivered_at", T.TimestampNTZType()),
])


def run_overdue_extract_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                               available_now: bool = True):
    """First readable delivery of every queue's daily extract, kept current as deliveries arrive in any order.

    An extract becomes overdue because nothing arrives, which no micro-batch
    can notice; :func:`overdue_extract_alerts` therefore derives the alerts from
    this table whenever it is asked.  Deliveries that could not be opened (null
    headers) count as none.
    """
    spark = stream.sparkSession
    out_dir = out_dir.rstrip("/")
    first = stream.where(F.col("headers").isNotNull()).groupBy("queue", "file_day").agg(
        F.min("delivered_at").alias("first_delivered_at")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        _versioned_merge(spark, out_dir, "first_deliveries", FIRST_DELIVERIES, batch, ["queue", "file_day"], batch_id)

    return _run(first.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def overdue_extract_alerts(spark: SparkSession, out_dir: str, today: dt.date | None = None) -> DataFrame:
    """Extracts overdue on ``today`` by the table of :func:`run_overdue_extract_stream`; an alert stays when its extract arrives late."""
    return overdue_extracts(read_version(spark, out_dir.rstrip("/"), "first_deliveries", FIRST_DELIVERIES), today)


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alert set kept by :func:`run_new_ticket_alert_stream`."""
    return _alerts(spark, out_dir.rstrip("/"))


def current_flow(spark: SparkSession, out_dir: str) -> DataFrame:
    """The flow table kept by :func:`run_daily_flow_stream`."""
    return read_version(spark, out_dir.rstrip("/"), "flow", FLOW)


def current_ticket_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-date counts kept by :func:`run_ticket_count_stream`."""
    return read_version(spark, out_dir.rstrip("/"), "counts", COUNTS)


def current_exception_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-(date, exception) counts kept by :func:`run_exception_day_count_stream`."""
    return read_version(spark, out_dir.rstrip("/"), "exception_counts", EXCEPTION_COUNTS).select(
        DATE, EXCEPTION, "occurrences"
    )
