"""Keep the all-dates flow table current as deliveries arrive.

Each load-time batch adds the (date, ticket) pairs it reveals to a presence
store, partitioned by batch and date.  Only dates that gained a pair, and the
dates whose business predecessor gained one, are recomputed; the new flow
table version replaces exactly those dates and keeps the rest.  A batch is
committed with a marker after its version is written, so a restart resumes
after the last committed batch, and a half-written batch is redone from
scratch.  The markers list the deliveries processed, so one that arrives late
is taken up by the next run whatever its load time.  The flow table holds one row per date, so each version is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backlogflow.operators.calendar import overrides_frame, tag_comparisons, with_previous_date
from backlogflow.operators.flow import FLOW_COLUMNS, daily_flow
from backlogflow.plans.ingest import DELIVERY, _exists, batch_label, commit_batch, last_batch, new_batches
from backlogflow.schema import DATE, FLOW, TICKET
from backlogflow.session import run_folder
from backlogflow.sources.tables import dated_rows, read_table

PRESENCE = T.StructType([
    T.StructField(TICKET, T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField(DATE, T.DateType()),
])


def _presence(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/presence"
    if not _exists(spark, path):
        return spark.createDataFrame([], PRESENCE)
    return spark.read.schema(PRESENCE).option("basePath", path).parquet(path)


def _flow_version(spark: SparkSession, out_dir: str, batch) -> DataFrame:
    if batch is None:
        return spark.createDataFrame([], FLOW)
    return spark.read.schema(FLOW).parquet(f"{out_dir}/flow/version={batch}")


def affected_dates(changed: list[dt.date], overrides: DataFrame) -> list[dt.date]:
    """Changed dates plus every date whose business predecessor is a changed date."""
    spark = overrides.sparkSession
    if not changed:
        return []
    days = spark.createDataFrame([(d,) for d in changed], f"{DATE} date")
    tagged = tag_comparisons(days, overrides)
    return sorted({r[0] for r in tagged.select("_target").distinct().collect()})


def update_flow_batch(spark: SparkSession, pairs: DataFrame, overrides: DataFrame, out_dir: str,
                      batch: int | str) -> DataFrame:
    """Fold one batch of (date, ticket) pairs into the presence store and the flow table.

    Batches are folded in order, each committed before the next.  Returns the
    flow rows of the dates this batch changed (the updates to emit).
    """
    batch = batch_label(batch)
    pairs = pairs.persist()
    days = sorted(r[0] for r in pairs.select(DATE).distinct().collect())
    # Only the batch's own dates of the store can hold its pairs; the store is
    # partitioned by date, so this reads those partitions alone.
    known = _presence(spark, out_dir).where((F.col("batch") < batch) & F.col(DATE).isin(days))
    new = pairs.join(
        known.select(F.col(DATE).alias("_d"), F.col(TICKET).alias("_t")),
        (pairs[DATE] == F.col("_d")) & pairs[TICKET].eqNullSafe(F.col("_t")),
        "left_anti",
    )
    new.write.mode("overwrite").partitionBy(DATE).parquet(f"{out_dir}/presence/batch={batch}")
    pairs.unpersist()
    fresh = spark.read.schema(PRESENCE).option("basePath", f"{out_dir}/presence").parquet(
        f"{out_dir}/presence/batch={batch}"
    )
    changed = sorted(r[0] for r in fresh.select(DATE).distinct().collect())
    touched = affected_dates(changed, overrides)
    previous = last_batch(spark, out_dir, "flow", before=batch)
    if touched:
        needed_days = spark.createDataFrame([(d,) for d in touched], f"{DATE} date")
        needed = sorted(
            {r[0] for r in with_previous_date(needed_days, overrides).select("previous_date").collect()}
            | set(touched)
        )
        store = _presence(spark, out_dir).where((F.col("batch") <= batch) & F.col(DATE).isin(needed))
        recomputed = daily_flow(store.select(DATE, TICKET), overrides, shift=False).where(
            F.col(DATE).isin(touched)
        )
        version = _flow_version(spark, out_dir, previous).where(~F.col(DATE).isin(touched)).unionByName(
            recomputed.select(*FLOW_COLUMNS)
        )
    else:
        version = _flow_version(spark, out_dir, previous)
    version.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/flow/version={batch}")
    return _flow_version(spark, out_dir, batch).where(F.col(DATE).isin(touched))


def update_flow(spark: SparkSession, raw: DataFrame, overrides, out_dir: str, batch_days: int = 7) -> DataFrame:
    """Process every delivery of ``raw`` not processed yet and return the current flow table."""
    out_dir = out_dir.rstrip("/")
    overrides = overrides_frame(spark, overrides)
    raw = raw.select(*DELIVERY, "date_cell", TICKET)
    for label, rows, deliveries in new_batches(spark, raw, out_dir, "flow", batch_days):
        update_flow_batch(spark, dated_rows(rows).select(DATE, TICKET).distinct(), overrides, out_dir, label)
        commit_batch(spark, out_dir, "flow", label, deliveries)
    return _flow_version(spark, out_dir, last_batch(spark, out_dir, "flow"))


def incremental_flow_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            batch_days: int = 14) -> DataFrame:
    """Build the unshifted flow table batch by batch from snapshot_rows."""
    out = out_dir or run_folder(spark, "flow-updates")
    return update_flow(
        spark, read_table(spark, tables_dir, "snapshot_rows"),
        read_table(spark, tables_dir, "calendar_overrides"), out, batch_days,
    )
