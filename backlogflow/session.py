"""Session settings and the shared folder jobs write their state to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE coalesces small shuffles, turns a join
# into a broadcast only after measuring the smaller side at run time, and
# splits skewed join partitions (a placeholder ticket reference can hold a
# large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streams keep (date, ticket) keys without a watermark (late rows are never
    # dropped), so their state lives in RocksDB off the JVM heap, with
    # changelog checkpoints so each micro-batch uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "backlogflow",
                  shuffle_partitions: int | None = None, initial_partitions: int | None = None,
                  **extra) -> SparkSession:
    """A SparkSession with :data:`RECOMMENDED_CONF` applied.

    ``initial_partitions`` sets how many partitions a shuffle starts with before
    AQE merges small ones; size it to the shuffled bytes / 128 MB for the
    largest (date, ticket) shuffle so that no reducer holds more than fits in
    its memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if initial_partitions:
        builder = builder.config(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(initial_partitions)
        )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their checkpoints, staged tables and progress logs there, so an
    executor or driver restart finds them again.  When the setting is absent
    and Spark runs in local mode (tests, a laptop), a fresh folder is created
    and registered as the checkpoint folder; on a cluster the setting is
    required, because a machine-local folder would not survive the loss of
    that machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, object store) "
                "before running jobs that keep state"
            )
        path = tempfile.mkdtemp(prefix="backlogflow-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder under :func:`shared_dir` for one run of a job; Spark creates it when writing."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used for intermediate results that a job reads more than once (a day's
    slice, per-exception counts, tickets' last rows): later steps read the
    written table instead of rescanning the source, the lineage is cut, and a
    lost executor does not force recomputation from the raw files.  Writing a
    table is one pass, where an RDD checkpoint would compute the data twice;
    the read-back also gives the optimizer real sizes for join planning.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stage")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
