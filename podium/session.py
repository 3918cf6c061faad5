"""Session settings and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Tasks that list the folders of a file tree.
LISTING_TASKS = 64
# Tasks for each core that read the files of a tree, LISTING_TASKS at least.
READING_TASKS_PER_CORE = 8


def build_session(master: str | None = None, app_name: str = "podium",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Builds a session with the settings the scoring jobs expect.

    Timestamps are kept in UTC, AQE re-plans joins and coalesces small
    shuffles, and the web UI stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes sure `DataFrame.checkpoint()` has a reliable folder to write to.

    The cluster's setting (`spark.checkpoint.dir`, or a folder already set
    on the context) is always used when present. Without one, a local-mode
    session gets a fresh scratch folder; on a cluster this raises, since a
    machine-local folder would not survive the loss of an executor.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Connect) session manages its own context: use the setting.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpointed jobs")
        return configured
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="podium-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpointed jobs")
    return sc._jsc.sc().getCheckpointDir().get()


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """While open, reads list folders in a few tasks instead of one task per
    folder: starting the tasks takes far longer than listing small folders."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous = spark.conf.get(name)
    spark.conf.set(name, str(LISTING_TASKS))
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def few_reading_tasks(files: DataFrame) -> DataFrame:
    """`files` read in a few tasks per core. Spark counts megabytes for opening
    a file, so a scan of many small ones has a task for every few of them, and
    starting the tasks takes far longer than reading."""
    try:
        cores = files.sparkSession.sparkContext.defaultParallelism
    except Exception:
        # Without a local context (a remote session) the scan is left as it is.
        return files
    return files.coalesce(max(LISTING_TASKS, READING_TASKS_PER_CORE * cores))


def materialize(df: DataFrame) -> DataFrame:
    """Writes `df` once as a parquet table under the checkpoint folder and
    returns a DataFrame reading it back, with its lineage cut.

    Used for the per-entity tables that several later steps read (a
    ranking reads its input three times): without it each reader would
    recompute everything upstream, including the scan of the line table.
    A written table is computed in one job, is read back column by column,
    and gives the optimizer its true size for later join choices.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/podium-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """`df` spread round-robin over the session's default parallelism when
    its scan arrives in fewer partitions (a small input in one file and row
    group), so that per-row work such as text cleaning runs on every core.
    Inputs already split by file and row group pass through unchanged."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Without a local context (a remote session) the scan is left as it is.
        return df
    return df.repartition(cores) if partitions < cores else df
