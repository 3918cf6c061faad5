"""Keyed tables kept current by a stream, on plain parquet.

A table is kept in one of two ways. `run_append_stream` stores each
micro-batch as it came, and a rule (`current`) makes the current rows out of
all stored ones when the table is read: nothing is held in memory between
batches, however many keys there are. `run_update_stream` stores what a
stateful aggregation in update mode emits, the new value of every key that
the batch touched. `batch_writer` stores each batch's rows under `<table>/batch_id=<n>/attempt=<id>/`, a folder no earlier write
used, so nothing is ever overwritten or removed: a batch replayed after a
restart writes a second, identical attempt. `read_latest` reads the table
back as one row per key: the row of the newest batch that emitted the key,
which carries the key's current state (attempts of one batch agree).

The streaming query's checkpoint records which batches are committed and
holds the aggregation state, so a restarted query resumes after the last
committed batch. Readers see whole attempts only: an attempt's folder gets
its files when its write job commits.

`compact` keeps reads short on a long-running feed without removing
anything: it writes the current state as a snapshot taken up to the newest
batch and then logs it; readers start from the newest logged snapshot and
read only the batches after it (older batch folders are pruned by their
partition value, not read).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
ATTEMPT = "attempt"


# Makes the current rows of a table out of its stored ones, which carry batch and attempt ids.
Rule = Callable[[DataFrame], DataFrame]


def batch_writer(table: str, compact_every: int | None = None, schema: T.StructType | None = None,
                 keys: list[str] | None = None, current: Rule | None = None) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function writing each micro-batch to a new folder,
    and, with `compact_every`, snapshotting the table (`schema`, and `keys`
    or `current`) after every that many batches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{table.rstrip('/')}/{BATCH}={batch_id}/{ATTEMPT}={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(path)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(batch.sparkSession, table, schema, keys, current)
    return write


SNAPSHOT_LOG = T.StructType([T.StructField("upto", T.LongType()), T.StructField(ATTEMPT, T.StringType())])


def _missing(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)


def _latest_snapshot(spark: SparkSession, table: str) -> tuple[int, str] | None:
    try:
        log = spark.read.schema(SNAPSHOT_LOG).parquet(f"{table.rstrip('/')}/_snapshot_log")
    except Exception as exc:
        if not _missing(exc):
            raise
        return None
    newest = log.agg(F.max(F.struct("upto", ATTEMPT)).alias("n")).first()["n"]
    return None if newest is None else (newest["upto"], newest[ATTEMPT])


def read_parts(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame | None:
    """The rows a reader needs: the newest logged snapshot (as batch `upto`)
    and every attempt of every later batch, with batch ids; None while the
    table has nothing yet."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType()),
                         T.StructField(ATTEMPT, T.StringType())])
    snapshot = _latest_snapshot(spark, table)
    try:
        parts = (spark.read.schema(full).option("basePath", table)
                 .parquet(f"{table.rstrip('/')}/{BATCH}=*/{ATTEMPT}=*"))
    except Exception as exc:
        if not _missing(exc):
            raise
        parts = None
    if snapshot is None:
        return parts
    upto, attempt = snapshot
    base = (spark.read.schema(schema).parquet(f"{table.rstrip('/')}/_snapshots/upto={upto}/{ATTEMPT}={attempt}")
            .withColumn(BATCH, F.lit(upto).cast("long")).withColumn(ATTEMPT, F.lit(attempt)))
    return base if parts is None else base.unionByName(parts.where(F.col(BATCH) > upto))


def read_current(spark: SparkSession, table: str, schema: T.StructType, current: Rule) -> DataFrame:
    """The rows that `current` makes out of the stored ones. An empty table
    (no batch yet) reads as no rows."""
    parts = read_parts(spark, table, schema)
    return spark.createDataFrame([], schema) if parts is None else current(parts)


def _newest(schema: T.StructType, keys: list[str]) -> Rule:
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return lambda parts: parts.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_latest(spark: SparkSession, table: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """One row per key: the values written by the newest batch holding it."""
    return read_current(spark, table, schema, _newest(schema, keys))


def stored_rows(spark: SparkSession, table: str, schema: T.StructType) -> int:
    """Rows a reader reads: at least the number of keys."""
    parts = read_parts(spark, table, schema)
    return 0 if parts is None else parts.count()


def compact(spark: SparkSession, table: str, schema: T.StructType, keys: list[str] | None = None,
            current: Rule | None = None) -> int | None:
    """Writes the current state as a snapshot up to the newest batch and logs
    it, so later reads skip the batches it covers; returns that batch id
    (None for an empty table). Nothing is rewritten or removed."""
    parts = read_parts(spark, table, schema)
    if parts is None:
        return None
    upto = parts.agg(F.max(BATCH)).first()[0]
    attempt = uuid.uuid4().hex
    read_current(spark, table, schema, current or _newest(schema, keys)).write.mode("errorifexists").parquet(
        f"{table.rstrip('/')}/_snapshots/upto={upto}/{ATTEMPT}={attempt}")
    spark.createDataFrame([(upto, attempt)], SNAPSHOT_LOG).write.mode("append").parquet(
        f"{table.rstrip('/')}/_snapshot_log")
    return upto


def run_append_stream(rows: DataFrame, table: str, checkpoint: str, schema: T.StructType, current: Rule,
                      trigger: dict | None = None, compact_every: int | None = None, prepare: Rule | None = None):
    """Starts storing each micro-batch of `rows`, changed by `prepare` when
    given, in `table`, which `read_current` reads by the rule `current`."""
    write = batch_writer(table, compact_every, schema, current=current)
    return (rows.writeStream
            .foreachBatch(lambda batch, batch_id: write(prepare(batch) if prepare else batch, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def run_update_stream(updates: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                      name: str | None = None, compact_every: int | None = None,
                      schema: T.StructType | None = None, keys: list[str] | None = None):
    """Starts `updates` (a streaming aggregation) in update mode into `table`,
    compacting it every `compact_every` batches when given."""
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(batch_writer(table, compact_every, schema, keys))
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()
