"""Live jobs over the outcry fill feed.

The feed is read as a stream (any streaming source with the fill schema).
One job keeps the ledger: it stores the fills of every micro-batch with
`podium.streaming.sink`, and a reader takes the earliest copy per trade_id (a
min over (recorded_at, ...)), so a re-sent fill changes nothing and the
earliest arrival wins even when both copies land in one micro-batch or when
copies disagree. Copies may come at any delay; the job need not remember the
fills it has seen, so its memory does not grow with the feed.

The live tables are read from that ledger, always consistent with the
fills processed so far:

- ledger: the cleaned, flagged ledger (as `clean_ledger`);
- counterparty counts and outcry standings: legs of the ledger, counted,
  settled and ranked as the batch reports do;
- fills per minute: one-minute windows of trade time; a fill is on time when
  it arrived at most ten minutes after its window ended, late otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.plans import ledger as L
from podium.sources.tables import TRADE_FILLS
from podium.streaming import sink

LEDGER_STATE = T.StructType([f for f in TRADE_FILLS.fields])
# A fill is on time when it arrives at most this long after its minute ends.
ON_TIME_MINUTES = 10
# Stored fills that one task sorts or counts at a time.
ROWS_PER_PART = 250_000


def read_fill_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The fill feed arriving as parquet files in `folder`, oldest first."""
    return (spark.readStream.schema(TRADE_FILLS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


# ---------------------------------------------------------------- ledger

def start_ledger(fills: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                 compact_every: int | None = None):
    """Keeps the earliest copy of every fill in `table`, snapshotting it
    every `compact_every` batches when given."""
    return sink.run_append_stream(fills, table, checkpoint, LEDGER_STATE, L.first_arrivals, trigger, compact_every)


def first_fills(spark: SparkSession, table: str, parts: int | None = None) -> DataFrame:
    """The earliest copy of every fill kept by `start_ledger`, in `parts` when given."""
    return sink.read_current(spark, table, LEDGER_STATE, lambda fills: L.first_arrivals(fills, parts))


def ledger_table(spark: SparkSession, table: str, sessions: DataFrame, parts: int | None = None) -> DataFrame:
    """The ledger kept by `start_ledger`, cleaned and flagged as `clean_ledger`."""
    return L.flag_late(L.tidy_fills(first_fills(spark, table, parts)), sessions).select(*L.LEDGER_COLUMNS, "late", "self_trade")


# ---------------------------------------------------------------- derived live tables

def counterparty_counts_table(spark: SparkSession, table: str, sessions: DataFrame) -> DataFrame:
    """Distinct counterparties per session and team over the ledger so far.

    Fills and pairs of teams are dealt out in parts of about ROWS_PER_PART
    stored rows, so that a task's memory does not grow with the feed."""
    parts = 1 + sink.stored_rows(spark, table, LEDGER_STATE) // ROWS_PER_PART
    legs = L.legs(ledger_table(spark, table, sessions, parts))
    pairs = legs.select("session", "team", "counterparty").repartition(parts, "session", "team", "counterparty").distinct()
    return pairs.groupBy("session", "team").agg(F.count("counterparty").alias("unique_counterparties"))


def outcry_standings_table(spark: SparkSession, table: str, sessions: DataFrame) -> DataFrame:
    """Outcry standings over the ledger so far (late fills included). The
    written batches hold every ledger row at least once, so twice their row
    count bounds a session's teams."""
    ledger = ledger_table(spark, table, sessions)
    bound = 2 * sink.stored_rows(spark, table, LEDGER_STATE)
    return L.outcry_standings(L.trade_legs(ledger, sessions), bound)


# ---------------------------------------------------------------- fills per minute

def fills_per_minute_table(spark: SparkSession, table: str, on_time_minutes: int = ON_TIME_MINUTES) -> DataFrame:
    """Per session and minute of trade time: on-time fills and lots, and late
    fills, from the ledger (re-sent copies count once, at their
    earliest arrival)."""
    start = F.date_trunc("minute", F.col("traded_at"))
    deadline = start + F.expr(f"INTERVAL {1 + on_time_minutes} MINUTES")
    on_time = F.col("recorded_at") <= deadline
    return (first_fills(spark, table).withColumn("window_start", start).withColumn("_on_time", on_time)
            .groupBy("session", "window_start")
            .agg(F.count_if("_on_time").alias("fills"),
                 F.coalesce(F.sum(F.when(F.col("_on_time"), F.col("size"))), F.lit(0)).cast(L.LOTS).alias("lots"),
                 F.count_if(~F.col("_on_time")).alias("late_fills")))
