"""The portal's posted scores kept current from a stream of postings.

Postings may arrive in any order. The state per (case, heat, sub-heat,
team) is the newest posting by (posted_at, post_id) and the number of
postings, so an older posting arriving late never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from podium.plans import tiered as TI
from podium.sources.tables import POSTED_SCORES
from podium.streaming import sink

STATE = T.StructType([
    T.StructField("case_name", T.StringType()), T.StructField("heat", T.IntegerType()),
    T.StructField("sub_heat", T.IntegerType()), T.StructField("team", T.StringType()),
    T.StructField("profit", T.DecimalType(28, 10)), T.StructField("posted_at", T.TimestampNTZType()),
    T.StructField("postings", T.LongType()),
])


def read_posting_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(POSTED_SCORES).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def start_posted_scores(postings: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                        compact_every: int | None = None):
    """Keeps the newest posting and the posting count per team and sub-heat."""
    return sink.run_update_stream(TI.latest_posted_scores(postings), table, checkpoint, trigger,
                                  compact_every=compact_every, schema=STATE, keys=TI.POSTED_KEYS)


def posted_scores_table(spark: SparkSession, table: str) -> DataFrame:
    return sink.read_latest(spark, table, STATE, TI.POSTED_KEYS)
