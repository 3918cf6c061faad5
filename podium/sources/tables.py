"""Declared schemas of the raw input tables and readers for them.

Each table is read with its declared schema so that a file with drifted
types fails loudly instead of changing results silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESULT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("modified", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
])

RESULT_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("source_row", T.IntegerType()),
    T.StructField("trader_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("nlv", T.StringType()),
])

POSTED_SCORES = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("case_name", T.StringType()),
    T.StructField("heat", T.IntegerType()),
    T.StructField("sub_heat", T.IntegerType()),
    T.StructField("team", T.StringType()),
    T.StructField("profit", T.DecimalType(28, 10)),
    T.StructField("posted_at", T.TimestampNTZType()),
])

TRADE_FILLS = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("session", T.StringType()),
    T.StructField("buy_team", T.StringType()),
    T.StructField("sell_team", T.StringType()),
    T.StructField("size", T.DecimalType(12, 2)),
    T.StructField("price", T.DecimalType(14, 4)),
    T.StructField("traded_at", T.TimestampNTZType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

PENALTY_TEAMS = T.StructType([
    T.StructField("penalty_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("listed_at", T.TimestampNTZType()),
])

CASE_WEIGHTS = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("weight", T.DecimalType(9, 4)),
])

OUTCRY_SESSIONS = T.StructType([
    T.StructField("session", T.StringType()),
    T.StructField("final_price", T.DecimalType(14, 4)),
    T.StructField("multiplier", T.IntegerType()),
    T.StructField("commission", T.DecimalType(12, 4)),
    T.StructField("opens_at", T.TimestampNTZType()),
    T.StructField("closes_at", T.TimestampNTZType()),
])

ENTRY_FLAGS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("publish", T.IntegerType()),
    T.StructField("entry_type", T.IntegerType()),
    T.StructField("adjustment", T.DecimalType(28, 10)),
])

SCHEMAS = {
    "result_files": RESULT_FILES,
    "result_rows": RESULT_ROWS,
    "posted_scores": POSTED_SCORES,
    "trade_fills": TRADE_FILLS,
    "penalty_teams": PENALTY_TEAMS,
    "case_weights": CASE_WEIGHTS,
    "outcry_sessions": OUTCRY_SESSIONS,
    "entry_flags": ENTRY_FLAGS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one input table from `folder/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def result_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "result_files")


def result_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "result_rows")


def posted_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posted_scores")


def trade_fills(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_fills")


def penalty_teams(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "penalty_teams")


def case_weights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_weights")


def outcry_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outcry_sessions")


def entry_flags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "entry_flags")
