"""Live jobs over arriving result uploads.

An upload stream carries one row per line of an uploaded file, with the
file's id, path, header and upload time, plus one row per file with null
line fields, so that an upload without lines still replaces the lines of
an earlier upload of its path.

- sub-heat board: each micro-batch is stored as sums per (upload, team); on
  read they are added up, each path's newest upload (latest modified, then
  largest file_id) is chosen and its sums ranked as the first tier of the
  weighted standings.
- results upsert: each micro-batch is appended to the cleaned results table,
  and a reader takes the lines of each path's newest upload; the streaming
  checkpoint makes a restarted job resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions import columns as C
from podium.functions.columns import MONEY
from podium.operators import ranking as R
from podium.operators import weights as W
from podium.plans.tiered import SUBHEAT_KEYS
from podium.sources.tables import RESULT_FILES, RESULT_ROWS
from podium.streaming import sink

UPLOAD = T.StructType([*RESULT_FILES.fields,
                       *[f for f in RESULT_ROWS.fields if f.name != "file_id"]])
BOARD_STATE = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("file_id", T.LongType()),
    T.StructField("team", T.StringType()), T.StructField("modified", T.TimestampNTZType()),
    T.StructField("case_name", T.StringType()), T.StructField("heat", T.IntegerType()),
    T.StructField("sub_heat", T.IntegerType()), T.StructField("profit", T.DecimalType(38, 10)),
])
RESULT_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("file_id", T.LongType()),
    T.StructField("case_name", T.StringType()), T.StructField("heat", T.IntegerType()),
    T.StructField("sub_heat", T.IntegerType()), T.StructField("trader_id", T.StringType()),
    T.StructField("team", T.StringType()), T.StructField("nlv_strict", T.DecimalType(28, 10)),
    T.StructField("nlv_lenient", T.DecimalType(28, 10)),
])
RESULT_COLUMNS = RESULT_SCHEMA.fieldNames()
# As stored: with the upload's path and time. The row of an upload itself has no row_id.
STORED_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("modified", T.TimestampNTZType()), *RESULT_SCHEMA.fields])


def read_upload_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(UPLOAD).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


# ---------------------------------------------------------------- sub-heat board

def team_sums(uploads: DataFrame) -> DataFrame:
    """The sum of every upload and team. Uploads without a line that counts
    (empty, or with other headers) have a row without a profit, since they
    too replace the earlier upload of their path."""
    trader_id = C.canonical_trader_id("trader_id")
    counts = F.col("row_id").isNotNull() & trader_id.isNotNull() & C.has_exact_headers("header", C.EXACT_HEADERS)
    return (uploads.select("path", "file_id", "modified", C.case_from_path("path").alias("case_name"), C.heat_from_path("path").alias("heat"),
                           C.subheat_from_file_name(C.file_name_from_path("path")).alias("sub_heat"),
                           F.when(counts, C.canonical_team(trader_id)).alias("team"), F.when(counts, C.number_or_zero("nlv")).alias("value"))
            .groupBy("path", "file_id", "team", "modified", *SUBHEAT_KEYS)
            .agg(F.sum("value").cast("decimal(38,10)").alias("profit")))


def add_up(stored: DataFrame) -> DataFrame:
    """The sums of all batches together. A batch written twice counts once:
    both writes hold the same sums."""
    keys = [c for c in BOARD_STATE.fieldNames() if c != "profit"]
    # Dealt out by path once, for both groupings and for choosing the newest upload.
    once = stored.repartition("path").groupBy(*keys, sink.BATCH).agg(F.max("profit").alias("profit"))
    return once.groupBy(*keys).agg(F.sum("profit").cast("decimal(38,10)").alias("profit"))


def start_subheat_board(uploads: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                        compact_every: int | None = None):
    """Keeps each upload's team sums."""
    return sink.run_append_stream(uploads, table, checkpoint, BOARD_STATE, add_up, trigger, compact_every, team_sums)


def subheat_board_table(spark: SparkSession, table: str, rules: list) -> DataFrame:
    """Tier-1 ranks over the newest upload of every path."""
    sums = sink.read_current(spark, table, BOARD_STATE, add_up)
    newest = F.max(F.struct("modified", "file_id")).over(Window.partitionBy("path"))
    current = sums.withColumn("_newest", newest).where("file_id = _newest.file_id AND profit IS NOT NULL")
    profits = (current.groupBy(*SUBHEAT_KEYS, "team")
               .agg(F.bround(F.sum("profit"), 6).cast(MONEY).alias("profit")))
    # Every (upload, team) sum has a written row: their count bounds a sub-heat.
    bound = sink.stored_rows(spark, table, BOARD_STATE)
    ranked = R.rank_zero_last(profits, SUBHEAT_KEYS, "profit", group_rows_at_most=bound)
    return ranked.select(*SUBHEAT_KEYS, "team", "profit", "rank", W.weight_expr(rules).alias("weight"))


# ---------------------------------------------------------------- results upsert

def merge_uploads(table: str, uploads: DataFrame) -> None:
    """Appends one batch of uploads to the results table at `table`: a row for
    each file, and its cleaned lines. Which of them count is decided when the
    table is read, so batches may come in any order and more than once."""
    trader_id = C.canonical_trader_id("trader_id")
    rows = uploads.withColumn("trader_id", trader_id).where("row_id IS NULL OR trader_id IS NOT NULL").select(
        "path", "modified", "row_id", "file_id", C.case_from_path("path").alias("case_name"), C.heat_from_path("path").alias("heat"),
        C.subheat_from_file_name(C.file_name_from_path("path")).alias("sub_heat"), "trader_id", C.canonical_team("trader_id").alias("team"),
        C.number_or_zero("nlv").alias("nlv_strict"), C.lenient_number_or_zero("nlv").alias("nlv_lenient"))
    rows.write.mode("append").parquet(table)


def start_results_upsert(uploads: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Appends each micro-batch of uploads to the results table."""
    return (uploads.writeStream
            .foreachBatch(lambda batch, _: merge_uploads(table, batch))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def results_table(spark: SparkSession, table: str) -> DataFrame:
    """The results as of the last batch: the lines of each path's newest upload
    (latest modified, then largest file_id), each once. An upload without lines
    leaves its path without any."""
    try:
        stored = spark.read.schema(STORED_SCHEMA).parquet(table)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], RESULT_SCHEMA)
    newest = stored.groupBy("path").agg(F.max(F.struct("modified", "file_id"))["file_id"].alias("file_id"))
    lines = stored.where("row_id IS NOT NULL").join(newest, ["path", "file_id"])
    return lines.groupBy("row_id").agg(F.min(F.struct(*RESULT_COLUMNS[1:])).alias("line")).select("row_id", "line.*")
