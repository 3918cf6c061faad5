"""The per-batch keyed table: newest row per key, replays, compaction."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from podium.streaming import sink

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def state(spark, table):
    return sorted(tuple(r) for r in sink.read_latest(spark, table, SCHEMA, ["k"]).collect())


def test_newest_batch_wins_and_replays_are_harmless(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    write = sink.batch_writer(table)
    write(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0)
    write(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    write(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    assert state(spark, table) == [("a", 2), ("b", 1)]


def test_compaction_keeps_the_state_and_later_batches(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    write = sink.batch_writer(table)
    write(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0)
    write(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    assert sink.compact(spark, table, SCHEMA, ["k"]) == 1
    assert state(spark, table) == [("a", 2), ("b", 1)]
    write(spark.createDataFrame([("b", 5), ("c", 1)], SCHEMA), 2)
    assert state(spark, table) == [("a", 2), ("b", 5), ("c", 1)]
    assert sink.compact(spark, table, SCHEMA, ["k"]) == 2
    write(spark.createDataFrame([("c", 9)], SCHEMA), 3)
    assert state(spark, table) == [("a", 2), ("b", 5), ("c", 9)]
    assert sink.stored_rows(spark, table, SCHEMA) == 4


def test_writer_compacts_every_n_batches(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    write = sink.batch_writer(table, compact_every=2, schema=SCHEMA, keys=["k"])
    for batch_id, rows in enumerate([[("a", 1)], [("b", 1)], [("a", 3)], [("c", 1)], [("b", 7)]]):
        write(spark.createDataFrame(rows, SCHEMA), batch_id)
    assert state(spark, table) == [("a", 3), ("b", 7), ("c", 1)]
    assert os.path.isdir(os.path.join(table, "_snapshots", "upto=4"))
