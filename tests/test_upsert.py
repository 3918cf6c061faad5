"""Merging result uploads into the results table by path."""

from __future__ import annotations

import datetime as dt
import os

from podium.streaming import results as SR
from podium.streaming import sink

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)
HEADER = ["TraderID", "FirstName", "LastName", "NLV"]


def uploads(spark, files):
    """Upload rows: one marker row per file and one row per line."""
    rows = []
    for file_id, path, minutes, lines in files:
        when = T0 + dt.timedelta(minutes=minutes)
        rows.append((file_id, path, HEADER, when, 1, None, None, None, None, None, None))
        for n, (row_id, tid, nlv) in enumerate(lines, start=1):
            rows.append((file_id, path, HEADER, when, 1, row_id, n, tid, "a", "b", nlv))
    return spark.createDataFrame(rows, SR.UPLOAD)


def table_rows(spark, table):
    return sorted((r["row_id"], r["file_id"], str(r["nlv_strict"])) for r in SR.results_table(spark, table).collect())


def test_merge_is_idempotent_and_newest_wins(spark, scratch_dir):
    table = os.path.join(scratch_dir, "results")
    p1, p2 = "Volatility/Heat 1/s/H1SH1.csv", "Energy/Heat 1/s/H1SH1.csv"
    first = uploads(spark, [(1, p1, 0, [(10, "A-1", "5")]), (2, p2, 0, [(20, "B-1", "7"), (21, "C-1", "1")])])
    SR.merge_uploads(table, first)
    assert table_rows(spark, table) == [(10, 1, "5.0000000000"), (20, 2, "7.0000000000"), (21, 2, "1.0000000000")]
    SR.merge_uploads(table, first)
    assert len(table_rows(spark, table)) == 3
    newer = uploads(spark, [(3, p1, 10, [(30, "A-1", "9")])])
    SR.merge_uploads(table, newer)
    older = uploads(spark, [(4, p1, 5, [(40, "A-1", "1")])])
    SR.merge_uploads(table, older)
    assert table_rows(spark, table) == [(20, 2, "7.0000000000"), (21, 2, "1.0000000000"), (30, 3, "9.0000000000")]
    empty_upload = uploads(spark, [(5, p2, 20, [])])
    SR.merge_uploads(table, empty_upload)
    assert table_rows(spark, table) == [(30, 3, "9.0000000000")]
    for batch in (first, older, newer, empty_upload):  # any batch again, in any order
        SR.merge_uploads(table, batch)
        assert table_rows(spark, table) == [(30, 3, "9.0000000000")]
    assert SR.results_table(spark, table + "-none").count() == 0


def test_latest_reader_on_missing_table(spark, scratch_dir):
    from podium.streaming.posted import STATE
    df = sink.read_latest(spark, os.path.join(scratch_dir, "nothing"), STATE, ["case_name"])
    assert df.count() == 0 and df.columns == STATE.fieldNames()
