"""Standings day by day, corrections between uploads, and minute values, on small tables whose answers are stated."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from podium import reports
from podium.plans import minutes as M
from podium.sources import tables as TB
from tables import T0, write, write_weights

HEADER = ["TraderID", "FirstName", "LastName", "NLV"]


def write_uploads(spark, folder, uploads):
    """`uploads`: (path, days after the first, lines of (trader id, value)). Values are made up."""
    files, rows = [], []
    for file_id, (path, day, lines) in enumerate(uploads):
        files.append((file_id, path, HEADER, T0 + dt.timedelta(days=day, minutes=file_id), 100))
        rows += [(len(rows) + n, file_id, n + 1, trader, "F", "L", nlv) for n, (trader, nlv) in enumerate(lines)]
    write(spark, folder, "result_files", files)
    write(spark, folder, "result_rows", rows)
    write_weights(spark, folder, [(1, "Arb", "50")])


ONE, TWO = "Arb/Heat 1/s/H1SH1.csv", "Arb/Heat 1/s/H1SH2.csv"
UPLOADS = [
    (ONE, 0, [("A-T1", "10"), ("B-T1", "5")]),
    (ONE, 0, [("A-T1", "1"), ("B-T1", "5")]),  # replaced before the day ends: the first never counts
    (TWO, 2, [("C-T1", "9"), ("A-T1", "8")]),
    (ONE, 3, [("a - t1", "$1.00"), ("B-T1", "0"), ("D-T1", "2"), (None, "7")]),
]


def test_each_day_has_the_standings_of_its_uploads(spark, scratch_dir):
    write_uploads(spark, scratch_dir, UPLOADS)
    by_day = {}
    for r in reports.standings_by_day(spark, scratch_dir).collect():
        by_day.setdefault((r.day - T0.date()).days, {})[r.team] = (r["rank"], r.score, r.previous_rank)
    assert by_day[0] == {"B": (1, 1.0, None), "A": (2, 0.5, None)}
    assert set(by_day) == {0, 2, 3} and by_day[2]["C"][2] is None and by_day[2]["A"][2] == 2
    last = {r.team: (r["rank"], r.score) for r in reports.tiered_standings(spark, scratch_dir).collect()}
    assert {team: row[:2] for team, row in by_day[3].items()} == last
    write_uploads(spark, scratch_dir + "/before", UPLOADS[:3])
    earlier = {((r.day - T0.date()).days, r.team): (r["rank"], r.score, r.previous_rank)
               for r in reports.standings_by_day(spark, scratch_dir + "/before").collect()}
    assert earlier == {(day, team): row for day in (0, 2) for team, row in by_day[day].items()}


def test_corrections_between_three_uploads(spark, scratch_dir):
    write_uploads(spark, scratch_dir, UPLOADS)
    got = {(r.file_id, r.previous_file_id, r.trader_id, r.old_nlv, r.new_nlv, r.change) for r in reports.reupload_changes(spark, scratch_dir).collect()}
    assert got == {(1, 0, "A-T1", Decimal(10), Decimal(1), "changed"), (3, 1, "B-T1", Decimal(5), Decimal(0), "changed"),
                   (3, 1, "D-T1", None, Decimal(2), "added")}
    write_uploads(spark, scratch_dir + "/empty", [UPLOADS[0], (ONE, 1, []), (ONE, 2, [("A-T1", "3")])])
    got = {(r.file_id, r.trader_id, r.change) for r in reports.reupload_changes(spark, scratch_dir + "/empty").collect()}
    assert got == {(1, "A-T1", "removed"), (1, "B-T1", "removed"), (2, "A-T1", "added")}


def test_value_after_each_minute(spark):
    sessions = spark.createDataFrame([("S", Decimal(998), 10, Decimal(1), T0, T0 + dt.timedelta(hours=1))], TB.OUTCRY_SESSIONS)
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    fills = [(1, "S", "A", "B", 2, 1000, at(5)), (2, "S", None, None, None, 998, at(50)), (3, "S", "A", "A", 1, 990, at(130)),
             (4, "S", "B", "A", 2, None, at(200)), (5, "S", "B", "A", 2, 1005, at(210))]
    exact = lambda x: None if x is None else Decimal(x)
    ledger = spark.createDataFrame([(*f[:4], exact(f[4]), exact(f[5]), f[6]) for f in fills], (
        "trade_id long, session string, buy_team string, sell_team string, size decimal(12,2), price decimal(14,4), traded_at timestamp_ntz"))
    got = {(r.team, (r.minute - T0).seconds // 60): (int(r.position), int(r.nlv), int(r.drawdown)) for r in M.team_nlv_by_minute(ledger, sessions).collect()}
    assert got == {("A", 0): (2, -42, 42), ("B", 0): (-2, 38, 0), ("A", 2): (2, -204, 204), ("A", 3): (0, 94, 0), ("B", 3): (0, -104, 142)}
