"""Small hand-made competitions whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from podium import reports
from podium.plans import boards as B
from podium.plans import tiered as T
from tables import T0, write, write_penalties, write_results, write_weights


def by(rows, key):
    return {r[key]: r for r in rows}


@pytest.fixture()
def tiered_folder(spark, scratch_dir):
    """Two cases: a tie, a team netting to zero, a loss beating zero, a missed
    sub-heat and a missed case. 'Energy ' (trailing space) does not match
    the case 'Energy', which therefore weighs the default 25."""
    write_results(spark, scratch_dir, {
        "Volatility/Heat 1/srv-1/H1SH1.csv": [("A-1", "100"), ("A-2", "50"), ("B-1", "150"), ("C-1", "-20"),
                                               ("D-1", "30"), ("D-2", "-30")],
        "Volatility/Heat 1/srv-1/H1SH2.csv": [("A-1", "10"), ("B-1", "40"), ("C-1", "20")],
        "Volatility/Heat 2/srv-1/H2SH1.csv": [("A-1", "90"), ("B-1", "5"), ("C-1", "0"), ("D-1", "0")],
        "Energy/Heat 1/srv-1/H1SH1.csv": [("A-1", "10"), ("B-1", "10"), ("C-1", "70"), ("E-1", "-5")],
    })
    write_weights(spark, scratch_dir, [(1, "Energy ", "20"), (2, "Volatility", "20")])
    return scratch_dir


def test_tiered_standings_worked_example(spark, tiered_folder):
    sub = by([r.asDict() for r in reports.tiered_subheat_ranks(spark, tiered_folder)
              .where("case_name = 'Volatility' AND heat = 1 AND sub_heat = 1").collect()], "team")
    assert {t: r["rank"] for t, r in sub.items()} == {"A": 1, "B": 1, "C": 3, "D": 4}
    assert sub["D"]["profit"] == 0
    heat = by([r.asDict() for r in reports.tiered_heat_ranks(spark, tiered_folder)
               .where("case_name = 'Volatility' AND heat = 1").collect()], "team")
    assert {t: r["score"] for t, r in heat.items()} == {"A": 2.0, "B": 1.0, "C": 2.5, "D": 4.0}
    points = {(r["case_name"], r["team"]): r for r in reports.tiered_case_points(spark, tiered_folder).collect()}
    assert points[("Energy", "C")]["weight"] == Decimal("25")
    assert points[("Volatility", "A")]["points"] == 5 and points[("Volatility", "D")]["points"] == 2
    final = by([r.asDict() for r in reports.tiered_standings(spark, tiered_folder).collect()], "team")
    assert {t: r["rank"] for t, r in final.items()} == {"A": 1, "B": 2, "C": 3, "E": 4, "D": 5}
    assert final["A"]["score"] == pytest.approx(2.0) and final["A"]["variance"] == pytest.approx(0.5)
    assert final["C"]["score"] == pytest.approx(1.85) and final["C"]["variance"] == pytest.approx(2.0)
    assert final["E"]["variance"] == 0.0 and final["D"]["score"] == pytest.approx(0.4)


def test_variance_breaks_equal_scores_exactly(spark):
    """(1, 6) and (2, 5) at 20% each both score 1.4 exactly; the smaller
    variance wins. In doubles the first would score 1.4000000000000001."""
    points = spark.createDataFrame(
        [("c1", "X", 1), ("c2", "X", 6), ("c1", "Y", 2), ("c2", "Y", 5)], "case_name string, team string, points long"
    ).withColumn("weight", F.lit(Decimal("20")).cast("decimal(9,4)"))
    final = by([r.asDict() for r in T.tiered_standings(points).collect()], "team")
    assert final["Y"]["rank"] == 1 and final["X"]["rank"] == 2
    assert final["X"]["variance"] == pytest.approx(12.5) and final["Y"]["variance"] == pytest.approx(4.5)


@pytest.fixture()
def team_folder(spark, scratch_dir):
    write_results(spark, scratch_dir, {
        "Stats Arb/Heat 1/srv/Results.csv": [("A-T1", "100"), ("B-T1", "-50")],
        "Stats Arb/Heat 2/srv/Results.csv": [("A-T1", "25"), ("B-T1", "20"), ("C-T1", "30")],
        "ETF Arb/Heat 1/srv/Results.csv": [("A-T1", "5"), ("B-T1", "0"), ("D-T1", "9")],
    })
    return scratch_dir


def test_team_standings_fill_missed_heats(spark, team_folder):
    heats = {(r["team"], r["case_name"], r["heat"]): r for r in reports.team_heat_ranks(spark, team_folder).collect()}
    assert heats[("C", "Stats Arb", 1)]["filled"] and heats[("C", "Stats Arb", 1)]["rank"] == 3
    assert heats[("A", "Stats Arb", 1)]["rank"] == 1 and heats[("B", "ETF Arb", 1)]["rank"] == 3
    assert ("D", "Stats Arb", 1) not in heats
    final = by([r.asDict() for r in reports.team_standings(spark, team_folder).collect()], "team")
    assert {t: r["overall_rank"] for t, r in final.items()} == {"D": 1, "A": 2, "C": 3, "B": 4}
    assert final["A"]["average_case_rank"] == 1.5 and final["D"]["cases_entered"] == 1


def test_trader_standings_match_one_trader_teams(spark, team_folder):
    final = {r["root"]: r["overall_rank"] for r in reports.trader_standings(spark, team_folder).collect()}
    assert final == {"D": 1, "A": 2, "C": 3, "B": 4}


def test_penalty_shares_and_ranks(spark, scratch_dir):
    """B, C and Z are listed (Z has no lines); lower-case and repeated
    listings change nothing."""
    write_results(spark, scratch_dir, {
        "Stats Arb/Heat 1/srv/Results.csv": [("A-T1", "-500"), ("C-T1", "0"), ("C-T2", "300"),
                                             ("B-T1", "0"), ("B-T2", "0.000000001"), ("D-T1", "0")],
    })
    write_penalties(spark, scratch_dir, ["B", "c ", "Z", "B"])
    lines = {r["trader_id"]: r for r in reports.penalised_results(spark, scratch_dir).collect()}
    assert lines["C-T1"]["nlv"] == Decimal("-2000000") and lines["C-T2"]["nlv"] == Decimal("300")
    assert lines["B-T1"]["nlv"] == Decimal("-1000000") and lines["B-T2"]["nlv"] == Decimal("-1000000")
    assert lines["D-T1"]["nlv"] == 0 and not lines["D-T1"]["penalised"]
    assert sum(r["nlv"] for r in lines.values() if r["penalised"]) == Decimal("-4000000")
    check = by([r.asDict() for r in reports.penalty_list_check(spark, scratch_dir).collect()], "team")
    assert check["Z"]["found"] is False and check["B"]["listings"] == 2 and check["C"]["zero_lines"] == 1


def test_penalised_total_ranks_above_zero(spark, scratch_dir):
    write_results(spark, scratch_dir, {
        "Stats Arb/Heat 1/srv/Results.csv": [("A-T1", "-500"), ("C-T1", "0"), ("C-T2", "300"),
                                             ("B-T1", "0"), ("B-T2", "0"), ("D-T1", "0")],
    })
    write_penalties(spark, scratch_dir, ["B", "C"])
    final = {r["team"]: r["overall_rank"] for r in reports.penalised_team_standings(spark, scratch_dir).collect()}
    assert final == {"A": 1, "C": 2, "B": 3, "D": 4}


def test_outcry_standings_example(spark, scratch_dir):
    t = dt.datetime(2026, 3, 8, 14, 0, 0)
    fills = [(1, "S", "a", "B", Decimal("2"), Decimal("1000"), t, t),
             (2, "S", "A", "C", Decimal("1"), Decimal("990"), t, t),
             (3, "S", " B\t", "c", Decimal("3"), Decimal("998"), t, t),
             (4, "S", "D", "A", Decimal("5"), Decimal("995"), t, t),
             (4, "S", "D", "A", Decimal("5"), Decimal("995"), t, t + dt.timedelta(seconds=5))]
    write(spark, scratch_dir, "trade_fills", fills)
    write(spark, scratch_dir, "outcry_sessions",
          [("S", Decimal("998"), 10, Decimal("1"), t, t + dt.timedelta(minutes=30))])
    legs = {(r["trade_id"], r["side"]): r["trade_pnl"] for r in reports.trade_legs(spark, scratch_dir).collect()}
    assert legs[(1, "buy")] == Decimal("-42") and legs[(1, "sell")] == Decimal("38")
    out = by([r.asDict() for r in reports.outcry_standings(spark, scratch_dir).collect()], "team")
    assert {k: (v["unique_counterparties"], int(v["total_pnl"]), v["final_rank"]) for k, v in out.items()} == {
        "B": (2, 35, 1), "A": (3, -118, 2), "C": (2, -84, 2), "D": (1, 145, 2)}
    summary = reports.session_summary(spark, scratch_dir).collect()[0]
    assert summary["fills"] == 4 and summary["resent"] == 1


def test_role_boards_example(spark):
    lines = spark.createDataFrame(
        [(i, t, Decimal(v)) for i, (t, v) in enumerate(
            [("X-A-T1", "50"), ("X-A-D", "10"), ("Y-t2", "70"), ("Y-P", "-5"), ("Z-T1", "20"), ("Z-P", "0"),
             ("SOLO", "62")])], "row_id long, trader_id string, nlv decimal(38,10)")
    boards = {}
    for r in B.role_leaderboards(lines, k=2).collect():
        boards.setdefault(r["board"], []).append((r["position"], r["name"], int(r["nlv"])))
    assert sorted(boards["Traders"]) == [(1, "Y-t2", 70), (2, "X-A-T1", 50)]
    assert sorted(boards["Distributors"]) == [(1, "X-A-D", 10)]
    assert sorted(boards["Producers"]) == [(1, "Z-P", 0), (2, "Y-P", -5)]
    assert sorted(boards["Teams"]) == [(1, "Y", 65), (2, "SOLO", 62)]


def test_reuploaded_file_replaces_earlier(spark, scratch_dir):
    write(spark, scratch_dir, "result_files", [
        (0, "Volatility/Heat 1/srv/H1SH1.csv", ["TraderID", "FirstName", "LastName", "NLV"], T0, 1),
        (1, "Volatility/Heat 1/srv/H1SH1.csv", ["TraderID", "FirstName", "LastName", "NLV"],
         T0 + dt.timedelta(hours=1), 1)])
    write(spark, scratch_dir, "result_rows", [(0, 0, 1, "A-1", "a", "b", "5"), (1, 1, 1, "A-1", "a", "b", "7")])
    manifest = by([r.asDict() for r in reports.result_manifest(spark, scratch_dir).collect()], "file_id")
    assert manifest[0]["superseded_by"] == 1 and manifest[1]["current"]
    clean = reports.clean_results(spark, scratch_dir).collect()
    assert [(r["row_id"], r["nlv_strict"]) for r in clean] == [(1, Decimal("7"))]
