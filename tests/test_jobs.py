"""Publishing jobs write readable tables with the reports' contents."""

from __future__ import annotations

import os

from podium import jobs, reports
from tables import write, write_results, write_weights


def test_tiered_job_writes_every_tier(spark, small_dir, scratch_dir):
    written = jobs.publish_tiered(spark, small_dir, scratch_dir)
    assert set(written) == {"subheat_ranks", "heat_ranks", "case_points", "standings", "skipped_files",
                            "dropped_lines"}
    standings = spark.read.parquet(written["standings"])
    assert standings.exceptAll(reports.tiered_standings(spark, small_dir)).count() == 0


def test_penalty_outputs_per_case_and_heat(spark, small_dir, scratch_dir):
    written = jobs.publish_penalised_results(spark, small_dir, scratch_dir)["penalised_results"]
    cases = [d for d in os.listdir(written) if d.startswith("case_name=")]
    assert cases
    heats = os.listdir(os.path.join(written, cases[0]))
    assert any(h.startswith("heat_label=Heat") for h in heats)
    back = spark.read.option("header", "true").csv(written)
    assert back.count() == reports.penalised_results(spark, small_dir).count()
    assert {"trader_id", "first_name", "last_name", "nlv"} <= set(back.columns)


def test_totals_job_writes_one_csv_with_header(spark, small_dir, scratch_dir):
    written = jobs.publish_consolidated_nlv(spark, small_dir, scratch_dir)["consolidated_nlv"]
    parts = [p for p in os.listdir(written) if p.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(written, parts[0])) as f:
        assert f.readline().strip() == "team,total_nlv"


def test_team_and_ledger_jobs(spark, small_dir, scratch_dir):
    teams = jobs.publish_team_standings(spark, small_dir, os.path.join(scratch_dir, "teams"))
    got = spark.read.parquet(teams["standings"])
    assert got.exceptAll(reports.team_standings(spark, small_dir)).count() == 0
    ledger = jobs.publish_ledger(spark, small_dir, os.path.join(scratch_dir, "ledger"))
    standings = spark.read.parquet(ledger["outcry_standings"]).select(*reports.outcry_standings(
        spark, small_dir).columns)
    assert standings.exceptAll(reports.outcry_standings(spark, small_dir)).count() == 0


def test_trader_and_case_page_jobs(spark, small_dir, scratch_dir):
    written = jobs.publish_trader_standings(spark, small_dir, os.path.join(scratch_dir, "traders"))
    standings = spark.read.parquet(written["standings"])
    assert standings.exceptAll(reports.trader_standings(spark, small_dir)).count() == 0
    wide = spark.read.option("header", "true").csv(written["standings_wide"])
    assert wide.count() == standings.count()
    assert any(c.startswith("NLV_") for c in wide.columns) and "overall_rank" in wide.columns
    pages = jobs.publish_case_pages(spark, small_dir, os.path.join(scratch_dir, "pages"))["subheat_pivots"]
    assert {"case_name", "team", "profit_H1S1", "rank_H1S1"} <= set(spark.read.option("header", "true").csv(pages).columns)


def test_command_line_publishes_and_refuses_to_replace(spark, small_dir, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "published")
    assert jobs.main(["totals", small_dir, out]) == 0
    printed = capsys.readouterr().out
    assert printed.startswith("consolidated_nlv\t")
    try:
        jobs.main(["totals", small_dir, out])
    except Exception as exc:
        assert "already exists" in str(exc) or "PATH_ALREADY_EXISTS" in str(exc)
    else:
        raise AssertionError("a second run into the same folder must not replace the first")


def test_every_results_table_is_published_and_listed(spark, scratch_dir):
    # Made-up results: one round has no heat number, and the audit has no postings to compare with.
    write_results(spark, scratch_dir, {
        "Arb/Heat 1/H1SH1.csv": [("A-T1", "10"), ("B-T1", "-4")], "Arb/practice/SH1.csv": [("A-T1", "3")], "Arb/practice/SH2.csv": [("B-T1", "7")],
        "Ar b/Heat 1/H1SH10.csv": [("A-T1", "5")], "Ar b/Heat 1/H1SH2.csv": [("A-T1", "0")]})
    write_weights(spark, scratch_dir, [])
    write(spark, scratch_dir, "posted_scores", [])
    written = jobs.publish_results(spark, scratch_dir, os.path.join(scratch_dir, "out"))
    pnl = spark.read.parquet(written["pnl/Arb"])
    assert pnl.columns == ["team", "S1", "S2", "H1S1"]
    assert {r.team: [None if x is None else int(x) for x in r[1:]] for r in pnl.collect()} == {"A": [3, None, 10], "B": [None, 7, -4]}
    assert spark.read.parquet(written["rank/Ar b"]).columns == ["team", "H1S2", "H1S10"]
    listed = {(r.report, r.case_name): (r.rows, r.rounds, int(r.control_total)) for r in jobs.published_tables(spark, written).collect()}
    assert listed["pnl", "Arb"] == (2, 3, 16) and listed["rank", "Arb"] == (2, 3, 5) and listed["pnl", "Ar b"] == (1, 2, 5)
    assert listed["total_ranks", None] == (2, None, 3) and listed["audit", None][0] == 6 and len(listed) == 12
    wide = {r.team: r.asDict() for r in spark.read.parquet(written["team_standings"]).collect()}
    assert int(wide["A"]["NLV_Arb_Heat 1"]) == 10 and wide["B"]["Rank_Arb_Heat 1"] == 2 and wide["B"]["case_rank_Ar b"] is None


def test_empty_tables_are_listed_too(spark, scratch_dir):
    write_results(spark, scratch_dir, {"Arb/Heat 1/H1SH1.csv": [(None, "10")]})
    write_weights(spark, scratch_dir, [])
    write(spark, scratch_dir, "posted_scores", [])
    listed = jobs.published_tables(spark, jobs.publish_results(spark, scratch_dir, os.path.join(scratch_dir, "out"))).collect()
    assert len(listed) == 8 and all((r.rows, r.rounds, r.control_total) == (0, None, 0) for r in listed)
