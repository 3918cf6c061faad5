"""Physical plans have the shape the scale design relies on."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from podium import reports
from podium.operators import ranking
from podium.plans import ledger, matching, wide
from podium.session import materialize
from podium.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_role_boards_keep_top_rows_before_the_shuffle(spark, small_dir):
    plan = plan_of(reports.role_leaderboards(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2
    assert "TakeOrderedAndProject" in plan


def test_small_settings_tables_are_broadcast(spark, small_dir):
    assert "BroadcastExchange" in plan_of(reports.trade_legs(spark, small_dir))
    assert "BroadcastExchange" in plan_of(reports.penalised_results(spark, small_dir))


def test_scans_read_only_needed_columns(spark, small_dir):
    totals = plan_of(reports.consolidated_nlv(spark, small_dir))
    assert "ReadSchema: struct<file_id:bigint,trader_id:string,nlv:string>" in totals
    assert "first_name" not in totals and "last_name" not in totals


def test_no_python_or_cartesian_in_scoring(spark, small_dir):
    for name in ("tiered_standings", "team_standings", "trader_standings", "outcry_standings",
                 "penalised_tiered_standings", "line_percentiles", "result_outliers"):
        plan = plan_of(getattr(reports, name)(spark, small_dir))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan, name


def test_copies_of_fills_are_found_with_one_sort(spark, small_dir):
    plan = plan_of(ledger.first_arrivals(tables.trade_fills(spark, small_dir)))
    assert plan.count(" Sort [") == 1


def test_team_codes_are_trimmed_without_regular_expressions(spark, small_dir):
    assert "regexp" not in plan_of(ledger.tidy_fills(tables.trade_fills(spark, small_dir)))


def test_outcry_teams_are_counted_before_a_ranking_is_cut_into_buckets(spark, small_dir):
    legs = reports.trade_legs(spark, small_dir)
    few = ledger.outcry_standings(legs, 100)
    counted = ledger.outcry_standings(legs, 10**9)
    assert "_bucket" not in plan_of(counted)
    assert few.exceptAll(counted).isEmpty() and few.count() == counted.count()


def test_large_sessions_are_ranked_in_buckets_and_dealt_out_once(spark):
    teams = spark.range(2000).select(F.lit("Outcry 1").alias("session"), F.col("id").cast("string").alias("team"),
                                     (F.col("id") % 7).alias("unique_counterparties"), (F.col("id") % 11).cast("decimal(38,6)").alias("total_pnl"))
    ranked = ranking.rank_desc(teams, ["session"], "total_pnl", group_rows_at_most=1_000_000)
    plan = plan_of(ranked)
    assert "_bucket" in plan and plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    large, small = ledger.rank_outcry(teams, 1_000_000), ledger.rank_outcry(teams, 2000)
    assert large.exceptAll(small).isEmpty() and large.count() == 2000


def test_round_trips_are_not_grouped_again(spark, small_dir):
    assert "Exchange hashpartitioning(session" in (plan := plan_of(reports.round_trips(spark, small_dir)))
    assert not re.search(r"Exchange hashpartitioning\([^)]*buy#", plan)


def test_market_prices_are_worked_out_without_shuffling_the_trades_again(spark, small_dir):
    plan = plan_of(reports.off_market_gains(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_legs_of_teams_with_few_are_shuffled_once_to_match_them(spark, small_dir):
    legs = matching.queued_lots(spark.createDataFrame([], "session string, team string, side string, traded_at timestamp, trade_id long, price decimal(12,4), lots long")
                                .repartition(*matching.TEAM))
    plan = plan_of(matching.matched_lots(legs))
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count(" Sort [") == 2


def test_one_matrix_holds_the_profits_and_ranks_of_a_case(spark):
    ranks = spark.createDataFrame([("Case", 1, 1, "A", 5, 1), ("Case", None, 2, "A", 0, 2), ("Case", 1, 1, None, 3, 2), (None, 1, 1, "B", 9, 1)],
                                  "case_name string, heat int, sub_heat int, team string, profit int, rank int")
    matrix = wide.case_matrix(ranks, "Case", ["S2", "H1S1"])
    assert matrix.columns == ["team", "S2_profit", "S2_rank", "H1S1_profit", "H1S1_rank"]
    assert {tuple(r) for r in matrix.collect()} == {("A", 0, 2, 5, 1), (None, None, None, 3, 2)}
    assert [tuple(r) for r in wide.case_matrix(ranks, None, ["H1S1"]).collect()] == [("B", 9, 1)]
