"""Every report with an exact SQL statement of its answer, compared with
DuckDB over the same input tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import assert_rows_match, data_root, duck_rows, spark_rows
from podium import jobs, jobs_sql, reports
from podium.plans import boards_sql, heats_sql, ledger_sql, matching_sql, penalised_sql, results_sql, rings_sql
from podium.plans import reviews_sql, stats_sql, tiered_sql

TABLES = ["result_files", "result_rows", "posted_scores", "trade_fills", "penalty_teams", "case_weights",
          "outcry_sessions", "entry_flags"]

# report -> (Spark report, SQL answer, key columns)
CASES = {
    "result_manifest": (reports.result_manifest, results_sql.RESULT_MANIFEST, ["file_id"]),
    "clean_results": (reports.clean_results, results_sql.CLEAN_RESULTS, ["row_id"]),
    "ingest_report": (reports.ingest_report, results_sql.INGEST_REPORT, ["file_id"]),
    "header_mapping": (reports.header_mapping, results_sql.HEADER_MAPPING, ["file_id"]),
    "trader_names": (reports.trader_names, results_sql.TRADER_NAMES, ["row_id"]),
    "unreadable_money": (reports.unreadable_money, results_sql.UNREADABLE_MONEY, ["row_id"]),
    "trader_id_forms": (reports.trader_id_forms, results_sql.TRADER_ID_FORMS, ["trader_id"]),
    "folder_labels": (reports.folder_labels, results_sql.FOLDER_LABELS, ["case_folder", "heat_folder"]),
    "round_labels": (reports.round_labels, results_sql.ROUND_LABELS, ["case_name", "heat", "sub_heat"]),
    "case_weight_assignment": (reports.case_weight_assignment, results_sql.CASE_WEIGHT_ASSIGNMENT,
                               ["case_name"]),
    "duplicate_trader_lines": (reports.duplicate_trader_lines, results_sql.DUPLICATE_TRADER_LINES,
                               ["file_id", "trader_id"]),
    "field_summary": (reports.field_summary, results_sql.FIELD_SUMMARY, ["case_name"]),
    "case_rosters": (reports.case_rosters, results_sql.CASE_ROSTERS, ["case_name", "team"]),
    "name_conflicts": (reports.name_conflicts, results_sql.NAME_CONFLICTS, ["trader_id"]),
    "team_rosters": (reports.team_rosters, results_sql.TEAM_ROSTERS, ["team"]),
    "tiered_subheat_ranks": (reports.tiered_subheat_ranks, tiered_sql.TIERED_SUBHEAT_RANKS,
                             ["case_name", "heat", "sub_heat", "team"]),
    "tiered_heat_ranks": (reports.tiered_heat_ranks, tiered_sql.TIERED_HEAT_RANKS, ["case_name", "heat", "team"]),
    "tiered_case_points": (reports.tiered_case_points, tiered_sql.TIERED_CASE_POINTS, ["case_name", "team"]),
    "tiered_standings": (reports.tiered_standings, tiered_sql.TIERED_STANDINGS, ["team"]),
    "weight_scenarios": (reports.weight_scenarios, tiered_sql.WEIGHT_SCENARIOS, ["dropped_case", "team"]),
    "latest_posted_scores": (reports.latest_posted_scores, tiered_sql.LATEST_POSTED_SCORES,
                             ["case_name", "heat", "sub_heat", "team"]),
    "subheat_audit": (reports.subheat_audit, tiered_sql.SUBHEAT_AUDIT, ["case_name", "heat", "sub_heat", "team"]),
    "team_heat_ranks": (reports.team_heat_ranks, heats_sql.TEAM_HEAT_RANKS, ["team", "case_name", "heat"]),
    "team_case_ranks": (reports.team_case_ranks, heats_sql.TEAM_CASE_RANKS, ["team", "case_name"]),
    "team_standings": (reports.team_standings, heats_sql.TEAM_STANDINGS, ["team"]),
    "trader_heat_ranks": (reports.trader_heat_ranks, heats_sql.TRADER_HEAT_RANKS,
                          ["trader_id", "first_name", "last_name", "root", "case_name", "heat"]),
    "trader_case_ranks": (reports.trader_case_ranks, heats_sql.TRADER_CASE_RANKS,
                          ["trader_id", "first_name", "last_name", "root", "case_name"]),
    "trader_standings": (reports.trader_standings, heats_sql.TRADER_STANDINGS,
                         ["trader_id", "first_name", "last_name", "root"]),
    "role_leaderboards": (reports.role_leaderboards, boards_sql.ROLE_LEADERBOARDS, ["board", "position"]),
    "consolidated_nlv": (reports.consolidated_nlv, boards_sql.CONSOLIDATED_NLV, ["team"]),
    "penalised_results": (reports.penalised_results, penalised_sql.PENALISED_RESULTS, ["row_id"]),
    "penalised_tiered_standings": (reports.penalised_tiered_standings, penalised_sql.PENALISED_TIERED_STANDINGS,
                                   ["team"]),
    "penalised_team_standings": (reports.penalised_team_standings, penalised_sql.PENALISED_TEAM_STANDINGS,
                                 ["team"]),
    "penalty_list_check": (reports.penalty_list_check, penalised_sql.PENALTY_LIST_CHECK, ["team"]),
    "clean_ledger": (reports.clean_ledger, ledger_sql.CLEAN_LEDGER, ["trade_id"]),
    "trade_legs": (reports.trade_legs, ledger_sql.TRADE_LEGS, ["trade_id", "side"]),
    "outcry_standings": (reports.outcry_standings, ledger_sql.OUTCRY_STANDINGS, ["session", "team"]),
    "counterparty_standings": (reports.counterparty_standings, ledger_sql.COUNTERPARTY_STANDINGS,
                               ["session", "team"]),
    "outcry_pnl_ranks": (reports.outcry_pnl_ranks, ledger_sql.OUTCRY_PNL_RANKS, ["session", "team"]),
    "team_trade_summary": (reports.team_trade_summary, ledger_sql.TEAM_TRADE_SUMMARY, ["team"]),
    "self_trades": (reports.self_trades, ledger_sql.SELF_TRADES, ["trade_id"]),
    "late_fills": (reports.late_fills, ledger_sql.LATE_FILLS, ["trade_id"]),
    "session_summary": (reports.session_summary, ledger_sql.SESSION_SUMMARY, ["session"]),
    "counterparty_pair_volume": (reports.counterparty_pair_volume, ledger_sql.COUNTERPARTY_PAIR_VOLUME,
                                 ["session", "team_a", "team_b"]),
    "top_counterparty_pairs": (reports.top_counterparty_pairs, ledger_sql.TOP_COUNTERPARTY_PAIRS, ["position"]),
    "trading_rings": (reports.trading_rings, rings_sql.TRADING_RINGS, ["team"]),
    "line_percentiles": (reports.line_percentiles, stats_sql.LINE_PERCENTILES, ["row_id"]),
    "standings_by_day": (reports.standings_by_day, tiered_sql.STANDINGS_BY_DAY, ["day", "team"]),
    "published_profit": (reports.published_profit, tiered_sql.PUBLISHED_PROFIT, ["team"]),
    "reupload_changes": (reports.reupload_changes, results_sql.REUPLOAD_CHANGES, ["file_id", "trader_id"]),
    "team_nlv_by_minute": (reports.team_nlv_by_minute, ledger_sql.TEAM_NLV_BY_MINUTE, ["session", "team", "minute"]),
    "round_trips": (reports.round_trips, matching_sql.ROUND_TRIPS, ["session", "team", "buy_trade_id", "sell_trade_id"]),
    "off_market_gains": (reports.off_market_gains, matching_sql.OFF_MARKET_GAINS, ["session", "team_a", "team_b"]),
    "portal_standings_check": (reports.portal_standings_check, reviews_sql.PORTAL_STANDINGS_CHECK, ["team"]),
    "recover_trader_ids": (reports.recover_trader_ids, reviews_sql.RECOVER_TRADER_IDS, ["row_id"]),
    "server_balance": (reports.server_balance, reviews_sql.SERVER_BALANCE, ["case_name", "heat", "sub_heat", "server"]),
    "report_cards": (jobs.report_cards, reviews_sql.TEAM_REPORT_CARDS, ["team"]),
    "published_tables": (jobs.publish_and_list, jobs_sql.PUBLISHED_TABLES, ["report", "case_name"]),
    "result_outliers": (reports.result_outliers, stats_sql.RESULT_OUTLIERS, ["row_id"]),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def duck(scale_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{scale_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(name, spark, scale_dir, duck):
    fn, sql, key = CASES[name]
    df = fn(spark, scale_dir)
    columns = df.columns
    expected = duck_rows(duck, sql)
    assert list(duck.sql(sql).columns) == columns
    assert_rows_match(spark_rows(df), expected, columns, key)
