"""Every report of the library as a function of (spark, folder).

`folder` holds the input tables as `<name>.parquet` (see
`podium.sources.tables`). Each function reads what it needs with the
declared schemas and returns a lazy DataFrame; nothing is computed until
the caller writes or collects the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.operators import weights as W
from podium.plans import boards as B
from podium.plans import heats as H
from podium.plans import history as HI
from podium.plans import ledger as L
from podium.plans import matching as MA
from podium.plans import minutes as M
from podium.plans import penalised as PN
from podium.plans import results as RS
from podium.plans import reviews as RV
from podium.plans import rings as RG
from podium.plans import stats as ST
from podium.plans import tiered as T
from podium.plans import wide as WD
from podium.session import spread
from podium.sources import tables as TB


# ---------------------------------------------------------------- shared inputs

def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return spread(TB.result_rows(spark, folder))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return RS.clean_lines(_rows(spark, folder), TB.result_files(spark, folder))


def _scored_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines tiered scoring reads: files with the four exact headers."""
    return _lines(spark, folder).where("exact_header")


def _rules(spark: SparkSession, folder: str) -> list:
    return W.load_rules(TB.case_weights(spark, folder))


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return L.clean_ledger(TB.trade_fills(spark, folder), TB.outcry_sessions(spark, folder))


def _settled(spark: SparkSession, folder: str) -> DataFrame:
    return L.trade_legs(_ledger(spark, folder), TB.outcry_sessions(spark, folder))


# ---------------------------------------------------------------- result files

def result_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload with the case, heat and sub-heat its path maps to, and whether a later upload of
    the path replaced it."""
    return RS.result_manifest(TB.result_files(spark, folder))


def clean_results(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned fact table: lines of current uploads with round keys, canonical ids and teams,
    strict and lenient money."""
    return RS.clean_results(_rows(spark, folder), TB.result_files(spark, folder))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per upload: loaded, skipped for its header, or superseded, with lines lacking an id or
    readable money."""
    return RS.ingest_report(TB.result_files(spark, folder), TB.result_rows(spark, folder))


def header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Which header of each file holds the id and the money value, and whether names come split, full
    or not at all."""
    return RS.header_mapping(TB.result_files(spark, folder))


def trader_names(spark: SparkSession, folder: str) -> DataFrame:
    """First and last name of every line, split from a full-name column where the file has one; blanks
    become 'Unknown'."""
    return RS.trader_names(TB.result_rows(spark, folder), TB.result_files(spark, folder))


def unreadable_money(spark: SparkSession, folder: str) -> DataFrame:
    """Values a strict reader cannot use, with what the currency-aware reader makes of them."""
    return RS.unreadable_money(TB.result_rows(spark, folder))


def trader_id_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct typed id with its canonical form and the team and role each scoring rule derives
    from it."""
    return RS.trader_id_forms(TB.result_rows(spark, folder))


def folder_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Case and heat folders labelled by the three folder-naming rule sets."""
    return RS.folder_labels(TB.result_files(spark, folder))


def round_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Heat label, sub-heat label and file-safe case slug of every round."""
    return RS.round_labels(TB.result_files(spark, folder))


def case_weight_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The weight each case receives from the ordered rules, and the rule that gave it."""
    cases = RS.result_manifest(TB.result_files(spark, folder))
    return W.case_weight_assignment(cases, TB.case_weights(spark, folder))


def duplicate_trader_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Traders listed more than once in one current file, and whether their values agree."""
    return RS.duplicate_trader_lines(clean_results(spark, folder))


def field_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, files, teams, traders and heats per case and for the whole competition."""
    return RS.field_summary(clean_results(spark, folder))


def case_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Teams per case with the heats the case held and the heats each team played or missed."""
    return RS.case_rosters(clean_results(spark, folder))


def name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids seen with more than one name spelling, which would split a trader's standings."""
    return RS.name_conflicts(_lines(spark, folder), TB.result_files(spark, folder))


def team_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's members, roles, cases and lines."""
    return RS.team_rosters(clean_results(spark, folder))


# ---------------------------------------------------------------- tiered standings

def _tiers(spark: SparkSession, folder: str, depth: int) -> DataFrame:
    """The tiered chain down to tier `depth` (1 sub-heat, 2 heat, 3 case,
    4 total). Lines are read once, into the written sub-heat profits, whose
    row count bounds every later tier's groups."""
    rules = _rules(spark, folder)
    profits = T.subheat_profit(_scored_lines(spark, folder))
    bound = T.row_bound(profits)
    tier = T.tiered_subheat_ranks(profits, rules, bound)
    if depth >= 2:
        tier = T.tiered_heat_ranks(tier, bound)
    if depth >= 3:
        tier = T.tiered_case_points(tier, T.field_size(profits), rules, bound)
    if depth >= 4:
        tier = T.tiered_standings(tier, bound)
    return tier


def tiered_subheat_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 1: team profit and rank in every sub-heat, zero results ranked last, with the case weight."""
    return _tiers(spark, folder, 1)


def tiered_heat_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 2: mean sub-heat rank per team and heat, ranked lowest first."""
    return _tiers(spark, folder, 2)


def tiered_case_points(spark: SparkSession, folder: str) -> DataFrame:
    """Tier 3: mean heat rank per team and case, its case rank and the points it earns."""
    return _tiers(spark, folder, 3)


def tiered_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Final weighted standings: unique places by score, then consistency, then team code."""
    return _tiers(spark, folder, 4)


def weight_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """The final standings recomputed with each case dropped in turn."""
    rules = _rules(spark, folder)
    profits = T.subheat_profit(_scored_lines(spark, folder))
    bound = T.row_bound(profits)
    heat = T.tiered_heat_ranks(T.tiered_subheat_ranks(profits, rules, bound), bound)
    points = T.tiered_case_points(heat, T.field_size(profits), rules, bound)
    return T.weight_scenarios(points, T.tiered_standings(points, bound), bound)


def standings_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted standings as they stood at the end of each day with uploads, and each team's place before."""
    return HI.standings_by_day(HI.profits_by_day(_rows(spark, folder), TB.result_files(spark, folder)), _rules(spark, folder))


def published_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted standings over published competitor entries, with the organisers' adjustments added."""
    flagged = T.with_entry_flags(_scored_lines(spark, folder), TB.entry_flags(spark, folder))
    return T.published_standings(T.published_profit(flagged), _rules(spark, folder))[-1]


def reupload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every trader whose result changed, appeared or vanished when a file was uploaded again."""
    return HI.reupload_changes(_rows(spark, folder), TB.result_files(spark, folder))


def latest_posted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The portal's current posted profit per team and sub-heat."""
    return T.latest_posted_scores(TB.posted_scores(spark, folder))


def subheat_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed sub-heat profit against the portal's posting, with the difference and a status."""
    return T.subheat_audit(tiered_subheat_ranks(spark, folder), latest_posted_scores(spark, folder))


def portal_standings_check(spark: SparkSession, folder: str) -> DataFrame:
    """Final places by the portal's posted profits beside those by the raw result files."""
    return RV.portal_standings_check(_scored_lines(spark, folder), TB.posted_scores(spark, folder), _rules(spark, folder))


def recover_trader_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Lines without a usable trader id, and whose results they are by name."""
    return RV.recover_trader_ids(_rows(spark, folder), TB.result_files(spark, folder))


def server_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean place of each server's teams per sub-heat, and how far places depend on the server."""
    return RV.server_balance(_scored_lines(spark, folder))


def team_report_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's final place, its result in every case and round, and what its members contributed."""
    return RV.team_report_cards(_scored_lines(spark, folder), _rules(spark, folder))


# ---------------------------------------------------------------- zero-filled standings

def team_heat_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Per-heat team results with missed heats of entered cases as zero, zero ranked below every loss."""
    return H.heat_ranks(H.team_heat_input(_lines(spark, folder)), H.TEAM)


def team_case_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Per-case team ranks from mean heat ranks."""
    return H.case_standings(H.team_heat_input(_lines(spark, folder)), H.TEAM)


def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Overall team standings: mean case rank over entered cases, ties shared."""
    return H.standings(H.team_heat_input(_lines(spark, folder)), H.TEAM)[2]


def trader_heat_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Per-heat individual results, zero-filled like the team version."""
    return H.heat_ranks(H.trader_heat_input(_lines(spark, folder)), H.TRADER)


def trader_case_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Per trader and case: mean heat rank (missed heats as last) and the
    rank within the case."""
    return H.case_standings(H.trader_heat_input(_lines(spark, folder)), H.TRADER)


def trader_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Overall individual standings from per-case ranks, ties shared."""
    return H.standings(H.trader_heat_input(_lines(spark, folder)), H.TRADER)[2]


# ---------------------------------------------------------------- wide reports

def team_standings_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Team standings as one wide row per team: values and ranks per heat, per-case ranks, overall."""
    heat, case, overall = H.standings(H.team_heat_input(_lines(spark, folder)), H.TEAM, keep_heats=True)
    return WD.standings_wide(heat, case, overall, H.TEAM)


def trader_standings_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Individual standings in the same wide layout."""
    heat, case, overall = H.standings(H.trader_heat_input(_lines(spark, folder)), H.TRADER, keep_heats=True)
    return WD.standings_wide(heat, case, overall, H.TRADER)


def subheat_pivots(spark: SparkSession, folder: str) -> DataFrame:
    """Per case, a team by sub-heat matrix of profit and of rank."""
    return WD.subheat_pivots(tiered_subheat_ranks(spark, folder))


# ---------------------------------------------------------------- boards and totals

def role_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten lines per role board (traders, distributors, producers) and top ten teams."""
    return B.role_leaderboards(B.board_input(_lines(spark, folder)))


def consolidated_nlv(spark: SparkSession, folder: str) -> DataFrame:
    """Total value per team over every file whose header holds TraderID and NLV."""
    return B.consolidated_nlv(B.consolidated_input(TB.result_rows(spark, folder),
                                                   TB.result_files(spark, folder)))


# ---------------------------------------------------------------- penalties

def penalised_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every line after the penalty step: a listed team's zero lines in a file share the penalty
    total."""
    return PN.penalised_results(_lines(spark, folder), TB.result_files(spark, folder),
                                TB.penalty_teams(spark, folder))


def penalised_tiered_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted standings computed after the penalty step."""
    return PN.penalised_tiered_standings(_scored_lines(spark, folder), TB.penalty_teams(spark, folder),
                                         _rules(spark, folder))


def penalised_team_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled team standings computed after the penalty step."""
    lines = PN.penalised_team_heat_input(_lines(spark, folder), TB.penalty_teams(spark, folder))
    return H.standings(lines, H.TEAM)[2]


def penalty_list_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed team: listings, lines and zero lines found, and files the penalty touches."""
    return PN.penalty_list_check(clean_results(spark, folder), TB.penalty_teams(spark, folder))


# ---------------------------------------------------------------- ledger

def clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The trade ledger: one row per fill at its earliest arrival, clean team codes, late and
    self-trade flags."""
    return _ledger(spark, folder)


def trade_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer and seller legs of every fill, settled against the session's final price."""
    return _settled(spark, folder)


def _leg_bound(spark: SparkSession, folder: str) -> int:
    return L.leg_bound(TB.trade_fills(spark, folder))


def outcry_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Per-session ranking blending distinct counterparties with settled profit."""
    return L.outcry_standings(_settled(spark, folder), _leg_bound(spark, folder))


def counterparty_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Per-session ranking by number of distinct counterparties."""
    return L.counterparty_standings(L.legs(_ledger(spark, folder)), _leg_bound(spark, folder))


def outcry_pnl_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Per-session ranking by settled profit alone."""
    return L.outcry_pnl_ranks(_settled(spark, folder), _leg_bound(spark, folder))


def team_nlv_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's position, value and drawdown after every minute it traded in a session."""
    return M.team_nlv_by_minute(_ledger(spark, folder), TB.outcry_sessions(spark, folder))


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's purchases matched with its sales, first in first out, with what each match earned."""
    return MA.round_trips(_ledger(spark, folder), TB.outcry_sessions(spark, folder))


def off_market_gains(spark: SparkSession, folder: str) -> DataFrame:
    """What each pair of teams handed one another by trading away from the market price."""
    return MA.off_market_gains(_ledger(spark, folder), TB.outcry_sessions(spark, folder))


def team_trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per team over all sessions: legs, lots bought and sold, net lots, counterparties, profit."""
    return L.team_trade_summary(_settled(spark, folder))


def self_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Fills where a team traded with itself."""
    return L.self_trades(_ledger(spark, folder))


def late_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Fills recorded after their session closed, with how late they were."""
    return L.late_fills(_ledger(spark, folder), TB.outcry_sessions(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: fills, lots, volume-weighted price, teams and data defects."""
    return L.session_summary(TB.trade_fills(spark, folder), _ledger(spark, folder),
                             TB.outcry_sessions(spark, folder))


def counterparty_pair_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Fills and lots between each pair of teams per session, with the first team's net lots."""
    return L.counterparty_pair_volume(_ledger(spark, folder))


def top_counterparty_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 team pairs with the most lots traded together over all sessions."""
    return L.top_counterparty_pairs(L.counterparty_pair_volume(_ledger(spark, folder)))


def trading_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of teams that trade mostly with each other (connected components of strong links)."""
    return RG.trading_rings(_ledger(spark, folder))


# ---------------------------------------------------------------- statistics

def approx_counterparty_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct counterparties per session and team."""
    return ST.approx_counterparty_counts(L.legs(_ledger(spark, folder)))


def team_pnl_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Selected quantiles of team profit per session, from a quantile sketch."""
    return ST.team_pnl_quantiles(outcry_standings(spark, folder))


def _line_bound(spark: SparkSession, folder: str) -> int:
    """The raw line count (read from file footers): no case or sub-heat
    holds more lines."""
    return TB.result_rows(spark, folder).count()


def line_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's exact percentile of value within its case."""
    return ST.line_percentiles(clean_results(spark, folder), _line_bound(spark, folder))


def result_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines more than ten median absolute deviations from their sub-heat median."""
    return ST.result_outliers(_scored_lines(spark, folder), bound=_line_bound(spark, folder))

