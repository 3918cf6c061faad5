"""Matched trades, market prices and reviews of the standings, on small made-up tables whose answers are stated."""

from __future__ import annotations

import datetime as dt
import random
from collections import deque
from decimal import Decimal

import pytest

from podium import reports
from podium.plans import ledger, matching
from podium.plans import results as RS
from podium.plans import reviews
from podium.sources import tables as TB
from tables import T0, write, write_results, write_weights

HEADER = ["TraderID", "FirstName", "LastName", "NLV"]


def write_fills(spark, folder, fills, final=998, multiplier=10, commission=1):
    """`fills`: (buyer, seller, size, price, seconds after the start)."""
    exact = lambda x: None if x is None else Decimal(str(x))
    write(spark, folder, "outcry_sessions", [("S", exact(final), multiplier, exact(commission), T0, T0 + dt.timedelta(hours=1))])
    write(spark, folder, "trade_fills", [
        (n, "S", buyer, seller, exact(size), exact(price), at, at)
        for n, (buyer, seller, size, price, seconds) in enumerate(fills) for at in [T0 + dt.timedelta(seconds=seconds)]])


def test_a_purchase_is_matched_and_its_rest_valued_at_the_final_price(spark, scratch_dir):
    write_fills(spark, scratch_dir, [("A", None, 3, 1000, 0), (None, "A", 2, 1001, 90), ("A", "B", None, 5, 91)])
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    got = {(r.buy_trade_id, r.sell_trade_id, int(r.lots), r.opened_at, r.closed_at, int(r.profit)) for r in reports.round_trips(spark, scratch_dir).collect()}
    assert got == {(0, 1, 2, at(0), at(90), 16), (0, None, 1, at(0), None, -21)}


def matched_by_queue(fills, team):
    """(purchase, sale) -> lots, by taking lots one after the other from two queues."""
    order = sorted(range(len(fills)), key=lambda n: (fills[n][4], n))
    bought = deque((n, round(fills[n][2] * 100)) for n in order if fills[n][0] == team)
    sold = deque((n, round(fills[n][2] * 100)) for n in order if fills[n][1] == team)
    found = {}
    while bought or sold:
        lots = min(side[0][1] for side in (bought, sold) if side)
        found[(bought[0][0] if bought else None, sold[0][0] if sold else None)] = lots
        for side in (bought, sold):
            if side:
                trade, left = side.popleft()
                if left > lots:
                    side.appendleft((trade, left - lots))
    return found


@pytest.mark.parametrize("block", [1, 3, 100, 100_000])
def test_matches_do_not_depend_on_the_width_of_blocks(spark, scratch_dir, monkeypatch, block):
    monkeypatch.setattr(matching, "LEGS_PER_BLOCK", block)
    chooser = random.Random(5)
    fills = [(chooser.choice("ABC"), chooser.choice("ABC"), chooser.choice([0.01, 1, 2.5, 40]), 1000 + chooser.randrange(9), chooser.randrange(400))
             for _ in range(150)]
    write_fills(spark, scratch_dir, fills)
    trips = reports.round_trips(spark, scratch_dir).collect()
    for team in "ABC":
        got = {(r.buy_trade_id, r.sell_trade_id): int(r.lots * 100) for r in trips if r.team == team}
        assert got == matched_by_queue(fills, team)
    profits = {r.team: r.total_pnl for r in reports.outcry_standings(spark, scratch_dir).collect()}
    assert {team: sum(r.profit for r in trips if r.team == team) for team in "ABC"} == profits


def test_gains_are_measured_against_the_trades_of_other_pairs(spark, scratch_dir):
    write_fills(spark, scratch_dir, [
        ("A", "B", 2, 990, 0), ("B", "A", 1, 1003, 5),                     # A buys cheaply and sells dearly
        ("C", "D", 1, 1000, 10), ("D", "E", 2, 1001, 20), ("C", "C", 9, 1, 30),  # the market: (1000 + 2002) / 3, cut off
        ("A", "B", 5, 1, 70)])                                             # nobody else trades in this minute
    got = {(r.team_a, r.team_b): (r.fills, r.lots, r.gain_a, r.gross) for r in reports.off_market_gains(spark, scratch_dir).collect()}
    gain = 10 * (2 * (Decimal("1000.6666") - 990) + (1003 - Decimal("1000.6666")))
    assert got[("A", "B")] == (2, 3, gain, gain)
    assert set(got) == {("A", "B"), ("C", "D"), ("D", "E")}


def test_fills_without_team_price_or_size_have_no_part_in_market_prices(spark, scratch_dir):
    fills = [("A", "B", 1, 990, 0), ("A", "B", 1, 990, 1), ("C", "D", 2, 1000, 2), (None, "D", 4, 1, 3), ("C", None, 4, 1, 4), ("C", "D", None, 1, 5),
             ("C", "D", 4, None, 6), ("C", "D", 0, 1, 7), ("C", "D", -3, 1, 8)]
    write_fills(spark, scratch_dir, fills)
    path = f"{scratch_dir}/trade_fills.parquet"
    again = spark.createDataFrame(spark.read.parquet(path).collect() * 2, TB.SCHEMAS["trade_fills"])  # every fill sent twice
    sessions = TB.outcry_sessions(spark, scratch_dir)
    got = {(r.team_a, r.team_b): (r.fills, int(r.lots), int(r.gain_a), int(r.gross))
           for r in matching.off_market_gains(ledger.clean_ledger(again, sessions), sessions).collect()}
    assert got == {("A", "B"): (2, 2, 200, 200), ("C", "D"): (1, 2, -200, 200)}
    assert matching.off_market_gains(ledger.clean_ledger(again.limit(0), sessions), sessions).isEmpty()


def test_lost_results_go_to_the_only_trader_of_that_name(spark):
    rows = [("A-T1", "Ann", "Lee"), (" a - t1", "ANN", "lee"), ("B-T1", "Bo", "Ray"), ("C-T1", "Bo", "Ray"), ("D-T1", None, "Poe"),
            (None, "ann", "LEE"), ("-T1", "Bo", "Ray"), ("", " ", "Poe"), (None, "New", "One"), (None, "New", "One")]
    lines = spark.createDataFrame([(n, 0, n, trader, first, last, f"${n}") for n, (trader, first, last) in enumerate(rows)], TB.SCHEMAS["result_rows"])
    files = spark.createDataFrame([(0, "Arb/Heat 1/s/H1SH1.csv", HEADER, T0, 9)], TB.SCHEMAS["result_files"])
    got = {r.row_id: (r.candidates, r.trader_id, int(r.nlv)) for r in reviews.recover_trader_ids(lines, files).collect()}
    assert got == {5: (1, "A-T1", 5), 6: (2, None, 6), 7: (0, None, 7), 8: (0, None, 8), 9: (0, None, 9)}


def test_places_by_server_and_their_dependence(spark):
    values = {"one": {"A": 0, "B": 0, "C": -5}, "two": {"A": 7, "B": 7, "D": 9}}
    rows = [(f"{team}-T1", str(v), file_id) for file_id, server in enumerate(values) for team, v in values[server].items()]
    lines = spark.createDataFrame([(n, file_id, n, trader, "F", "L", v) for n, (trader, v, file_id) in enumerate(rows)], TB.SCHEMAS["result_rows"])
    files = spark.createDataFrame([(n, f"Arb/Heat 1/{server}/H1SH1.csv", HEADER, T0, 9) for n, server in enumerate(values)], TB.SCHEMAS["result_files"])
    got = {r.server: (r.entries, r.mean_place, r.h) for r in reviews.server_balance(RS.clean_lines(lines, files)).collect()}
    # Places 1.5, 1.5, 3 and 4.5, 4.5, 6: the statistic is 27 / 7, and 1 - 12 / 210 corrects it for two ties.
    assert got["one"][:2] == (3, 2.0) and got["two"][:2] == (3, 5.0)
    assert got["one"][2] == got["two"][2] == pytest.approx(27 / 7 / (1 - 12 / 210))
    (alone,) = reviews.server_balance(RS.clean_lines(lines, files.where("file_id = 0"))).collect()
    assert alone.h is None


def test_portal_places_beside_raw_places_and_report_cards(spark, scratch_dir):
    write_results(spark, scratch_dir, {"Arb/Heat 1/s/H1SH1.csv": [("A-T1", "5"), ("A-T2", "4"), ("B-T1", "7"), ("HOUSE-T1", "99")]})
    write_weights(spark, scratch_dir, [(1, "Arb", "50")])
    posting = lambda n, team, profit: (n, "Arb", 1, 1, team, Decimal(profit), T0 + dt.timedelta(minutes=n))
    write(spark, scratch_dir, "posted_scores", [posting(0, "A", 1), posting(1, "B", 7), posting(2, "C", 3), posting(3, "A", 2)])
    got = {r.team: tuple(r)[1:] for r in reports.portal_standings_check(spark, scratch_dir).collect()}
    assert got == {"B": (1.5, 1, 1.0, 2, 1, 0), "C": (1.0, 2, None, None, None, 1), "A": (0.5, 3, 1.5, 1, -2, 1)}
    cards = {r.team: r for r in reports.team_report_cards(spark, scratch_dir).collect()}
    assert [(m.trader_id, m.lines, int(m.profit)) for m in cards["A"].members] == [("A-T1", 1, 5), ("A-T2", 1, 4)]
    assert cards["A"]["rank"] == 2 and [tuple(map(int, r)) for r in cards["A"].cases[0].rounds] == [(1, 1, 9, 2, 3)]
