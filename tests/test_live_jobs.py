"""Live jobs keep no state between batches, whatever copies and repeats arrive."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from podium.sources.tables import TRADE_FILLS
from podium.streaming import ledger as SL
from podium.streaming import results as SR
from podium.streaming import sink

T0 = dt.datetime(2026, 3, 8, 14, 0, 0)
SESSIONS = "session string, final_price decimal(14,4), multiplier int, commission decimal(12,4), opens_at timestamp_ntz, closes_at timestamp_ntz"


def fill(trade_id, buyer, seller, seconds, price="10"):
    return {"trade_id": trade_id, "session": "S", "buy_team": buyer, "sell_team": seller, "size": Decimal("1"), "price": Decimal(price),
            "traded_at": T0, "recorded_at": T0 + dt.timedelta(seconds=seconds)}


@pytest.fixture
def live_ledger(spark, scratch_dir):
    """A ledger kept from two files of made-up fills, the second with earlier and later copies of those in the first."""
    feed, table, checkpoint = (os.path.join(scratch_dir, x) for x in ("feed", "ledger", "checkpoint"))
    for fills in ([fill(1, "A", "B", 700), fill(2, "A", "C", 5)], [fill(1, "A", "B", 3), fill(2, "A", "D", 900), fill(3, "B", "C", 800)]):
        spark.createDataFrame([tuple(f[c] for c in TRADE_FILLS.fieldNames()) for f in fills], TRADE_FILLS).coalesce(1).write.mode("append").parquet(feed)
        query = SL.start_ledger(SL.read_fill_stream(spark, feed), table, checkpoint)
        query.awaitTermination()
        assert query.lastProgress is None or not query.lastProgress["stateOperators"]
    return table


def sessions(spark):
    return spark.createDataFrame([("S", Decimal("12"), 1, Decimal("0"), T0, T0 + dt.timedelta(hours=1))], SESSIONS)


def test_ledger_keeps_the_earliest_copy_without_state(spark, live_ledger):
    rows = SL.ledger_table(spark, live_ledger, sessions(spark)).collect()
    assert sorted((r.trade_id, r.sell_team, (r.recorded_at - T0).seconds) for r in rows) == [(1, "B", 3), (2, "C", 5), (3, "C", 800)]


def test_minutes_count_copies_once_without_state(spark, live_ledger):
    assert [(r.fills, r.lots, r.late_fills) for r in SL.fills_per_minute_table(spark, live_ledger).collect()] == [(2, Decimal("2"), 1)]


def test_live_counterparties_without_state(spark, live_ledger):
    rows = SL.counterparty_counts_table(spark, live_ledger, sessions(spark)).collect()
    assert {r.team: r.unique_counterparties for r in rows} == {"A": 2, "B": 2, "C": 2}


def test_live_standings_without_state(spark, live_ledger):
    rows = SL.outcry_standings_table(spark, live_ledger, sessions(spark)).collect()
    assert {r.team: (int(r.total_pnl), r.final_rank) for r in rows} == {"A": (4, 1), "B": (0, 2), "C": (-4, 3)}


def test_board_adds_up_batches_and_ignores_repeated_ones(spark, scratch_dir):
    table = os.path.join(scratch_dir, "board")
    write = sink.batch_writer(table, 1, SR.BOARD_STATE, current=SR.add_up)

    def lines(*values):
        path = "Volatility/Heat 1/s/H1SH1.csv"
        header = ["TraderID", "FirstName", "LastName", "NLV"]
        return spark.createDataFrame([(1, path, header, T0, 1, n, n, "A-T1", "a", "b", v) for n, v in enumerate(values)], SR.UPLOAD)

    for batch_id, values in ((0, ["5", "7"]), (0, ["5", "7"]), (1, ["1"]), (2, ["2"])):
        write(SR.team_sums(lines(*values)), batch_id)
    assert [(r.team, r.profit) for r in SR.subheat_board_table(spark, table, []).collect()] == [("A", Decimal("15"))]


def test_counterparties_are_counted_in_parts_of_bounded_size(spark, live_ledger, monkeypatch):
    monkeypatch.setattr(SL, "ROWS_PER_PART", 1)
    counts = SL.counterparty_counts_table(spark, live_ledger, sessions(spark))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 6), REPARTITION_BY_NUM") == 2  # one more than the five stored fills
    assert sorted((r.team, r.unique_counterparties) for r in counts.collect()) == [("A", 2), ("B", 2), ("C", 2)]
