"""Sketch-based reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from podium import reports
from podium.plans import stats


def test_distinct_counterparty_estimates(spark, sf_dir):
    est = {(r["session"], r["team"]): r["estimate"] for r in reports.approx_counterparty_counts(spark, sf_dir).collect()}
    exact = {(r["session"], r["team"]): r["unique_counterparties"]
             for r in reports.counterparty_standings(spark, sf_dir).collect()}
    assert est.keys() == exact.keys()
    within = sum(abs(est[k] - exact[k]) <= math.ceil(0.05 * exact[k]) for k in exact)
    assert within >= 0.99 * len(exact)
    assert all(abs(est[k] - exact[k]) <= 0.15 * exact[k] for k in exact)


def test_profit_quantiles_within_rank_error(spark, sf_dir):
    by_session: dict[str, list] = {}
    for r in reports.outcry_standings(spark, sf_dir).collect():
        by_session.setdefault(r["session"], []).append(r["total_pnl"])
    rows = reports.team_pnl_quantiles(spark, sf_dir).collect()
    assert len(rows) == 7 * len(by_session)
    for r in rows:
        values = sorted(by_session[r["session"]])
        n = len(values)
        # Any rank the value occupies in ascending order may satisfy the bound.
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n


def test_small_counts_are_exact(spark):
    # As many sketches as teams are held at once, so those of small teams are short lists, which lose nothing.
    legs = spark.range(300 * 60).selectExpr("'S' AS session", "id % 300 AS team", "concat('c', id) AS counterparty")
    assert {r["estimate"] for r in stats.approx_counterparty_counts(legs).collect()} == {60}
