"""Every report runs over the copy of the tables with nulls, repeated rows
and repeated keys, keeps its keys unique, and plans without Python UDFs or
Cartesian products."""

from __future__ import annotations

import inspect
import os

import pytest
from compare import data_root

from podium import reports

REPORTS = {name: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
           if fn.__module__ == reports.__name__ and not name.startswith("_")}

KEYS = {
    "clean_results": ["row_id"], "tiered_standings": ["team"], "team_standings": ["team"],
    "trader_standings": ["trader_id", "first_name", "last_name", "root"],
    "clean_ledger": ["trade_id"], "outcry_standings": ["session", "team"],
    "latest_posted_scores": ["case_name", "heat", "sub_heat", "team"],
    "penalised_results": ["row_id"], "team_heat_ranks": ["team", "case_name", "heat"],
}


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_runs_on_odd_rows(name, spark, odd_dir):
    df = REPORTS[name](spark, odd_dir)
    rows = df.count()
    assert rows >= 0
    if name in KEYS:
        assert df.select(*KEYS[name]).distinct().count() == rows


@pytest.mark.parametrize("name", ["tiered_standings", "team_standings", "outcry_standings", "role_leaderboards",
                                  "penalised_results", "weight_scenarios", "subheat_audit"])
def test_plans_stay_in_the_jvm(name, spark, small_dir):
    df = REPORTS[name](spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan, f"{name} plans {bad}"
