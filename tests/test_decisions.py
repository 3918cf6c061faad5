"""Scoring decisions that differ from naive float arithmetic, and the small
operators around the standings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from podium import reports
from podium.operators import ranking as R
from podium.plans import results as RS
from podium.plans import tiered as T
from podium.sources import tables as TB
from tables import write_results, write_weights


def test_float_residue_counts_as_zero(spark, scratch_dir):
    """0.1 + 0.2 - 0.3 is exactly zero in decimals, so that team ranks with
    the zeros, and +30/-30 nets to zero too."""
    write_results(spark, scratch_dir, {
        "Volatility/Heat 1/s/H1SH1.csv": [("A-1", "0.1"), ("A-2", "0.2"), ("A-3", "-0.3"), ("B-1", "-5"),
                                         ("C-1", "30"), ("C-2", "-30"), ("D-1", "0")],
    })
    write_weights(spark, scratch_dir, [(1, "Volatility", "20")])
    ranks = {r["team"]: r["rank"] for r in reports.tiered_subheat_ranks(spark, scratch_dir).collect()}
    assert ranks == {"B": 1, "A": 2, "C": 2, "D": 2}


def test_blank_names_become_unknown(spark, scratch_dir):
    write_results(spark, scratch_dir, {"Stats Arb/Heat 1/s/Results.csv": [("A-T1", "5")]})
    rows = spark.read.parquet(f"{scratch_dir}/result_rows.parquet")
    rows.withColumn("first_name", rows["first_name"].substr(1, 0)).write.mode("overwrite").parquet(
        f"{scratch_dir}/rows2.parquet")
    blank = spark.read.parquet(f"{scratch_dir}/rows2.parquet")
    blank.write.mode("overwrite").parquet(f"{scratch_dir}/result_rows.parquet")
    got = reports.trader_heat_ranks(spark, scratch_dir).collect()
    assert [(r["first_name"], r["root"]) for r in got] == [("Unknown", "A")]


def test_published_profit_defaults_and_filters(spark):
    lines = spark.createDataFrame(
        [(i, "Arb", 1, 1, team, Decimal(nlv)) for i, team, nlv in [(1, "A", 10), (2, "A", 5), (3, "B", 7), (4, "C", 1), (5, "D", 4)]],
        "row_id long, case_name string, heat int, sub_heat int, team string, nlv_strict decimal(28,10)")
    flags = spark.createDataFrame(
        [(1, 1, 1, Decimal("2.5")), (2, 0, 1, Decimal("0")), (3, 1, 2, Decimal("0")), (5, 1, 1, Decimal("-4"))], TB.ENTRY_FLAGS)
    profits = T.published_profit(T.with_entry_flags(lines, flags))
    assert {r["team"]: r["profit"] for r in profits.collect()} == {"A": Decimal("12.5"), "B": None, "C": Decimal("1"), "D": Decimal("0")}
    # B has no line that counts, yet belongs to the field of four.
    standings = {r["team"]: (r["score"], r["rank"]) for r in T.published_standings(profits, [])[-1].collect()}
    assert standings == {"A": (1.0, 1), "C": (0.75, 2), "D": (0.5, 3)}


def test_union_and_report_order(spark):
    a = spark.createDataFrame([("x", 2, "B")], "case_name string, rank long, team string")
    b = spark.createDataFrame([("x", 1, "C", "note")], "case_name string, rank long, team string, extra string")
    both = RS.union_results(a, b)
    assert both.count() == 2 and "extra" in both.columns
    assert [r["team"] for r in R.report_order(both, ["case_name"]).collect()] == ["C", "B"]
    assert R.report_order(both, ["case_name"], limit=1).count() == 1


def test_bucketed_whole_field_rank_matches_single_window(spark):
    """Forcing value buckets gives the same SQL RANK as one window, ties
    included."""
    rows = [(i, float(i % 37) if i % 5 else 0.0) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v double")
    plain = R.rank_over(df, [], [F.col('v').desc()], R.desc_lead("v"), buckets=1)
    bucketed = R.rank_over(df, [], [F.col('v').desc()], R.desc_lead("v"), buckets=16)
    assert plain.exceptAll(bucketed).count() == 0
    zl_plain = R.rank_zero_last(df, ["id"], "v")  # one row per group: all rank 1
    assert {r["rank"] for r in zl_plain.collect()} == {1}
    unique = R.rank_over(df, [], [F.col('v').desc(), F.col('id')], R.desc_lead("v"), unique=True, buckets=16)
    assert sorted(r["rank"] for r in unique.collect()) == list(range(1, 2001))


def test_bucketed_grouped_rank_matches_single_window(spark):
    rows = [(f"g{i % 3}", i, float((i * 7) % 11)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    plain = R.rank_over(df, ["g"], [F.col('v').asc()], R.asc_lead("v"), buckets=1)
    bucketed = R.rank_over(df, ["g"], [F.col('v').asc()], R.asc_lead("v"), buckets=8)
    assert plain.exceptAll(bucketed).count() == 0
