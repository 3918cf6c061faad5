"""Wide reports: standings with one column per heat and case, and per-case
sub-heat matrices.

Standings are computed long (one row per entity and round) and pivoted
last. The pivot's column labels are the only values brought to the driver:
distinct (case, heat) or (case, sub-heat) labels, a number set by the
competition's format rather than its size, and capped by MAX_LABELS. Callers
may pass the labels to skip that step. Values are placed with a grouped
pivot (`first` of the single value per cell), so each entity's row is built
by one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions import columns as C
from podium.operators.joins import join_null_safe

MAX_LABELS = 10_000


def _labels(df: DataFrame, order: list[str], label: str) -> list[str]:
    rows = (df.select(*order, label).distinct().orderBy(*order)
            .limit(MAX_LABELS + 1).collect())
    if len(rows) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} pivot columns; pass the labels explicitly")
    seen, out = set(), []
    for r in rows:
        if r[label] not in seen:
            seen.add(r[label])
            out.append(r[label])
    return out


def standings_wide(heat_ranked: DataFrame, case_ranked: DataFrame, overall: DataFrame, entity: list[str],
                   heat_labels: list[str] | None = None, cases: list[str] | None = None) -> DataFrame:
    """One row per entity: `NLV_<case>_Heat <n>` for every heat, then
    `Rank_<case>_Heat <n>`, then `avg_rank_<case>` and `case_rank_<case>`
    per case, then the overall columns. Heats are ordered by case and
    numeric heat (heat 2 before heat 10); cells of cases not entered are
    null."""
    heats = heat_ranked.withColumn(
        "_label", F.concat(F.coalesce("case_name", F.lit("No case")), F.lit("_"), F.coalesce(C.heat_label("heat"), F.lit("No heat"))))
    case_ranked = case_ranked.withColumn("case_name", F.coalesce("case_name", F.lit("No case")))
    heat_labels = heat_labels or _labels(heats, ["case_name", "heat"], "_label")
    heat_wide = (heats.groupBy(*entity).pivot("_label", heat_labels)
                 .agg(F.first("nlv").alias("nlv"), F.first("rank").alias("rank")))
    cases = cases or _labels(case_ranked, ["case_name"], "case_name")
    case_wide = (case_ranked.groupBy(*entity).pivot("case_name", cases)
                 .agg(F.first("avg_rank").alias("avg"), F.first("case_rank").alias("rank")))
    columns = ([F.col(f"`{h}_nlv`").alias(f"NLV_{h}") for h in heat_labels]
               + [F.col(f"`{h}_rank`").alias(f"Rank_{h}") for h in heat_labels])
    case_columns = ([F.col(f"`{c}_avg`").alias(f"avg_rank_{c}") for c in cases]
                    + [F.col(f"`{c}_rank`").alias(f"case_rank_{c}") for c in cases])
    left = heat_wide.select(*entity, *columns)
    right = case_wide.select(*entity, *case_columns)
    rest = [c for c in overall.columns if c not in entity]
    return (join_null_safe(join_null_safe(left, right, entity, "left"), overall, entity, "left")
            .select(*entity, *[f"`{c}`" for c in left.columns if c not in entity],
                    *[f"`{c}`" for c in right.columns if c not in entity], *rest))


def round_label() -> Column:
    """`H<heat>S<sub-heat>`; a round without a heat keeps its sub-heat: `S<sub-heat>`."""
    return F.coalesce(C.subheat_label("heat", "sub_heat"), F.concat(F.lit("S"), F.col("sub_heat").cast("string")), F.lit("No round"))


def case_rounds(subheat_ranks: DataFrame) -> dict[str, list[str]]:
    """The round labels of every case, in numeric order: names and numbers that the competition's format sets."""
    rounds = subheat_ranks.select("case_name", "heat", "sub_heat", round_label().alias("label")).distinct()
    found: dict[str, list[str]] = {}
    for row in rounds.orderBy("case_name", "heat", "sub_heat").collect():
        found.setdefault(row["case_name"], []).append(row["label"])
    return found


def case_matrix(subheat_ranks: DataFrame, case_name: str, rounds: list[str]) -> DataFrame:
    """One row per team with a row in the case, and for each round of it the team's `<round>_profit` and `<round>_rank`; null where the team has none."""
    of_case = subheat_ranks.where(F.col("case_name").eqNullSafe(F.lit(case_name)))
    return (of_case.withColumn("label", round_label()).groupBy("team").pivot("label", rounds)
            .agg(F.first("profit").alias("profit"), F.first("rank").alias("rank")))


def subheat_pivots(subheat_ranks: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Per case, a team x `H<h>S<s>` matrix of profit and one of rank, as
    one table keyed by (case_name, team) with `profit_H<h>S<s>` and
    `rank_H<h>S<s>` columns in numeric round order; rounds a case does not
    hold, or a team missed, are null."""
    lab = subheat_ranks.withColumn("_label", round_label())
    labels = labels or _labels(lab, ["heat", "sub_heat"], "_label")
    wide = (lab.groupBy("case_name", "team").pivot("_label", labels)
            .agg(F.first("profit").alias("profit"), F.first("rank").alias("rank")))
    return wide.select("case_name", "team",
                       *[F.col(f"`{x}_profit`").alias(f"profit_{x}") for x in labels],
                       *[F.col(f"`{x}_rank`").alias(f"rank_{x}") for x in labels])

