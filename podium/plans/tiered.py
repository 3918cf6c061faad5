"""Tiered weighted standings.

Tier 1 ranks team profit in every sub-heat (zeros last), tier 2 averages a
team's sub-heat ranks per heat and ranks those, tier 3 averages heat ranks
per case, ranks them and turns ranks into points, and the total weights
points by case and breaks ties by consistency (sample variance of points)
and team code. Every tier aggregates first, so the windows only ever see
one row per team and round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import MONEY
from podium.operators import ranking as R
from podium.operators import weights as W
from podium.session import materialize

SUBHEAT_KEYS = ["case_name", "heat", "sub_heat"]


def subheat_profit(lines: DataFrame, value: str = "nlv_strict") -> DataFrame:
    """Team profit per sub-heat: every server and repeated line summed,
    rounded half-even to six places. This is the only step that reads the
    lines; its result (one row per team and sub-heat) is written once and
    feeds every tier and the field size."""
    return materialize(lines.groupBy(*SUBHEAT_KEYS, "team")
                       .agg(F.bround(F.sum(value), 6).cast(MONEY).alias("profit")))


def tiered_subheat_ranks(profits: DataFrame, rules: list, bound: int | None = None,
                         within: Sequence[str] = (), written: bool = False) -> DataFrame:
    """Tier 1: profit, zero-last rank and case weight per team and sub-heat,
    from `subheat_profit`. `bound` caps the rows of every later tier: the
    row count of the written profits (see `row_bound`). Here and in the later
    tiers, `within` names columns that keep separate standings apart. `written`
    tells that `profits` only reads a written table, which need not be written again."""
    ranked = R.rank_zero_last(profits, [*within, *SUBHEAT_KEYS], "profit", group_rows_at_most=bound, written=written)
    return ranked.select(*within, *SUBHEAT_KEYS, "team", "profit", "rank",
                         W.weight_expr(rules).alias("weight"))


def tiered_heat_ranks(subheat_ranks: DataFrame, bound: int | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Tier 2: mean sub-heat rank over the sub-heats a team has rows in."""
    keys = [*within, "case_name", "heat"]
    scores = subheat_ranks.groupBy(*keys, "team").agg(F.avg("rank").alias("score"))
    return R.rank_asc(scores, keys, "score", group_rows_at_most=bound).select(*keys, "team", "score", "rank")


def row_bound(written: DataFrame) -> int:
    """Row count of a written table: read from file footers, and an upper
    bound on every per-team table derived from it."""
    return written.count()


def field_size(profits: DataFrame) -> Column:
    """N, the number of distinct teams in the scored field, as a scalar
    subquery. Every scored line's team has a sub-heat profit row, so the
    teams of `subheat_profit` are the teams of the lines."""
    return profits.select(F.countDistinct("team")).scalar()


def tiered_case_points(heat_ranks: DataFrame, teams: Column, rules: list, bound: int | None = None,
                       within: Sequence[str] = ()) -> DataFrame:
    """Tier 3: mean heat rank per case, case rank, and points N - rank + 1."""
    keys = [*within, "case_name"]
    means = heat_ranks.groupBy(*keys, "team").agg(F.avg("rank").alias("avg_rank"))
    ranked = R.rank_asc(means, keys, "avg_rank", group_rows_at_most=bound)
    return ranked.select(*keys, "team", "avg_rank", "rank",
                         (teams - F.col("rank") + 1).cast("bigint").alias("points"),
                         W.weight_expr(rules).alias("weight"))


def _score_parts(case_points: DataFrame, keys: list[str]) -> DataFrame:
    """Exact sums per team: cases, Σ points·weight, Σ points, Σ points²."""
    return (case_points.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.sum(F.col("points").cast("decimal(20,0)") * F.col("weight")).alias("_pw"),
                 F.sum("points").alias("_sx"),
                 F.sum(F.col("points").cast("decimal(38,0)") * F.col("points")).alias("_sxx")))


def _score_and_variance(parts: DataFrame) -> DataFrame:
    """score = Σ points·weight / 100; variance = (nΣx² − (Σx)²) / (n(n−1)),
    both from exact sums, one division each."""
    n = F.col("_n")
    numerator = n.cast("decimal(38,0)") * F.col("_sxx") - F.col("_sx").cast("decimal(38,0)") * F.col("_sx")
    variance = F.when(n < 2, F.lit(0.0)).otherwise(
        numerator.cast("double") / (n * (n - 1)).cast("double"))
    return (parts.withColumn("_score_exact", F.col("_pw"))
            .withColumn("score", (F.col("_pw") / 100).cast("double"))
            .withColumn("variance", variance))


def _unique_places(scored: DataFrame, keys: list[str], bound: int | None) -> DataFrame:
    """Places 1..n by exact score desc, variance asc, team asc."""
    order = [F.col("_score_exact").desc(), F.col("variance").asc(), F.col("team").asc()]
    return R.rank_over(scored, keys, order, R.desc_lead("_score_exact"), "rank", unique=True,
                       group_rows_at_most=bound)


def tiered_standings(case_points: DataFrame, bound: int | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Unique places by score (exact) desc, variance asc, team asc."""
    scored = _score_and_variance(_score_parts(case_points, [*within, "team"]))
    return _unique_places(scored, list(within), bound).select(*within, "team", "score", "variance", "rank")


def weight_scenarios(case_points: DataFrame, standings: DataFrame, bound: int | None = None) -> DataFrame:
    """Standings with each case dropped in turn (points and N unchanged).

    Each scenario subtracts the dropped case's contribution from the team's
    exact totals, so there is no self-join of the case table. The list of
    cases (one name per case, a handful) comes from a scalar subquery and is
    exploded next to every team's totals.
    """
    totals = _score_parts(case_points, ["team"])
    all_cases = case_points.select(F.array_sort(F.collect_set("case_name"))).scalar()
    contrib = case_points.select(
        "team", F.col("case_name").alias("dropped_case"),
        (F.col("points").cast("decimal(20,0)") * F.col("weight")).alias("_pw_c"),
        F.col("points").alias("_x_c"))
    grid = totals.withColumn("dropped_case", F.explode(all_cases))
    zero = F.lit(0)
    joined = grid.join(contrib, ["team", "dropped_case"], "left")
    played = F.col("_x_c").isNotNull()
    scenario = (joined
                .withColumn("_n", F.col("_n") - F.when(played, 1).otherwise(0))
                .withColumn("_pw", F.col("_pw") - F.coalesce("_pw_c", zero))
                .withColumn("_sx", F.col("_sx") - F.coalesce("_x_c", zero))
                .withColumn("_sxx", F.col("_sxx") - F.coalesce(
                    F.col("_x_c").cast("decimal(38,0)") * F.col("_x_c"), zero))
                .where(F.col("_n") > 0))
    # A scenario holds at most one row per team, like the standings.
    ranked = _unique_places(_score_and_variance(scenario), ["dropped_case"], bound)
    base = standings.select("team", F.col("rank").alias("base_rank"))
    return ranked.join(base, "team").select("dropped_case", "team", "score", "variance", "rank", "base_rank")


# ---------------------------------------------------------------- posted scores

POSTED_KEYS = ["case_name", "heat", "sub_heat", "team"]


def latest_posted_scores(posted: DataFrame) -> DataFrame:
    """The newest posting per key (posted_at, then post_id) and the number
    of postings. A max over a struct aggregates map-side, so a key posted
    many times never gathers its rows in one place."""
    latest = F.max(F.struct("posted_at", "post_id", "profit")).alias("_latest")
    return (posted.groupBy(*POSTED_KEYS)
            .agg(latest, F.count(F.lit(1)).alias("postings"))
            .select(*POSTED_KEYS, F.col("_latest.profit").alias("profit"),
                    F.col("_latest.posted_at").alias("posted_at"), "postings"))


def subheat_audit(subheat_ranks: DataFrame, latest_posted: DataFrame) -> DataFrame:
    """Full outer match of recomputed and posted sub-heat profit."""
    raw = subheat_ranks.select(*POSTED_KEYS, F.col("profit").alias("raw_profit"), "rank")
    posted = latest_posted.select(*POSTED_KEYS, F.col("profit").alias("posted_profit"))
    delta = F.bround(F.col("posted_profit") - F.col("raw_profit"), 10).cast("decimal(29,10)")
    status = (F.when(F.col("raw_profit").isNull(), "no_results")
              .when(F.col("posted_profit").isNull(), "not_posted")
              .when(F.col("delta") == 0, "match")
              .otherwise("differs"))
    return (raw.join(posted, POSTED_KEYS, "full_outer")
            .withColumn("delta", delta)
            .withColumn("status", status)
            .select(*POSTED_KEYS, "raw_profit", "posted_profit", "rank", "delta", "status"))


def with_entry_flags(lines: DataFrame, flags: DataFrame) -> DataFrame:
    """`lines` with `publish`, `entry_type` and `adjustment` from the flags of
    their row_id; a line without flags is published, a competitor's, and not
    adjusted."""
    flags = flags.select("row_id", "publish", "entry_type", "adjustment")
    return lines.join(flags, "row_id", "left").na.fill({"publish": 1, "entry_type": 1}).withColumn(
        "adjustment", F.coalesce("adjustment", F.lit(0).cast(MONEY)))


def published_profit(flagged: DataFrame, value: str = "nlv_strict") -> DataFrame:
    """Sub-heat profit of lines with entry flags: the sum of value + adjustment
    over published competitor lines (publish = 1 and entry_type = 1).

    A team none of whose lines count has a null profit: it earns no rank, but
    belongs to the field, whose size sets the points. One aggregation reads the
    lines for both."""
    counts = (F.col("publish") == 1) & (F.col("entry_type") == 1)
    profit = F.sum(F.when(counts, F.col(value) + F.col("adjustment")))
    return materialize(flagged.groupBy(*SUBHEAT_KEYS, "team").agg(F.bround(profit, 6).cast(MONEY).alias("profit")))


def published_standings(profits: DataFrame, rules: list) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The four tiers (sub-heat, heat, case, total) over `published_profit`."""
    bound = row_bound(profits)
    sub = tiered_subheat_ranks(profits.where("profit IS NOT NULL"), rules, bound)
    heat = tiered_heat_ranks(sub, bound)
    case = tiered_case_points(heat, field_size(profits), rules, bound)
    return sub, heat, case, tiered_standings(case, bound)


def standings_from_lines(scored_lines: DataFrame, rules: list) -> DataFrame:
    """Final tiered standings from scored lines (case_name, heat, sub_heat,
    team, nlv_strict) from any source, such as a folder tree of CSV files."""
    profits = subheat_profit(scored_lines)
    bound = row_bound(profits)
    heat = tiered_heat_ranks(tiered_subheat_ranks(profits, rules, bound), bound)
    return tiered_standings(tiered_case_points(heat, field_size(profits), rules, bound), bound)
