"""Distribution statistics: sketches, percentiles, medians and outliers.

Estimates use Spark's mergeable sketches (HyperLogLog for distinct
counts, whose sketch of a team with few counterparties is a short list, the Greenwald-Khanna summary behind `percentile_approx` for
quantiles), which combine map-side and never gather a group's values.

Exact order statistics (percentile of a line within its case, medians of a
sub-heat) are positions in a sorted group. They are computed with the
bucketed ranking of `podium.operators.ranking`, so a large case or sub-heat
is sorted in many tasks rather than one, and the results are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import MONEY
from podium.operators import ranking as R
from podium.operators.joins import join_null_safe

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantiles reported per session.
PNL_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A line is an outlier when it is this many MADs from its sub-heat median.
OUTLIER_MADS = 10


def approx_counterparty_counts(legs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null counterparties per session and team. Most
    teams have few, so a sketch that starts small is used: there are as many
    sketches as teams."""
    # A sketch of 2^k registers has a relative standard deviation of 1.04 / 2^(k/2).
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("counterparty", registers))
    return legs.groupBy("session", "team").agg(F.coalesce(sketch, F.lit(0)).cast("bigint").alias("estimate"))


def team_pnl_quantiles(standings: DataFrame, qs: list[float] | None = None) -> DataFrame:
    """Selected quantiles of team profit per session, one row per (session, q)."""
    qs = qs or PNL_QUANTILES
    sketch = F.percentile_approx("total_pnl", qs, QUANTILE_ACCURACY)
    per_session = standings.groupBy("session").agg(sketch.alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("value"))
    return (per_session.select("session", F.inline(pairs))
            .select("session", F.col("q").cast("double").alias("q"),
                    F.col("value").cast("decimal(38,6)").alias("value")))


def line_percentiles(clean: DataFrame, bound: int | None = None) -> DataFrame:
    """Fraction of the case's lines strictly below each line's strict value:
    (RANK - 1) / n, exact, so equal values share a percentile. `bound` is
    an upper bound on the lines of a case (the raw line count)."""
    # Lines, not entities, are ranked here and a case may hold a third of
    # them, so the ranking is bucketed within each case.
    ranked = R.rank_over(clean.select("row_id", "case_name", "nlv_strict"), ["case_name"],
                         [F.col("nlv_strict").asc()], R.asc_lead("nlv_strict"), "_rank", skewed=True,
                         group_rows_at_most=bound)
    sizes = clean.groupBy("case_name").agg(F.count(F.lit(1)).alias("_n"))
    return (join_null_safe(ranked, sizes, ["case_name"])
            .select("row_id", "case_name",
                    ((F.col("_rank") - 1) / F.col("_n")).cast("double").alias("percentile")))


def exact_median(df: DataFrame, keys: list[str], value: str, out: str, bound: int | None = None) -> DataFrame:
    """Per group of `keys`, the median of `value` (mean of the two middle
    values for an even count), from row positions in the sorted group."""
    ranked = R.rank_over(df.select(*keys, value), keys, [F.col(value).asc()], R.asc_lead(value),
                         "_pos", unique=True, skewed=True, group_rows_at_most=bound)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor((F.col("_n") + 2) / 2)
    middle = (join_null_safe(ranked, sizes, keys)
              .where((F.col("_pos") == lo) | (F.col("_pos") == hi)))
    return middle.groupBy(*keys).agg(F.avg(value).alias(out))


def result_outliers(scored_lines: DataFrame, mads: int = OUTLIER_MADS, bound: int | None = None) -> DataFrame:
    """Lines more than `mads` median absolute deviations from their sub-heat
    median (groups with a zero MAD flag nothing)."""
    keys = ["case_name", "heat", "sub_heat"]
    lines = scored_lines.select("row_id", *keys, F.col("nlv_strict").alias("nlv"))
    medians = exact_median(lines, keys, "nlv", "_m", bound)
    with_m = join_null_safe(lines, medians, keys).withColumn(
        "_dev", F.abs(F.col("nlv") - F.col("_m")))
    mad = exact_median(with_m, keys, "_dev", "_mad", bound)
    return (join_null_safe(with_m, mad, keys)
            .where((F.col("_mad") > 0) & (F.col("_dev") > F.col("_mad") * mads))
            .select("row_id", *keys, F.col("nlv").cast(MONEY).alias("nlv"),
                    (F.col("_dev").cast("double") / F.col("_mad").cast("double")).alias("score")))
