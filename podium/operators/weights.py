"""Case weights from ordered pattern rules.

The rules table is a handful of settings rows. It is read once and turned
into a single CASE expression (first matching rule by priority wins), so
weighting a large table is a projection, not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_WEIGHT = 25
MAX_RULES = 10_000


def load_rules(weights: DataFrame) -> list[tuple[str, object]]:
    """(pattern, weight) pairs in priority order."""
    rules = weights.orderBy("priority").select("pattern", "weight").limit(MAX_RULES + 1).collect()
    if len(rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} case weight rules")
    return [(r["pattern"], r["weight"]) for r in rules]


def _matches(case_name: Column, pattern: str) -> Column:
    # Patterns are kept as written: 'Energy ' (trailing space) does not match 'Energy'.
    return F.instr(F.lower(case_name), pattern.lower()) > 0


def weight_expr(rules: list[tuple[str, object]], case_name: str = "case_name",
                default: int = DEFAULT_WEIGHT) -> Column:
    expr = None
    c = F.col(case_name)
    for pattern, weight in rules:
        value = F.lit(weight).cast("decimal(9,4)")
        expr = F.when(_matches(c, pattern), value) if expr is None else expr.when(_matches(c, pattern), value)
    fallback = F.lit(default).cast("decimal(9,4)")
    return fallback if expr is None else expr.otherwise(fallback)


def matched_pattern_expr(rules: list[tuple[str, object]], case_name: str = "case_name") -> Column:
    expr = None
    c = F.col(case_name)
    for pattern, _ in rules:
        expr = F.when(_matches(c, pattern), F.lit(pattern)) if expr is None \
            else expr.when(_matches(c, pattern), F.lit(pattern))
    return F.lit(None).cast("string") if expr is None else expr


def assign_case_weights(df: DataFrame, weights: DataFrame, case_name: str = "case_name",
                        default: int = DEFAULT_WEIGHT) -> DataFrame:
    return df.withColumn("weight", weight_expr(load_rules(weights), case_name, default))


def case_weight_assignment(cases: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per distinct case name with the rule that weights it."""
    rules = load_rules(weights)
    return (cases.select("case_name").distinct()
            .select("case_name", matched_pattern_expr(rules).alias("matched_pattern"),
                    weight_expr(rules).alias("weight")))
