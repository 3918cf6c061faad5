"""Join helpers that keep broadcasts behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def small_enough(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when `df` has at most `max_rows` rows. Counts at most
    max_rows + 1 rows, so the check stays cheap whatever the size."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` with a broadcast hint when its measured row count is small;
    otherwise unchanged, so the join shuffles (and AQE may still split
    skewed partitions)."""
    return F.broadcast(df) if small_enough(df, max_rows) else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` that also matches null to null, keeping one copy
    of each key column (a round with no heat number is still a round)."""
    renamed = right.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, cond, how).drop(*[f"_r{i}" for i in range(len(keys))])
