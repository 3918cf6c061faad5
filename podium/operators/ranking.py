"""Ranking operators.

Every standings table ranks entities inside a group: a sub-heat, a heat, a
case, a session, or the whole field. Rows are ranked only after lines are
aggregated to one row per entity and group, so a group holds at most the
field of competitors, never the raw lines.

A group sorted in one window task must fit that task, and the groups here
are few and can be large: a whole-field ranking is a single group, and a
case, session or heat may hold a large share of all entities. Each ranking
therefore knows an upper bound on its group size, taken from the row count
of a written table it derives from (or of the raw input, read from parquet
footers). Under ONE_TASK_ROWS a plain window is used; above it, `rank_over`
ranks in value buckets:

1. per group, approximate quantiles of a numeric *lead* key cut the group
   into buckets (one small aggregate, combined map-side);
2. each row falls into the bucket of its lead value, so rows that tie on
   the lead key always share a bucket;
3. rows are ranked inside (group, bucket) by the full order;
4. a row's place is its place in the bucket plus the number of rows in the
   group's earlier buckets, all of which sort strictly before it.

The bucketed input is written first, unless it is a written table, since the
steps read it three times. The cuts and the sizes of the buckets are small
tables of their own: written too, they are sent to the ranked rows, which
so change places only once, on their way to their bucket.

The result is exact (SQL RANK or unique row numbers) whatever the quantile
error; the error only affects how evenly the buckets are filled. Nothing
is collected to the driver; the only eager steps are these writes and the
count of a table whose size is not known yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.joins import join_null_safe
from podium.session import materialize

# Buckets per group. A group of n rows is ranked in tasks of about n / BUCKETS
# rows; the per-group sketch and offset tables hold BUCKETS values per group.
BUCKETS = 64
# Largest group ranked in a single task (rows). Rankings that follow one another
# within the same groups share a task, each with its own copy of the rows.
ONE_TASK_ROWS = 500_000
# Relative accuracy of the quantile sketch used to cut buckets.
SKETCH_ACCURACY = 2_000


def zero_last_order(value: str) -> list[Column]:
    """Sort keys that put non-zero values first, largest first, and every
    exact zero after them, tied with each other."""
    return [(F.col(value) == 0).asc(), F.col(value).desc()]


def zero_last_lead(value: str) -> Column:
    """An ascending numeric key consistent with `zero_last_order`."""
    v = F.col(value).cast("double")
    return F.when(F.col(value) == 0, F.lit(float("inf"))).otherwise(-v)


def desc_lead(value: str) -> Column:
    return -F.col(value).cast("double")


def asc_lead(value: str) -> Column:
    return F.col(value).cast("double")


def rank_over(df: DataFrame, keys: list[str], order: list[Column], lead: Column,
              out: str = "rank", unique: bool = False, buckets: int | None = None,
              skewed: bool = False, group_rows_at_most: int | None = None, written: bool = False) -> DataFrame:
    """Adds `out`: the SQL RANK (or, with `unique`, the row number) of each
    row within `keys` by `order`.

    `order` and `lead` refer to columns by name (`F.col`), since the input
    may be rewritten before it is ranked. `lead` must be a non-null double
    that never decreases along `order` and is equal for rows that tie on
    `order`.

    A group is ranked in one window task when it is known to hold at most
    ONE_TASK_ROWS rows, and in BUCKETS value buckets otherwise. The bound
    comes from `group_rows_at_most` when the caller knows one (typically the
    row count of a written table the ranked rows derive from); else, for a
    whole-field ranking or groups that may hold a large share of all rows
    (`skewed`), the input is written to the checkpoint folder and counted.
    Other grouped rankings use a plain window. `buckets` forces a choice
    (1 is a plain window). `written` tells that `df` only reads a written
    table, which need not be written again.
    """
    fn = F.row_number() if unique else F.rank()
    if buckets is None and group_rows_at_most is not None:
        buckets = 1 if group_rows_at_most <= ONE_TASK_ROWS else BUCKETS
    elif buckets is None and keys and not skewed:
        buckets = 1
    elif buckets is None:
        # Written once, then measured exactly.
        df = df if written else materialize(df)
        written = True
        buckets = 1 if df.limit(ONE_TASK_ROWS + 1).count() <= ONE_TASK_ROWS else BUCKETS
    if buckets <= 1:
        w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
        return df.withColumn(out, fn.over(w).cast("bigint"))

    probs = [i / buckets for i in range(1, buckets)]
    # The input is read three times (sketch, bucket sizes, ranking): it is
    # written once so that nothing upstream is computed again.
    with_lead = df.withColumn("_lead", lead)
    if not written:
        with_lead = materialize(with_lead)
    sketch = F.array_distinct(F.percentile_approx("_lead", probs, SKETCH_ACCURACY)).alias("_bounds")
    # One row of at most `buckets` doubles per group, written so that the sizes
    # and the places below rest on the same bounds.
    bounds = materialize(with_lead.groupBy(*keys).agg(sketch))
    if keys:
        joined = join_null_safe(with_lead, bounds, keys)
    else:
        # A whole-field ranking has one set of bounds: a scalar subquery.
        joined = with_lead.withColumn("_bounds", bounds.scalar())
    bucketed = joined.withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("_lead")))).drop("_bounds", "_lead")
    local = bucketed.withColumn(
        "_local", fn.over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    earlier = Window.partitionBy(*keys).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
                          .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                          .drop("_n"))
    return (join_null_safe(local, offsets, [*keys, "_bucket"])
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint"))
            .drop("_bucket", "_local", "_offset"))


def rank_zero_last(df: DataFrame, keys: list[str], value: str, out: str = "rank",
                   buckets: int | None = None,
                   group_rows_at_most: int | None = None, written: bool = False) -> DataFrame:
    """SQL RANK within `keys`: non-zero values largest first, zeros tied last."""
    return rank_over(df, keys, zero_last_order(value), zero_last_lead(value), out, buckets=buckets,
                     group_rows_at_most=group_rows_at_most, written=written)


def rank_desc(df: DataFrame, keys: list[str], value: str, out: str = "rank",
              buckets: int | None = None,
              group_rows_at_most: int | None = None, written: bool = False) -> DataFrame:
    """SQL RANK within `keys`, largest first."""
    return rank_over(df, keys, [F.col(value).desc()], desc_lead(value), out, buckets=buckets,
                     group_rows_at_most=group_rows_at_most, written=written)


def rank_asc(df: DataFrame, keys: list[str], value: str, out: str = "rank",
             buckets: int | None = None,
             group_rows_at_most: int | None = None, written: bool = False) -> DataFrame:
    """SQL RANK within `keys`, smallest first."""
    return rank_over(df, keys, [F.col(value).asc()], asc_lead(value), out, buckets=buckets,
                     group_rows_at_most=group_rows_at_most, written=written)


def report_order(df: DataFrame, keys: list[str], rank: str | None = "rank", tie: str | None = "team",
                 limit: int | None = None) -> DataFrame:
    """Rows in report order: the level keys, then rank, then the tie-break
    column; optionally only the first `limit` rows (a preview). Sorting is
    the last step before output."""
    cols = [*keys, *([rank] if rank else []), *([tie] if tie else [])]
    out = df.orderBy(*cols)
    return out.limit(limit) if limit is not None else out
