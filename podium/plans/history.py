"""What repeated uploads did to the results.

The uploads of a path replace each other, so each counts from its own day
until the day of the next one. Lines are summed once per upload; the sums are
then spread over the days, or matched with those of the upload before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions import columns as C
from podium.functions.columns import MONEY
from podium.plans import results as RS
from podium.plans import tiered as T
from podium.session import materialize

SUM = "decimal(38,10)"


def _uploads(files: DataFrame) -> DataFrame:
    """Every upload with its round, its day, and the uploads of its path before and after it."""
    order = Window.partitionBy("path").orderBy("modified", "file_id")
    day = F.to_date("modified")
    return RS.manifest_with_headers(files).select(
        "file_id", "path", "header", "case_name", "heat", "sub_heat", day.alias("day"),
        F.lead(day).over(order).alias("replaced_on"), F.lag("file_id").over(order).alias("previous_file_id"),
        F.lead("file_id").over(order).alias("next_file_id"))


def profits_by_day(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Team profit per sub-heat on every day on which a file was uploaded,
    from the uploads that count at its end and hold the four exact headers."""
    uploads = _uploads(files).where(C.has_exact_headers("header", C.EXACT_HEADERS))
    counting = uploads.where("replaced_on IS NULL OR replaced_on > day")
    lines = RS.identified_lines(rows.join(counting.select("file_id"), "file_id"))
    sums = lines.groupBy("file_id", "team").agg(F.sum(C.number_or_zero("nlv")).alias("sum"))
    days = files.select(F.to_date("modified").alias("day")).distinct()
    last = F.coalesce(F.date_sub("replaced_on", 1), days.select(F.max("day")).scalar())
    spread = counting.select("file_id", *T.SUBHEAT_KEYS, F.explode(F.sequence("day", last)).alias("day")).join(days, "day", "left_semi")
    profit = F.bround(F.sum("sum"), 6).cast(MONEY).alias("profit")
    return materialize(sums.join(spread, "file_id").groupBy("day", *T.SUBHEAT_KEYS, "team").agg(profit))


def standings_by_day(profits: DataFrame, rules: list) -> DataFrame:
    """The weighted standings of each day, from `profits_by_day`, with each
    team's place on the latest day before that has any."""
    bound, by_day = T.row_bound(profits), ["day"]
    heats = T.tiered_heat_ranks(T.tiered_subheat_ranks(profits, rules, bound, by_day), bound, by_day)
    before = Window.orderBy("day")  # one row per day
    days = profits.groupBy("day").agg(F.count_distinct("team").alias("teams")).withColumn("previous_day", F.lag("day").over(before))
    # Points depend on the size of the field, which is the day's own.
    points = T.tiered_case_points(heats, F.lit(0), rules, bound, by_day).join(days.select("day", "teams"), "day")
    points = points.withColumn("points", F.col("points") + F.col("teams"))
    standings = T.tiered_standings(points, bound, by_day).join(days.select("day", "previous_day"), "day")
    of_team = Window.partitionBy("team").orderBy("day")
    previous = F.when(F.lag("day").over(of_team) == F.col("previous_day"), F.lag("rank").over(of_team))
    return standings.select("day", "team", "score", "variance", "rank", previous.alias("previous_rank"))


def reupload_changes(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Traders whose summed result differs between an upload and the one of
    the same path before it, or who are in only one of the two.

    Each upload's sums are sent out twice: as the new ones of itself, and as the
    old ones of the upload that replaced it."""
    uploads = _uploads(files).where("previous_file_id IS NOT NULL OR next_file_id IS NOT NULL")
    lines = RS.identified_lines(rows.join(uploads.select("file_id"), "file_id"))
    sums = lines.groupBy("file_id", "trader_id").agg(F.sum(C.lenient_number_or_zero("nlv")).cast(SUM).alias("nlv"))
    nothing = F.lit(None).cast(SUM)
    both = F.array(
        F.struct(F.when(F.col("previous_file_id").isNotNull(), F.col("file_id")).alias("of"), nothing.alias("old_nlv"), F.col("nlv").alias("new_nlv")),
        F.struct(F.col("next_file_id").alias("of"), F.col("nlv").alias("old_nlv"), nothing.alias("new_nlv")))
    sent = sums.join(uploads.select("file_id", "previous_file_id", "next_file_id"), "file_id").select("trader_id", F.inline(both)).where("of IS NOT NULL")
    pairs = sent.groupBy("of", "trader_id").agg(F.max("old_nlv").alias("old_nlv"), F.max("new_nlv").alias("new_nlv"))
    change = F.when(F.col("old_nlv").isNull(), "added").when(F.col("new_nlv").isNull(), "removed").otherwise("changed")
    return (pairs.where(~F.col("old_nlv").eqNullSafe(F.col("new_nlv"))).withColumnRenamed("of", "file_id")
            .join(uploads.select("file_id", "previous_file_id", "path"), "file_id")
            .select("file_id", "previous_file_id", "path", "trader_id", "old_nlv", "new_nlv", change.alias("change")))
