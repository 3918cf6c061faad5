"""Checks on the fairness and completeness of the standings, and the report card of each team."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions import columns as C
from podium.functions.columns import MONEY
from podium.operators import ranking as R
from podium.operators.joins import join_null_safe
from podium.plans import results as RS
from podium.plans import tiered as T
from podium.session import materialize


def portal_standings_check(lines: DataFrame, posted: DataFrame, rules: list) -> DataFrame:
    """Final places by the portal's posted profits beside those by the raw result lines.

    Both standings have the same field, the teams with a posting; others are
    left out before ranking. They go through the tiers together, kept apart by
    `side`. `wrong_rounds` counts the sub-heats in which the portal's profit
    differs from the lines, or only one of them has the team.
    """
    latest = materialize(T.latest_posted_scores(posted))
    raw = T.subheat_profit(lines)
    field = latest.select("team").distinct()
    columns = [*T.SUBHEAT_KEYS, "team", "profit"]
    side = lambda name, df: df.select(F.lit(name).alias("side"), *columns)
    profits = side("posted", latest.withColumn("profit", F.bround("profit", 6).cast(MONEY))).unionByName(
        side("raw", raw.join(field, "team", "left_semi")))
    bound, within = T.row_bound(latest) + T.row_bound(raw), ["side"]
    heat = T.tiered_heat_ranks(T.tiered_subheat_ranks(profits, rules, bound, within), bound, within)
    places = T.tiered_standings(T.tiered_case_points(heat, T.field_size(latest), rules, bound, within), bound, within)
    of = lambda name, column: F.max(F.when(F.col("side") == name, F.col(column))).alias(f"{name}_{column}")
    both = places.groupBy("team").agg(of("posted", "score"), of("posted", "rank"), of("raw", "score"), of("raw", "rank"))
    audit = T.subheat_audit(raw.withColumn("rank", F.lit(None).cast("bigint")), latest)
    wrong = audit.where("status <> 'match'").groupBy("team").agg(F.count("*").alias("wrong_rounds"))
    return both.join(wrong, "team", "left").select(
        "team", "posted_score", "posted_rank", "raw_score", "raw_rank", (F.col("raw_rank") - F.col("posted_rank")).alias("places_moved"),
        F.coalesce("wrong_rounds", F.lit(0)).alias("wrong_rounds"))


def recover_trader_ids(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of current uploads without a usable trader id, and whose they are by name.

    An id is unusable if it is missing or has no team before its hyphen. The
    trader is the only one who has the same first and last name, whatever their
    case, on other lines; with none or several, `trader_id` is null.
    """
    current = RS.current_files(files).select("file_id", "case_name", "heat", "sub_heat")
    modes = RS.header_mapping(files).select("file_id", "name_mode")
    upper = {name: F.upper(name) for name in ("first_name", "last_name")}
    # Written once: lost and known lines both need the names that are worked out here.
    named = materialize(
        RS.resolve_names(rows.join(current.join(modes, "file_id"), "file_id")).withColumns({**upper, "trader_id": C.canonical_trader_id("trader_id")})
        .select("row_id", "case_name", "heat", "sub_heat", "trader_id", "first_name", "last_name", "nlv"))
    lost = F.col("trader_id").isNull() | F.col("trader_id").startswith("-")
    names = ["first_name", "last_name"]
    unknown = (F.col("first_name") == "UNKNOWN") | (F.col("last_name") == "UNKNOWN")
    # One row per trader and name first: a trader's many lines are combined before names meet.
    owners = (named.where(~lost & ~unknown).select(*names, "trader_id").distinct()
              .groupBy(*names).agg(F.count("*").alias("candidates"), F.min("trader_id").alias("owner")))
    return named.where(lost).join(owners, names, "left").select(
        "row_id", "case_name", "heat", "sub_heat", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("owner")).alias("trader_id"), C.lenient_number_or_zero("nlv").alias("nlv"))


def server_balance(lines: DataFrame) -> DataFrame:
    """Mean place of each server's teams in every sub-heat, with the Kruskal-Wallis statistic of the sub-heat.

    Entries (a team on a server) are placed from worst to best, zeros before all
    others, and ties share the mean of their places. `h` tells how far the places
    depend on the server; it is corrected for ties, and null where there is one
    server only or all entries tie.
    """
    keys = T.SUBHEAT_KEYS
    server = F.get(C.path_segments("path"), 2)
    entries = materialize(lines.groupBy(*keys, server.alias("server"), "team")
                          .agg(F.bround(F.sum("nlv_strict"), 6).cast(MONEY).alias("profit")))
    lead = F.when(F.col("profit") == 0, float("-inf")).otherwise(F.col("profit").cast("double"))
    placed = R.rank_over(entries, keys, [(F.col("profit") != 0).asc(), F.col("profit").asc()], lead, "place", group_rows_at_most=entries.count())
    exact = lambda c: F.col(c).cast("decimal(12,0)")
    # Entries that tie are counted per server before they meet: a window holds one row per server.
    tied = placed.groupBy(*keys, "place", "server").agg(F.count("*").alias("n")).withColumn(
        "tied", F.sum("n").over(Window.partitionBy(*keys, "place")))
    servers = tied.groupBy(*keys, "server").agg(
        F.sum("n").alias("entries"),
        F.sum(exact("n") * (2 * F.col("place") + F.col("tied") - 1).cast("decimal(13,0)")).alias("doubled"),  # twice the sum of places
        F.sum(exact("n") * (exact("tied") * exact("tied") - 1)).alias("ties"))
    heat = Window.partitionBy(*keys)
    off = F.col("doubled") - F.col("entries") * (F.col("total") + 1)  # twice the distance from the places expected
    spread = F.pow(F.col("total").cast("double"), 3) - F.col("total") - F.col("all_ties").cast("double")
    servers = servers.withColumns({"total": F.sum("entries").over(heat), "all_ties": F.sum("ties").over(heat), "servers": F.count("*").over(heat)})
    between = F.sum(F.pow(off.cast("double"), 2) / F.col("entries")).over(heat)
    h = F.when((F.col("servers") > 1) & (spread > 0), 3 * (F.col("total") - 1) * between / spread)
    return servers.select(*keys, "server", "entries", (F.col("doubled").cast("double") / 2 / F.col("entries")).alias("mean_place"), h.alias("h"))


def team_report_cards(lines: DataFrame, rules: list) -> DataFrame:
    """One row per team: final place, cases with their rounds, and what each member contributed.

    Lines are summed per trader and sub-heat once; standings and members both
    come from these sums, so a card holds one entry per trader, never lines.
    """
    sums = materialize(lines.groupBy(*T.SUBHEAT_KEYS, "team", "trader_id")
                       .agg(F.count("*").alias("lines"), F.sum("nlv_strict").alias("profit")))
    profits = T.subheat_profit(sums, "profit")
    bound = T.row_bound(profits)
    ranks = materialize(T.tiered_subheat_ranks(profits, rules, bound))
    cases = materialize(T.tiered_case_points(T.tiered_heat_ranks(ranks, bound), T.field_size(profits), rules, bound))
    entry = lambda name, *columns: F.sort_array(F.collect_list(F.struct(*columns))).alias(name)
    field = ranks.groupBy(*T.SUBHEAT_KEYS).agg(F.count("*").alias("teams"))
    rounds = (join_null_safe(ranks, field, T.SUBHEAT_KEYS).groupBy("team", "case_name")
              .agg(entry("rounds", "heat", "sub_heat", "profit", "rank", "teams")))
    by_case = (join_null_safe(cases, rounds, ["team", "case_name"]).groupBy("team")
               .agg(entry("cases", "case_name", "rank", "points", "rounds")))
    members = (sums.groupBy("team", "trader_id").agg(F.sum("lines").alias("lines"), F.sum("profit").cast("decimal(38,10)").alias("profit"))
               .groupBy("team").agg(entry("members", "trader_id", "lines", "profit")))
    standings = T.tiered_standings(cases, bound).select("team", "rank", "score")
    return standings.join(by_case, "team").join(members, "team")
