"""Open-outcry ledger: cleaning the fill feed, settling legs and ranking.

The raw feed may repeat a fill (same trade_id, same content, later
arrival). The ledger keeps one row per trade_id with its earliest arrival;
that is one aggregation keyed by trade_id, whose keys are nearly unique, so
it never concentrates on one task. Each fill then becomes a buyer leg and a
seller leg in the same stage (a generator, not a union of two scans), and
each leg is settled against its session's terms.

Sessions are a settings table of a few rows (one per outcry session); it
is broadcast only after its row count is checked.

Per-session rankings use the bucketed ranking of `podium.operators.ranking`,
so a session with millions of teams is not ranked in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions import columns as C
from podium.operators import ranking as R
from podium.operators.joins import broadcast_if_small
from podium.session import materialize

LEDGER_COLUMNS = ["trade_id", "session", "buy_team", "sell_team", "size", "price",
                  "traded_at", "recorded_at"]
PNL = "decimal(38,6)"
LOTS = "decimal(22,2)"


def first_arrivals(fills: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per trade_id: the copy that arrived first. Copies agree on
    every other column, so the earliest-arrival struct is taken whole. Few
    fills have a copy, so they are dealt out by trade_id first and sorted
    once, in parts that do not grow with the files they come from: in `parts`
    of them when given, else in as many as the session's settings make."""
    rest = [c for c in LEDGER_COLUMNS if c not in ("trade_id", "recorded_at")]
    earliest = F.min(F.struct("recorded_at", *rest)).alias("_first")
    dealt_out = fills.repartition(parts, "trade_id") if parts else fills.repartition("trade_id")
    return (dealt_out.groupBy("trade_id").agg(earliest)
            .select("trade_id", *[F.col(f"_first.{c}").alias(c) for c in rest],
                    F.col("_first.recorded_at").alias("recorded_at")))


def session_terms(sessions: DataFrame) -> DataFrame:
    return broadcast_if_small(sessions.select("session", "final_price", "multiplier", "commission",
                                              "opens_at", "closes_at"))


def tidy_fills(fills: DataFrame) -> DataFrame:
    """Team codes cleaned (all white space removed, upper-cased, empty as
    null) and the self-trade flag; one row per input row."""
    buy = C.clean_team_code("buy_team")
    sell = C.clean_team_code("sell_team")
    return (fills.withColumn("buy_team", buy).withColumn("sell_team", sell)
            .withColumn("self_trade", F.coalesce(F.col("buy_team") == F.col("sell_team"), F.lit(False))))


def flag_late(ledger: DataFrame, sessions: DataFrame) -> DataFrame:
    """`late`: the fill arrived after its session closed."""
    closes = session_terms(sessions).select("session", "closes_at")
    return (ledger.join(closes, "session", "left")
            .withColumn("late", F.coalesce(F.col("recorded_at") > F.col("closes_at"), F.lit(False)))
            .drop("closes_at"))


def clean_ledger(fills: DataFrame, sessions: DataFrame) -> DataFrame:
    """The trade ledger: one row per distinct trade_id, earliest arrival,
    clean team codes, `late` and `self_trade` flags."""
    ledger = tidy_fills(first_arrivals(fills))
    return flag_late(ledger, sessions).select(*LEDGER_COLUMNS, "late", "self_trade")


def legs(ledger: DataFrame, *extra: str) -> DataFrame:
    """Two legs per fill: the buyer's and the seller's, with the other side
    as counterparty and the `extra` columns of the fill. Legs without a team
    are dropped."""
    buy = F.struct(F.lit("buy").alias("side"), F.col("buy_team").alias("team"),
                   F.col("sell_team").alias("counterparty"))
    sell = F.struct(F.lit("sell").alias("side"), F.col("sell_team").alias("team"),
                    F.col("buy_team").alias("counterparty"))
    return (ledger.select("trade_id", "session", "size", "price", *extra,
                          F.inline(F.array(buy, sell)))
            .where(F.col("team").isNotNull()))


def settle(leg_rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """trade_pnl = sign x (final - price) x size x multiplier - size x
    commission, sign +1 to buy and -1 to sell; null price or size gives null."""
    terms = session_terms(sessions).select("session", "final_price", "multiplier", "commission")
    sign = F.when(F.col("side") == "buy", F.lit(1)).otherwise(F.lit(-1))
    gross = (F.col("final_price") - F.col("price")) * F.col("size") * F.col("multiplier").cast("decimal(10,0)")
    pnl = sign * gross - F.col("size") * F.col("commission")
    return (leg_rows.join(terms, "session", "left")
            .withColumn("trade_pnl", pnl.cast(PNL))
            .drop("final_price", "multiplier", "commission"))


def trade_legs(ledger: DataFrame, sessions: DataFrame) -> DataFrame:
    return settle(legs(ledger), sessions).select(
        "trade_id", "session", "side", "team", "counterparty", "size", "price", "trade_pnl")


def _team_session_metrics(legs_df: DataFrame) -> DataFrame:
    return (legs_df.groupBy("session", "team")
            .agg(F.count_distinct("counterparty").alias("unique_counterparties"),
                 F.coalesce(F.sum("trade_pnl"), F.lit(0)).cast(PNL).alias("total_pnl")))


def leg_bound(fills: DataFrame) -> int:
    """An upper bound on the (session, team) rows of any ranking: two legs
    per raw fill. The raw feed's row count is read from file footers."""
    return 2 * fills.count()


def counterparty_standings(legs_df: DataFrame, bound: int | None = None) -> DataFrame:
    """Distinct counterparties per session and team, ranked highest first."""
    counts = (legs_df.groupBy("session", "team")
              .agg(F.count_distinct("counterparty").alias("unique_counterparties")))
    return R.rank_desc(counts, ["session"], "unique_counterparties", group_rows_at_most=bound) \
        .select("session", "team", "unique_counterparties", "rank")


def outcry_pnl_ranks(settled: DataFrame, bound: int | None = None) -> DataFrame:
    totals = (settled.groupBy("session", "team")
              .agg(F.coalesce(F.sum("trade_pnl"), F.lit(0)).cast(PNL).alias("total_pnl")))
    return R.rank_desc(totals, ["session"], "total_pnl", group_rows_at_most=bound) \
        .select("session", "team", "total_pnl", "rank")


def outcry_standings(settled: DataFrame, bound: int | None = None) -> DataFrame:
    """Breadth and profit ranks per session, blended: the mean of the two
    ranks, ranked lowest first with ties shared. There are far fewer teams than
    legs: where `bound` is too large for one task, the teams are written and counted."""
    metrics = _team_session_metrics(settled)
    counted = bound is None or bound > R.ONE_TASK_ROWS
    if counted:
        metrics = materialize(metrics)
        bound = metrics.count()
    return rank_outcry(metrics, bound, written=counted)


def rank_outcry(metrics: DataFrame, bound: int | None = None, written: bool = False) -> DataFrame:
    """Ranks (session, team, unique_counterparties, total_pnl) rows, `written` when they only read a written table."""
    ranked = R.rank_desc(metrics, ["session"], "unique_counterparties", out="rank_cp", group_rows_at_most=bound, written=written)
    ranked = R.rank_desc(ranked, ["session"], "total_pnl", out="rank_pnl", group_rows_at_most=bound)
    blended = ranked.withColumn("average_rank", (F.col("rank_cp") + F.col("rank_pnl")) / 2.0)
    final = R.rank_asc(blended, ["session"], "average_rank", out="final_rank", group_rows_at_most=bound)
    return final.select("session", "team", "unique_counterparties", "total_pnl", "rank_cp",
                        "rank_pnl", "average_rank", "final_rank")


def team_trade_summary(settled: DataFrame) -> DataFrame:
    """Per team over all sessions: legs, lots bought and sold, net lots,
    distinct counterparties and settled profit."""
    bought = F.coalesce(F.sum(F.when(F.col("side") == "buy", F.col("size"))), F.lit(0)).cast(LOTS)
    sold = F.coalesce(F.sum(F.when(F.col("side") == "sell", F.col("size"))), F.lit(0)).cast(LOTS)
    return (settled.groupBy("team")
            .agg(F.count(F.lit(1)).alias("legs"), bought.alias("bought"), sold.alias("sold"),
                 F.count_distinct("counterparty").alias("unique_counterparties"),
                 F.coalesce(F.sum("trade_pnl"), F.lit(0)).cast(PNL).alias("total_pnl"))
            .withColumn("net_lots", (F.col("bought") - F.col("sold")).cast(LOTS))
            .select("team", "legs", "bought", "sold", "net_lots", "unique_counterparties", "total_pnl"))


def self_trades(ledger: DataFrame) -> DataFrame:
    return (ledger.where("self_trade")
            .select("trade_id", "session", F.col("buy_team").alias("team"), "size", "price", "traded_at"))


def late_fills(ledger: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fills recorded after their session closed, with whole seconds late
    (after close, and after the trade itself), rounded down."""
    closes = session_terms(sessions).select("session", "closes_at")

    def seconds(later: str, earlier: str):
        micros = F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later))
        return F.floor(micros / F.lit(1_000_000)).cast("bigint")

    return (ledger.join(closes, "session")
            .where(F.col("recorded_at") > F.col("closes_at"))
            .select("trade_id", "session", "traded_at", "recorded_at",
                    seconds("recorded_at", "closes_at").alias("delay_seconds"),
                    seconds("recorded_at", "traded_at").alias("lag_seconds")))


def session_summary(fills: DataFrame, ledger: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session of the settings table: fills, lots, volume-weighted price,
    distinct teams, defects, and re-sent copies in the raw feed."""
    both = F.col("size").isNotNull() & F.col("price").isNotNull()
    per_fill = (ledger.groupBy("session")
                .agg(F.count_distinct("trade_id").alias("fills"),
                     F.coalesce(F.sum("size"), F.lit(0)).cast(LOTS).alias("lots"),
                     F.sum(F.when(both, F.col("size") * F.col("price"))).alias("_notional"),
                     F.sum(F.when(both, F.col("size"))).alias("_sized"),
                     F.count_if(F.col("late")).alias("late_fills"),
                     F.count_if(F.col("self_trade")).alias("self_trades"),
                     F.count_if(F.col("size").isNull() | F.col("price").isNull()
                                | F.col("buy_team").isNull() | F.col("sell_team").isNull())
                     .alias("missing_values")))
    teams = (ledger.select("session", F.inline(F.array(F.struct(F.col("buy_team").alias("t")),
                                                        F.struct(F.col("sell_team").alias("t")))))
             .groupBy("session").agg(F.count_distinct("t").alias("teams")))
    resent = (fills.groupBy("session")
              .agg((F.count(F.lit(1)) - F.count_distinct("trade_id")).alias("resent")))
    vwap = F.when(F.col("_sized") > 0, F.col("_notional").cast("double") / F.col("_sized").cast("double"))
    zero = F.lit(0).cast("bigint")
    return (sessions.select("session")
            .join(per_fill, "session", "left").join(teams, "session", "left").join(resent, "session", "left")
            .select("session",
                    F.coalesce("fills", zero).alias("fills"),
                    F.coalesce("lots", F.lit(0).cast(LOTS)).alias("lots"),
                    vwap.alias("vwap"),
                    F.coalesce("teams", zero).alias("teams"),
                    F.coalesce("late_fills", zero).alias("late_fills"),
                    F.coalesce("self_trades", zero).alias("self_trades"),
                    F.coalesce("missing_values", zero).alias("missing_values"),
                    F.coalesce("resent", zero).alias("resent")))


def counterparty_pair_volume(ledger: DataFrame) -> DataFrame:
    """Fills and lots per session and unordered team pair (team_a <= team_b);
    net_a is what team_a bought from team_b minus what it sold to team_b."""
    paired = ledger.where(F.col("buy_team").isNotNull() & F.col("sell_team").isNotNull())
    a = F.least("buy_team", "sell_team")
    b = F.greatest("buy_team", "sell_team")
    a_buys = F.col("buy_team") == a
    signed = F.when(a_buys, F.col("size")).otherwise(-F.col("size"))
    # A self-trade buys and sells the same lots: its net is 0.
    net = F.when(F.col("buy_team") == F.col("sell_team"), F.lit(0)).otherwise(signed)
    return (paired.groupBy("session", a.alias("team_a"), b.alias("team_b"))
            .agg(F.count(F.lit(1)).alias("fills"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast(LOTS).alias("lots"),
                 F.coalesce(F.sum(net), F.lit(0)).cast(LOTS).alias("net_a")))


def top_counterparty_pairs(pair_volume: DataFrame, k: int = 100) -> DataFrame:
    """The k pairs (self-pairs excluded) with the most lots over all sessions."""
    totals = (pair_volume.where(F.col("team_a") != F.col("team_b"))
              .groupBy("team_a", "team_b")
              .agg(F.sum("fills").alias("fills"), F.sum("lots").cast(LOTS).alias("lots")))
    top = totals.orderBy(F.col("lots").desc(), "team_a", "team_b").limit(k)
    # At most k rows remain: a single-window numbering is bounded.
    return (R.rank_over(top, [], [F.col("lots").desc(), F.col("team_a"), F.col("team_b")],
                        R.desc_lead("lots"), "position", unique=True, buckets=1)
            .select(F.col("position").cast("int").alias("position"), "team_a", "team_b", "fills", "lots"))
