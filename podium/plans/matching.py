"""What each trade of the outcry sessions earned: purchases matched with sales, and prices compared with the market.

Both reports work on running or grouped sums, so neither sorts all trades of a
busy team or of a session in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.plans import ledger as L
from podium.session import materialize

LEGS_PER_BLOCK = 100_000
TEAM = ["session", "team"]
CENT = Decimal("0.01")


def queued_lots(legs: DataFrame, *within: str) -> DataFrame:
    """Legs with `end`, the hundredths of lots that the team had bought, or sold, up to and with the leg, counted apart for each value of `within`."""
    so_far = Window.partitionBy(*TEAM, "side", *within).orderBy("traded_at", "trade_id").rowsBetween(Window.unboundedPreceding, 0)
    return legs.withColumn("end", F.sum("lots").over(so_far))


def queued_by_minute(legs: DataFrame) -> DataFrame:
    """Legs with the places that their lots take in the queue of their team and side, cut into blocks of about LEGS_PER_BLOCK average legs.

    Places are counted per minute first and then within each minute. A leg
    stands in every block that it reaches into; places from `matched` on have
    no partner.
    """
    side, minute = [*TEAM, "side"], F.date_trunc("MINUTE", "traded_at")
    legs = legs.withColumn("minute", minute)
    before = Window.partitionBy(*side).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = legs.groupBy(*side, "minute").agg(F.sum("lots").alias("_lots"), F.count("*").alias("_legs"))
    mean = F.ceil(F.sum("_lots").over(Window.partitionBy(*TEAM)) / F.sum("_legs").over(Window.partitionBy(*TEAM)))
    total = lambda of: F.coalesce(F.sum(F.when(F.col("side") == of, F.col("_lots"))).over(Window.partitionBy(*TEAM)), F.lit(0))
    minutes = minutes.select(*side, "minute", F.coalesce(F.sum("_lots").over(before), F.lit(0)).alias("_before"), (mean * LEGS_PER_BLOCK).alias("width"),
                             F.least(total("buy"), total("sell")).alias("matched"))
    queued = queued_lots(legs.join(minutes, [*side, "minute"]), "minute").withColumn("end", F.col("_before") + F.col("end"))
    first, last = F.floor((F.col("end") - F.col("lots")) / F.col("width")), F.floor((F.col("end") - 1) / F.col("width"))
    return queued.withColumn("block", F.explode(F.sequence(first, last))).withColumn("first", F.col("block") * F.col("width"))


def matched_lots(queued: DataFrame) -> DataFrame:
    """The purchase, the sale and the lots of every match of queued legs.

    Both sides' ends are read in order; the stretch before each end has one
    purchase and one sale. Where the queues are cut into blocks, each is read by
    itself, and a stretch that runs through several counts where it begins.
    """
    leg = F.struct("trade_id", "price", "traded_at", (F.col("end") - F.col("lots")).alias("start"), "end")
    legs = [F.when(F.col("side") == side, leg).alias(side) for side in ("buy", "sell")]
    if "block" in queued.columns:
        down = Window.partitionBy(*TEAM, "block").orderBy(F.col("end").desc())
        ends = queued.select(*TEAM, "block", "matched", "first", F.least("end", F.col("first") + F.col("width")).alias("end"), *legs)
        first, matched = F.col("first"), F.col("matched")
    else:
        down = Window.partitionBy(*TEAM).orderBy(F.col("end").desc())
        ends = queued.select(*TEAM, "end", *legs)
        total = lambda side: F.coalesce(F.first(side, ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))["end"], F.lit(0))
        first, matched = F.lit(0), F.least(total("buy"), total("sell"))
    reached = down.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    parts = ends.select(*TEAM, first.alias("first"), matched.alias("matched"), *[F.last(side, ignorenulls=True).over(reached).alias(side) for side in ("buy", "sell")],
                        (F.col("end") - F.coalesce(F.lead("end").over(down), first)).alias("_here"))
    begin = F.greatest("buy.start", "sell.start", F.when(F.col("buy").isNull() | F.col("sell").isNull(), F.col("matched")))
    return (parts.where((F.col("_here") > 0) & (begin >= F.col("first")))
            .select(*TEAM, "buy", "sell", ((F.least("buy.end", "sell.end") - begin) * CENT).cast("decimal(12,2)").alias("lots")))


def round_trips(ledger: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each team's purchases matched with its sales, first in first out.

    The k-th lot that a team bought in a session belongs to the k-th it sold,
    whichever came first. Lots without a partner are valued at the session's
    final price. Teams with up to LEGS_PER_BLOCK legs in a session are matched
    whole, so their legs are shuffled once; the legs of busier teams are dealt
    out by minute, and then by blocks of their queues.
    """
    fills = materialize(ledger.select("trade_id", "session", "buy_team", "sell_team", "size", "price", "traded_at"))
    legs = (L.settle(L.legs(fills, "traded_at"), sessions).where("trade_pnl IS NOT NULL AND size > 0")
            .select(*TEAM, "side", "traded_at", "trade_id", "price", (F.col("size") * 100).cast("long").alias("lots")))
    busy = materialize(legs.groupBy(*TEAM).count().where(F.col("count") > LEGS_PER_BLOCK).select(*TEAM))
    whole = queued_lots(legs.join(busy, TEAM, "left_anti").repartition(*TEAM))
    trips = matched_lots(whole).unionByName(matched_lots(queued_by_minute(legs.join(busy, TEAM, "left_semi"))))
    both = F.col("buy").isNotNull() & F.col("sell").isNotNull()
    terms = L.session_terms(sessions).select("session", "final_price", "multiplier", "commission")
    gain = F.coalesce("sell.price", "final_price") - F.coalesce("buy.price", "final_price")
    charged = F.col("lots") * F.col("commission") * F.when(both, 2).otherwise(1).cast("decimal(1,0)")
    profit = F.col("lots") * gain * F.col("multiplier").cast("decimal(10,0)") - charged
    return trips.join(terms, "session").select(
        *TEAM, F.col("buy.trade_id").alias("buy_trade_id"), F.col("sell.trade_id").alias("sell_trade_id"), "lots",
        F.least("buy.traded_at", "sell.traded_at").alias("opened_at"),
        F.when(both, F.greatest("buy.traded_at", "sell.traded_at")).alias("closed_at"), profit.cast(L.PNL).alias("profit"))


def off_market_gains(ledger: DataFrame, sessions: DataFrame) -> DataFrame:
    """What each pair of teams handed one another by trading away from the market price.

    The market price of a fill is the mean price, weighted by size and cut off
    after four decimals, at which all other pairs traded in the same session and
    minute; fills without such trades are left out. `gain_a` is what team_a
    gained from team_b, `gross` the sum of all gains of either.

    Each price that a pair traded at in a minute is written with the pair's own
    sums beside it, so the sums of a whole minute, a small table, are all that
    it is joined with.
    """
    minute, pair = ["session", "minute"], ["team_a", "team_b"]
    a_buys = F.col("buy_team") < F.col("sell_team")
    lots = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("size"))), F.lit(0)).cast(L.LOTS)
    prices = (
        ledger.where("buy_team <> sell_team AND price IS NOT NULL AND size > 0")
        .groupBy("session", F.date_trunc("MINUTE", "traded_at").alias("minute"), F.least("buy_team", "sell_team").alias("team_a"),
                 F.greatest("buy_team", "sell_team").alias("team_b"), "price")
        .agg(F.count("*").alias("fills"), lots(a_buys).alias("bought"), lots(~a_buys).alias("sold")))
    # Whole hundredths of lots and ten-thousandths of money: the quotient is exact.
    traded = ((F.col("bought") + F.col("sold")) * 100).cast("decimal(22,0)")
    paid = traded * (F.col("price") * 10_000).cast("decimal(15,0)")
    by_pair = Window.partitionBy(*minute, *pair)
    # Dealt out before the products are computed, which are wider than their factors.
    trades = materialize(prices.repartition(*minute, *pair).select("*", F.sum(traded).over(by_pair).alias("lots"), F.sum(paid).over(by_pair).alias("paid")))
    minutes = materialize(trades.groupBy(*minute).agg(F.sum(traded).alias("all_lots"), F.sum(paid).alias("all_paid")))
    market = (F.expr("(all_paid - paid) div (all_lots - lots)") * F.lit(Decimal("0.0001"))).cast("decimal(14,4)")
    terms = L.session_terms(sessions).select("session", F.col("multiplier").cast("decimal(10,0)").alias("multiplier"))
    above = market - F.col("price")
    return (trades.join(minutes, minute).where("all_lots > lots").join(terms, "session", "left").groupBy("session", *pair)
            .agg(F.sum("fills").alias("fills"), F.sum(F.col("bought") + F.col("sold")).cast(L.LOTS).alias("lots"),
                 F.sum(((F.col("bought") - F.col("sold")) * above).cast(L.PNL) * F.col("multiplier")).cast(L.PNL).alias("gain_a"),
                 F.sum(((F.col("bought") + F.col("sold")) * F.abs(above)).cast(L.PNL) * F.col("multiplier")).cast(L.PNL).alias("gross")))
