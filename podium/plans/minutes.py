"""Each team's position and value through an outcry session, minute by minute.

Fills are summed per team and minute first. What a team holds after a minute is
then a running sum over its own minutes, so no session is sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.plans import ledger as L
from podium.session import materialize


def minute_totals(ledger: DataFrame) -> DataFrame:
    """Per session, minute and team: lots bought minus sold, lots in all, money
    taken in minus paid out, and the latest fill with a price. The legs of a fill
    without a price or size add no lots; the row of a null team holds prices only."""
    side = lambda team, sign: F.struct(F.col(team).alias("team"), F.lit(sign).alias("sign"))
    minute = F.date_trunc("MINUTE", "traded_at").cast("timestamp_ntz").alias("minute")
    legs = ledger.select("session", minute, "traded_at", "trade_id", "size", "price", F.inline(F.array(side("buy_team", 1), side("sell_team", -1))))
    lots = F.when(F.col("team").isNotNull() & F.col("price").isNotNull(), F.col("size"))
    return legs.groupBy("session", "minute", "team").agg(
        F.sum(F.col("sign") * lots).cast(L.LOTS).alias("bought"), F.sum(lots).cast(L.LOTS).alias("lots"),
        F.sum(-F.col("sign") * lots * F.col("price")).cast(L.PNL).alias("cash"),
        F.max(F.when(F.col("price").isNotNull(), F.struct("traded_at", "trade_id", "price"))).alias("latest"))


def team_nlv_by_minute(ledger: DataFrame, sessions: DataFrame) -> DataFrame:
    """Position, net liquidation value and drawdown of every team after each
    minute in which it traded. The position is valued at the session's latest
    price: a team's own fill has one, so that price is of the same minute."""
    totals = materialize(minute_totals(ledger))
    prices = totals.groupBy("session", "minute").agg(F.max("latest")["price"].alias("last_price"))
    terms = L.session_terms(sessions).select("session", "multiplier", "commission")
    rows = totals.where("lots IS NOT NULL").join(prices, ["session", "minute"]).join(terms, "session")
    so_far = Window.partitionBy("session", "team").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    running = lambda column, kind: F.sum(column).over(so_far).cast(kind)
    rows = rows.withColumns({"position": running("bought", L.LOTS), "cash": running("cash", L.PNL), "lots": running("lots", L.LOTS)})
    value = (F.col("cash") + F.col("position") * F.col("last_price")).cast(L.PNL) * F.col("multiplier") - F.col("commission") * F.col("lots")
    rows = rows.withColumn("nlv", value.cast(L.PNL))
    peak = F.greatest(F.max("nlv").over(so_far), F.lit(0).cast(L.PNL))
    return rows.select("session", "team", "minute", "position", "last_price", "nlv", (peak - F.col("nlv")).cast(L.PNL).alias("drawdown"))
