"""DuckDB SQL stating what the reports on matched and off-market trades return."""

from podium.plans.ledger_sql import LEDGER_CTE

# Every lot has a place in its team's queue of purchases or of sales; equal places belong together.
ROUND_TRIPS = "WITH " + LEDGER_CTE + """,
queue AS (
  SELECT s.*, c.traded_at, sum(s.size) OVER (PARTITION BY s.session, team, side ORDER BY traded_at, trade_id) AS upto
  FROM settled s JOIN clean_ledger c USING (trade_id) WHERE trade_pnl IS NOT NULL AND s.size > 0
),
bought AS (SELECT * FROM queue WHERE side = 'buy'),
sold AS (SELECT * FROM queue WHERE side = 'sell'),
totals AS (
  SELECT session, team, COALESCE(sum(size) FILTER (WHERE side = 'buy'), 0) AS bought, COALESCE(sum(size) FILTER (WHERE side = 'sell'), 0) AS sold
  FROM queue GROUP BY session, team
),
trips AS (
  SELECT b.session, b.team, b.trade_id AS buy_trade_id, s.trade_id AS sell_trade_id,
         least(b.upto, s.upto) - greatest(b.upto - b.size, s.upto - s.size) AS lots,
         least(b.traded_at, s.traded_at) AS opened_at, greatest(b.traded_at, s.traded_at) AS closed_at, b.price AS paid, s.price AS got
  FROM bought b JOIN sold s ON b.session = s.session AND b.team = s.team AND b.upto > s.upto - s.size AND s.upto > b.upto - b.size
  UNION ALL
  SELECT session, team, trade_id, NULL, least(size, upto - t.sold), traded_at, NULL, price, NULL
  FROM bought JOIN totals t USING (session, team) WHERE upto > t.sold
  UNION ALL
  SELECT session, team, NULL, trade_id, least(size, upto - t.bought), traded_at, NULL, NULL, price
  FROM sold JOIN totals t USING (session, team) WHERE upto > t.bought
)
SELECT session, team, buy_trade_id, sell_trade_id, CAST(lots AS DECIMAL(12,2)) AS lots, opened_at, closed_at,
       CAST(multiplier * lots * (COALESCE(got, final_price) - COALESCE(paid, final_price))
            - commission * lots * (CASE WHEN closed_at IS NULL THEN 1 ELSE 2 END) AS DECIMAL(38,6)) AS profit
FROM trips JOIN outcry_sessions USING (session)"""

OFF_MARKET_GAINS = "WITH " + LEDGER_CTE + """,
fills AS (
  SELECT session, date_trunc('minute', traded_at) AS minute, least(buy_team, sell_team) AS team_a, greatest(buy_team, sell_team) AS team_b,
         size, price, CASE WHEN buy_team < sell_team THEN 1 ELSE -1 END AS sign,
         CAST(size * 100 AS HUGEINT) AS units, CAST(size * 100 AS HUGEINT) * CAST(price * 10000 AS HUGEINT) AS paid
  FROM clean_ledger WHERE buy_team <> sell_team AND price IS NOT NULL AND size > 0
),
others AS (
  SELECT *, sum(units) OVER m - sum(units) OVER p AS other_units, sum(paid) OVER m - sum(paid) OVER p AS other_paid
  FROM fills WINDOW m AS (PARTITION BY session, minute), p AS (PARTITION BY session, minute, team_a, team_b)
),
gains AS (
  SELECT o.*, s.multiplier * size * (CAST(CAST(other_paid AS HUGEINT) // CAST(other_units AS HUGEINT) AS DECIMAL(18,0)) * 0.0001 - price) AS gain
  FROM others o LEFT JOIN outcry_sessions s USING (session) WHERE other_units > 0
)
SELECT session, team_a, team_b, count(*) AS fills, CAST(sum(size) AS DECIMAL(22,2)) AS lots,
       CAST(sum(sign * gain) AS DECIMAL(38,6)) AS gain_a, CAST(sum(abs(gain)) AS DECIMAL(38,6)) AS gross
FROM gains GROUP BY session, team_a, team_b"""
