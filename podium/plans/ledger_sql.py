"""DuckDB SQL stating what the ledger reports return."""

LEDGER_CTE = r"""
first_copy AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY recorded_at) AS copy FROM trade_fills
),
ledger AS (
  SELECT f.trade_id, f.session,
         NULLIF(upper(regexp_replace(f.buy_team, '^\s+|\s+$', '', 'g')), '') AS buy_team,
         NULLIF(upper(regexp_replace(f.sell_team, '^\s+|\s+$', '', 'g')), '') AS sell_team,
         f.size, f.price, f.traded_at, f.recorded_at,
         COALESCE(f.recorded_at > s.closes_at, false) AS late
  FROM first_copy f LEFT JOIN outcry_sessions s USING (session)
  WHERE f.copy = 1
),
clean_ledger AS (
  SELECT *, COALESCE(buy_team = sell_team, false) AS self_trade FROM ledger
),
legs AS (
  SELECT trade_id, session, 'buy' AS side, buy_team AS team, sell_team AS counterparty, size, price
  FROM clean_ledger WHERE buy_team IS NOT NULL
  UNION ALL
  SELECT trade_id, session, 'sell', sell_team, buy_team, size, price
  FROM clean_ledger WHERE sell_team IS NOT NULL
),
settled AS (
  SELECT l.*,
         CAST((CASE WHEN l.side = 'buy' THEN 1 ELSE -1 END) * (s.final_price - l.price) * l.size * s.multiplier
              - l.size * s.commission AS DECIMAL(38,6)) AS trade_pnl
  FROM legs l LEFT JOIN outcry_sessions s USING (session)
),
metrics AS (
  SELECT session, team, count(DISTINCT counterparty) AS unique_counterparties,
         CAST(COALESCE(sum(trade_pnl), 0) AS DECIMAL(38,6)) AS total_pnl
  FROM settled GROUP BY session, team
),
outcry AS (
  SELECT *, (rank_cp + rank_pnl) / 2.0 AS average_rank FROM (
    SELECT *, rank() OVER (PARTITION BY session ORDER BY unique_counterparties DESC) AS rank_cp,
              rank() OVER (PARTITION BY session ORDER BY total_pnl DESC) AS rank_pnl
    FROM metrics)
),
pairs AS (
  SELECT session, least(buy_team, sell_team) AS team_a, greatest(buy_team, sell_team) AS team_b,
         count(*) AS fills, CAST(COALESCE(sum(size), 0) AS DECIMAL(22,2)) AS lots,
         CAST(COALESCE(sum(CASE WHEN buy_team = sell_team THEN 0
                                WHEN buy_team = least(buy_team, sell_team) THEN size ELSE -size END), 0)
              AS DECIMAL(22,2)) AS net_a
  FROM clean_ledger WHERE buy_team IS NOT NULL AND sell_team IS NOT NULL
  GROUP BY 1, 2, 3
)"""

CLEAN_LEDGER = "WITH " + LEDGER_CTE + """
SELECT trade_id, session, buy_team, sell_team, size, price, traded_at, recorded_at, late, self_trade
FROM clean_ledger"""

TRADE_LEGS = "WITH " + LEDGER_CTE + """
SELECT trade_id, session, side, team, counterparty, size, price, trade_pnl FROM settled"""

OUTCRY_STANDINGS = "WITH " + LEDGER_CTE + """
SELECT session, team, unique_counterparties, total_pnl, rank_cp, rank_pnl, average_rank,
       rank() OVER (PARTITION BY session ORDER BY average_rank) AS final_rank
FROM outcry"""

COUNTERPARTY_STANDINGS = "WITH " + LEDGER_CTE + """
SELECT session, team, unique_counterparties,
       rank() OVER (PARTITION BY session ORDER BY unique_counterparties DESC) AS rank
FROM metrics"""

OUTCRY_PNL_RANKS = "WITH " + LEDGER_CTE + """
SELECT session, team, total_pnl, rank() OVER (PARTITION BY session ORDER BY total_pnl DESC) AS rank
FROM metrics"""

TEAM_TRADE_SUMMARY = "WITH " + LEDGER_CTE + """
SELECT team, count(*) AS legs,
       CAST(COALESCE(sum(size) FILTER (WHERE side = 'buy'), 0) AS DECIMAL(22,2)) AS bought,
       CAST(COALESCE(sum(size) FILTER (WHERE side = 'sell'), 0) AS DECIMAL(22,2)) AS sold,
       CAST(COALESCE(sum(size) FILTER (WHERE side = 'buy'), 0)
            - COALESCE(sum(size) FILTER (WHERE side = 'sell'), 0) AS DECIMAL(22,2)) AS net_lots,
       count(DISTINCT counterparty) AS unique_counterparties,
       CAST(COALESCE(sum(trade_pnl), 0) AS DECIMAL(38,6)) AS total_pnl
FROM settled GROUP BY team"""

SELF_TRADES = "WITH " + LEDGER_CTE + """
SELECT trade_id, session, buy_team AS team, size, price, traded_at FROM clean_ledger WHERE self_trade"""

LATE_FILLS = "WITH " + LEDGER_CTE + """
SELECT l.trade_id, l.session, l.traded_at, l.recorded_at,
       CAST(floor(date_diff('microsecond', s.closes_at, l.recorded_at) / 1e6) AS BIGINT) AS delay_seconds,
       CAST(floor(date_diff('microsecond', l.traded_at, l.recorded_at) / 1e6) AS BIGINT) AS lag_seconds
FROM clean_ledger l JOIN outcry_sessions s USING (session)
WHERE l.recorded_at > s.closes_at"""

SESSION_SUMMARY = "WITH " + LEDGER_CTE + """,
per_fill AS (
  SELECT session, count(DISTINCT trade_id) AS fills, CAST(COALESCE(sum(size), 0) AS DECIMAL(22,2)) AS lots,
         sum(size * price) FILTER (WHERE size IS NOT NULL AND price IS NOT NULL) AS notional,
         sum(size) FILTER (WHERE size IS NOT NULL AND price IS NOT NULL) AS sized,
         count(*) FILTER (WHERE late) AS late_fills, count(*) FILTER (WHERE self_trade) AS self_trades,
         count(*) FILTER (WHERE size IS NULL OR price IS NULL OR buy_team IS NULL OR sell_team IS NULL)
           AS missing_values
  FROM clean_ledger GROUP BY session
),
teams AS (
  SELECT session, count(DISTINCT t) AS teams FROM (
    SELECT session, buy_team AS t FROM clean_ledger UNION ALL SELECT session, sell_team FROM clean_ledger
  ) GROUP BY session
),
resent AS (SELECT session, count(*) - count(DISTINCT trade_id) AS resent FROM trade_fills GROUP BY session)
SELECT s.session, COALESCE(p.fills, 0) AS fills, COALESCE(p.lots, 0) AS lots,
       CASE WHEN p.sized > 0 THEN CAST(p.notional AS DOUBLE) / CAST(p.sized AS DOUBLE) END AS vwap,
       COALESCE(t.teams, 0) AS teams, COALESCE(p.late_fills, 0) AS late_fills,
       COALESCE(p.self_trades, 0) AS self_trades, COALESCE(p.missing_values, 0) AS missing_values,
       COALESCE(r.resent, 0) AS resent
FROM outcry_sessions s LEFT JOIN per_fill p USING (session) LEFT JOIN teams t USING (session)
LEFT JOIN resent r USING (session)"""

COUNTERPARTY_PAIR_VOLUME = "WITH " + LEDGER_CTE + """
SELECT session, team_a, team_b, fills, lots, net_a FROM pairs"""

TOP_COUNTERPARTY_PAIRS = "WITH " + LEDGER_CTE + """,
totals AS (
  SELECT team_a, team_b, sum(fills) AS fills, CAST(sum(lots) AS DECIMAL(22,2)) AS lots
  FROM pairs WHERE team_a <> team_b GROUP BY team_a, team_b
)
SELECT CAST(row_number() OVER (ORDER BY lots DESC, team_a, team_b) AS INTEGER) AS position,
       team_a, team_b, fills, lots
FROM totals ORDER BY lots DESC, team_a, team_b LIMIT 100"""


TEAM_NLV_BY_MINUTE = "WITH " + LEDGER_CTE + """,
traded AS (
  SELECT s.session, s.team, date_trunc('minute', c.traded_at) AS minute, s.size, s.price,
         CASE WHEN s.side = 'buy' THEN 1 ELSE -1 END AS sign
  FROM settled s JOIN clean_ledger c USING (trade_id) WHERE s.trade_pnl IS NOT NULL
),
prices AS (SELECT session, date_trunc('minute', traded_at) AS minute, arg_max(price, (traded_at, trade_id)) AS last_price
           FROM clean_ledger WHERE price IS NOT NULL GROUP BY 1, 2),
minutes AS (SELECT session, team, minute, sum(sign * size) AS bought, sum(-sign * size * price) AS cash, sum(size) AS lots
            FROM traded GROUP BY 1, 2, 3),
running AS (
  SELECT session, team, minute, sum(bought) OVER w AS position, sum(cash) OVER w AS cash, sum(lots) OVER w AS lots
  FROM minutes WINDOW w AS (PARTITION BY session, team ORDER BY minute)
),
valued AS (
  SELECT r.*, p.last_price, CAST(s.multiplier * (r.cash + r.position * p.last_price) - s.commission * r.lots AS DECIMAL(38,6)) AS nlv
  FROM running r JOIN prices p USING (session, minute) JOIN outcry_sessions s USING (session)
)
SELECT session, team, minute, CAST(position AS DECIMAL(22,2)) AS position, last_price, nlv,
       greatest(0, max(nlv) OVER (PARTITION BY session, team ORDER BY minute)) - nlv AS drawdown
FROM valued"""
