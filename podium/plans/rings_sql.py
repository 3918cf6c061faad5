"""DuckDB SQL stating which teams form trading rings."""

from podium.plans.ledger_sql import LEDGER_CTE

# Connected components by recursive reachability over the (small) link graph.
TRADING_RINGS = "WITH RECURSIVE " + LEDGER_CTE + """,
team_fills AS (
  SELECT team, count(*) AS fills FROM (
    SELECT trade_id, unnest(list_distinct([buy_team, sell_team])) AS team FROM clean_ledger
  ) WHERE team IS NOT NULL GROUP BY team
),
pair_fills AS (
  SELECT least(buy_team, sell_team) AS a, greatest(buy_team, sell_team) AS b, count(*) AS n
  FROM clean_ledger WHERE buy_team IS NOT NULL AND sell_team IS NOT NULL AND buy_team <> sell_team
  GROUP BY 1, 2
),
links AS (
  SELECT p.a, p.b FROM pair_fills p
  JOIN team_fills fa ON fa.team = p.a JOIN team_fills fb ON fb.team = p.b
  WHERE p.n >= 3 AND p.n >= 0.1 * fa.fills AND p.n >= 0.1 * fb.fills
),
edges AS (SELECT a AS src, b AS dst FROM links UNION SELECT b, a FROM links),
reach(node, label) AS (
  SELECT DISTINCT src, src FROM edges
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node
),
labels AS (SELECT node, min(label) AS ring FROM reach GROUP BY node),
sizes AS (SELECT ring, count(*) AS size FROM labels GROUP BY ring)
SELECT l.node AS team, l.ring, s.size FROM labels l JOIN sizes s USING (ring) WHERE s.size >= 2"""
