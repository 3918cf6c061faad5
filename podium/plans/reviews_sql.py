"""DuckDB SQL stating what the reviews of the standings and the report cards return."""

from podium.plans.results_sql import CLEAN_CTE, NAMES_CTE
from podium.plans.tiered_sql import LATEST_POSTED_SCORES, SCORED_CTE, SUBHEAT_AUDIT, tiered_ctes

# A row without a value puts its team into the field of a standing without a result.
PORTAL_STANDINGS_CHECK = "WITH " + SCORED_CTE + """,
latest AS (""" + LATEST_POSTED_SCORES + """),
sides AS (
  SELECT 'posted' AS side, case_name, heat, sub_heat, team, CAST(round_even(profit, 6) AS DECIMAL(28,10)) AS nlv_strict FROM latest
  UNION ALL
  SELECT 'raw', case_name, heat, sub_heat, team, nlv_strict FROM scored WHERE team IN (SELECT team FROM latest)
  UNION ALL
  SELECT DISTINCT 'raw', NULL, NULL::INTEGER, NULL::INTEGER, team, NULL::DECIMAL(28,10) FROM latest
)""" + tiered_ctes("sides", "side") + """,
wrong AS (SELECT team, count(*) AS rounds FROM (""" + SUBHEAT_AUDIT + """) WHERE status <> 'match' GROUP BY team)
SELECT p.team, p.score AS posted_score, p.rank AS posted_rank, r.score AS raw_score, r.rank AS raw_rank,
       r.rank - p.rank AS places_moved, COALESCE(w.rounds, 0) AS wrong_rounds
FROM ranked p LEFT JOIN ranked r ON r.team = p.team AND r.side = 'raw' LEFT JOIN wrong w ON w.team = p.team
WHERE p.side = 'posted'"""

RECOVER_TRADER_IDS = NAMES_CTE + ", " + CLEAN_CTE + """,
named AS (
  SELECT l.*, upper(n.first_name) AS first, upper(n.last_name) AS last, l.trader_id IS NULL OR l.trader_id LIKE '-%' AS lost
  FROM current_lines l JOIN names n USING (row_id)
),
owners AS (
  SELECT first, last, count(DISTINCT trader_id) AS candidates, min(trader_id) AS owner
  FROM named WHERE NOT lost AND first <> 'UNKNOWN' AND last <> 'UNKNOWN' GROUP BY first, last
)
SELECT row_id, case_name, heat, sub_heat, COALESCE(candidates, 0) AS candidates,
       CASE WHEN candidates = 1 THEN owner END AS trader_id, nlv_lenient AS nlv
FROM named LEFT JOIN owners USING (first, last) WHERE lost"""

SERVER_BALANCE = "WITH " + SCORED_CTE + """,
entries AS (
  SELECT case_name, heat, sub_heat, string_split(path, '/')[3] AS server, team, round_even(sum(nlv_strict), 6) AS profit
  FROM scored GROUP BY ALL
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY case_name, heat, sub_heat ORDER BY profit <> 0, profit) AS lowest,
         count(*) OVER (PARTITION BY case_name, heat, sub_heat, profit) AS tied, count(*) OVER (PARTITION BY case_name, heat, sub_heat) AS n
  FROM entries
),
placed AS (SELECT *, lowest + (tied - 1) / 2 AS place FROM ranked),
servers AS (
  SELECT case_name, heat, sub_heat, server, any_value(n) AS n, count(*) AS entries, avg(place) AS mean_place,
         sum((place - (n + 1) / 2) * (place - (n + 1) / 2)) AS spread
  FROM placed GROUP BY case_name, heat, sub_heat, server
)
SELECT case_name, heat, sub_heat, server, entries, mean_place,
       CASE WHEN count(*) OVER w > 1 AND sum(spread) OVER w > 0
            THEN (n - 1) * sum(entries * (mean_place - (n + 1) / 2) ** 2) OVER w / sum(spread) OVER w END AS h
FROM servers WINDOW w AS (PARTITION BY case_name, heat, sub_heat)"""

TEAM_REPORT_CARDS = "WITH " + SCORED_CTE + tiered_ctes("scored") + """,
rounds AS (
  SELECT team, case_name, list({'heat': heat, 'sub_heat': sub_heat, 'profit': profit, 'rank': rank, 'teams': teams}
                               ORDER BY heat NULLS FIRST, sub_heat NULLS FIRST) AS rounds
  FROM (SELECT *, count(*) OVER (PARTITION BY case_name, heat, sub_heat) AS teams FROM subheat) GROUP BY team, case_name
),
cases AS (
  SELECT p.team, list({'case_name': p.case_name, 'rank': p.rank, 'points': p.points, 'rounds': r.rounds} ORDER BY p.case_name NULLS FIRST) AS cases
  FROM points p JOIN rounds r ON r.team = p.team AND r.case_name IS NOT DISTINCT FROM p.case_name GROUP BY p.team
),
traders AS (SELECT team, trader_id, count(*) AS lines, sum(nlv_strict) AS profit FROM scored GROUP BY team, trader_id),
members AS (SELECT team, list({'trader_id': trader_id, 'lines': lines, 'profit': profit} ORDER BY trader_id) AS members FROM traders GROUP BY team)
SELECT team, rank, score, cases, members FROM ranked JOIN cases USING (team) JOIN members USING (team)"""
