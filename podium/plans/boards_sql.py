"""DuckDB SQL stating what the leaderboards and team totals return."""

from podium.plans.results_sql import CLEAN_CTE, FILES_CTE, trim_ws

ROLE_LEADERBOARDS = "WITH " + CLEAN_CTE + """,
board_lines AS (
  SELECT row_id, raw_trader_id AS trader_id, CAST(nlv_lenient AS DECIMAL(38,10)) AS nlv,
         CASE WHEN contains(raw_trader_id, '-') THEN upper(string_split(raw_trader_id, '-')[-1])
              ELSE 'UNKNOWN' END AS role,
         CASE WHEN contains(raw_trader_id, '-') THEN regexp_extract(raw_trader_id, '(?s)^(.*)-[^-]*$', 1)
              ELSE raw_trader_id END AS team
  FROM clean WHERE list_contains(norm_header, 'traderid')
),
boards AS (
  SELECT *, CASE role WHEN 'T1' THEN 'Traders' WHEN 'T2' THEN 'Traders' WHEN 'D' THEN 'Distributors'
                      WHEN 'P' THEN 'Producers' END AS board
  FROM board_lines
),
role_top AS (
  SELECT board, row_number() OVER (PARTITION BY board ORDER BY nlv DESC, trader_id, row_id) AS position,
         trader_id AS name, nlv
  FROM boards WHERE board IS NOT NULL
),
team_sums AS (SELECT team AS name, CAST(sum(nlv) AS DECIMAL(38,10)) AS nlv FROM board_lines GROUP BY team),
team_top AS (
  SELECT 'Teams' AS board, row_number() OVER (ORDER BY nlv DESC, name) AS position, name, nlv FROM team_sums
)
SELECT board, CAST(position AS INTEGER) AS position, name, nlv FROM role_top WHERE position <= 10
UNION ALL
SELECT board, CAST(position AS INTEGER), name, nlv FROM team_top WHERE position <= 10"""

CONSOLIDATED_NLV = "WITH " + FILES_CTE + f"""
SELECT split_part(r.trader_id, '-', 1) AS team,
       CAST(sum(COALESCE(TRY_CAST({trim_ws("r.nlv")} AS DECIMAL(28,10)), 0)) AS DECIMAL(38,10)) AS total_nlv
FROM result_rows r JOIN files f ON r.file_id = f.file_id AND f.file_id = f.newest
WHERE list_has_all(f.header, ['TraderID', 'NLV']) AND r.trader_id IS NOT NULL
GROUP BY 1"""
