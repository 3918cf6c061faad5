"""DuckDB SQL stating what the zero-filled team and trader standings return.

`heat_ctes(source, entity)` writes the heat grid, heat ranks, case ranks
and overall standings over a CTE `source` of lines with the entity columns,
case_name, heat and nlv; the penalty variant reuses it.
"""

from podium.plans.results_sql import CLEAN_CTE, trim_ws


def heat_ctes(source: str, entity: list[str]) -> str:
    ent = ", ".join(entity)
    g_ent = ", ".join(f"r.{e}" for e in entity)
    on_ent = " AND ".join(f"t.{e} = g.{e}" for e in entity)
    return f""",
totals AS (
  SELECT {ent}, case_name, heat, CAST(round_even(sum(nlv), 6) AS DECIMAL(28,10)) AS nlv
  FROM {source} GROUP BY ALL
),
roster AS (SELECT DISTINCT {ent}, case_name FROM totals),
heats AS (SELECT DISTINCT case_name, heat FROM totals),
grid AS (SELECT {g_ent}, r.case_name, h.heat FROM roster r JOIN heats h ON r.case_name = h.case_name),
filled AS (
  SELECT g.*, COALESCE(t.nlv, 0) AS nlv, t.case_name IS NULL AS filled
  FROM grid g LEFT JOIN totals t
    ON {on_ent} AND t.case_name = g.case_name AND t.heat IS NOT DISTINCT FROM g.heat
),
heat_ranked AS (
  SELECT *, rank() OVER (PARTITION BY case_name, heat ORDER BY nlv = 0, nlv DESC) AS rank FROM filled
),
case_means AS (SELECT {ent}, case_name, avg(rank) AS avg_rank FROM heat_ranked GROUP BY ALL),
case_ranked AS (
  SELECT *, rank() OVER (PARTITION BY case_name ORDER BY avg_rank) AS case_rank FROM case_means
),
overall AS (
  SELECT {ent}, count(*) AS cases_entered, avg(case_rank) AS average_case_rank FROM case_ranked GROUP BY ALL
),
overall_ranked AS (
  SELECT *, rank() OVER (ORDER BY average_case_rank) AS overall_rank FROM overall
)"""


def _has_header(*names: str) -> str:
    listed = ", ".join(f"'{n}'" for n in names)
    return f"list_has_any(norm_header, [{listed}])"


TEAM_LINES_CTE = CLEAN_CTE + f""",
team_lines AS (
  SELECT file_id, split_part(raw_trader_id, '-', 1) AS team, case_name, heat, nlv_lenient AS nlv
  FROM clean WHERE {_has_header("traderid", "teamid")}
)"""

_UNKNOWN = "CASE WHEN {c} IS NULL OR " + trim_ws("{c}") + " = '' THEN 'Unknown' ELSE {c} END"

TRADER_LINES_CTE = CLEAN_CTE + f""",
trader_lines AS (
  SELECT raw_trader_id AS trader_id, {_UNKNOWN.format(c="first_name")} AS first_name,
         {_UNKNOWN.format(c="last_name")} AS last_name, split_part(raw_trader_id, '-', 1) AS root,
         case_name, heat, nlv_lenient AS nlv
  FROM clean WHERE {_has_header("traderid")}
)"""

TEAM = ["team"]
TRADER = ["trader_id", "first_name", "last_name", "root"]

TEAM_HEAT_RANKS = "WITH " + TEAM_LINES_CTE + heat_ctes("team_lines", TEAM) + """
SELECT team, case_name, heat, nlv, filled, rank FROM heat_ranked"""

TEAM_CASE_RANKS = "WITH " + TEAM_LINES_CTE + heat_ctes("team_lines", TEAM) + """
SELECT team, case_name, avg_rank, case_rank FROM case_ranked"""

TEAM_STANDINGS = "WITH " + TEAM_LINES_CTE + heat_ctes("team_lines", TEAM) + """
SELECT team, cases_entered, average_case_rank, overall_rank FROM overall_ranked"""

TRADER_HEAT_RANKS = "WITH " + TRADER_LINES_CTE + heat_ctes("trader_lines", TRADER) + """
SELECT trader_id, first_name, last_name, root, case_name, heat, nlv, filled, rank FROM heat_ranked"""

TRADER_CASE_RANKS = "WITH " + TRADER_LINES_CTE + heat_ctes("trader_lines", TRADER) + """
SELECT trader_id, first_name, last_name, root, case_name, avg_rank, case_rank FROM case_ranked"""

TRADER_STANDINGS = "WITH " + TRADER_LINES_CTE + heat_ctes("trader_lines", TRADER) + """
SELECT trader_id, first_name, last_name, root, cases_entered, average_case_rank, overall_rank
FROM overall_ranked"""
