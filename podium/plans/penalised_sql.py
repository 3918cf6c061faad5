"""DuckDB SQL stating what the penalty reports return.

The penalty: within each file, a listed team's K zero lines each become
-2,000,000 / K (half-even, ten places); listed teams are the penalty list's
codes trimmed and upper-cased.
"""

from podium.plans.heats_sql import TEAM, TEAM_LINES_CTE, heat_ctes
from podium.plans.results_sql import CLEAN_CTE, NAMES_CTE, trim_ws
from podium.plans.tiered_sql import tiered_ctes

LISTED_CTE = f"""
listed AS (SELECT DISTINCT upper({trim_ws("team")}) AS team FROM penalty_teams)"""


# The penalty total's size in units of 1e-10, so that each share
# (total / K, half-even to ten places) is computed in exact integers.
_UNITS = "CAST(20000000000000000 AS HUGEINT)"


def penalty_ctes(source: str, team_expr: str, value: str, zero_test: str, out: str) -> str:
    """Adds CTE `out`: `source` with `value` replaced by its penalised value
    and a `penalised` flag."""
    return f""",
{out}_keyed AS (
  SELECT s.*, upper({trim_ws(team_expr)}) AS team_key FROM {source} s
),
{out}_flagged AS (
  SELECT k.*, (k.team_key IN (SELECT team FROM listed)) AND {zero_test.format(v="k." + value)} AS zero_listed
  FROM {out}_keyed k
),
{out}_counts AS (
  SELECT file_id, team_key, count(*) AS k FROM {out}_flagged WHERE zero_listed GROUP BY file_id, team_key
),
{out}_shares AS (
  SELECT file_id, team_key,
         {_UNITS} // k + CASE WHEN 2 * ({_UNITS} % k) > k THEN 1
                              WHEN 2 * ({_UNITS} % k) = k THEN ({_UNITS} // k) % 2 ELSE 0 END AS share_units
  FROM {out}_counts
),
{out} AS (
  SELECT f.* EXCLUDE ({value}, team_key, zero_listed),
         CASE WHEN f.zero_listed THEN CAST(-s.share_units AS DECIMAL(38,0)) * CAST(0.0000000001 AS DECIMAL(10,10))
              ELSE f.{value} END AS {value},
         f.zero_listed AS penalised
  FROM {out}_flagged f LEFT JOIN {out}_shares s ON s.file_id = f.file_id AND s.team_key = f.team_key
)"""


_TOLERANT_ZERO = "abs({v}) <= 0.00000001"
_EXACT_ZERO = "{v} = 0"

PENALISED_RESULTS = NAMES_CTE.replace("WITH ", "WITH " + LISTED_CTE + ",", 1) + ", " + CLEAN_CTE + """,
named AS (
  SELECT c.row_id, c.file_id, c.case_name, c.heat, c.sub_heat, c.raw_trader_id AS trader_id,
         CASE WHEN m.name_mode = 'full' THEN regexp_split_to_array(""" + trim_ws("c.first_name") + """, '\\s+')[1]
              ELSE c.first_name END AS first_name,
         CASE WHEN m.name_mode = 'full' THEN regexp_split_to_array(""" + trim_ws("c.first_name") + """, '\\s+')[-1]
              ELSE c.last_name END AS last_name,
         c.nlv_lenient AS nlv
  FROM clean c LEFT JOIN modes m USING (file_id)
)""" + penalty_ctes("named", "split_part(s.trader_id, '-', 1)", "nlv", _TOLERANT_ZERO, "adjusted") + """
SELECT row_id, case_name, heat, sub_heat, trader_id, first_name, last_name, nlv, penalised FROM adjusted"""

PENALISED_TIERED_STANDINGS = "WITH " + LISTED_CTE + ", " + CLEAN_CTE + """,
scored_raw AS (SELECT * FROM clean WHERE exact_header)""" + penalty_ctes(
    "scored_raw", "s.team", "nlv_strict", _EXACT_ZERO, "scored") + tiered_ctes("scored") + """
SELECT team, score, variance, rank FROM ranked"""

PENALISED_TEAM_STANDINGS = ("WITH " + LISTED_CTE + ", " + TEAM_LINES_CTE
                            + penalty_ctes("team_lines", "s.team", "nlv", _TOLERANT_ZERO, "penalised_lines")
                            + heat_ctes("penalised_lines", TEAM) + """
SELECT team, cases_entered, average_case_rank, overall_rank FROM overall_ranked""")

PENALTY_LIST_CHECK = "WITH " + CLEAN_CTE + f""",
listings AS (SELECT upper({trim_ws("team")}) AS team, count(*) AS listings FROM penalty_teams GROUP BY 1),
hits AS (
  SELECT team, count(*) AS lines, count(*) FILTER (WHERE nlv_lenient = 0) AS zero_lines,
         count(DISTINCT file_id) FILTER (WHERE nlv_lenient = 0) AS files_hit
  FROM clean WHERE team IN (SELECT team FROM listings) GROUP BY team
)
SELECT l.team, l.listings, COALESCE(h.lines, 0) AS lines, COALESCE(h.zero_lines, 0) AS zero_lines,
       COALESCE(h.files_hit, 0) AS files_hit, COALESCE(h.lines, 0) > 0 AS found
FROM listings l LEFT JOIN hits h USING (team)"""
