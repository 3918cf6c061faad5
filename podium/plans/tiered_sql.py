"""DuckDB SQL stating what the tiered standings and posted-score reports return.

`tiered_ctes(source)` writes the four tiers over a CTE `source` of scored
lines (case_name, heat, sub_heat, team, nlv_strict); the penalty variant
reuses it over penalised lines.
"""

from podium.plans.results_sql import CLEAN_CTE, IDENTIFIED_LINES

# The weight of a case: the first rule by priority whose pattern, as written,
# is a case-insensitive substring of the case name; else 25.
_WEIGHT = """COALESCE((SELECT w.weight FROM case_weights w
                  WHERE contains(lower({case}), lower(w.pattern)) ORDER BY w.priority LIMIT 1), 25)"""


def case_weight(case_expr: str) -> str:
    return _WEIGHT.format(case=case_expr)


def tiered_ctes(source: str, within: str = "") -> str:
    """`within` names a column of `source` whose values have standings of their own."""
    by, same = (f"{within}, ", f"WHERE f.{within} = p.{within}") if within else ("", "")
    return f""",
sub_sums AS (
  SELECT {by}case_name, heat, sub_heat, team, CAST(round_even(sum(nlv_strict), 6) AS DECIMAL(28,10)) AS profit
  FROM {source} GROUP BY {by}case_name, heat, sub_heat, team
),
subheat AS (
  SELECT s.*, rank() OVER (PARTITION BY {by}case_name, heat, sub_heat ORDER BY profit = 0, profit DESC) AS rank,
         {case_weight("s.case_name")} AS weight
  FROM sub_sums s WHERE profit IS NOT NULL
),
heat_scores AS (
  SELECT {by}case_name, heat, team, avg(rank) AS score FROM subheat GROUP BY {by}case_name, heat, team
),
heat AS (
  SELECT *, rank() OVER (PARTITION BY {by}case_name, heat ORDER BY score) AS rank FROM heat_scores
),
field AS (SELECT {by}count(DISTINCT team) AS n FROM {source} GROUP BY {within or "()"}),
case_means AS (SELECT {by}case_name, team, avg(rank) AS avg_rank FROM heat GROUP BY {by}case_name, team),
case_points AS (
  SELECT c.*, rank() OVER (PARTITION BY {by}c.case_name ORDER BY c.avg_rank) AS rank,
         {case_weight("c.case_name")} AS weight
  FROM case_means c
),
points AS (
  SELECT p.*, CAST((SELECT n FROM field f {same}) - p.rank + 1 AS BIGINT) AS points FROM case_points p
),
totals AS (
  SELECT {by}team, sum(points * weight) AS exact_score, count(*) AS n,
         sum(points) AS sx, sum(CAST(points AS HUGEINT) * points) AS sxx
  FROM points GROUP BY {by}team
),
standings AS (
  SELECT {by}team, CAST(exact_score * CAST(0.01 AS DECIMAL(3,2)) AS DOUBLE) AS score,
         CASE WHEN n < 2 THEN 0.0 ELSE CAST(n * sxx - sx * sx AS DOUBLE) / (n * (n - 1)) END AS variance,
         exact_score
  FROM totals
),
ranked AS (
  SELECT {by}team, score, variance,
         row_number() OVER ({f"PARTITION BY {within}" if within else ""} ORDER BY exact_score DESC, variance ASC, team ASC) AS rank
  FROM standings
)"""


SCORED_CTE = CLEAN_CTE + """,
scored AS (SELECT * FROM clean WHERE exact_header)"""

TIERED_SUBHEAT_RANKS = "WITH " + SCORED_CTE + tiered_ctes("scored") + """
SELECT case_name, heat, sub_heat, team, profit, rank, weight FROM subheat"""

TIERED_HEAT_RANKS = "WITH " + SCORED_CTE + tiered_ctes("scored") + """
SELECT case_name, heat, team, score, rank FROM heat"""

TIERED_CASE_POINTS = "WITH " + SCORED_CTE + tiered_ctes("scored") + """
SELECT case_name, team, avg_rank, rank, points, weight FROM points"""

TIERED_STANDINGS = "WITH " + SCORED_CTE + tiered_ctes("scored") + """
SELECT team, score, variance, rank FROM ranked"""

WEIGHT_SCENARIOS = "WITH " + SCORED_CTE + tiered_ctes("scored") + """,
dropped AS (SELECT DISTINCT case_name AS dropped_case FROM points),
scenario AS (
  SELECT d.dropped_case, p.team, sum(p.points * p.weight) AS exact_score, count(*) AS n,
         sum(p.points) AS sx, sum(CAST(p.points AS HUGEINT) * p.points) AS sxx
  FROM dropped d JOIN points p ON p.case_name <> d.dropped_case
  GROUP BY d.dropped_case, p.team
),
scored_scenario AS (
  SELECT dropped_case, team, exact_score, CAST(exact_score * CAST(0.01 AS DECIMAL(3,2)) AS DOUBLE) AS score,
         CASE WHEN n < 2 THEN 0.0 ELSE CAST(n * sxx - sx * sx AS DOUBLE) / (n * (n - 1)) END AS variance
  FROM scenario
)
SELECT s.dropped_case, s.team, s.score, s.variance,
       row_number() OVER (PARTITION BY s.dropped_case ORDER BY s.exact_score DESC, s.variance, s.team) AS rank,
       r.rank AS base_rank
FROM scored_scenario s JOIN ranked r USING (team)"""

LATEST_POSTED_SCORES = """
SELECT case_name, heat, sub_heat, team,
       arg_max(profit, (posted_at, post_id)) AS profit,
       max(posted_at) AS posted_at,
       count(*) AS postings
FROM posted_scores GROUP BY case_name, heat, sub_heat, team"""

SUBHEAT_AUDIT = "WITH " + SCORED_CTE + tiered_ctes("scored") + """,
posted AS (""" + LATEST_POSTED_SCORES + """)
SELECT COALESCE(s.case_name, p.case_name) AS case_name, COALESCE(s.heat, p.heat) AS heat,
       COALESCE(s.sub_heat, p.sub_heat) AS sub_heat, COALESCE(s.team, p.team) AS team,
       s.profit AS raw_profit, p.profit AS posted_profit, s.rank,
       CAST(round_even(p.profit - s.profit, 10) AS DECIMAL(29,10)) AS delta,
       CASE WHEN s.profit IS NULL THEN 'no_results' WHEN p.profit IS NULL THEN 'not_posted'
            WHEN p.profit = s.profit THEN 'match' ELSE 'differs' END AS status
FROM subheat s FULL OUTER JOIN posted p
  ON s.case_name = p.case_name AND s.heat = p.heat AND s.sub_heat = p.sub_heat AND s.team = p.team"""


# A line counts from the day of its upload until that of the next one.
STANDINGS_BY_DAY = "WITH " + SCORED_CTE + """,
uploads AS (
  SELECT *, CAST(modified AS DATE) AS since, lead(CAST(modified AS DATE)) OVER (PARTITION BY path ORDER BY modified, file_id) AS until
  FROM files
),
days AS (SELECT DISTINCT CAST(modified AS DATE) AS day FROM result_files),
identified AS (""" + IDENTIFIED_LINES + """),
daily AS (
  SELECT d.day, u.case_name, u.heat, u.sub_heat, l.team, l.nlv_strict
  FROM identified l JOIN uploads u USING (file_id) JOIN days d ON d.day >= u.since AND (u.until IS NULL OR d.day < u.until)
  WHERE list_has_all(u.header, ['TraderID', 'FirstName', 'LastName', 'NLV'])
)""" + tiered_ctes("daily", "day") + """,
numbered AS (SELECT day, row_number() OVER (ORDER BY day) AS place FROM (SELECT DISTINCT day FROM ranked)),
placed AS (SELECT * FROM ranked JOIN numbered USING (day))
SELECT p.day, p.team, p.score, p.variance, p.rank, b.rank AS previous_rank
FROM placed p LEFT JOIN placed b ON b.team = p.team AND b.place = p.place - 1"""

PUBLISHED_PROFIT = "WITH " + SCORED_CTE + """,
entries AS (
  SELECT s.* EXCLUDE (nlv_strict), CASE WHEN COALESCE(publish, 1) = 1 AND COALESCE(entry_type, 1) = 1
                                        THEN nlv_strict + COALESCE(adjustment, 0) END AS nlv_strict
  FROM scored s LEFT JOIN entry_flags USING (row_id)
)""" + tiered_ctes("entries") + """
SELECT team, score, variance, rank FROM ranked"""
