"""DuckDB SQL stating exact answers for the distribution reports.

The sketch-based reports (distinct-count estimates, profit quantiles) have
no exact SQL; tests compare them with exact values within their stated
error instead.
"""

from podium.plans.results_sql import CLEAN_CTE

LINE_PERCENTILES = "WITH " + CLEAN_CTE + """
SELECT row_id, case_name,
       CAST(rank() OVER (PARTITION BY case_name ORDER BY nlv_strict) - 1 AS DOUBLE)
         / count(*) OVER (PARTITION BY case_name) AS percentile
FROM clean"""

RESULT_OUTLIERS = "WITH " + CLEAN_CTE + """,
scored AS (SELECT * FROM clean WHERE exact_header),
medians AS (
  SELECT case_name, heat, sub_heat, quantile_cont(CAST(nlv_strict AS DECIMAL(38,16)), 0.5) AS m
  FROM scored GROUP BY ALL
),
devs AS (
  SELECT s.row_id, s.case_name, s.heat, s.sub_heat, s.nlv_strict AS nlv,
         CAST(abs(s.nlv_strict - m.m) AS DECIMAL(38,16)) AS dev
  FROM scored s JOIN medians m
    ON s.case_name = m.case_name AND s.heat IS NOT DISTINCT FROM m.heat AND s.sub_heat = m.sub_heat
),
mads AS (SELECT case_name, heat, sub_heat, quantile_cont(dev, 0.5) AS mad FROM devs GROUP BY ALL)
SELECT d.row_id, d.case_name, d.heat, d.sub_heat, d.nlv, CAST(d.dev AS DOUBLE) / CAST(m.mad AS DOUBLE) AS score
FROM devs d JOIN mads m
  ON d.case_name = m.case_name AND d.heat IS NOT DISTINCT FROM m.heat AND d.sub_heat = m.sub_heat
WHERE m.mad > 0 AND d.dev > 10 * m.mad"""
