"""DuckDB SQL stating what the publishing jobs write."""

from podium.plans import boards_sql, heats_sql, tiered_sql

# Each published table, and the column whose sum is its control total.
_TABLES = {
    "subheat_ranks": ("rank", tiered_sql.TIERED_SUBHEAT_RANKS),
    "heat_ranks": ("rank", tiered_sql.TIERED_HEAT_RANKS),
    "case_ranks": ("rank", tiered_sql.TIERED_CASE_POINTS),
    "total_ranks": ("rank", tiered_sql.TIERED_STANDINGS),
    "audit": ("rank", tiered_sql.SUBHEAT_AUDIT),
    "team_standings": ("overall_rank", heats_sql.TEAM_STANDINGS),
    "trader_standings": ("overall_rank", heats_sql.TRADER_STANDINGS),
    "leaderboards": ("position", boards_sql.ROLE_LEADERBOARDS),
}

PUBLISHED_TABLES = " UNION ALL ".join(
    f"SELECT '{name}' AS report, NULL AS case_name, count(*) AS rows, NULL AS rounds, "
    f"CAST(COALESCE(sum({column}), 0) AS DECIMAL(38,10)) AS control_total FROM ({sql})" for name, (column, sql) in _TABLES.items()) + "".join(f"""
UNION ALL
SELECT '{name}', case_name, count(DISTINCT team), count(DISTINCT {{'heat': heat, 'sub_heat': sub_heat}}), CAST(sum({column}) AS DECIMAL(38,10))
FROM ({tiered_sql.TIERED_SUBHEAT_RANKS}) GROUP BY case_name""" for name, column in [("pnl", "profit"), ("rank", "rank")])
