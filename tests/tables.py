"""Builds small input tables in a scratch folder, in the declared layout."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from podium.sources import tables as TB

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


def write(spark, folder: str, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, TB.SCHEMAS[name]).write.mode("overwrite").parquet(TB.table_path(folder, name))


def write_results(spark, folder: str, files: dict[str, list[tuple]],
                  header=("TraderID", "FirstName", "LastName", "NLV")) -> None:
    """`files` maps a path to its lines (trader_id, nlv text); names are
    derived from the id. Each path is one upload."""
    file_rows, line_rows = [], []
    row_id = 0
    for file_id, (path, lines) in enumerate(files.items()):
        file_rows.append((file_id, path, list(header), T0 + dt.timedelta(minutes=file_id), 100))
        for n, (trader_id, nlv) in enumerate(lines, start=1):
            line_rows.append((row_id, file_id, n, trader_id, f"F{trader_id}", f"L{trader_id}", nlv))
            row_id += 1
    write(spark, folder, "result_files", file_rows)
    write(spark, folder, "result_rows", line_rows)


def write_weights(spark, folder: str, rules: list[tuple[int, str, str]]) -> None:
    write(spark, folder, "case_weights", [(p, pat, Decimal(w)) for p, pat, w in rules])


def write_penalties(spark, folder: str, teams: list[str]) -> None:
    write(spark, folder, "penalty_teams", [(i, t, "test listing", T0) for i, t in enumerate(teams)])
