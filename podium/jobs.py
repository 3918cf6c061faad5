"""Jobs that publish the reports as tables.

Each job reads the input tables from `folder`, computes its reports and
writes them under `out` (a folder on shared storage), one distributed write
per table. A job never replaces or removes anything: every table folder it
writes must not exist yet, so each run publishes to a new `out`.
Run one from the command line:

    python -m podium.jobs tiered /data/competition /data/published/tiered

Jobs return the paths they wrote, keyed by table name.
"""

from __future__ import annotations

import argparse
import sys
import uuid
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import reports
from podium.functions import columns as C
from podium.plans import heats as H
from podium.plans import ledger as L
from podium.plans import penalised as PN
from podium.plans import results as RS
from podium.plans import tiered as T
from podium.plans import wide as WD
from podium.session import build_session, ensure_checkpoint_dir, materialize
from podium.sources import tables as TB


def _write(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(path)
    return path


def _target(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def publish_clean_results(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """The manifest, the cleaned results and the per-file ingest report
    (which counts superseded files and lines dropped for lacking an id)."""
    return {
        "result_manifest": _write(reports.result_manifest(spark, folder), _target(out, "result_manifest")),
        "clean_results": _write(reports.clean_results(spark, folder), _target(out, "clean_results")),
        "ingest_report": _write(reports.ingest_report(spark, folder), _target(out, "ingest_report")),
    }


def publish_tiered(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """The four tiers of the weighted standings, plus the skipped files and
    dropped lines of their input."""
    rules = reports._rules(spark, folder)
    profits = T.subheat_profit(reports._scored_lines(spark, folder))
    bound = T.row_bound(profits)
    sub = T.tiered_subheat_ranks(profits, rules, bound)
    heat = T.tiered_heat_ranks(sub, bound)
    case = T.tiered_case_points(heat, T.field_size(profits), rules, bound)
    total = T.tiered_standings(case, bound)
    ingest = reports.ingest_report(spark, folder)
    skipped = ingest.where(F.col("status") != "loaded")
    dropped = ingest.where(F.col("lines_without_id") > 0).select("file_id", "path", "lines_without_id")
    return {
        "subheat_ranks": _write(sub, _target(out, "subheat_ranks")),
        "heat_ranks": _write(heat, _target(out, "heat_ranks")),
        "case_points": _write(case, _target(out, "case_points")),
        "standings": _write(total, _target(out, "standings")),
        "skipped_files": _write(skipped, _target(out, "skipped_files")),
        "dropped_lines": _write(dropped, _target(out, "dropped_lines")),
    }


def _publish_standings(lines: DataFrame, entity: list[str], out: str) -> dict[str, str]:
    """Long heat and case rank tables, the overall standings, and all of
    them as one wide row per entity, in CSV."""
    read = lines.sparkSession.read.parquet
    grid = H.heat_grid(lines, entity)
    bound = grid.count()
    written = {"heat_ranks": _write(H.rank_heats(grid, entity, bound), _target(out, "heat_ranks"))}
    heat = read(written["heat_ranks"])
    written["case_ranks"] = _write(H.case_ranks(heat, entity, bound), _target(out, "case_ranks"))
    case = read(written["case_ranks"])
    written["standings"] = _write(H.overall_standings(case, entity, bound), _target(out, "standings"))
    wide = WD.standings_wide(heat, case, read(written["standings"]), entity)
    written["standings_wide"] = _write(wide, _target(out, "standings_wide"), "csv")
    return written


def publish_team_standings(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Zero-filled team standings, long and wide."""
    return _publish_standings(H.team_heat_input(reports._lines(spark, folder)), H.TEAM, out)


def publish_trader_standings(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Zero-filled individual standings, long and wide."""
    return _publish_standings(H.trader_heat_input(reports._lines(spark, folder)), H.TRADER, out)


def publish_case_pages(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Per case, a team by sub-heat matrix of profit and rank, as CSV."""
    return {"subheat_pivots": _write(reports.subheat_pivots(spark, folder), _target(out, "subheat_pivots"), "csv")}


def publish_role_leaderboards(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """The four boards, one table each."""
    boards = reports.role_leaderboards(spark, folder)
    written = _write(boards, _target(out, "boards"), partition_by=["board"])
    return {"boards": written}


def publish_penalised_results(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Penalised lines as CSV, one output per case and heat
    (`case_name=<case>/heat_label=Heat <n>/`), with trader_id, first_name,
    last_name and nlv."""
    lines = reports.penalised_results(spark, folder).select(
        "case_name", C.heat_label("heat").alias("heat_label"),
        "trader_id", "first_name", "last_name", "nlv")
    return {"penalised_results": _write(lines, _target(out, "penalised_results"), "csv",
                                        partition_by=["case_name", "heat_label"])}


def publish_consolidated_nlv(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Team totals as a single CSV with a header (one row per team, a table
    sized by the number of teams)."""
    totals = reports.consolidated_nlv(spark, folder).repartition(1)
    return {"consolidated_nlv": _write(totals, _target(out, "consolidated_nlv"), "csv")}


def publish_ledger(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """The ledger (re-sent copies dropped) and outcry standings per session."""
    ledger_path = _write(reports.clean_ledger(spark, folder), _target(out, "ledger"))
    ledger = spark.read.parquet(ledger_path)
    sessions = TB.outcry_sessions(spark, folder)
    standings = L.outcry_standings(L.trade_legs(ledger, sessions), 2 * ledger.count())
    return {"ledger": ledger_path,
            "outcry_standings": _write(standings, _target(out, "outcry_standings"), partition_by=["session"])}


def publish_penalised_standings(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    scored = reports._scored_lines(spark, folder)
    penalties = TB.penalty_teams(spark, folder)
    tiered = PN.penalised_tiered_standings(scored, penalties, reports._rules(spark, folder))
    return {"penalised_tiered_standings": _write(tiered, _target(out, "penalised_tiered_standings")),
            "penalised_team_standings": _write(reports.penalised_team_standings(spark, folder),
                                               _target(out, "penalised_team_standings")),
            "penalty_list_check": _write(reports.penalty_list_check(spark, folder),
                                         _target(out, "penalty_list_check"))}


def publish_diagnostics(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Every per-file and per-line check of the result uploads."""
    tables = {
        "header_mapping": RS.header_mapping(TB.result_files(spark, folder)),
        "unreadable_money": reports.unreadable_money(spark, folder),
        "duplicate_trader_lines": reports.duplicate_trader_lines(spark, folder),
        "name_conflicts": reports.name_conflicts(spark, folder),
        "field_summary": reports.field_summary(spark, folder),
        "case_rosters": reports.case_rosters(spark, folder),
        "subheat_audit": reports.subheat_audit(spark, folder),
        "result_outliers": reports.result_outliers(spark, folder),
    }
    return {name: _write(df, _target(out, name)) for name, df in tables.items()}


def publish_results(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Everything the organisers hand out: the four tiers of the weighted
    standings, the audit, team and trader standings with a column per heat and
    case, the leaderboards, and for each case a team by round matrix of profit
    (`pnl/<case>`) and of rank (`rank/<case>`). Later tables are computed from
    the written earlier ones."""
    written: dict[str, str] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        written[name] = _write(df, _target(out, name))
        return spark.read.schema(df.schema).parquet(written[name])

    rules = reports._rules(spark, folder)
    profits = T.subheat_profit(reports._scored_lines(spark, folder))
    bound = T.row_bound(profits)
    sub = put("subheat_ranks", T.tiered_subheat_ranks(profits, rules, bound, written=True))
    heat = put("heat_ranks", T.tiered_heat_ranks(sub, bound))
    case = put("case_ranks", T.tiered_case_points(heat, T.field_size(profits), rules, bound))
    put("total_ranks", T.tiered_standings(case, bound))
    put("audit", T.subheat_audit(sub, reports.latest_posted_scores(spark, folder)))
    put("team_standings", reports.team_standings_wide(spark, folder))
    put("trader_standings", reports.trader_standings_wide(spark, folder))
    put("leaderboards", reports.role_leaderboards(spark, folder))
    for case_name, rounds in WD.case_rounds(sub).items():
        # Written once for both tables, so that each case's rows are read and pivoted once.
        matrix = materialize(WD.case_matrix(sub, case_name, rounds))
        for report, value in (("pnl", "profit"), ("rank", "rank")):
            put(f"{report}/{quote(case_name, safe=' ')}", matrix.select("team", *[F.col(f"`{r}_{value}`").alias(r) for r in rounds]))
    return written


def published_tables(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """What `publish_results` wrote, read back: report, case_name, rows, rounds
    (columns of a matrix) and control_total, the sum of the places or, for a
    matrix, of all its cells."""
    listed = []
    for name, path in written.items():
        report, _, case_name = name.partition("/")
        table = spark.read.parquet(path)
        cells = [c for c in table.columns if c != "team"] if case_name else [c for c in ("rank", "overall_rank", "position") if c in table.columns]
        total = sum((F.coalesce(F.sum(F.col(f"`{c}`").cast("decimal(28,10)")), F.lit(0)) for c in cells), F.lit(0))
        listed.append(table.agg(
            F.lit(report).alias("report"), F.lit(unquote(case_name) if case_name else None).cast("string").alias("case_name"),
            F.count("*").alias("rows"), F.lit(len(cells) if case_name else None).cast("bigint").alias("rounds"), total.cast("decimal(38,10)").alias("control_total")))
    return reduce(DataFrame.unionByName, listed)


def publish_and_list(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes all results to a new folder beside the checkpoints and lists what was written."""
    out = f"{ensure_checkpoint_dir(spark).rstrip('/')}/published/{uuid.uuid4().hex}"
    return published_tables(spark, publish_results(spark, folder, out))


def publish_report_cards(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """One JSON document per team with its places, rounds and members."""
    return {"report_cards": _write(reports.team_report_cards(spark, folder), _target(out, "report_cards"), "json")}


def report_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the report cards to a new folder beside the checkpoints and reads the documents back."""
    out = f"{ensure_checkpoint_dir(spark).rstrip('/')}/published/{uuid.uuid4().hex}"
    cards = reports.team_report_cards(spark, folder)
    return spark.read.schema(cards.schema).json(_write(cards, _target(out, "report_cards"), "json"))


JOBS = {
    "report-cards": publish_report_cards,
    "results": publish_results,
    "clean": publish_clean_results,
    "tiered": publish_tiered,
    "teams": publish_team_standings,
    "traders": publish_trader_standings,
    "case-pages": publish_case_pages,
    "boards": publish_role_leaderboards,
    "penalties": publish_penalised_results,
    "penalised-standings": publish_penalised_standings,
    "totals": publish_consolidated_nlv,
    "ledger": publish_ledger,
    "diagnostics": publish_diagnostics,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m podium.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder with the input tables (<name>.parquet)")
    parser.add_argument("output", help="folder to publish the tables under")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    for name, path in JOBS[args.job](spark, args.input, args.output).items():
        print(f"{name}\t{path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
