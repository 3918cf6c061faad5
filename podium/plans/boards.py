"""Leaderboards and team totals.

Role boards keep the k best *lines* per role group (repeated traders are not
summed, zero is not special). The row-number filter over a board is planned
as a group limit, so every task keeps only its own best k per board before
the shuffle and a board never gathers all of its lines in one place. The
team board and the totals are plain aggregations, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions import columns as C
from podium.operators import ranking as R
from podium.plans import results as RS

BOARD_VALUE = "decimal(38,10)"

# Role suffixes (upper-cased) and the board each belongs to.
ROLE_BOARDS = {"T1": "Traders", "T2": "Traders", "D": "Distributors", "P": "Producers"}


def board_input(lines: DataFrame) -> DataFrame:
    """Lines of files with a 'traderid' header, ids as written, lenient money."""
    return (lines.where(RS.has_header("header", "traderid"))
            .select("row_id", F.col("raw_trader_id").alias("trader_id"),
                    F.col("nlv_lenient").cast(BOARD_VALUE).alias("nlv")))


def role_board_of(trader_id: str):
    role = F.upper(C.split_role(trader_id))
    expr = None
    for suffix, board in ROLE_BOARDS.items():
        cond = role == suffix
        expr = F.when(cond, board) if expr is None else expr.when(cond, board)
    return expr


def role_leaderboards(board_lines: DataFrame, k: int = 10) -> DataFrame:
    """The k best lines of each role board and the k best teams by summed
    value; positions 1..k (fewer when a board is short)."""
    roles = (board_lines.withColumn("board", role_board_of("trader_id"))
             .where(F.col("board").isNotNull()))
    order = [F.col("nlv").desc(), F.col("trader_id"), F.col("row_id")]
    top_lines = (R.rank_over(roles, ["board"], order, R.desc_lead("nlv"), "position",
                             unique=True, buckets=1)
                 .where(F.col("position") <= k)
                 .select("board", "position", F.col("trader_id").alias("name"), "nlv"))
    teams = (board_lines.groupBy(C.split_team("trader_id").alias("name"))
             .agg(F.sum("nlv").cast(BOARD_VALUE).alias("nlv")))
    top_teams = teams.orderBy(F.col("nlv").desc(), F.col("name")).limit(k)
    # At most k rows remain, so one window numbers them.
    team_board = (R.rank_over(top_teams, [], [F.col("nlv").desc(), F.col("name")], R.desc_lead("nlv"),
                              "position", unique=True, buckets=1)
                  .select(F.lit("Teams").alias("board"), "position", "name", "nlv"))
    return (top_lines.unionByName(team_board)
            .select("board", F.col("position").cast("int").alias("position"), "name", "nlv"))


def consolidated_input(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Current lines of files whose header holds 'TraderID' and 'NLV' exactly
    (case-sensitive), with a non-null id; strict money."""
    current = RS.current_files(files).where(C.has_exact_headers("header", ("TraderID", "NLV")))
    return (rows.join(current.select("file_id"), "file_id")
            .where(F.col("trader_id").isNotNull())
            .select(C.team_prefix("trader_id").alias("team"), C.number_or_zero("nlv").alias("nlv")))


def consolidated_nlv(lines: DataFrame) -> DataFrame:
    return lines.groupBy("team").agg(F.sum("nlv").cast("decimal(38,10)").alias("total_nlv"))
