"""Trading rings: groups of teams that trade mostly with each other.

Two different teams are linked when, over all sessions, at least
`MIN_FILLS` fills are between them and those fills are at least
`MIN_SHARE` of each team's own fills. Rings are the connected components
of that graph with two or more teams.

Components are found by label propagation on DataFrames: every team starts
with its own code as label, and each round every team takes the smallest
label among itself and its neighbours, followed by a pointer-jumping step
(a team adopts its label's label), which halves path lengths each round.
Every round's labels are checkpointed to the cluster's checkpoint folder, so
lineage stays short and a lost executor only repeats one round. The graph
has one node per team and one edge per linked pair, far smaller than the
ledger it comes from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import ensure_checkpoint_dir

MIN_FILLS = 3
MIN_SHARE = 0.10
MAX_ROUNDS = 200


def ring_links(ledger: DataFrame, min_fills: int = MIN_FILLS, min_share: float = MIN_SHARE) -> DataFrame:
    """Undirected links (a < b) between teams that trade mostly together."""
    sides = F.array_distinct(F.array("buy_team", "sell_team"))
    per_team = (ledger.select(F.explode(sides).alias("team"))
                .where(F.col("team").isNotNull())
                .groupBy("team").agg(F.count(F.lit(1)).alias("fills")))
    pairs = (ledger.where(F.col("buy_team").isNotNull() & F.col("sell_team").isNotNull()
                          & (F.col("buy_team") != F.col("sell_team")))
             .groupBy(F.least("buy_team", "sell_team").alias("a"),
                      F.greatest("buy_team", "sell_team").alias("b"))
             .agg(F.count(F.lit(1)).alias("n")))
    fa = per_team.select(F.col("team").alias("a"), F.col("fills").alias("fills_a"))
    fb = per_team.select(F.col("team").alias("b"), F.col("fills").alias("fills_b"))
    return (pairs.where(F.col("n") >= min_fills)
            .join(fa, "a").join(fb, "b")
            .where((F.col("n") >= F.col("fills_a") * min_share) & (F.col("n") >= F.col("fills_b") * min_share))
            .select("a", "b"))


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, label) for every node on an edge; label is the smallest node
    of its component (binary string order)."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))))
    both = both.checkpoint()
    labels = (both.groupBy("src").agg(F.least(F.first("src"), F.min("dst")).alias("label"))
              .select(F.col("src").alias("node"), "label")).checkpoint()
    for _ in range(max_rounds):
        # Smallest label among a node's neighbours.
        via_edges = (both.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("nl")), "dst")
                     .groupBy("src").agg(F.min("nl").alias("nl"))
                     .select(F.col("src").alias("node"), "nl"))
        hopped = (labels.join(via_edges, "node", "left")
                  .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        # Pointer jumping: adopt the label of the label.
        jumped = (hopped.join(hopped.select(F.col("node").alias("label"), F.col("label").alias("ll")),
                              "label", "left")
                  .select("node", F.least("label", F.coalesce("ll", "label")).alias("label")))
        new_labels = jumped.checkpoint()
        changed = (new_labels.join(labels.select("node", F.col("label").alias("old")), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new_labels
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def trading_rings(ledger: DataFrame) -> DataFrame:
    """One row per team in a ring: the ring's smallest team code and size."""
    labels = connected_components(ring_links(ledger))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .where(F.col("size") >= 2)
            .select(F.col("node").alias("team"), F.col("label").alias("ring"), F.col("size").cast("bigint")))
