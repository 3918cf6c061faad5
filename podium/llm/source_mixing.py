"""Mixes sources to target weights by temperature, with the documents handled in column expressions alone.

A source's weight is its share of all tokens to the power of an exponent: 1
keeps the natural shares, 0 makes all sources equal. A source too small for its
weight is read as often as allowed, and the others share the rest. The exponent is
searched for, so that the weights after this reach a target entropy. They are then realised within a token budget: every
source is read in whole passes, each in a new random order, and a last pass in
part, and all passes are dealt evenly over the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.joins import broadcast_if_small
from podium.session import materialize

# A round of the search tries so many exponents between the two around the best one so far.
TRIES, ROUNDS = 32, 5

# The search sees sources whose sizes differ by less than one part in so many as equal, so that it needs few rows for any number of sources.
SIZE_STEPS = 1000

# The last pass over a source is cut to its budget by blocks of about so many documents, then within one block.
BLOCK_DOCUMENTS = 4096


@dataclass(frozen=True)
class MixTarget:
    """`entropy_share`: the wanted entropy of the weights, as a share of that of equal
    weights. `most_passes`: no source is read more often; this comes first.
    `budget`: tokens of the result; None: the fewest with which every document
    is read once at least."""

    entropy_share: float = 0.92
    most_passes: float = 2.0
    budget: int | None = None
    seed: int = 17


def token_count(text: Column) -> Column:
    """Words of a text, the measure of its size."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(target: MixTarget, number: Column, row: Column) -> Column:
    """A document's place, from 0 to 1, in the random order of a pass."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(target.seed), number.cast("int"), row), 11) / float(1 << 53)


def find_scale(tokens: np.ndarray, count: np.ndarray, largest: float, exponent: float, target: MixTarget) -> float:
    """The factor with which sources of t tokens are read `factor * t ** (exponent - 1)`
    times, but at most `most_passes` times, to fill the budget. `tokens`: rising sizes,
    `count`: the sources of each. Infinite if the budget is more than all these passes."""
    if target.budget is None:
        return largest ** (1 - exponent)
    # The limit holds for the smallest sources first; the others share what these leave.
    limited = np.concatenate([[0.0], np.cumsum(count * tokens)[:-1]]) * target.most_passes
    mass = np.cumsum((count * tokens ** exponent)[::-1])[::-1]
    scales = (target.budget - limited) / mass
    fits = np.flatnonzero(scales * tokens ** (exponent - 1) <= target.most_passes)
    return float(scales[fits[0]]) if len(fits) else np.inf


def find_exponent(tokens: np.ndarray, count: np.ndarray, largest: float, target: MixTarget) -> float:
    """The largest exponent from 0 to 1 whose weights, within the limit of passes, reach
    the entropy, or else the one that comes nearest; to about a millionth."""
    def entropy(exponent: float) -> float:
        read = tokens * np.minimum(find_scale(tokens, count, largest, exponent, target) * tokens ** (exponent - 1), target.most_passes)
        weight = read / (count * read).sum()
        return -(count * weight * np.log(weight)).sum()

    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tries = np.linspace(high, low, TRIES + 1)
        found = np.minimum([entropy(x) for x in tries], target.entropy_share * np.log(count.sum()))
        at = int(np.argmax(found >= found.max() - 1e-12))
        low, high = tries[min(at + 1, TRIES)], tries[max(at - 1, 0)]
    return float(tries[at])


def plan_sources(sized: DataFrame, target: MixTarget) -> DataFrame:
    """Per source: tokens, weight, and how it is read: `whole` passes and, of one more,
    the documents placed before `cut`. `sized` has source, tokens and row (a hash) of each document."""
    totals = materialize(sized.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")))
    filled = totals.where("tokens > 0")
    sizes = filled.groupBy(F.round(F.log("tokens") * SIZE_STEPS).alias("size")).agg(
        F.avg("tokens").alias("tokens"), F.count("*").alias("n"), F.max("tokens").alias("largest")).orderBy("size").collect()
    if not sizes:
        return totals.select("source", "tokens", F.lit(0.0).alias("weight"), F.lit(1).alias("whole"), F.lit(0.0).alias("cut"))
    tokens, count, largest = np.array([r["tokens"] for r in sizes]), np.array([float(r["n"]) for r in sizes]), float(sizes[-1]["largest"])
    exponent = find_exponent(tokens, count, largest, target)
    scale = find_scale(tokens, count, largest, exponent, target)
    passes = F.when(F.col("tokens") > 0, F.least(F.lit(float(target.most_passes)), scale * F.pow(F.col("tokens").cast("double"), F.lit(exponent - 1)))).otherwise(1.0)
    budget = filled.agg(F.sum(passes * F.col("tokens"))).first()[0]
    plan = (totals.withColumn("weight", passes * F.col("tokens") / budget).withColumn("whole", F.floor(passes + 1e-9).cast("int"))
            .withColumn("left", (F.greatest(passes - F.col("whole"), F.lit(0.0)) * F.col("tokens")).cast("long"))
            .withColumn("blocks", F.ceil(F.col("documents") / BLOCK_DOCUMENTS)))
    plan = materialize(plan)

    # The last pass stops at the first document that its budget doesn't hold: first its block is found, then the document.
    placed = sized.join(plan.where("left > 0").select("source", "whole", "left", "blocks"), "source") \
        .withColumn("place", _place(target, F.col("whole"), F.col("row"))).withColumn("block", F.floor(F.col("place") * F.col("blocks")))
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("block"))
    blocks = placed.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"), F.first("left").alias("left")) \
        .withColumn("end", before).where("end > left AND end - tokens <= left").select("source", "block", (F.col("end") - F.col("tokens")).alias("used"))
    running = F.sum("tokens").over(Window.partitionBy("source").orderBy("place"))
    cuts = (placed.join(blocks, ["source", "block"]).withColumn("end", F.col("used") + running).where("end > left")
            .groupBy("source").agg(F.min("place").alias("cut")))
    return plan.join(cuts, "source", "left").select("source", "tokens", "weight", "whole", F.coalesce("cut", F.when(F.col("left") > 0, 1.0).otherwise(0.0)).alias("cut"))


def mix_sources(docs: DataFrame, target: MixTarget = MixTarget(), source: str = "source", text: str = "text") -> DataFrame:
    """The documents of the mixture: all columns of `docs`, once for every pass that
    reads them, with mix_tokens, mix_weight (of the source), mix_pass (from 0) and
    mix_place; in the order of mix_place, every stretch holds the sources by weight.

    Null sources count as one source. Sources without a token are read once. Equal
    rows have equal places and are taken or left together. Columns named mix_* are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.startswith("mix_")])
    rows = docs.withColumns({
        "mix_source": F.concat(F.when(F.col(source).isNull(), "-").otherwise("+"), F.coalesce(F.col(source).cast("string"), F.lit(""))),
        "mix_row": F.xxhash64(*[c for c in ("doc_id", text) if c in docs.columns]), "mix_tokens": token_count(F.col(text))})
    plan = plan_sources(materialize(rows.select(F.col("mix_source").alias("source"), F.col("mix_tokens").alias("tokens"), F.col("mix_row").alias("row"))), target)
    plan = plan.select(F.col("source").alias("mix_source"), F.col("weight").alias("mix_weight"), F.col("whole").alias("mix_whole"), F.col("cut").alias("mix_cut"))
    last = F.when(_place(target, F.col("mix_whole"), F.col("mix_row")) < F.col("mix_cut"), 1).otherwise(0)
    # Few sources are sent to all tasks, so that no text is shuffled; many are joined by shuffling.
    mixed = rows.join(broadcast_if_small(materialize(plan)), "mix_source").withColumn("mix_passes", F.col("mix_whole") + last).where("mix_passes > 0") \
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("mix_passes") - 1)))
    place = (F.col("mix_pass") + _place(target, F.col("mix_pass"), F.col("mix_row"))) / (F.col("mix_whole") + F.col("mix_cut"))
    return mixed.withColumn("mix_place", place).select(*docs.columns, "mix_tokens", "mix_weight", "mix_pass", "mix_place")
