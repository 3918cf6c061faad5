"""Finds hard negatives for contrastive training: rows of another label that are close to an anchor, yet not as close as its positives.

Anchors are compared with all rows, block by block, by Fagin's threshold algorithm.
A block holds a list of its rows for each dimension, sorted by the component there.
For an anchor, the lists are read from the end that its component's sign favours. Rows
are scored when they turn up first. A row that has not turned up can score no more than
one made of the components read last. Once that bound is strictly below the last score
wanted, so that not even a tie is missed, the rest of the block is left unread.

The first pass finds each anchor's positives. Their scores set the windows in which the
second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import materialize

# Rows and anchors are compared in groups of about so many of each.
BLOCK_ROWS = 8192

# How far the lists are read first, and how much farther each time.
FIRST_DEPTH, DEEPER = 128, 8


@dataclass(frozen=True)
class MiningLimits:
    """Positives per anchor, negatives per positive, the least and the greatest score of a negative in percent of
    the positive's, and the number that components are multiplied by before they are rounded down to integers."""

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256


def _matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(1, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


class SortedLists:
    """The rows of a block, and for each dimension a list of them by their component there."""

    def __init__(self, rows: pa.Table, scale: int, width: int) -> None:
        vectors = _matrix(rows["vector"], scale)
        self.vectors = np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        order = np.argsort(self.vectors.T, axis=1)
        self.sorted = np.take_along_axis(self.vectors.T, order, 1)
        # Where in each list a row stands.
        self.places = np.argsort(order, axis=1).astype(np.min_scalar_type(len(self.ids)))

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """(rows, scores, bound): rows as they turn up in the lists, until all have, and the most that the others can score."""
        end, down, depth = len(self.ids) - 1, anchor > 0, 0
        # How far the lists are read when a row turns up: large components come first where the anchor's is above 0, small ones elsewhere.
        turns = np.minimum(end - self.places[down].max(0, initial=0).astype(int), self.places[~down].min(0, initial=end))
        while depth <= turns.max():
            reach = max(FIRST_DEPTH, DEEPER * depth)
            rows, last = np.flatnonzero((turns >= depth) & (turns < reach)), min(reach - 1, end)
            bound = self.sorted[down, end - last] @ anchor[down] + self.sorted[~down, last] @ anchor[~down]
            yield rows, np.einsum("ij,j->i", self.vectors[rows], anchor), bound
            depth = reach


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """The places of the highest scores, of equal ones those of the smallest ids."""
    places = np.arange(len(ids))
    if len(ids) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def search(block: SortedLists, anchor: np.ndarray, count: int, wanted: np.ndarray, windows: list[tuple[float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(ids, scores) of the `count` best rows in each window (least and greatest score), among the rows that are `wanted`."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(windows)
    for rows, scores, bound in block.read(anchor):
        rows, scores = rows[wanted[rows]], scores[wanted[rows]]
        done = True
        for i, (least, most) in enumerate(windows):
            inside = (scores >= least) & (scores <= most)
            ids, found = np.append(best[i][0], block.ids[rows[inside]]), np.append(best[i][1], scores[inside])
            places = _best(ids, found, count)
            best[i] = ids[places], found[places]
            done &= bound < (best[i][1][-1] if len(places) == count else least)
        if done:
            break
    return best


def _find_positives(limits: MiningLimits) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            vectors = _matrix(anchors["vector"], limits.scale)
            block = SortedLists(rows, limits.scale, vectors.shape[1])
            vectors = np.pad(vectors, ((0, 0), (0, block.vectors.shape[1] - vectors.shape[1])))
            for anchor_id, label, anchor in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), vectors):
                wanted = (block.labels == label) & (block.ids != anchor_id)
                (ids, scores), = search(block, anchor, limits.positives, wanted, [(-np.inf, np.inf)])
                found.extend((anchor_id, i, s) for i, s in zip(ids.tolist(), scores.tolist()))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])
    return find


def _find_negatives(limits: MiningLimits) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            vectors = _matrix(anchors["vector"], limits.scale)
            block = SortedLists(rows, limits.scale, vectors.shape[1])
            vectors = np.pad(vectors, ((0, 0), (0, block.vectors.shape[1] - vectors.shape[1])))
            for anchor_id, label, positives, anchor in zip(*(anchors[c].to_pylist() for c in ("vec_id", "label", "positives")), vectors):
                # Whole scores from the least percentage, rounded up, to the greatest, rounded down.
                windows = [(-(-limits.least_percent * p["score"] // 100), limits.most_percent * p["score"] // 100) for p in positives]
                for p, (ids, scores) in zip(positives, search(block, anchor, limits.negatives, block.labels != label, windows)):
                    found.extend((anchor_id, p["id"], p["score"], i, s) for i, s in zip(ids.tolist(), scores.tolist()))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return find


def _table(rows: list[tuple[int, ...]], names: list[str]) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(names), names=names)


def _first(found: DataFrame, keys: list[str], score: str, id_: str, count: int) -> DataFrame:
    """The `count` best rows of each group, and their `rank`."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), id_))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def mine_negatives(vectors: DataFrame, is_anchor: Column, limits: MiningLimits = MiningLimits()) -> DataFrame:
    """Per anchor and positive, up to `limits.negatives` rows: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    `vectors` has vec_id, label and embedding; `is_anchor` says of which rows to take anchors. A score is the inner product of two
    vectors in whole numbers, in 64 bits. An anchor's positives are the rows of its label that score highest with it, its
    negatives for a positive those of other labels with scores in the window that the positive's sets. Of equal scores, smaller ids come
    first. An anchor without positives, or a positive without negatives, gives no row; so does a positive of a score below 0.

    Rows without vec_id, label or embedding, and those with a component that is null or not finite, take no part. Shorter
    vectors count as ending in zeros. A row that is there repeatedly is ranked each time, but is an anchor once and no partner
    of itself. Further columns of `vectors` are left out.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), is_anchor.alias("anchor"))
    rows = materialize(rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    anchors = materialize(rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("of")).select("vec_id", "of.label", "of.vector"))
    groups = lambda table: max(1, -(-table.count() // BLOCK_ROWS))
    blocks, parts = groups(rows), groups(anchors)
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    placed = rows.drop("anchor").withColumn("block", own(blocks)).withColumn("part", every(parts)).groupBy("block", "part")
    compare = lambda anchors, find, schema: placed.cogroup(
        anchors.withColumn("part", own(parts)).withColumn("block", every(blocks)).groupBy("block", "part")).applyInArrow(find, schema)

    positives = compare(anchors, _find_positives(limits), "anchor_id long, positive_id long, positive_score long")
    positives = _first(positives, ["anchor_id"], "positive_score", "positive_id", limits.positives)
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    negatives = compare(materialize(anchors.join(windows, "vec_id")), _find_negatives(limits),
                        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", limits.negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
