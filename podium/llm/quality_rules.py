"""Quality scores from a sparse ensemble of readable rules.

Shallow trees are grown on statistics of labelled texts. Every path from a
root becomes a rule, a conjunction of comparisons; a logistic regression with
a lasso penalty keeps the few rules that matter. The result is one column
expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm import hashing

STATISTICS = ["words", "word_length", "upper_share", "digit_share", "symbol_share", "exclamation_share", "space_share", "stop_share",
              "distinct_share", "repeated_share", "stutter_share", "short_share", "long_share", "words_per_line", "bar_share"]


@dataclass(frozen=True)
class EnsembleSettings:
    trees: int = 24
    depth: int = 3
    lasso: float = 0.001


def _statistics(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    words = hashing.find_words(data, bounds)
    texts = len(bounds) - 1
    counts = words.counts()
    exact = words.hashes("lower")
    first, windows = words.windows(exact, 3)
    again, _ = hashing.repeated(windows, words.text[first])
    _, seen = hashing.repeated(exact, words.text)
    stutter = np.append(False, (exact[1:] == exact[:-1]) & (words.text[1:] == words.text[:-1])) if len(exact) else np.empty(0, bool)
    length = words.ends - words.starts
    per_text = lambda owners, flags=None: np.bincount(owners, flags, texts)

    def bytes_in(wanted: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(wanted[data])])
        return total[bounds[1:]] - total[bounds[:-1]]

    kind = lambda chars: np.isin(np.arange(256), list(chars.encode()))
    upper, lower = kind("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), kind("abcdefghijklmnopqrstuvwxyz")
    size, letters = np.maximum(np.diff(bounds), 1), bytes_in(upper | lower)
    n, w = np.maximum(counts, 1), np.maximum(per_text(words.text[first]), 1)
    return [np.minimum(counts, 100_000), per_text(words.text, length) / n, bytes_in(upper) / np.maximum(letters, 1), bytes_in(kind("0123456789")) / size,
            bytes_in(kind("#*$%&<>{}[]\\^~=+_@")) / size, bytes_in(kind("!?")) / size, bytes_in(kind(" \t\r\n")) / size, bytes_in(kind(".")) / n,
            1 - per_text(words.text, seen) / n, per_text(words.text[first], again) / w, per_text(words.text, stutter) / n,
            per_text(words.text, length <= 3) / n, per_text(words.text, length >= 15) / n, counts / (1 + bytes_in(kind("\n"))), bytes_in(kind("|")) / n]


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in hashing.chunks(batch.columns[-1]):
            yield pa.RecordBatch.from_arrays([*(c.slice(row, end - row) for c in batch.columns[:-1]), *(pa.array(x, pa.float64()) for x in _statistics(data, bounds))],
                                             [*batch.schema.names[:-1], *STATISTICS])


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of `docs` and the STATISTICS of the text, which are 0 for a null or empty one.
    Columns of `docs` named like a statistic are replaced."""
    kept = [f for f in docs.schema if f.name not in (text, *STATISTICS)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{name} double" for name in STATISTICS)])
    return docs.select(*[f"`{f.name}`" for f in kept], text).mapInArrow(_measured, schema)


def tree_rules(description: str) -> list[str]:
    """The path to every inner node and leaf of the trees that a tree model prints, as SQL conditions."""
    rules, path = [], []
    for line in description.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if m:
            while path and path[-1][0] >= len(m[1]):
                path.pop()
            path.append((len(m[1]), f"{STATISTICS[int(m[2])]} {m[3]} {float(m[4])!r}D"))
            rules.append(" AND ".join(dict.fromkeys(condition for _, condition in path)))
        elif line.lstrip().startswith("Tree "):
            path = []
    return list(dict.fromkeys(rules))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; `score` is the logistic function of the intercept and the weights of the rules that hold."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        total = sum((F.when(F.expr(rule), weight).otherwise(0.0) for rule, weight in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_ensemble(measured: DataFrame, label: str = "label", settings: EnsembleSettings = EnsembleSettings()) -> RuleEnsemble:
    """Fits rules on all rows of `measured` (STATISTICS and a label of 0 or 1). Rows without a label
    are left out; with no rows, or one label only, the score is constant."""
    rows = measured.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), *STATISTICS).cache()
    shares = rows.agg(F.count("*").alias("n"), F.sum("label").alias("ones")).first()
    if not shares["ones"] or shares["ones"] == shares["n"]:
        rows.unpersist()
        return RuleEnsemble(5.0 if shares["ones"] else -5.0 if shares["n"] else 0.0, {})
    forest = RandomForestClassifier(numTrees=settings.trees, maxDepth=settings.depth, featureSubsetStrategy="0.5", seed=1)
    trees = forest.fit(VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows))
    rules = tree_rules(trees.toDebugString)
    held = rows.select("label", *[F.expr(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    lasso = LogisticRegression(regParam=settings.lasso, elasticNetParam=1.0, standardization=False, maxIter=60)
    model = lasso.fit(VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features"))
    rows.unpersist()
    return RuleEnsemble(float(model.intercept), {rule: float(w) for rule, w in zip(rules, model.coefficients) if abs(w) > 1e-6})
