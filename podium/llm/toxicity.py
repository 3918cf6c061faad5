"""Toxicity scores learned from many weak voters.

Words, and patterns "a word that begins with ...", which stand almost only in
texts labelled toxic are dealt into several lexicons, each a voter. A
generative model estimates from the votes alone how often each voter fires on
toxic and on clean texts, and how far voters repeat one another. The labels it
infers train a linear classifier over the voters' hits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm import hashing
from podium.session import materialize

# A voter fires on a text when at least one in so many of its words is an entry.
WORDS_PER_HIT = 1000

# Whole words (0), and the first so many bytes of longer words.
FORMS = (0, 4, 5, 6, 7)
LEXICONS_PER_FORM = 2
VOTERS = len(FORMS) * LEXICONS_PER_FORM


@dataclass(frozen=True)
class ToxicityLimits:
    """`labelled_rows`: about so many labelled texts, picked by hash, are searched for
    words. An entry needs `least_toxic` toxic texts and the share `least_share` of its texts toxic."""

    labelled_rows: int = 20_000
    least_toxic: int = 6
    least_share: float = 0.85


def _forms(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(form, text, hash) of the words, in lower case and without marks at their ends, and of their beginnings."""
    plain = np.where((data >= 128) | np.isin(data | 32, np.arange(97, 123)), hashing.FOLDS["lower"][data], 32).astype(np.uint8)
    words = hashing.find_words(plain, bounds)
    for form in FORMS:
        keep = words.ends - words.starts > max(form, 1)
        starts, ends = words.starts[keep], words.ends[keep]
        yield form, words.text[keep], hashing.span_hashes(hashing._BYTE_VALUES[plain], starts, starts + form if form else ends)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and toxic texts that hold each form, per run of texts. Columns: text, toxic."""
    for batch in batches:
        toxic = np.array(batch.columns[1].to_pylist(), bool)
        for row, _, data, bounds in hashing.chunks(batch.columns[0]):
            for form, text, hashes in _forms(data, bounds):
                _, once = np.unique(hashing.mix(hashes + hashing.mix(text.astype(np.uint64))), return_index=True)
                found, at = np.unique(hashes[once], return_inverse=True)
                columns = [np.full(len(found), form), found.view(np.int64), np.bincount(at, minlength=len(found)),
                           np.bincount(at, toxic[row + text[once]], len(found)).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["form", "entry", "texts", "toxic_texts"])


def find_lexicons(labelled: DataFrame, limits: ToxicityLimits = ToxicityLimits()) -> dict[int, np.ndarray]:
    """Per form, the sorted hashes of its entries. `labelled`: text, toxic (0 or 1), of a bounded number of rows."""
    counts = labelled.where("toxic IS NOT NULL").select("text", F.col("toxic").cast("int")).mapInArrow(
        _counted, "form long, entry long, texts long, toxic_texts long")
    # Few enough to collect: every entry stands in several texts of a bounded sample.
    rows = (counts.groupBy("form", "entry").agg(F.sum("texts").alias("texts"), F.sum("toxic_texts").alias("toxic_texts"))
            .where((F.col("toxic_texts") >= limits.least_toxic) & (F.col("toxic_texts") >= limits.least_share * F.col("texts")))
            .select("form", "entry").toPandas())
    return {form: np.sort(rows["entry"][rows["form"] == form].to_numpy(np.int64).view(np.uint64)) for form in FORMS}


def _voted(lexicons: dict[int, np.ndarray], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    quick = {form: np.bincount((entries & np.uint64(0xFFFFF)).astype(np.int64), minlength=1 << 20) > 0 for form, entries in lexicons.items()}
    for batch in batches:
        for row, end, data, bounds in hashing.chunks(batch.columns[-1]):
            hits = []
            for form, text, hashes in _forms(data, bounds):
                if form == 0:
                    words = np.bincount(text, minlength=end - row)
                likely = quick[form][(hashes & np.uint64(0xFFFFF)).astype(np.int64)]
                text, hashes = text[likely], hashes[likely]
                found = np.isin(hashes, lexicons[form])
                for part in range(LEXICONS_PER_FORM):
                    mine = found & ((hashes >> np.uint64(40)) % np.uint64(LEXICONS_PER_FORM) == part)
                    hits.append(np.bincount(text[mine], minlength=end - row))
            rates = np.stack(hits, 1) * WORDS_PER_HIT / np.maximum(words, 1)[:, None]
            rates = pa.FixedSizeListArray.from_arrays(pa.array(rates.ravel()), VOTERS).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(c.slice(row, end - row) for c in batch.columns[:-1]), rates], [*batch.schema.names[:-1], "hits"])


def count_hits(docs: DataFrame, lexicons: dict[int, np.ndarray], text: str = "text") -> DataFrame:
    """The other columns of `docs` and `hits`: for each voter, its entries per WORDS_PER_HIT words of the text."""
    kept = [f for f in docs.schema if f.name not in (text, "hits")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "hits array<double>"])
    return docs.select(*[f"`{f.name}`" for f in kept], text).mapInArrow(partial(_voted, lexicons), schema)


def infer_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that each pattern of votes is of a toxic text.

    votes[i, j] tells whether voter j fired in pattern i, which `counts[i]` texts
    have. Rates are estimated by expectation-maximisation, starting from the texts
    on which any voter fires. All voters are somewhat alike within a label, as texts are
    toxic to different degrees. A voter that is more like another than most pairs are
    repeats it, and counts for less: of two equal voters each has half a vote.
    """
    chance = np.where(votes.any(1), 0.85, 0.01)
    pairs = ~np.eye(votes.shape[1], dtype=bool)
    for _ in range(rounds):
        rates, spread = [], np.zeros((votes.shape[1],) * 2)
        for belongs in (chance, 1 - chance):
            w = counts * belongs
            rate = (w @ votes + 0.5) / (w.sum() + 1)
            off = votes - rate
            spread += (off * w[:, None]).T @ off
            rates.append(rate)
        scale = np.sqrt(np.diag(spread)) + 1e-9
        alike = np.clip(spread / scale / scale[:, None], 0, 1)
        usual = min(np.median(alike[pairs]), 0.99)
        repeats = np.clip((alike - usual) / (1 - usual), 0, 1) ** 2
        weight = 1 / (1 + np.where(pairs, repeats, 0).sum(1))
        prior = np.clip(counts @ chance / counts.sum(), 1e-6, 0.5)
        toxic, clean = rates
        odds = np.log(prior / (1 - prior)) + votes @ (weight * np.log(toxic / clean)) + (1 - votes) @ (weight * np.log((1 - toxic) / (1 - clean)))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def _pattern() -> Column:
    return sum((F.when(F.col("hits")[i] >= 1, 1 << i).otherwise(0) for i in range(VOTERS)), F.lit(0))


def train_scorer(hits: DataFrame) -> Column:
    """A column expression over `hits` that gives the score, from 0 to 1.

    The label model sees every row of `hits`, as the counts of its at most 2 ^ VOTERS
    patterns of votes; the classifier is trained on one row per pattern and rate of hits, rounded on a log scale.
    """
    level = F.least(F.round(F.log1p(F.aggregate("hits", F.lit(0.0), lambda a, b: a + b))), F.lit(6.0))
    cells = (hits.select(_pattern().alias("pattern"), level.alias("level"))
             .groupBy("pattern", "level").count().toPandas())
    if not len(cells) or not cells["pattern"].any():
        return F.lit(0.0)
    totals = cells.groupby("pattern")["count"].sum()
    votes = (totals.index.to_numpy()[:, None] >> np.arange(VOTERS) & 1).astype(float)
    cells["chance"] = cells["pattern"].map(dict(zip(totals.index, infer_labels(votes, totals.to_numpy(float)))))
    rows = [([float(p >> i & 1) for i in range(VOTERS)] + [float(level)], label, float(n * c))
            for p, level, n, chance in cells.itertuples(index=False) for label, c in ((1.0, chance), (0.0, 1 - chance)) if n * c > 1e-6]
    names = [f"x{i}" for i in range(VOTERS + 1)]
    frame = hits.sparkSession.createDataFrame([(*x, label, weight) for x, label, weight in rows], ", ".join(f"{n} double" for n in [*names, "label", "weight"]))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(VectorAssembler(inputCols=names, outputCol="features").transform(frame.coalesce(1)))
    inputs = [F.when(F.col("hits")[i] >= 1, 1.0).otherwise(0.0) for i in range(VOTERS)] + [level]
    return 1 / (1 + F.exp(-sum((x * float(w) for x, w in zip(inputs, model.coefficients)), F.lit(float(model.intercept)))))


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """The rows of `docs` with a label, about `most` of them, picked by a hash of the key."""
    share = min(1.0, most / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(F.broadcast(picked), key)  # at most about `most` rows


def score_texts(docs: DataFrame, labelled: DataFrame, limits: ToxicityLimits = ToxicityLimits()) -> DataFrame:
    """The columns of `docs` but text, with `score` (0 to 1, higher: more likely toxic).

    `labelled` is a bounded number of rows of text and toxic. Null and empty texts have no
    hits and get the score of a text without any; without toxic labels every score is 0.
    """
    hits = materialize(count_hits(docs, find_lexicons(labelled, limits)))
    return hits.withColumn("score", train_scorer(hits)).drop("hits")
