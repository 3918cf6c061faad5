"""Language identification with high-dimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the
product of their vectors, permuted by position; a text is the sum over its
runs, a language the sum over its texts. A text gets the language whose
vector makes the smallest angle with its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
DIMENSIONS = 512

# Letters share this many vectors; the letters of one alphabet mostly have vectors of their own.
LETTERS = 101
# Texts are profiled together up to so many texts, characters, and kinds of runs at a time.
GROUP_TEXTS, GROUP_CHARS, GROUP_RUNS = 256, 1 << 18, 8192


@lru_cache(1)
def _tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """The number of every code point (0: no letter), and letter vectors for the three places of a run."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    numbers = np.where(letters, 1 + np.arange(0x110000) % LETTERS, 0).astype(np.int32)
    vectors = np.random.Generator(np.random.PCG64(7)).choice(np.array([-1, 1], np.float32), (LETTERS + 1, DIMENSIONS))
    return numbers, [np.roll(vectors, shift, 1) for shift in (2, 1, 0)]


def _groups(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    first, group, size = 0, [], 0
    for row, text in enumerate(texts):
        group.append((text or "").lower())
        size += len(group[-1])
        if len(group) == GROUP_TEXTS or size >= GROUP_CHARS:
            yield first, group
            first, group, size = row + 1, [], 0
    if group:
        yield first, group


def profile(texts: list[str], owners: np.ndarray, count: int) -> np.ndarray:
    """The vectors of `count` owners; owners[i] is that of texts[i], which are in lower case."""
    numbers, places = _tables()
    codes = numbers[np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)]
    text = np.repeat(np.arange(len(texts) + 1), [*(len(t) + 1 for t in texts), 1])
    opens = np.append(True, text[1:] != text[:-1])
    kept = (codes > 0) | opens | np.append(True, codes[:-1] > 0)  # gaps count as one space
    codes, text, opens = codes[kept], text[kept], opens[kept]
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    whole = ((b > 0) | (a > 0) & (c > 0)) & ~opens[1:-1]
    runs = ((a * (LETTERS + 1) + b) * (LETTERS + 1) + c)[whole]
    present = np.zeros((LETTERS + 1) ** 3, bool)
    present[runs] = True
    kinds = np.flatnonzero(present)
    column = np.zeros(len(present), np.int32)
    column[kinds] = np.arange(len(kinds))
    owner, column = owners[text[:-2][whole]], column[runs]
    out = np.zeros((count, DIMENSIONS), np.float32)
    for start in range(0, len(kinds), GROUP_RUNS):
        part = kinds[start: start + GROUP_RUNS]
        here = (column >= start) & (column < start + GROUP_RUNS) if len(kinds) > GROUP_RUNS else slice(None)
        times = np.bincount(owner[here] * len(part) + column[here] - start, minlength=count * len(part)).reshape(count, len(part))
        first, rest = np.divmod(part, (LETTERS + 1) ** 2)
        second, third = np.divmod(rest, LETTERS + 1)
        out += times.astype(np.float32) @ (places[0][first] * places[1][second] * places[2][third])
    return out


def _bundled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
    for batch in batches:
        texts, languages = (column.to_pylist() for column in batch.columns)
        for first, group in _groups(texts):
            names, owners = np.unique(languages[first: first + len(group)], return_inverse=True)
            for name, vector in zip(names, profile(group, owners, len(names))):
                sums[str(name)] += vector
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                     ["lang", "vector"])


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """One unit vector per language, from all rows of `labelled` (text, lang) that have both.

    Partitions send one vector per language, so what reaches the driver grows with
    the number of languages only.
    """
    texts = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").cast("string"))
    parts = texts.mapInArrow(_bundled, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("sum"))
    found: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
    for row in sums.collect():
        found[row["lang"]][row["pos"]] = row["sum"]
    return {lang: vector / np.linalg.norm(vector) for lang, vector in sorted(found.items()) if vector.any()}


def _identified(profiles: dict[str, np.ndarray], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = np.array([*profiles, UNDETERMINED], object)
    languages = np.array(list(profiles.values()), np.float32).reshape(-1, DIMENSIONS)
    for batch in batches:
        found, scores = [], []
        for _, group in _groups(batch.columns[-1].to_pylist()):
            vectors = profile(group, np.arange(len(group)), len(group))
            lengths = np.linalg.norm(vectors, axis=1)
            near = np.c_[vectors @ languages.T / np.maximum(lengths, 1e-9)[:, None], np.full(len(group), -2.0)]
            best = np.where([any(map(str.isalpha, t)) for t in group], near.argmax(1), len(profiles))
            found.extend(names[best])
            scores.extend(np.clip(near[np.arange(len(group)), best], 0, 1))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                         [*batch.schema.names[:-1], "lang_pred", "score"])


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """The other columns of `docs` with lang_pred and score, the cosine to the
    language's profile (0 to 1). Texts that are null or hold no letter are `und`
    with score 0, as are all where there is no profile; of equally near languages
    the first by name is taken."""
    kept = [f for f in docs.schema if f.name not in (text, "lang_pred", "score")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "lang_pred string, score double"])
    return docs.select(*[f"`{f.name}`" for f in kept], text).mapInArrow(partial(_identified, profiles), schema)


def fold(key: Column, folds: int) -> Column:
    """The fold of a row, from the checksum of its key as text (null: as an empty text)."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds))
