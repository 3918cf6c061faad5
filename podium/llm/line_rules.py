"""Quality rules for web documents: counts within a text, and lines that many documents of a host share.

Lines are normalised (case, digits, spacing) and hashed; a line that stands in
too many different texts of one host is boilerplate. Near copies of a page share
most lines too, so one of them keeps these lines. A document is rejected
when it has too few words, repeats itself, or is left with too little text
once boilerplate lines are taken out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm import hashing
from podium.session import materialize

SYMBOLS = "#*$%&|<>"

_NEWLINE = 10
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True

COUNTS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long"}
LINES = {"line_hashes": "array<long>", "line_words": "array<int>", "line_times": "array<int>"}


@dataclass(frozen=True)
class LineLimits:
    """When a line is boilerplate, and when a document has too little of its own.

    A line is boilerplate on a host when at least `min_texts` different texts of
    the host hold it. Lines of fewer than `long_words` words recur by chance, and must
    also be in at least `host_share` of the host's texts. A document is depleted when
    boilerplate lines hold more than `lost_share` of its words, or more than `large_share`
    and fewer than `min_words` are left.

    A text with more than `large_share` in such lines may be a copy of a page, and not a
    text of its own in the frame of its site. A line that is mostly in copies stays in one.
    """

    min_texts: int = 20
    long_words: int = 8
    host_share: float = 0.005
    lost_share: float = 0.8
    large_share: float = 0.5
    min_words: int = 50
    repeat_percent: int = 50


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[ends] - total[starts]


def _measure(data: np.ndarray, bounds: np.ndarray) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """Counts per text, and the text, hash, word count and number of times of every different line."""
    words = hashing.find_words(data, bounds)
    texts = len(bounds) - 1
    exact = words.hashes()
    first, windows = words.windows(exact, 3)
    again, _ = hashing.repeated(windows, words.text[first])
    marked = np.zeros(len(exact), bool)
    for k in range(3):
        marked[first[again] + k] = True

    breaks = np.flatnonzero(data == _NEWLINE)
    line_starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    line_text = np.searchsorted(bounds, line_starts, "right") - 1
    # A break at the very end of a text opens an empty last line, which has no words and may be left out.
    inside = line_text < texts
    line_starts, line_text = line_starts[inside], line_text[inside]
    nexts = np.append(line_starts[1:], len(data))
    ends = nexts - ((nexts > line_starts) & (data[np.maximum(nexts, 1) - 1] == _NEWLINE) if len(data) else 0)
    word_from, word_to = np.searchsorted(words.starts, line_starts), np.searchsorted(words.starts, ends)
    filled = word_to > word_from
    line_starts, ends, line_text, word_from, word_to = (x[filled] for x in (line_starts, ends, line_text, word_from, word_to))
    _, earlier = hashing.repeated(hashing.span_hashes(hashing._BYTE_VALUES[data], line_starts, ends), line_text)

    count = lambda owners, flags=None: np.bincount(owners, weights=flags, minlength=texts).astype(np.int64)
    characters = (data & 0xC0) != 0x80
    counts = {
        "n_words": count(words.text),
        "word_chars": count(words.text, _sums(characters, words.starts, words.ends)),
        "n_symbols": _sums(_IS_SYMBOL[data], bounds[:-1], bounds[1:]),
        "n_dup_lines": count(line_text, earlier),
        "n_repeat_words": count(words.text, marked),
    }
    line, size = hashing.span_hashes(words.hashes("lower_digits"), word_from, word_to), word_to - word_from
    order = np.lexsort((line, line_text))
    line_text, line, size = line_text[order], line[order], size[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (line_text[1:] != line_text[:-1])
    at = np.flatnonzero(new)
    return counts, [line_text[at], line[at], size[at], np.diff(np.append(at, len(line)))]


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *kept, text = batch.columns
        for row, end, data, bounds in hashing.chunks(text):
            counts, (owner, line, *sizes) = _measure(data, bounds)
            at = pa.array(np.searchsorted(owner, np.arange(end - row + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (line.view(np.int64), *(x.astype(np.int32) for x in sizes))]
            yield pa.RecordBatch.from_arrays([c.slice(row, end - row) for c in kept] + [pa.array(x) for x in counts.values()] + lists,
                                             batch.schema.names[:-1] + [*COUNTS, *LINES])


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of `docs` with the counts of each text and, per different line
    with a word, its normalised hash, word count and number of times. A null text counts as empty."""
    kept = [f for f in docs.schema if f.name != text]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{k} {v}" for k, v in (COUNTS | LINES).items()])
    return docs.select(*[f"`{f.name}`" for f in kept], text).mapInArrow(_measured, schema)


def _base_failed(limits: LineLimits) -> Column:
    return (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.repeat_percent * F.col("n_words"))


def boilerplate_lines(texts: DataFrame, lines: DataFrame, limits: LineLimits) -> DataFrame:
    """(host, line) of the lines above the limits. `texts` has one row per host and
    different text, `lines` one per different line of each; copies of a page thus
    don't make its lines boilerplate."""
    hosts = texts.groupBy("host").agg((F.count("*") * limits.host_share).alias("least"))
    often = lines.groupBy("host", "line").agg(F.count("*").alias("n_texts"), F.max("length").alias("length")).where(F.col("n_texts") >= limits.min_texts)
    return often.join(hosts, "host").where((F.col("length") >= limits.long_words) | (F.col("n_texts") >= F.col("least"))).select("host", "line")


def lost_lines(texts: DataFrame, limits: LineLimits) -> DataFrame:
    """Per host and text with boilerplate: its boilerplate lines and their words.

    A line that is mostly in texts which are boilerplate for the most part stays in the
    one of them with the most of it. A group of near copies thus has a member that keeps all its lines,
    unless a text with more of them does. Texts that are rejected anyway keep none.
    """
    lines = texts.withColumn("base_failed", _base_failed(limits)).select("host", "text_key", "n_words", "base_failed", F.explode(F.arrays_zip(*LINES)).alias("x")) \
        .select("host", "text_key", "n_words", "base_failed", F.col("x.line_hashes").alias("line"), F.col("x.line_words").alias("length"), (F.col("x.line_words") * F.col("x.line_times")).alias("words"))
    shared = materialize(lines.join(boilerplate_lines(texts, lines, limits), ["host", "line"]).groupBy("host", "text_key").agg(
        F.first("n_words").alias("n_words"), F.first("base_failed").alias("base_failed"), F.sum("words").alias("shared_words"),
        F.collect_list(F.struct("line", "words")).alias("shared")))
    copied = F.col("shared_words") > limits.large_share * F.col("n_words")
    top = F.max(F.when(F.col("copied") & ~F.col("base_failed"), F.struct("shared_words", "text_key", "x.words")))
    keepers = (shared.select("host", "text_key", "shared_words", "base_failed", copied.alias("copied"), F.explode("shared").alias("x"))
               .groupBy("host", F.col("x.line").alias("line")).agg(top.alias("top"), F.avg(F.col("copied").cast("int")).alias("copies"))
               .where("top IS NOT NULL AND copies > 0.5")
               .groupBy("host", F.col("top.text_key").alias("text_key")).agg(F.sum("top.words").alias("own_words"), F.collect_list("line").alias("own")))
    gone = F.when(F.col("own").isNull(), F.col("shared.line")).otherwise(F.array_except("shared.line", "own"))
    return shared.join(keepers, ["host", "text_key"], "left").select(
        "host", "text_key", (F.col("shared_words") - F.coalesce("own_words", F.lit(0))).alias("boilerplate_words"), gone.alias("boilerplate"))


def judge_documents(docs: DataFrame, limits: LineLimits = LineLimits(), host: str = "source") -> DataFrame:
    """Per row of `docs`: doc_id, the counts, base_failed, boilerplate_words, the
    hashes of its boilerplate lines, and `kept`.

    Rows with equal host and text get equal verdicts, also where doc_id is null or
    repeated. A null host counts as one host of its own; a null or empty text has no
    words and is rejected; an empty table gives an empty result.
    """
    measured = materialize(measure_texts(docs.select(
        "doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), "text")))
    texts = measured.groupBy("host", "text_key").agg(*[F.first(c).alias(c) for c in ("n_words", "n_repeat_words", *LINES)])
    lost, left = F.col("boilerplate_words"), F.col("n_words") - F.col("boilerplate_words")
    depleted = (lost > limits.lost_share * F.col("n_words")) | ((lost > limits.large_share * F.col("n_words")) & (left < limits.min_words))
    return (measured.drop(*LINES).join(lost_lines(texts, limits), ["host", "text_key"], "left")
            .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
            .withColumn("base_failed", _base_failed(limits))
            .withColumn("kept", ~F.col("base_failed") & ~depleted))


def _without_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the lines whose hashes are in the last column out of the texts in the column before it."""
    for batch in batches:
        *kept, text, drop = batch.columns
        texts = text.to_pylist()
        for row, wanted in enumerate(drop.to_pylist()):
            if wanted:
                lines = texts[row].split("\n")
                ends = np.cumsum([0, *(len(x.encode()) for x in lines)])
                words = hashing.find_words(np.frombuffer("".join(lines).encode(), np.uint8), ends)
                bounds = np.searchsorted(words.text, np.arange(len(lines) + 1))
                found = hashing.span_hashes(words.hashes("lower_digits"), bounds[:-1], bounds[1:]).view(np.int64)
                gone = np.isin(found, wanted) & (bounds[1:] > bounds[:-1])
                texts[row] = "\n".join(x for x, out in zip(lines, gone) if not out)
        yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, text.type)], batch.schema.names[:-1])


def clean_documents(docs: DataFrame, limits: LineLimits = LineLimits(), host: str = "source") -> DataFrame:
    """The documents that pass the rules, their boilerplate lines taken out.

    All columns of `docs` stay; n_chars, if there is one, is set to the new length.
    """
    verdicts = judge_documents(docs, limits, host).where("kept").groupBy("host", "text_key").agg(F.first("boilerplate").alias("boilerplate"))
    keyed = docs.withColumns({"_line_host": F.coalesce(F.col(host).cast("string"), F.lit("")), "_text_digest": F.md5(F.coalesce("text", F.lit("")))})
    kept = keyed.join(verdicts, (keyed["_line_host"] == verdicts["host"]) & (keyed["_text_digest"] == verdicts["text_key"])) \
        .select(*[docs[c] for c in docs.columns if c != "text"], docs["text"], verdicts["boilerplate"])
    clean = kept.mapInArrow(_without_lines, kept.drop(verdicts["boilerplate"]).schema).select(*docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
