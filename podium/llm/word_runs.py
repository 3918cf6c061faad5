"""Finds stretches of text that repeat a few words over and over, as crawlers' loops and broken exports do.

A run is a stretch of words of which each equals the one a period before it, and
which no neighbouring word extends. The suffix automaton of the words has a tree
of suffix links, in which the path from a prefix to the root holds all its
suffixes. Words are appended one by one. Each time, the new prefix's path is
recoloured with its end, as the access operation of a link-cut tree does, and the
colours it had tell where its suffixes ended last. A suffix that is at least as
long as the distance to its last end is a square, two equal neighbouring parts.
The squares that share a start and a period make up a run.

Texts are narrowed first to the words that can be in a run at all: each three
words of a run of four periods stand in it three times at least.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm import hashing

# A run holds its period this many times, and this many words, at least.
PERIODS, LEAST_WORDS = 4, 6

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _suffix_links(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """The states of the words' suffix automaton: suffix link and greatest length of each, and the state of each prefix."""
    link, length, edges, prefixes, last = [-1], [0], [{}], [], 0
    for word in words:
        state, at = len(length), last
        length.append(length[last] + 1)
        edges.append({})
        link.append(0)
        while at >= 0 and word not in edges[at]:
            edges[at][word] = state
            at = link[at]
        if at >= 0:
            target = edges[at][word]
            if length[target] != length[at] + 1:
                split = len(length)
                length.append(length[at] + 1)
                edges.append(edges[target].copy())
                link.append(link[target])
                link[target] = split
                while at >= 0 and edges[at].get(word) == target:
                    edges[at][word] = split
                    at = link[at]
                target = split
            link[state] = target
        prefixes.append(state)
        last = state
    return link, length, prefixes


def _heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The top state of the path that each state is on. A path goes on from a state to its child with the most states below."""
    order = np.argsort(length, kind="stable").tolist()
    below, heavy = [1] * len(link), [0] * len(link)
    for state in reversed(order[1:]):
        parent = link[state]
        below[parent] += below[state]
        if not heavy[parent] or below[state] > below[heavy[parent]]:
            heavy[parent] = state
    top = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def find_runs(words: Sequence[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of some words, given as numbers, by start and period.

    The period is the smallest. Takes time in proportion to n log² n at most, and about 400 bytes a word.
    """
    link, length, prefixes = _suffix_links(words)
    top = _heavy_paths(link, length)
    # The colours of each path, from its lowest states to its top: the greatest length that has the colour, and the colour.
    colours: dict[int, list[tuple[int, int]]] = {}
    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        below = -1
        while state > 0:
            path, reach = colours.setdefault(top[state], []), length[state]
            highest, lowest = path[-1][1] if path else -1, 0
            while path and lowest < reach:
                lowest, colour = path[-1]
                # A colour that goes on from the path below has been seen with its longest suffix.
                if colour != below:
                    suffix, period = min(lowest, reach), end - colour
                    if suffix >= period and suffix + period >= max(LEAST_WORDS, PERIODS * period):
                        found[colour - suffix + 1, period] = end
                if lowest <= reach:
                    path.pop()
            path.append((reach, end))
            below, state = highest, link[top[state]]
    return [(start, end - start + 1, period) for (start, period), end in sorted(found.items())]


def _possible(text: np.ndarray, first: np.ndarray, windows: np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in a window of three words that its text holds three times or more."""
    keys = hashing.mix(windows + hashing.mix(text[first].astype(np.uint64)))
    _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    often = first[count[at] >= PERIODS - 1]
    return (np.bincount(often, minlength=n + 1) - np.bincount(often + 3, minlength=n + 1))[:n].cumsum() > 0


def _runs_of_texts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, dict[int, list[tuple[int, int, int]]]]:
    """Number of words of each text, and the runs of those texts that have any."""
    words = hashing.find_words(data, bounds)
    hashes, counts = words.hashes(), words.counts()
    first, windows = words.windows(hashes, 3)
    possible = _possible(words.text, first, windows, len(hashes))
    begins = np.cumsum(counts) - counts
    new = np.append(True, (words.text[1:] != words.text[:-1]) | (possible[1:] != possible[:-1]))[: len(hashes)]
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(hashes))
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for start, end in zip(starts.tolist(), ends.tolist()):
        if possible[start] and end - start >= LEAST_WORDS:
            found = find_runs(np.unique(hashes[start:end], return_inverse=True)[1].tolist())
            if found:
                text = int(words.text[start])
                offset = start - int(begins[text])
                runs.setdefault(text, []).extend((offset + at, length, period) for at, length, period in found)
    return counts, runs


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period: start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(kept))


def _batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in hashing.chunks(batch.columns[1]):
            counts, runs = _runs_of_texts(data, bounds)
            texts = (data[a:b].tobytes().split() for a, b in zip(bounds[:-1], bounds[1:]))
            collapsed = [_collapsed(words, runs[i]) if i in runs else b" ".join(words) for i, words in enumerate(texts)]
            rows = [[dict(zip(("start", "length", "period"), run)) for run in runs.get(i, [])] for i in range(end - row)]
            yield pa.RecordBatch.from_arrays(
                [batch.columns[0].slice(row, end - row), pa.array(counts, pa.int64()), pa.array(rows, pa.list_(_RUN)),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_words, `runs`, and `collapsed`, the text with each run cut to its first period.

    A run has `start` (the number of its first word, from 0), `length` and `period` in words;
    the period is its smallest, and the run holds it four times at least and has six words or more. Runs are in
    order of start and period. Words are parted by spaces, tabs and line breaks, and by one space in `collapsed`.
    Texts that are null or hold no word have no runs and an empty `collapsed`. Repeated rows
    are treated each by itself, and further columns of `docs` are left out.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _batches, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
