"""Vectorised hashing of the words, lines and word windows of a batch of texts.

A whole Arrow batch is handled as one byte array: words are found by their
edges and hashed through prefix sums, so no Python code runs per word. Equal
byte sequences have equal 64-bit hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are hashed in pieces of about this many bytes, which bounds memory.
CHUNK_BYTES = 2 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_KEEP = np.arange(256, dtype=np.uint8)
_LOWER = _KEEP.copy()
_LOWER[65:91] += 32
_LOWER_DIGITS = _LOWER.copy()
_LOWER_DIGITS[48:58] = 48
FOLDS = {"exact": _KEEP, "lower": _LOWER, "lower_digits": _LOWER_DIGITS}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = [_powers(_STEP, CHUNK_BYTES + 1), _powers(_STEP_INVERSE, CHUNK_BYTES + 1)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span values[start:end] of a uint64 array."""
    n = len(values)
    up, down = (p if n < len(p) else _powers(b, n + 1) for p, b in zip(_POWERS, (_STEP, _STEP_INVERSE)))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts, in order: byte spans in `data`, and the text each belongs to."""

    data: np.ndarray
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def hashes(self, fold: str = "exact") -> np.ndarray:
        """Word hashes; `fold` "lower" ignores the case of A-Z, "lower_digits" also which digit stands where."""
        return span_hashes(_BYTE_VALUES[FOLDS[fold][self.data]], self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=len(self.bounds) - 1)

    def windows(self, hashes: np.ndarray, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every window of `size` words within one text.
        With `short`, a text of fewer words gives its whole sequence as one window."""
        n = len(hashes)
        first = np.flatnonzero(self.text[: max(0, n - size + 1)] == self.text[size - 1:]) if n >= size else np.empty(0, np.int64)
        last = first + size
        if short:
            counts = self.counts()
            few = (counts > 0) & (counts < size)
            begin = (np.cumsum(counts) - counts)[few]
            first, last = np.concatenate([first, begin]), np.concatenate([last, begin + counts[few]])
        return first, span_hashes(hashes, first, last)


def _text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of its texts (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), bounds


def chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) of runs of texts of about CHUNK_BYTES; a longer text is one run."""
    data, bounds = _text_buffers(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        yield row, end, data[bounds[row]: bounds[end]], bounds[row: end + 1] - bounds[row]
        row = end


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, bounds, starts, np.flatnonzero(ends) + 1, np.searchsorted(bounds, starts, "right") - 1)


def repeated(keys: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (group, key) pair: whether it occurs more than once, and whether it occurred earlier."""
    joint = mix(keys + mix(groups.astype(np.uint64)))
    order = np.argsort(joint, kind="stable")
    same = np.zeros(len(joint) + 1, bool)
    same[1:-1] = joint[order][1:] == joint[order][:-1]
    again, earlier = np.empty(len(joint), bool), np.empty(len(joint), bool)
    again[order], earlier[order] = same[:-1] | same[1:], same[:-1]
    return again, earlier
