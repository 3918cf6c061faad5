"""Compact document fingerprints: one-permutation MinHash in plain column expressions.

Each shingle of five words is hashed once. The high bits of the hash choose a
bin, and every bin keeps its smallest hash. Bins that no shingle falls into
take the value of another bin, found by a probe order that depends on the bin
alone. The fingerprint keeps eight low bits of each bin; two fingerprints tell
how alike the shingle sets are, corrected for bits that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 256
BITS = 8

# An empty bin tries this many others one by one; after that, one choice is made among all filled bins.
PROBES = 16

_PER_LONG = 64 // BITS
_TOP = 56  # the bin is in the bits from here on
_REST = (1 << _TOP) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column) -> Column:
    """A hash for every run of five words of a text, in lower case; of fewer words, for the whole run."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")

    def hashes(h: Column) -> Column:
        runs = F.transform(F.slice(h, 1, F.greatest(F.size(h) - (SHINGLE_WORDS - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, SHINGLE_WORDS))))
        return F.when(F.size(h) >= SHINGLE_WORDS, runs).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), hashes)


def _bin_minima(hashes: Column) -> Column:
    """The low bits of the smallest hash of each bin, in order of bins; null for an empty bin."""
    # The largest value of each bin is added, so that every bin has a first value in the sorted list.
    ends = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda b: F.shiftleft(b.cast("long"), _TOP).bitwiseOR(F.lit(_REST)))
    bin_of = lambda x: F.shiftright(x, _TOP)
    firsts = _let(F.sort_array(F.concat(hashes, ends)), lambda s: F.filter(s, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(s, i - 1)))))
    return F.transform(firsts, lambda x: F.when(x.bitwiseAND(F.lit(_REST)) != _REST, x.bitwiseAND(F.lit((1 << BITS) - 1))))


def _densified(minima: Column) -> Column:
    """Fills empty bins from filled ones. Two texts that share the filled bins fill a bin alike."""

    def fill(m: Column, filled: Column) -> Column:
        probe = lambda j, t: F.get(m, F.pmod(F.xxhash64(j, F.lit(t)), F.lit(BINS)).cast("int"))
        choice = lambda j: F.array_min(F.transform(filled, lambda s: F.struct(F.xxhash64(j, s["bin"]).alias("order"), s["value"].alias("value"))))["value"]
        return F.transform(m, lambda x, j: F.coalesce(x, *(probe(j, t) for t in range(PROBES)), choice(j)))

    filled = lambda m: F.filter(F.transform(m, lambda x, j: F.struct(j.alias("bin"), x.alias("value"))), lambda s: s["value"].isNotNull())
    return _let(minima, lambda m: _let(filled(m), lambda f: fill(m, f)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as an array of longs; an empty array for a text that is null or has no words."""

    def pack(b: Column, w: Column) -> Column:
        packed = F.get(b, w * _PER_LONG)
        for k in range(1, _PER_LONG):
            packed = packed.bitwiseOR(F.shiftleft(F.get(b, w * _PER_LONG + k), k * BITS))
        return packed

    packed = lambda h: _let(_densified(_bin_minima(h)), lambda b: F.transform(F.sequence(F.lit(0), F.lit(BINS // _PER_LONG - 1)), lambda w: pack(b, w)))
    return _let(shingle_hashes(text), lambda h: F.when(F.size(h) > 0, packed(h)).otherwise(F.array().cast("array<bigint>")))


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal digits, two for each bin."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity, 0 to 1, of the texts of two fingerprints. Texts
    without words are like one another and unlike all others."""

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for shift in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    chance = 2.0 ** -BITS
    equal = 1 - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda n, x: n + x) / BINS
    return (F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double"))
            .otherwise(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """`rows` with next_<column>: the values of the row with the next lower key; after the lowest comes the highest.

    Rows are dealt into ranges of the key that hold about as many rows each. The
    highest row of a range is also sent to the range above it, whose last row it
    follows, so every range is handled by itself. Equal keys are ordered by a hash
    of the columns; null keys come last.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    ranges = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # All bounds are keys of the table; there are `ranges` of them at most.
    found = rows.agg(F.percentile_approx(order, [i / ranges for i in range(1, ranges)], 100 * ranges).alias("inner"), F.max(order).alias("last")).first()
    bounds = sorted({*(found["inner"] or []), *([found["last"]] if found["last"] is not None else [])})
    if not bounds:
        return rows.withColumns({f"next_{c}": F.col(c) for c in columns})
    limits = F.array(*map(F.lit, bounds))
    placed = rows.withColumn("_order", order).withColumn("_range", F.size(F.filter(limits, lambda b: b < F.col("_order"))))
    follows = F.when(F.get(limits, F.col("_range")) == F.col("_order"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    placed = placed.withColumn("_sent", F.explode(follows)).withColumn(
        "_range", F.when(F.col("_sent"), (F.col("_range") + 1) % len(bounds)).otherwise(F.col("_range")))
    window = Window.partitionBy("_range").orderBy("_sent", F.desc("_order"), F.xxhash64(*columns))
    return placed.withColumns({f"next_{c}": F.lead(c).over(window) for c in columns}).where("NOT _sent").drop("_order", "_range", "_sent")
