"""Finds credentials in texts and tells widely copied examples from ones a single owner holds.

Every candidate is found by pattern and hashed. The hashes are counted over
the whole corpus by distinct owner: a value that many owners hold is an
example from a manual or a template, one that few hold looks live.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import materialize

# Kind, pattern, group holding the value, least characters of that group; kinds in this order.
BASE_KINDS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
# Long runs that hold digits and letters of both cases: taken only where few owners hold the value.
OPAQUE = re.compile(r"\b\w[\w+/=-]{19,}", re.A)
HAS_DIGIT, HAS_UPPER, HAS_LOWER = (re.compile(x).search for x in ("[0-9]", "[A-Z]", "[a-z]"))

PLACEHOLDER = "<secret>"

SPANS = "array<struct<kind:string,start:int,end:int,value:binary>>"


@dataclass(frozen=True)
class OwnerLimits:
    """A value that at least `example_owners` owners hold, in at least
    `example_repositories` repositories, is a copied example."""

    example_owners: int = 5
    example_repositories: int = 10


def find_spans(text: str) -> list[tuple[str, int, int, bytes]]:
    """(kind, start, end, hash of the value) of every candidate, by start and then kind."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(BASE_KINDS):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, kind, m.end(), m[group]))
    found.sort()
    starts = [start for start, *_ in found]
    reach = [0, *accumulate((end for _, _, _, end, _ in found), max)]  # the furthest end of the spans so far
    for m in OPAQUE.finditer(text) if HAS_DIGIT(text) else ():
        if HAS_DIGIT(m[0]) and HAS_UPPER(m[0]) and HAS_LOWER(m[0]) and reach[bisect_left(starts, m.end())] <= m.start():
            found.append((m.start(), len(BASE_KINDS), "opaque", m.end(), m[0]))
    return [(kind, start, end, blake2b(value.encode(), digest_size=16).digest()) for start, _, kind, end, value in sorted(found)]


def _scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.binary())]))
    names = [f.name for f in kind.value_type]
    for batch in batches:
        spans = [[dict(zip(names, x)) for x in find_spans(text.as_py() or "")] for text in batch.columns[-1]]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, kind)], [*batch.schema.names[:-1], "spans"])


def scan_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of `docs` and `spans`, the candidates of the text (null: none)."""
    kept = [f for f in docs.schema if f.name not in (text, "spans")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"spans {SPANS}"])
    return docs.select(*[f"`{f.name}`" for f in kept], text).mapInArrow(_scanned, schema)


def copied_examples(found: DataFrame, limits: OwnerLimits) -> DataFrame:
    """(value) of the candidates that are copied examples. `found` has a row per
    candidate: value, owner, repository; counts are of distinct ones, over all rows."""
    held = found.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("value", "owner").agg(F.count("*").alias("n"))
    return (held.groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
            .where((F.col("owners") >= limits.example_owners) & (F.col("repositories") >= limits.example_repositories)).select("value"))


def find_secrets(docs: DataFrame, limits: OwnerLimits = OwnerLimits(), owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Per row of `docs`: doc_id, text_key (a digest of the text), its `spans` by
    start, and how many of them look live.

    Spans of the base kinds all stay; an opaque token stays only when it is no
    copied example. Null owners count as one owner, null repositories as one;
    null and empty texts have no spans; equal texts have equal results.
    """
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    scanned = materialize(scan_texts(docs.select("doc_id", name(owner).alias("owner"), name(repository).alias("repository"),
                                                 F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), "text")))
    one = scanned.where(F.size("spans") > 0)
    found = one.select("owner", "repository", "text_key", F.explode(F.array_distinct(F.col("spans.value"))).alias("value"))
    copied = (found.select("text_key", "value").distinct().join(copied_examples(found, limits), "value")
              .groupBy("text_key").agg(F.collect_set("value").alias("copied")))
    is_copied = lambda s: F.coalesce(F.array_contains("copied", s["value"]), F.lit(False))
    spans = F.transform(F.filter("spans", lambda s: (s["kind"] != "opaque") | ~is_copied(s)),
                        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), (~is_copied(s)).alias("live")))
    return (scanned.join(copied, "text_key", "left").select("doc_id", "text_key", spans.alias("spans"))
            .withColumn("n_live", F.size(F.filter("spans", lambda s: s["live"]))))


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, limits: OwnerLimits = OwnerLimits(), owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """`docs` with every span that looks live replaced by a placeholder; all rows and
    columns stay, and n_chars, if there is one, is set to the new length."""
    live = (find_secrets(docs, limits, owner, repository).where("n_live > 0").groupBy("text_key")
            .agg(F.first(F.filter("spans", lambda s: s["live"])).alias("live")))
    keyed = docs.withColumn("_text_digest", F.md5(F.coalesce("text", F.lit(""))))
    rows = keyed.join(live, keyed["_text_digest"] == live["text_key"], "left")
    text = docs["text"]
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        new = s["start"] >= done["at"]
        out = F.when(new, F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(PLACEHOLDER))).otherwise(done["out"])
        return F.struct(out.alias("out"), F.greatest(done["at"], s["end"]).alias("at"))

    clean = F.aggregate(live["live"], start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    rows = rows.select(*[F.when(live["live"].isNull(), text).otherwise(clean).alias("text") if c == "text" else docs[c] for c in docs.columns])
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rows
