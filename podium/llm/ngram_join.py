"""Finds all documents whose shingle sets have a Jaccard similarity of 0.8 or more.

Shingles are runs of five words. All sets are read in one order: by the shingles'
hashes, with those last that a sample finds in many texts, such as a footer's. Any
order gives the same links; in this one, texts that have little more than a passage
in common do not meet. Of a set of n shingles a similar set lacks a fifth at most,
so similar sets share something in any part that a fifth of misses cannot
wipe out. Such a prefix is indexed: a rare shingle by itself; frequent ones,
which prove little alone, in pairs of one class, for which the prefix is
extended. Sets that meet in the index are compared by bit sets, which show how
much one lacks of the other at least. Those that may still be similar, and
those of entries with very many sets, form clusters.

Sets with equal shingles are one node. Clusters are compared in full, block by
block, and only links that connect something new are kept, so no group is
written out as all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm import hashing
from podium.llm.components import connected_components
from podium.session import materialize

SHINGLE_WORDS = 5
PERCENT = 80

# A shingle in more sets than this is frequent. Frequent shingles fall into this many classes.
RARE, CLASSES = 32, 16

# Sets of at least `PAIRED_FROM` shingles index frequent ones in pairs: they have enough for a full
# prefix however the classes fall. Sets that may be similar to a smaller one index single shingles too.
PAIRED_FROM = next(n for n in range(1, 1000) if n - CLASSES >= n * (100 - PERCENT) // 100 + 1)
SINGLE_TO = PAIRED_FROM * 100 // PERCENT

# Common shingles are marked in a table of so many bits, which all tasks are sent: those of more than a few of the sampled
# texts, one in so many. When their number nears the table's size, the order is less good, and links are the same.
COMMON_BITS, SAMPLED, SAMPLED_TEXTS = 1 << 24, 16, 4

# Entries of more sets than this are compared in blocks.
LARGE_ENTRY = 64

# Bits for each shingle in the bit set of a set, at least; lengths are powers of two, so that longer ones can be folded.
BITS_PER_SHINGLE = 4

# Blocks hold about so many shingles, and so many sets, at most; those that small clusters share hold a quarter of it.
# A large cluster is sent about twice for each block it would fill, so larger blocks save shuffling.
BLOCK_SHINGLES, BLOCK_SETS = 2_000_000, 2000

# Within a block, a shingle of more sets than this is counted by matrix products, others pair by pair.
FEW = 12

# The list of sets to compare is sent to all tasks up to this many; beyond that, texts are joined by shuffling.
SENT_SETS = 1_000_000

_WINDOW = {"token": pa.int64(), "set_id": pa.int64(), "place": pa.int32(), "size": pa.int32(), "frequent": pa.bool_(), "weight": pa.int32(),
           "doc_id": pa.int64(), "text_id": pa.int64()}
_WINDOW_SCHEMA = "token long, set_id long, place int, size int, frequent boolean, weight int, doc_id long, text_id long"


def _misses(size: np.ndarray | int) -> np.ndarray | int:
    """How many shingles of a set a similar one may lack."""
    return size * (100 - PERCENT) // 100


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles of some texts, by text and hash."""
    words = hashing.find_words(data, bounds)
    first, hashes = words.windows(words.hashes("lower"), SHINGLE_WORDS, short=True)
    text = words.text[first]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)]
    return text[new], hashes[new]


def _marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits of the shingles of some texts."""
    for batch in batches:
        for _, _, data, bounds in hashing.chunks(batch.columns[0]):
            yield pa.RecordBatch.from_arrays([pa.array((shingle_sets(data, bounds)[1] % np.uint64(COMMON_BITS)).astype(np.int32))], ["bit"])


def common_shingles(texts: DataFrame) -> np.ndarray:
    """A table of bits, set for the shingles that a sample of `texts` (doc_id, text_id, text) finds in many texts."""
    sample = texts.where(F.pmod(F.xxhash64("doc_id", "text_id"), F.lit(SAMPLED)) == 0).select("text")
    often = sample.mapInArrow(_marks, "bit int").groupBy("bit").count().where(F.col("count") >= SAMPLED_TEXTS)
    word, mark = F.floor(F.col("bit") / 32).cast("int").alias("word"), F.expr("shiftleft(1L, bit % 32)")
    table = np.zeros(COMMON_BITS // 32, np.uint32)
    for row in often.groupBy(word).agg(F.bit_or(mark).alias("marks")).collect():
        table[row["word"]] = row["marks"]
    return table


def _indexed(batches: Iterable[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per document, without a place, and one for each shingle in the first part of its set.

    Within a run of texts, equal sets send their shingles once, and a shingle that is
    frequent there already is counted in one row; its sets' own rows are marked and have
    keys of their own, so that no shingle gathers a row from every document.
    """
    def table(**columns: np.ndarray) -> pa.RecordBatch:
        rows = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[k], kind) if k in columns else pa.nulls(rows, kind) for k, kind in _WINDOW.items()], list(_WINDOW))

    for batch in batches:
        doc_ids, text_ids = batch.columns[0], batch.columns[1]
        for row, end, data, bounds in hashing.chunks(batch.columns[2]):
            text, hashes = shingle_sets(data, bounds)
            size = np.bincount(text, minlength=end - row)
            start = np.cumsum(size) - size
            total = np.concatenate([[0], np.cumsum(hashing.mix(hashes), dtype=np.uint64)]).astype(np.uint64)
            set_id = hashing.mix(total[start + size] - total[start] + size.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [doc_ids.slice(row, end - row), pa.array(set_id, mask=size == 0), pa.nulls(end - row, pa.int32()), pa.array(size, pa.int32()),
                 pa.nulls(end - row, pa.bool_()), pa.nulls(end - row, pa.int32()), doc_ids.slice(row, end - row), text_ids.slice(row, end - row)], list(_WINDOW))
            bit = hashes % np.uint64(COMMON_BITS)
            last = common[bit // np.uint64(32)] >> (bit % np.uint64(32)).astype(np.uint32) & 1
            hashes = hashes[np.argsort(2 * text + last, kind="stable")]
            once = np.zeros(end - row, bool)
            once[np.unique(set_id, return_index=True)[1]] = True
            place = np.arange(len(text)) - start[text]
            kept = once[text] & (place < _misses(size[text]) + 1 + CLASSES)
            text, hashes, place = text[kept], hashes[kept].view(np.int64), place[kept]
            tokens, at, count = np.unique(hashes, return_inverse=True, return_counts=True)
            hot = count > RARE
            yield table(token=tokens[hot], weight=count[hot])
            held = hot[at]
            yield table(token=hashes[~held], set_id=set_id[text[~held]], place=place[~held], size=size[text[~held]], weight=np.ones((~held).sum(), int))
            # The key is the row's own here, and text_id holds the shingle.
            yield table(token=set_id[text[held]] ^ hashes[held], set_id=set_id[text[held]], place=place[held], size=size[text[held]], weight=np.zeros(held.sum(), int),
                        frequent=np.ones(held.sum(), bool), text_id=hashes[held])


def entries(size: int, places: list[int], tokens: list[int], frequent: list[bool]) -> set[int]:
    """The index entries of a set, from the shared shingles at the beginning of it, by place.
    Shingles at other places are in no other set."""
    misses, found = _misses(size), set()
    if size <= SINGLE_TO:
        found.update(token for place, token in zip(places, tokens) if place <= misses)
    if size >= PAIRED_FROM:
        needed, last, classes = misses + 1, -1, {}
        for place, token, common in zip(places, tokens, frequent):
            needed -= place - last - 1
            last = place
            if needed <= 0:
                break
            if common:
                others = classes.setdefault(token % CLASSES, [])
                found.update(hash((other, token)) for other in others)
                needed -= bool(others)
                others.append(token)
            else:
                found.add(token)
                needed -= 1
    return found


def _entered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns: set_id, size, and its shared shingles as a list of (place, token, frequent)."""
    for batch in batches:
        shared = batch.columns[2]
        places, tokens, frequent = (shared.flatten().field(i).to_pylist() for i in range(3))
        at, out = 0, []
        for set_id, size, length in zip(batch.columns[0].to_pylist(), batch.columns[1].to_pylist(), pa.compute.list_value_length(shared).to_pylist()):
            part = slice(at, at + length)
            at += length
            out.extend((entry, set_id, size) for entry in entries(size, places[part], tokens[part], frequent[part]))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)] if out else [pa.array([], pa.int64())] * 3, ["entry", "set_id", "size"])


def _set_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in hashing.chunks(batch.columns[-1]):
            text, hashes = shingle_sets(data, bounds)
            ends = np.searchsorted(text, np.arange(end - row + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(c.slice(row, end - row) for c in batch.columns[:-1]),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))], [*batch.schema.names[:-1], "shingles"])


def _bit_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text, bits at the places that its shingles' hashes name."""
    for batch in _set_lists(batches):
        rows = []
        for shingles in batch.columns[1]:
            hashes = shingles.values.to_numpy()
            bits = np.zeros(max(64, 1 << (BITS_PER_SHINGLE * len(hashes) - 1).bit_length()), bool)
            bits[hashes & (len(bits) - 1)] = True
            rows.append(np.packbits(bits, bitorder="little").view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.columns[0], pa.array(rows, pa.list_(pa.int64()))], ["set_id", "bits"])


def connect_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that connect the sets of a block as all links between them would."""
    sets = len(block)
    sizes, ids = block["shingles"].map(len).to_numpy(), block["set_id"].to_numpy()
    owner, token = np.repeat(np.arange(sets), sizes), np.concatenate(block["shingles"].to_numpy())
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    first = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
    count = np.diff(np.append(first, len(token)))
    both = np.zeros(sets * sets, np.float32)
    few, many = np.repeat((count > 1) & (count <= FEW), count), np.repeat(count > FEW, count)
    near_owner, near_token = owner[few], token[few]
    for gap in range(1, FEW):  # owners are in order within a shingle
        same = np.flatnonzero(near_token[gap:] == near_token[:-gap])
        if not len(same):
            break
        both += np.bincount(near_owner[same] * sets + near_owner[same + gap], minlength=sets * sets)
    both = both.reshape(sets, sets)
    both += both.T
    owner, column = owner[many], np.repeat(np.arange((count > FEW).sum()), count[count > FEW])
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        part = slice(*np.searchsorted(column, [start, start + 2048]))
        held = np.zeros((sets, 2048), np.float32)
        held[owner[part], column[part] - start] = 1
        both += held @ held.T
    near = 100 * both >= PERCENT * (sizes + sizes[:, None] - both)
    root = np.full(sets, -1)
    for start in range(sets):
        if root[start] < 0:
            reached = np.zeros(sets, bool)
            reached[start] = True
            fresh = reached
            while fresh.any():
                fresh = near[fresh].any(0) & ~reached
                reached |= fresh
            root[reached] = start
    return pd.DataFrame({"a": ids, "b": ids[root]})[lambda x: x["a"] != x["b"]]


def _grouped(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, text_id (a hash of the text), n_shingles and root, a number of
    the group that it belongs to; null for a text without shingles."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    by_token = Window.partitionBy("token")
    common = common_shingles(texts)
    rows = texts.mapInArrow(lambda batches: _indexed(batches, common), _WINDOW_SCHEMA).withColumns({
        "total": F.sum("weight").over(by_token), "one": F.min("set_id").over(by_token), "other": F.max("set_id").over(by_token)})
    # Kept: the documents' own rows, and the shingles that different sets share.
    rows = rows.where(f"size IS NOT NULL AND (place IS NULL OR frequent OR one <> other OR total > {RARE})")
    token = F.when(F.col("frequent"), F.col("text_id")).otherwise(F.col("token"))
    rows = materialize(rows.select("set_id", "size", "place", F.coalesce("frequent", F.col("total") > RARE).alias("frequent"), "doc_id",
                                   F.when(F.col("place").isNull(), F.col("text_id")).otherwise(token).alias("value")))
    members = rows.where("place IS NULL").select("doc_id", F.col("value").alias("text_id"), "set_id", F.col("size").alias("n_shingles"))

    shared = (rows.where("place IS NOT NULL").groupBy("set_id", "size")
              .agg(F.sort_array(F.collect_set(F.struct("place", F.col("value").alias("token"), "frequent"))).alias("shared")))
    misses = F.floor(F.col("size") * (100 - PERCENT) / 100)
    shared = shared.where(F.size("shared") >= F.least(F.col("size"), misses + 1 + CLASSES) - misses)
    index = shared.mapInArrow(_entered, "entry long, set_id long, size long")
    index = materialize(index.withColumn("sets", F.count("*").over(Window.partitionBy("entry"))).where("sets > 1"))
    large = index.where(F.col("sets") > LARGE_ENTRY)
    met = large.join(large.groupBy("entry").agg(F.min("set_id").alias("b")), "entry").select(F.col("set_id").alias("a"), "b")
    likely = _likely_pairs(texts, members, index.where(F.col("sets") <= LARGE_ENTRY))
    roots = connected_components(_cluster_links(texts, members, connected_components(met.unionByName(likely))))
    return members.join(roots, members["set_id"] == roots["node"], "left").select("doc_id", "text_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_shingles, and component_id, the smallest doc_id
    that links lead to from it, itself included.

    Case of A-Z doesn't count. A text of fewer than five words is one shingle. Texts that are
    null or hold no word have no shingles and are linked with nothing. Null doc_ids are
    the smallest of no component, unless it has no others.
    """
    found = _grouped(docs)
    linked = found.where("root IS NOT NULL")
    first = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (linked.join(first, "root").select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id")
            .unionByName(found.where("root IS NULL").select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))))


def keep_one(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each group of near copies: that of the smallest doc_id, null ids
    last. Documents without a word all stay, but of rows with equal doc_id and text one does."""
    found = _grouped(docs)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_id")
    kept = found.where("root IS NOT NULL").groupBy("root").agg(F.min(order).alias("of")).select("of.doc_id", "of.text_id")
    kept = kept.unionByName(found.where("root IS NULL").select("doc_id", "text_id").distinct()).select(
        F.coalesce(F.col("doc_id"), F.lit(-1)).alias("_node_id"), F.col("doc_id").isNull().alias("_node_null"), F.col("text_id").alias("_node_text"))
    keyed = docs.withColumns({"_node_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "_node_null": F.col("doc_id").isNull(), "_node_text": F.xxhash64("text")})
    return keyed.join(kept, ["_node_id", "_node_null", "_node_text"]).dropDuplicates(["_node_id", "_node_null", "_node_text"]).select(*docs.columns)


def _with_texts(texts: DataFrame, members: DataFrame, wanted: DataFrame) -> DataFrame:
    """The columns of `wanted` (one row per set_id) and the text of one document of each set."""
    of = members.join(wanted, "set_id").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_id")).alias("of"))
    chosen = materialize(wanted.join(of, "set_id").select(*wanted.columns, F.col("of.doc_id").alias("doc"), F.col("of.text_id").alias("text_id")))
    chosen = F.broadcast(chosen) if chosen.count() <= SENT_SETS else chosen
    return texts.join(chosen, "text_id").where(F.col("doc_id").eqNullSafe(F.col("doc"))).select(*wanted.columns, "text")


def _likely_pairs(texts: DataFrame, members: DataFrame, index: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that meet under an entry of few sets and may be similar, by their bit sets."""
    left, right = (index.select("entry", F.col("set_id").alias(name), F.col("size").alias(f"size_{name}")) for name in "ab")
    near_size = 100 * F.least("size_a", "size_b") >= PERCENT * F.greatest("size_a", "size_b")
    pairs = materialize(left.join(right, "entry").where(F.col("a") < F.col("b")).where(near_size).select("a", "b", "size_a", "size_b").distinct())
    ends = lambda rows: rows.select(F.col("a").alias("set_id")).union(rows.select("b")).distinct()
    both = lambda rows, sets, column: rows.join(sets.select(F.col("set_id").alias("a"), F.col(column).alias("of_a")), "a").join(
        sets.select(F.col("set_id").alias("b"), F.col(column).alias("of_b")), "b")

    bits = materialize(_with_texts(texts, members, ends(pairs)).mapInArrow(_bit_sets, "set_id long, bits array<long>"))
    fold = lambda x, y: F.when(F.size(x) > F.size(y), F.zip_with(F.slice(x, 1, F.size(y)), F.slice(x, F.size(y) + 1, F.size(y)), lambda i, j: i.bitwiseOR(j))).otherwise(x)
    lacks = lambda x, y: F.aggregate(F.zip_with(x, y, lambda i, j: F.bit_count(i.bitwiseAND(F.bitwise_not(j)))), F.lit(0), lambda n, k: n + k)
    few = lambda count, size: 100 * count <= (100 - PERCENT) * F.col(size)
    likely = both(pairs, bits, "bits").select("a", "b", "size_a", "size_b", fold(F.col("of_a"), F.col("of_b")).alias("x"), fold(F.col("of_b"), F.col("of_a")).alias("y"))
    return likely.where(few(lacks(F.col("x"), F.col("y")), "size_a") & few(lacks(F.col("y"), F.col("x")), "size_b")).select("a", "b")


def _cluster_links(texts: DataFrame, members: DataFrame, clusters: DataFrame) -> DataFrame:
    """The links (a, b) that connect the sets of each cluster (node, root) as all links in it would.
    Small clusters share blocks. A large one is cut into parts, and every two parts of it are compared in one block."""
    sets = materialize(clusters.join(members.groupBy(F.col("set_id").alias("node")).agg(F.first("n_shingles").alias("size")), "node"))
    load = F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)
    loads = materialize(sets.groupBy("root").agg(load.alias("load")))
    shared = loads.where("load <= 1").agg(F.ceil(8 * F.sum("load"))).first()[0] or 1
    loads = loads.select("root", F.when(F.col("load") <= 1, 1).otherwise(F.ceil(2 * F.col("load"))).cast("int").alias("parts"))
    loads = loads.withColumn("block", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("root"), F.lit(shared))).otherwise(F.col("root")))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    pair = lambda other: F.struct("block", F.col("parts").alias("parts"), F.least(part, other).alias("i"), F.greatest(part, other).alias("j"))
    # A part that is compared with another is compared within itself there, too.
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (F.col("parts") == 1) | (other != part))
    placed = sets.join(loads, "root").withColumnRenamed("node", "set_id").select("set_id", "block", "parts")
    lists = _with_texts(texts, members, placed).select(F.transform(others, pair).alias("places"), "set_id", "text").mapInArrow(
        _set_lists, "places array<struct<block:bigint,parts:int,i:int,j:int>>, set_id long, shingles array<long>")
    return lists.select(F.explode("places").alias("place"), "set_id", "shingles").groupBy("place").applyInPandas(connect_block, "a long, b long")
