"""Fingerprints, the n-gram join, mixing, learned scores, archives and the pipeline on small tables.

All texts and insults here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from itertools import combinations

import corpus_pipeline
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from podium.llm import archives, fingerprints, ngram_join, quality_rules, source_mixing, toxicity


def prose(chooser: random.Random, words: int) -> str:
    return " ".join("".join(chooser.choices("abcdefgh", k=3)) for _ in range(words))


def edited(chooser: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[chooser.randrange(len(words))] = "Z" + str(chooser.randrange(10**6))
    return " ".join(words)


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    return root


def test_join_equals_all_pairs(spark):
    chooser = random.Random(5)
    passage, texts = prose(chooser, 40), [None, "", " \n", "one two", "One  two", "one two three"]
    for size in (6, 20, 48, 60, 150, 400):
        origin = prose(chooser, size)
        texts += [edited(chooser, origin, chooser.randrange(1 + size // 20)) for _ in range(12)] + [origin.upper()]
    large = prose(chooser, 120)
    texts += [edited(chooser, large, chooser.randrange(5)) for _ in range(90)] + [f"{passage} {prose(chooser, 30)}" for _ in range(70)]
    chooser.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("x")).repartition(5)
    found = {r.doc_id: r for r in ngram_join.similar_documents(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == components(rows)
    assert all(found[i].n_shingles == len(shingles(t)) for i, t in rows)
    kept = {r.doc_id for r in ngram_join.keep_one(docs).collect()}
    assert kept == set(components(rows).values())


def test_join_of_empty_and_odd_tables(spark):
    schema = "doc_id long, text string"
    assert ngram_join.similar_documents(spark.createDataFrame([], schema)).count() == 0
    odd = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (3, "other"), (None, None)], schema)
    found = [(r.doc_id, r.component_id) for r in ngram_join.similar_documents(odd).collect()]
    assert sorted(found, key=str) == [(3, 3), (3, 3), (3, 3), (None, 3), (None, None)]
    assert ngram_join.keep_one(odd).count() == 3


def test_blocks_connect_what_all_links_connect():
    chooser = random.Random(1)
    sets = [np.array(chooser.sample(range(60), 50)) for _ in range(40)]
    links = ngram_join.connect_block(pd.DataFrame({"set_id": range(40), "shingles": sets}))
    root = {i: i for i in range(40)}
    root.update(zip(links["a"], links["b"]))
    for a, b in combinations(range(40), 2):
        if 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]}):
            assert root[a] == root[b]


def test_fingerprints_estimate_similarity(spark):
    chooser = random.Random(2)
    pairs = [(t := prose(chooser, n), edited(chooser, t, e)) for n in (30, 200, 900) for e in (0, 2, n // 20, n // 4)]
    pairs += [(None, ""), ("", "some words"), ("one", "one"), ("one two", "two one")]
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", *(fingerprints.fingerprint(F.col(c)).alias(f"print_{c}") for c in "ab"))
    for r in rows.withColumn("near", fingerprints.likeness(F.col("print_a"), F.col("print_b"))).collect():
        a, b = shingles(r.a), shingles(r.b)
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1.0)) < 0.15
        assert (r.print_a == r.print_b) >= (r.a == r.b)


def test_next_row_in_descending_order(spark):
    ids = random.Random(3).sample(range(10**6), 500)
    rows = {r.id: r.next_id for r in fingerprints.with_next(spark.createDataFrame([(i,) for i in ids], "id long"), "id", ["id"]).collect()}
    ids.sort(reverse=True)
    assert rows == dict(zip(ids, ids[1:] + ids[:1]))


def test_mixture_reaches_its_weights(spark):
    rows = [(i, "w " * (5 + i % 7), "big" if i % 10 else f"small{i % 3}") for i in range(6000)] + [(9999, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("whole", F.lit(1))
    target = source_mixing.MixTarget(entropy_share=0.8, most_passes=30)
    mixed = source_mixing.mix_sources(docs, target).cache()
    assert mixed.select("doc_id").distinct().count() == len(rows) and mixed.columns[:4] == docs.columns
    shares = mixed.groupBy("source").agg(F.sum("mix_tokens").alias("n"), F.first("mix_weight").alias("w")).toPandas()
    assert abs(shares["n"] / shares["n"].sum() - shares["w"]).max() < 0.01
    weights = shares["w"][shares["w"] > 0]  # the source without a token has none
    assert abs(-(weights * np.log(weights)).sum() / np.log(len(weights)) - 0.8) < 0.01
    limited = source_mixing.mix_sources(docs, source_mixing.MixTarget(entropy_share=1.0, most_passes=3)).agg(F.max("mix_pass")).first()[0]
    assert limited == 2
    assert source_mixing.mix_sources(docs.limit(0), target).count() == 0


def test_small_source_limits_only_itself(spark):
    sizes = {"hot": 10_000, **{f"s{k}": 1_000 for k in range(19)}, "tiny": 3}
    docs = spark.createDataFrame([(s, i) for s, n in sizes.items() for i in range(n)], "source string, doc_id long").withColumn("text", F.lit("w"))
    for target in (source_mixing.MixTarget(), source_mixing.MixTarget(budget=25_000)):
        read = {r.source: r.n for r in source_mixing.mix_sources(docs, target).groupBy("source").agg(F.sum("mix_tokens").alias("n")).collect()}
        weights = np.array([*read.values()]) / sum(read.values())
        assert abs(-(weights * np.log(weights)).sum() / np.log(len(sizes)) - target.entropy_share) < 0.005
        assert read["tiny"] == 6 and max(n / sizes[s] for s, n in read.items()) <= 2
        assert target.budget is None or abs(sum(read.values()) - target.budget) <= len(sizes)


def test_quality_rules_on_held_out_texts(spark):
    chooser = random.Random(4)
    rows = [(f"{prose(chooser, 60)}.", 1) for _ in range(200)] + [(" ".join([prose(chooser, 1)] * 60), 0) for _ in range(100)]
    measured = quality_rules.measure_texts(spark.createDataFrame(rows, "text string, label int").withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(2)))).cache()
    model = quality_rules.fit_ensemble(measured.where("fold = 0"), settings=quality_rules.EnsembleSettings(trees=4))
    wrong = measured.where("fold = 1").withColumn("score", model.score()).where((F.col("score") >= 0.5) != (F.col("label") == 1)).count()
    assert wrong <= 3 and model.weights
    assert quality_rules.fit_ensemble(measured.limit(0)).weights == {}


def test_toxicity_on_unseen_texts(spark):
    chooser = random.Random(6)
    insult = lambda: chooser.choice(["grobnik", "zlurf", "zlurfig", "zlurfen", "snarkel"])
    rows = [(i, f"{prose(chooser, 30)} {insult()} {prose(chooser, 20)} {insult()}" if i % 5 == 0 else prose(chooser, 50), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(-1, None, 0), (-2, "", 0)], "doc_id long, text string, toxic int")
    scored = toxicity.score_texts(docs, docs.where("doc_id < 300").select("text", "toxic")).where("doc_id >= 300 OR doc_id < 0")
    assert scored.where((F.col("score") >= 0.5) != (F.col("toxic") == 1)).count() <= 3
    clean = toxicity.score_texts(docs, docs.where("toxic = 0").select("text", "toxic"))
    assert clean.where("score = 0").count() == 602


def test_inferred_labels_need_few_voters_and_discount_repeats():
    """Made-up votes: toxic texts fire each of six voters in half of the cases, clean ones in one of a hundred."""
    chooser = np.random.default_rng(3)
    toxic = chooser.random(20_000) < 0.1
    votes = chooser.random((20_000, 6)) < np.where(toxic, 0.5, 0.01)[:, None]
    for cast in (votes, np.hstack([votes, votes[:, :1], votes[:, :1]])):  # then with one voter three times
        patterns, place, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
        chance = toxicity.infer_labels(patterns.astype(float), counts.astype(float))[place.ravel()]
        assert ((chance >= 0.5) != toxic).mean() < 0.015
        assert (chance[cast.sum(1) == 0] < 0.1).all()


def test_archive_records_of_both_versions():
    about = "2 0 Crawl\n" + " ".join(archives.ARC_FIELDS["2"]) + "\n"
    block = b"HTTP/1.0 200 OK\r\nX: y\r\n\r\n\xff\x00data\n"
    arc = f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain 200 - - 0 x.arc {len(about)}\n{about}\n".encode()
    arc += b"damaged line\n" + f"http://a/ 1.2.3.4 20010203040507 text/html 200 - - 0 x.arc {len(block)}\n".encode() + block + b"\n"
    for content in (arc, gzip.compress(arc[:90]) + gzip.compress(arc[90:])):
        (record,) = archives.parse_arc("x.arc", content)
        assert record["block"] == block and record["payload_bytes"] == 7 and record["uri"] == "http://a/" and record["date"] == "20010203040507"


def test_archives_are_converted_and_read_back(spark, tmp_path):
    """Made-up pages around the least size of a revisit; equal payloads are kept once, under the latest date."""
    payloads = [b"x" * 999, b"x" * 999, b"y" * 1000, b"y" * 1000, b"y" * 1000, b"", b"", "\u00e4".encode() * 700, b"\r\n\r\nWARC/1.1\r\n\r\n" * 90]
    (tmp_path / "arc").mkdir()
    for version in "12":
        about = f"{version} 0 Crawl\n{' '.join(archives.ARC_FIELDS[version])}\n"
        more = "" if version == "1" else "200 - - 0 x.arc "
        arc = f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain {more}{len(about)}\n{about}\n".encode()
        for n, payload in enumerate(payloads):
            if n % 2 == int(version) - 1:
                block = b"HTTP/1.0 200 OK\r\n\r\n" + payload
                arc += f"http://a/{n} 1.2.3.4 2001020304050{n} text/html {more}{len(block)}\n".encode() + block + b"\n"
        (tmp_path / "arc" / f"{version}.arc").write_bytes(arc)
    archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    records = archives.with_referred(archives.read_warc(spark, str(tmp_path / "warc")), "uri").withColumn("hex", archives.hex_digest(F.col("payload_digest")))
    got = {int(r.uri[-1]): r for r in records.collect()}
    assert sorted(got) == list(range(len(payloads)))
    for n, payload in enumerate(payloads):
        revisit = n in (2, 3)
        assert got[n].type == ("revisit" if revisit else "response") and got[n].referred_uri == ("http://a/4" if revisit else None)
        assert got[n].payload_bytes == len(payload) and got[n].hex == hashlib.sha1(payload).hexdigest()
        assert got[n].payload == (None if revisit else payload) and got[n].date == f"2001-02-03T04:05:0{n}Z"


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    chooser = random.Random(8)
    rows = [(i, prose(chooser, 80), "en", f"s{i % 4}", 1) for i in range(60)]
    rows += [(100, rows[0][1], "en", "s1", 1), (101, "too short", "en", None, 1), (102, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, corpus_pipeline.materialize(stage(spark, docs, ""))
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
        assert {r.doc_id for r in docs.collect()} - {100} == set(range(60))
