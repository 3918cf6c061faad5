"""The operators applied to a folder of tables: `documents`, `labels` and `pages`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import fingerprints, language_id, line_rules, ngram_join, pieces, quality_rules, secret_scan, source_mixing, toxicity, url_filter
from podium.session import materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_frequency_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, with lines shared across a source taken as boilerplate."""
    return line_rules.judge_documents(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words")


def piece_model() -> str:
    """The 32k-piece BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    encoded = pieces.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), piece_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2(pieces.decode_ids(F.col("ids"), piece_model()), 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, and how many of them look live."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "opaque")
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("spans")).alias("spans"), "n_live")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = table(spark, folder, "documents").withColumn("held_out", language_id.fold(F.col("doc_id"), 4) == 2)
    profiles = language_id.language_profiles(docs.where("NOT held_out"))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), profiles)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside the held-out fold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = language_id.fold(F.col("doc_id"), 5) == 0
    labels = table(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    limits = toxicity.ToxicityLimits()
    scored = toxicity.score_texts(docs, toxicity.sample_labelled(docs, labels, limits.labelled_rows), limits)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels outside the held-out fold."""
    measured = materialize(quality_rules.measure_texts(table(spark, folder, "documents").select("doc_id", "text")))
    held_out = language_id.fold(F.col("doc_id"), 3) == 1
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    ensemble = quality_rules.fit_ensemble(measured.join(labels, "doc_id"))
    return (measured.select("doc_id", held_out.alias("held_out"), ensemble.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half is replaced by the next document's beginning."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = fingerprints.with_next(docs.withColumn("print", fingerprints.fingerprint(F.col("text"))), "doc_id", ["text", "print"])
    both = both.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    both = both.withColumn("edited", F.concat(F.substring("text", 1, F.col("n_chars").cast("int") - half), F.substring("next_text", 1, half)))
    both = both.select("doc_id", "n_chars", "print", "next_print", F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprints.fingerprint(F.col("edited")).alias("edited_print"))
    return both.select("doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("print")).alias("fingerprint"),
                       fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
                       fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                       fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's passes and places in a mixture of the sources."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return source_mixing.mix_sources(docs).select("doc_id", "source", "mix_tokens", "mix_weight", "mix_pass", "mix_place")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return ngram_join.similar_documents(table(spark, folder, "documents"))


SITE_RULES = [url_filter.Rule("com", "/", True), url_filter.Rule("example.com", "/en/", False), url_filter.Rule("www.example.com", "/en/", True),
              url_filter.Rule("net", "/es/", False), url_filter.Rule("net", "/fr/", False)]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' URLs to crawl: by the site rules, and by likeness to the URLs they allow and block elsewhere."""
    return url_filter.judge_urls(table(spark, folder, "pages"), SITE_RULES)
