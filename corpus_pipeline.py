"""Turns raw documents into training data: the stages in order, each given what the one before it kept.

Low-quality documents and lines that a source repeats go; one document of each
group of near copies stays; credentials are blanked out; the sources are mixed
to their target weights; and the texts are encoded into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import line_rules, ngram_join, pieces, queries, secret_scan, source_mixing
from podium.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_rules.clean_documents(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return ngram_join.keep_one(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture in reading order: a document that is read twice has two rows."""
    mixed = source_mixing.mix_sources(docs)
    return mixed.repartitionByRange("mix_place").sortWithinPartitions("mix_place").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the text."""
    return pieces.encode_texts(docs, queries.piece_model()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", filter_quality),
    ("near copies", remove_near_copies),
    ("secrets", blank_secrets),
    ("source mixing", mix_sources),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the folder's documents; each result is written and read again."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
