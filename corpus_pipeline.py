"""A training corpus from raw documents, in five stages.

Each stage takes all that the one before kept, stored as Parquet. All but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import language_id, mixing, near_duplicates, pieces, secrets
from eventlake.session import materialize, read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents show; the others go. A missing label is filled in."""
    judged = language_id.identify(docs, language_id.learn(docs)).where("not rejected")
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, stored in the order of the mix: each part holds a stretch of it."""
    return mixing.mix(docs).repartitionByRange("position").sortWithinPartitions("position").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the ids of their pieces."""
    return pieces.encode(docs, pieces.piece_model(), keep=docs.columns)


STAGES = [
    ("language ID", known_languages),
    ("MinHash near-dedup", distinct_documents),
    ("secret scans", without_secrets),
    ("mixing sources to target weights", mixed_sources),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
