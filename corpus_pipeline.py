"""A training corpus from raw documents: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podrisk.llm import bpe, mixing, near_dedup, queries, quality_model, secret_scan
from podrisk.session import read_table, write_and_read


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    trees = queries.train_quality_model(spark, sf_dir, docs)
    return docs.where(quality_model.quality_score(trees) >= queries.QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.keep_one_of_each_class(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; all documents stay."""
    redacted = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the languages come closest to their target shares; none is lost."""
    labelled = queries.reviewed_languages(spark, sf_dir)
    return mixing.mix_documents(docs, labelled, queries.LANGUAGE_TARGETS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text, and check that they decode to it."""
    path = queries.tokenizer_file()
    encoded = bpe.encode(docs, path)
    # A name that no column of the documents has.
    decoded = "-".join([*docs.columns, "decoded"])
    same = F.col(f"`{decoded}`") == F.coalesce("text", F.lit(""))
    return bpe.decode(encoded, path, into=decoded).withColumn("round_trip", same).drop(decoded)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_languages),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; gives the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
