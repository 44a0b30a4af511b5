"""Jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podrisk.llm import (
    alignment,
    bpe,
    language_id,
    lexical_search,
    mixing,
    near_dedup,
    quality_model,
    quality_rules,
    secret_scan,
    sharding,
    substring_dedup,
)
from podrisk.session import read_table

N_SHARDS = 24
# Share of all words by language.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}
QUALITY_THRESHOLD = 0.3
HELD_OUT_FOLDS = 5
LANGUAGE_FOLDS, HELD_OUT_FOLD = 4, 2


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    shards = sharding.assign_shards(read_table(spark, sf_dir, "documents"), N_SHARDS)
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def reviewed_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id, domain``: the language of the documents that people have labelled."""
    languages = read_table(spark, sf_dir, "documents").selectExpr("doc_id", "lang AS domain")
    return languages.join(read_table(spark, sf_dir, "labels").select("doc_id"), "doc_id", "left_semi")


def mix_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document is to appear so that languages meet their target shares."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.document_rates(docs, reviewed_languages(spark, sf_dir), LANGUAGE_TARGETS)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    path = tokenizer_file()
    decoded = bpe.decode(bpe.encode(docs, path), path, into="decoded")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def remove_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the 35-word passages that occur more than once."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of all documents and whether they pass the rules."""
    return quality_rules.judge_quality(read_table(spark, sf_dir, "documents"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicate_classes(read_table(spark, sf_dir, "documents"))


def held_out() -> Column:
    """A fifth of the documents, which the quality model never learns from; those without an id belong to it."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(HELD_OUT_FOLDS)) == 0


def train_quality_model(spark: SparkSession, sf_dir: str, docs: DataFrame) -> quality_model.Trees:
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return quality_model.train(docs, labels.selectExpr("doc_id", "quality AS label"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    score = quality_model.quality_score(train_quality_model(spark, sf_dir, docs))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and the place of each."""
    docs = read_table(spark, sf_dir, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans("text").alias("found"))
    formal = "filter(found, s -> s.kind IN ('assign', 'access', 'hex'))"
    written = "array_join(transform(%s, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *[
            F.expr(f"CAST(size(filter(found, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ],
        F.sha2(F.expr(written % formal), 256).alias("base_sha256"),
        F.expr(written % "found").alias("spans"),
    )


def search_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.best_documents(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def align_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.alignment_statistics(
        read_table(spark, sf_dir, "documents"), tokenizer_file(), os.path.join(folder, "piece_bpe_32k.model"))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a network that learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(LANGUAGE_FOLDS))
    held_out = fold == HELD_OUT_FOLD
    net = language_id.train(docs.where(~held_out), docs.where(~held_out).selectExpr("doc_id", "lang AS language"))
    told = docs.select("doc_id", held_out.alias("held_out"), language_id.language(net).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.language").alias("lang_pred"), F.col("told.score").alias("score"))
