"""The jobs of this package over the tables of a data folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import (
    attention_lm,
    byte_bpe,
    embedding_dedup,
    language_id,
    near_dedup,
    packing,
    piece_counts,
    piece_encoding,
    quality_rules,
    source_divergence,
    token_alignment,
    toxicity,
)
from lanewise.llm.pieces import model_path, read_file
from lanewise.llm.words import id_bucket


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    bucket = id_bucket("doc_id", 3)
    model = language_id.train_languages(
        docs.where(F.coalesce(bucket != 1, F.lit(True))), read_file(spark, model_path()))
    found = docs.select("doc_id", F.coalesce(bucket == 1, F.lit(False)).alias("held_out"),
                        language_id.predicted_language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.quality(_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    groups = near_dedup.near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, placed in training sequences of 2048 tokens."""
    return packing.packed(_table(spark, data_dir, "documents"), read_file(spark, packing.tokenizer_path()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents")
    bucket = id_bucket("doc_id", 5)
    labels = _table(spark, data_dir, "labels").where(bucket != 0).select("doc_id", "toxic")
    scored = toxicity.toxicity(docs, labels)
    return scored.select("doc_id", F.coalesce(bucket == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as subword ids, with a check that they decode to its text."""
    ids = piece_encoding.encoded(read_file(spark, model_path()))
    found = _table(spark, data_dir, "documents").select("doc_id", ids.alias("found"))
    return found.select("doc_id", "found.ids", "found.intact")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document takes."""
    return _table(spark, data_dir, "documents").select(
        "doc_id", piece_counts.token_count(read_file(spark, model_path())).alias("n_tokens"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    found = embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    bucket = id_bucket("doc_id", 7)
    scored = attention_lm.text_scores(docs, docs.where(F.coalesce(bucket != 2, F.lit(True))), read_file(spark, model_path()))
    return scored.withColumn("held_out", F.coalesce(bucket == 2, F.lit(False)))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in all of them."""
    byte_level, pieces = read_file(spark, token_alignment.byte_tokenizer_path()), read_file(spark, model_path())
    docs = _table(spark, data_dir, "documents").select("doc_id", token_alignment.aligned(byte_level, pieces).alias("found"))
    groups = F.when(F.col("found.groups") == "", "").otherwise(F.sha2(F.col("found.groups"), 256))
    docs = docs.select(F.col("doc_id").cast("bigint"), "found.n_a", "found.n_b", "found.links", groups.alias("groups_sha256"))
    return token_alignment.with_link_support(docs).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def document_byte_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-level BPE ids, and those ids decoded, as digests."""
    ranks = read_file(spark, byte_bpe.ranks_path())
    ids = _table(spark, data_dir, "documents").select("doc_id", byte_bpe.encoded(ranks).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decoded(ranks, "ids"), 256).alias("decoded_sha256"))


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's wording is from that of the other sources in its language, and by which terms."""
    return source_divergence.divergence(_table(spark, data_dir, "documents"))
