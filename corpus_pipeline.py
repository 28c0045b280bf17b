"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of the documents they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import language_id, near_dedup, packing, quality_rules
from lanewise.llm.pieces import model_path, read_file
from lanewise.llm.tables import saved
from lanewise.llm.words import free_name


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, null ones too, and those that read more like random characters than any language here.

    The languages are learned from the documents' own labels; without any, every document with a letter stays.
    """
    model = language_id.train_languages(docs, read_file(spark, model_path()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = free_name(docs, "found")
    named = docs.withColumn(found, language_id.predicted_language(language_id.with_noise(model)))
    return named.where(~F.col(f"{found}.lang").isin(language_id.UNDETERMINED, language_id.NOISE)).drop(found)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    found = free_name(docs, "found")
    measured = docs.withColumn(found, quality_rules.measures(F.col("text")))
    good = ~quality_rules.base_failed(F.col(found)) & quality_rules.passes(F.col(found))
    return measured.where(good).drop(found)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id; repeated rows count as copies."""
    return near_dedup.without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents' tokens in training sequences."""
    return packing.packed(docs, read_file(spark, packing.tokenizer_path()))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
