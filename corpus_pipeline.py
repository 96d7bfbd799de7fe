"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written and read again before the next stage. All but the last return the columns
of the documents they were given.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import documents, prepare
from rivulet.llm.decontamination import contaminated_words, is_contaminated
from rivulet.llm.language_id import identify_languages
from rivulet.llm.near_duplicates import near_duplicates
from rivulet.llm.packing import pack_documents
from rivulet.llm.secrets import mask_secrets
from rivulet.session import checkpoint_dir
from rivulet.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or no language more likely than not.

    Languages are learned from the documents that name theirs; where none does, all
    documents stay.
    """
    prepare(spark)
    labelled = docs.where("lang is not null and text is not null")
    if labelled.isEmpty():
        return docs
    found = identify_languages(docs.select(F.struct(*docs.columns).alias("doc"), "text"), labelled)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= 0.5)).select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and of rows that repeat an id and text.

    Documents are told apart by id and text together, so ids may be null or repeated.
    Texts without words are no duplicates of each other.
    """
    prepare(spark)
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("doc"))
    found = (near_duplicates(keyed.select(F.col("key").alias("doc_id"), "doc.text"))
             .groupBy(F.col("doc_id").alias("key")).agg(F.first("kept").alias("kept"), F.count("*").alias("copies")))
    single = keyed.join(found.where("not kept or copies > 1"), "key", "left_anti")
    repeated = (keyed.join(found.where("kept and copies > 1"), "key", "left_semi")
                .groupBy("key").agg(F.first("doc").alias("doc")))
    return single.select("doc.*").union(repeated.select("doc.*"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages.

    Texts are judged, not ids: rows that share an id may stay or go on their own.
    """
    keyed = docs.select(F.xxhash64("text").alias("key"), F.struct(*docs.columns).alias("doc"))
    found = contaminated_words(keyed.select(F.col("key").alias("doc_id"), "doc.text"),
                               read_table(spark, sf_dir, "benchmark"))
    dropped = found.where(is_contaminated()).select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(dropped, "key", "left_anti").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets inside the texts; the documents stay."""
    prepare(spark)
    masked = docs.withColumn("text", mask_secrets(F.col("text")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens, with the token ids."""
    prepare(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences.

    What the stages return is written below the shared checkpoint folder.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
