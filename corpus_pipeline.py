"""From raw documents to packed training sequences.

Each stage works on all rows that the one before it kept, and is written as
Parquet before the next begins. Stages take null, empty and very long texts, and
all but the last return the columns of documents, whatever these are named. An
empty table stays empty. ``doc_id`` is expected to be unique; rows that repeat one
are kept or dropped together.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from seriesworks.llm.decontamination import benchmark_matches
from seriesworks.llm.near_duplicates import near_duplicates
from seriesworks.llm.packing import pack_documents
from seriesworks.llm.quality import score_quality
from seriesworks.llm.secrets import mask_secrets
from seriesworks.session import shared_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts are scored like others."""
    scores = score_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that overlaps by 80 percent or more.

    Texts without words have no duplicates, so all of them stay.
    """
    groups = near_duplicates(docs, min_percent=80)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark item; null and empty texts hold none."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials masked that are no widely copied examples; null texts stay null."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents placed in sequences of 2048 tokens.

    A null or empty text is one piece of a single end token, a long one several pieces.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
