"""Prepares a document corpus for training: rejects poor documents, removes
repeated lines, keeps one of each group of near-duplicates, removes documents
that hold evaluation items, and packs the rest into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import decontamination, lines, packing, quality, simhash
from carelake.llm.common import SPACE, stored, table
from carelake.llm.jobs import tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.accepted(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier line repeats. A document
    that loses lines goes if no word remains."""
    found = lines.deduplicated(docs)
    kept = found.where((F.size("removed") == 0) | (F.regexp_replace("text", SPACE + "+", "") != ""))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs, shingle=3, distance=3)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no evaluation item."""
    return decontamination.without_leaks(docs, table(spark, folder, "benchmark"))


def mixture_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences that hold all documents' tokens."""
    return packing.packed(docs, tokenizer_file(), length=2048)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("mixture_packing", mixture_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to the documents of ``folder``. Each stage's result
    is stored and read back, so a lost executor costs one stage at most."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
