"""Corpus jobs: each takes a Spark session and the folder of source tables, and
applies one operator to a whole table with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    decontamination,
    html_text,
    language,
    lines,
    packing,
    phrases,
    quality,
    recurrent,
    simhash,
    topk,
    toxicity,
    warc,
)
from carelake.llm.common import is_held_out, stored, table


def tokenizer_file() -> str:
    """The tokenizer that sequences are packed for, in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.main_texts(table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned from the labelled ones that
    are not held out."""
    docs, held_out = table(spark, folder, "documents"), is_held_out(F.col("doc_id"), 4)
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").where(~held_out).join(labels, "doc_id"))
    return toxicity.scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality.verdicts(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs, held_out = table(spark, folder, "documents"), is_held_out(F.col("doc_id"), 4)
    contents = language.train(docs.where(~held_out))
    return language.identified(docs, contents).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and reads the archive back. Lengths and digests of
    responses come from the payloads read, those of revisits from the headers."""
    records = warc.archived(table(spark, folder, "pages"))
    return records.select(
        warc.page_number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", warc.page_number("refers_to").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an evaluation item, with the item."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.packed(table(spark, folder, "documents"), tokenizer_file(), length=2048)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a language model trained on
    those not held out."""
    docs, held_out = table(spark, folder, "documents"), is_held_out(F.col("doc_id"), 7)
    known = docs.where(~held_out)
    counts = stored(recurrent.word_counts(known), "word-counts")
    return recurrent.scored(docs, counts, recurrent.train(known, counts)).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    found = simhash.groups(table(spark, folder, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return lines.deduplicated(table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "removed")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by inner product for every fiftieth one."""
    return topk.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def recurring_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together most."""
    return phrases.collocations(table(spark, folder, "documents"))
