"""Named corpus jobs over the tables of a data folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pdulens.llm import (decontamination, line_dedup, lm_score, main_text, near_dedup, packing, personal_data,
                         quality_model, quality_rules, secret_scan, toxicity)
from pdulens.llm.tables import id_fold, read_documents

GOOD_SCORE = 0.3
TOXIC_SCORE = 0.7


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return line_dedup.drop_boilerplate_lines(read_documents(spark, data_dir)).select("doc_id", "source", "text", "n_dropped")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of good quality, learned from labelled ones outside the held-out fold."""
    docs = read_documents(spark, data_dir)
    model = quality_model.fit_quality_model(docs, read_documents(spark, data_dir, "labels"))
    return quality_model.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (id_fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in each document, by kind and place."""
    return secret_scan.secret_report(read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(read_documents(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one that stays."""
    return near_dedup.near_duplicates(read_documents(spark, data_dir)).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document and the verdict of limits that follow its language and source."""
    return quality_rules.apply_quality_rules(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like those labelled as good, against all documents."""
    labels = read_documents(spark, data_dir, "labels")
    return lm_score.score_documents(read_documents(spark, data_dir), labels.where("quality = 1"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens.

    tokenizer_dir holds word_bpe_49k.json; by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(read_documents(spark, data_dir), f"{folder}/word_bpe_49k.json")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity by its nearest labelled examples, with their ids as evidence."""
    docs = read_documents(spark, data_dir)
    index = toxicity.fit_toxicity_index(docs, read_documents(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), index).select(
        "doc_id", (id_fold(F.col("doc_id"), 3) == 1).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "toxicity.evidence")


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, literal or edited."""
    return decontamination.find_contamination(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, by kind and place."""
    docs = read_documents(spark, data_dir)
    return personal_data.find_personal_data(docs, personal_data.fit_field(docs))
