"""A training corpus from raw documents: clean, distinct, free of benchmark items and packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, labelled, near_duplicates, packing, quality, toxicity
from tessera.session import cut_lineage, load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labels, doesn't reject."""
    sample = labelled.labelled_sample(docs, load_table(spark, sf_dir, "labels"), "toxic", toxicity.SAMPLE)
    return _kept(docs, toxicity.score_toxicity, toxicity.fit_toxicity(*sample), "score < 0.5")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted to the labels, doesn't reject."""
    sample = labelled.labelled_sample(docs, load_table(spark, sf_dir, "labels"), "quality", quality.SAMPLE)
    return _kept(docs, quality.score_quality, quality.fit_quality(*sample), "score >= 0.5")


def _kept(docs: DataFrame, score, model, condition: str) -> DataFrame:
    """The rows of ``docs`` whose score meets the condition."""
    scored = score(docs.select("text", F.struct(*map(labelled.quoted, docs.columns)).alias("row")), model)
    return scored.where(condition).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each part of each document in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents``; each stage's result is stored before the next one reads it."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
