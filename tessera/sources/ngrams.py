"""Word and word-pair count rows by period, and the stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import ASCII_SPACE, trim_ws


def read_unigram_counts(rows: DataFrame) -> DataFrame:
    """``word, period, n`` for rows whose year and count are present.

    Words are kept exactly as stored; repeated rows stay so that sums count them.
    """
    return rows.where(F.col("year").isNotNull() & F.col("n").isNotNull()).select(
        "word", F.col("year").alias("period"), "n"
    )


def read_bigram_counts(rows: DataFrame) -> DataFrame:
    """``w1, w2, period, n``: the first two words of the trimmed, white-space split
    ``ngram``; rows with fewer than two words or a missing year or count are
    dropped, and any further words are ignored."""
    words = F.split(trim_ws("ngram"), f"[{ASCII_SPACE}]+")
    return (
        rows.where(F.col("year").isNotNull() & F.col("n").isNotNull())
        .withColumn("_w", words)
        .where((F.size("_w") >= 2) & (F.get("_w", 0) != F.lit("")))
        .select(
            F.get("_w", 0).alias("w1"),
            F.get("_w", 1).alias("w2"),
            F.col("year").alias("period"),
            "n",
        )
    )


def read_stopwords(rows: DataFrame) -> DataFrame:
    """Distinct stop words exactly as stored (case and white space kept)."""
    return rows.select("word").where(F.col("word").isNotNull()).distinct()
