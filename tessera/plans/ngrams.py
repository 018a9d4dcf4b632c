"""Descriptive jobs over the raw word and word-pair count tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.relational import (
    flat_map_rows,
    join_multiway,
    udf_scalar,
    union_distinct,
)
from tessera.operators.text import tokenize_corpus as _tokens
from tessera.plans.documents import PARSED_DOCS_CTE, documents
from tessera.plans.phrases import NGRAMS_CTE, read_bigram_counts, read_unigram_counts
from tessera.session import load_table


def bigram_rows_per_year(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "bigram_counts").groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("n").isNull(), 1).otherwise(0)).cast("bigint").alias("n_null_counts"),
    )


def unigram_total_per_year(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "unigram_counts").groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("n").cast("bigint").alias("total")
    )


def _word_period_sums(spark: SparkSession, root: str) -> DataFrame:
    return read_unigram_counts(spark, root).groupBy("word", "period").agg(
        F.sum("n").cast("bigint").alias("s")
    )


def word_peak_period(spark: SparkSession, root: str) -> DataFrame:
    """Period of each word's largest count (earliest on ties), by one hash aggregate
    over ``max(struct(s, -period))``."""
    best = _word_period_sums(spark, root).groupBy("word").agg(
        F.max(F.struct(F.col("s"), (-F.col("period")).alias("np"))).alias("b"),
        F.sum("s").cast("bigint").alias("total"),
    )
    return best.select(
        "word",
        (-F.col("b.np")).cast("int").alias("peak_period"),
        F.col("b.s").alias("peak_n"),
        "total",
    )


def word_count_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population variance of each word's per-period sums; both aggregates
    merge partial states, so the result does not depend on partitioning."""
    return _word_period_sums(spark, root).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.avg(F.col("s").cast("double")).alias("mean"),
        F.var_pop(F.col("s").cast("double")).alias("variance"),
    )


def distinct_bigram_rows(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "bigram_counts").select("ngram", "year", "n").distinct()


def ngram_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    pairs = read_bigram_counts(spark, root)
    return union_distinct(
        read_unigram_counts(spark, root).select("word"),
        pairs.select(F.col("w1").alias("word")),
        pairs.select(F.col("w2").alias("word")),
    )


def _normalize(words: pd.Series) -> pd.Series:
    return words.str.strip('"').str.lower()


def normalized_words(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct word with its user-defined normal form: surrounding double
    quotes removed, then Unicode lower case.  The function runs as an
    Arrow-batched pandas UDF over distinct words only."""
    norm = udf_scalar(_normalize, "string")
    words = read_unigram_counts(spark, root).select("word").distinct()
    return words.select("word", norm("word").alias("norm"))


def word_median_period(spark: SparkSession, root: str) -> DataFrame:
    """First period by which a word reaches half its total count: a running sum
    over each word's few periods, then the smallest qualifying period."""
    s = _word_period_sums(spark, root)
    w = Window.partitionBy("word").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    running = s.select(
        "word",
        "period",
        F.sum("s").over(w).alias("cum"),
        F.sum("s").over(Window.partitionBy("word")).alias("total"),
    )
    return running.where(F.col("cum") * 2 >= F.col("total")).groupBy("word").agg(
        F.first("total").cast("bigint").alias("total"), F.min("period").cast("int").alias("median_period")
    )


def bigram_word_occurrences(spark: SparkSession, root: str) -> DataFrame:
    both = F.array(
        F.struct(F.col("w1").alias("word"), F.lit(1).alias("slot")),
        F.struct(F.col("w2").alias("word"), F.lit(2).alias("slot")),
    )
    rows = flat_map_rows(read_bigram_counts(spark, root), both, "o", "period", "n")
    return rows.select("word", "slot", "period", "n")


def word_profile(spark: SparkSession, root: str) -> DataFrame:
    """Unigram total, first-word total and document occurrences per word, joined."""
    a = read_unigram_counts(spark, root).groupBy("word").agg(F.sum("n").cast("bigint").alias("unigram_n"))
    b = read_bigram_counts(spark, root).groupBy(F.col("w1").alias("word")).agg(
        F.sum("n").cast("bigint").alias("first_word_n")
    )
    c = _tokens(documents(spark, root)).groupBy(F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("doc_n")
    )
    return join_multiway([a, b, c], "word", null_safe=False).select(
        "word", "unigram_n", "first_word_n", "doc_n"
    )


BIGRAM_ROWS_PER_YEAR_SQL = """
SELECT year, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN n IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_counts
FROM bigram_counts GROUP BY year"""

UNIGRAM_TOTAL_PER_YEAR_SQL = """
SELECT year, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(n) AS BIGINT) AS total
FROM unigram_counts GROUP BY year"""

_WORD_PERIOD_CTE = NGRAMS_CTE + """
, s AS (SELECT word, period, sum(n) AS s FROM uni GROUP BY word, period)"""

WORD_PEAK_PERIOD_SQL = _WORD_PERIOD_CTE + """
, r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY s DESC, period) AS k,
               sum(s) OVER (PARTITION BY word) AS total FROM s)
SELECT word, CAST(period AS INTEGER) AS peak_period, CAST(s AS BIGINT) AS peak_n, CAST(total AS BIGINT) AS total
FROM r WHERE k = 1"""

WORD_COUNT_DISPERSION_SQL = _WORD_PERIOD_CTE + """
SELECT word, CAST(count(*) AS BIGINT) AS n_periods, avg(s) AS mean, var_pop(s) AS variance
FROM s GROUP BY word"""

DISTINCT_BIGRAM_ROWS_SQL = "SELECT DISTINCT ngram, year, n FROM bigram_counts"

NGRAM_VOCABULARY_SQL = NGRAMS_CTE + """
SELECT word FROM uni UNION SELECT w1 FROM big UNION SELECT w2 FROM big"""

NORMALIZED_WORDS_SQL = NGRAMS_CTE + """
SELECT word, lower(regexp_replace(word, '^"+|"+$', '', 'g')) AS norm FROM (SELECT DISTINCT word FROM uni)"""

WORD_MEDIAN_PERIOD_SQL = _WORD_PERIOD_CTE + """
, r AS (SELECT *, sum(s) OVER (PARTITION BY word ORDER BY period ROWS UNBOUNDED PRECEDING) AS cum,
               sum(s) OVER (PARTITION BY word) AS total FROM s)
SELECT word, CAST(any_value(total) AS BIGINT) AS total, CAST(min(period) AS INTEGER) AS median_period
FROM r WHERE cum * 2 >= total GROUP BY word"""

BIGRAM_WORD_OCCURRENCES_SQL = NGRAMS_CTE + """
SELECT w1 AS word, 1 AS slot, period, n FROM big
UNION ALL SELECT w2, 2, period, n FROM big"""

WORD_PROFILE_SQL = (
    PARSED_DOCS_CTE
    + NGRAMS_CTE.replace("WITH", ",", 1)
    + """
, a AS (SELECT word, CAST(sum(n) AS BIGINT) AS unigram_n FROM uni GROUP BY word)
, b AS (SELECT w1 AS word, CAST(sum(n) AS BIGINT) AS first_word_n FROM big GROUP BY w1)
, c AS (SELECT word, CAST(count(*) AS BIGINT) AS doc_n FROM (SELECT unnest(tokens) AS word FROM docs) GROUP BY word)
SELECT a.word, unigram_n, first_word_n, doc_n FROM a JOIN b ON a.word = b.word JOIN c ON a.word = c.word"""
)
