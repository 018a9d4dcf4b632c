"""Phrase finding by phraseness and informativeness (Tomokiyo and Hurst, 2003).

Word pairs and words are counted in a foreground period against every other
period.  With ``B`` and ``U`` the distinct pairs and words over all periods, and
``FG``, ``BG``, ``UFG`` the foreground pair, background pair and foreground word
totals, all after stop-word removal::

    p_fg = (fg + 1) / (B + FG)      p_bg = (bg + 1) / (B + BG)
    q(w) = (u(w) + 1) / (U + UFG)
    phraseness      = p_fg * (ln p_fg - ln(q(w1) * q(w2)))
    informativeness = p_fg * (ln p_fg - ln p_bg)
    score           = w_phrase * phraseness + w_info * informativeness

The five totals come from global aggregates (one row each) joined to every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def drop_stopwords(bigrams: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Pairs whose two words are both absent from the stop list (exact match).

    Spark broadcasts a stop list below its broadcast limit, so that both anti-joins
    run inside the scan's tasks, and shuffles a larger one.
    """
    stop = stopwords.select("word")
    return bigrams.join(stop.withColumnRenamed("word", "w1"), "w1", "left_anti").join(
        stop.withColumnRenamed("word", "w2"), "w2", "left_anti"
    ).select("w1", "w2", "period", "n")


def drop_stop_unigrams(unigrams: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Word rows whose word is not a stop word."""
    return unigrams.join(stopwords.select("word"), "word", "left_anti")


def _is_fg(period: Column | int) -> Column:
    return F.col("period") == (period if isinstance(period, Column) else F.lit(period))


def bigram_fg_bg_counts(bigrams: DataFrame, fg_period: int = 1960) -> DataFrame:
    """``w1, w2, fg, bg``: sums of ``n`` inside and outside the foreground period."""
    fg = _is_fg(fg_period)
    return bigrams.groupBy("w1", "w2").agg(
        F.sum(F.when(fg, F.col("n")).otherwise(0)).cast("bigint").alias("fg"),
        F.sum(F.when(fg, 0).otherwise(F.col("n"))).cast("bigint").alias("bg"),
    )


def unigram_fg_counts(unigrams: DataFrame, fg_period: int = 1960) -> DataFrame:
    """``word, u``: foreground sum per word; words seen only elsewhere keep ``u = 0``."""
    return unigrams.groupBy("word").agg(
        F.sum(F.when(_is_fg(fg_period), F.col("n")).otherwise(0)).cast("bigint").alias("u")
    )


def ngram_totals(pair_counts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """One row ``b, fg, bg, u, ufg``."""
    pairs = pair_counts.agg(
        F.count(F.lit(1)).alias("b"),
        F.coalesce(F.sum("fg"), F.lit(0)).cast("bigint").alias("fg"),
        F.coalesce(F.sum("bg"), F.lit(0)).cast("bigint").alias("bg"),
    )
    words = word_counts.agg(
        F.count(F.lit(1)).alias("u"), F.coalesce(F.sum("u"), F.lit(0)).cast("bigint").alias("ufg")
    )
    return pairs.crossJoin(words)


def bigram_with_unigrams(pair_counts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Adds ``u1`` and ``u2``, each word's foreground count, 0 when unknown.

    The word counts are stored first.  A join with a fresh aggregate on the same key
    can't be split, so a word that starts very many pairs would stay in one task.
    """
    word_counts = cut_lineage(word_counts)
    u1 = word_counts.select(F.col("word").alias("w1"), F.col("u").alias("u1"))
    u2 = word_counts.select(F.col("word").alias("w2"), F.col("u").alias("u2"))
    return (
        pair_counts.join(u1, "w1", "left")
        .join(u2, "w2", "left")
        .select(
            "w1",
            "w2",
            "fg",
            "bg",
            F.coalesce("u1", F.lit(0)).cast("bigint").alias("u1"),
            F.coalesce("u2", F.lit(0)).cast("bigint").alias("u2"),
        )
    )


def p_fg(b: Column, fg_total: Column) -> Column:
    return (F.col("fg") + 1) / (b + fg_total)


def phraseness_expr(b: Column, fg_total: Column, u: Column, ufg: Column) -> Column:
    p = p_fg(b, fg_total)
    q1 = (F.col("u1") + 1) / (u + ufg)
    q2 = (F.col("u2") + 1) / (u + ufg)
    return p * (F.log(p) - F.log(q1 * q2))


def informativeness_expr(b: Column, fg_total: Column, bg_total: Column) -> Column:
    p = p_fg(b, fg_total)
    pb = (F.col("bg") + 1) / (b + bg_total)
    return p * (F.log(p) - F.log(pb))


def phrase_scores(
    enriched: DataFrame, totals: DataFrame, w_info: float = 100.0, w_phrase: float = 1.0
) -> DataFrame:
    """``w1, w2, phraseness, informativeness, score`` for every pair of ``enriched``
    (the output of :func:`bigram_with_unigrams`) under the one-row ``totals``."""
    t = {c: F.col(f"t_{c}") for c in ("b", "fg", "bg", "u", "ufg")}
    tot = totals.select(*[F.col(c).alias(f"t_{c}") for c in ("b", "fg", "bg", "u", "ufg")])
    phr = phraseness_expr(t["b"], t["fg"], t["u"], t["ufg"])
    inf = informativeness_expr(t["b"], t["fg"], t["bg"])
    return (
        enriched.crossJoin(tot)
        .select("w1", "w2", phr.alias("phraseness"), inf.alias("informativeness"))
        .withColumn(
            "score", F.lit(w_phrase) * F.col("phraseness") + F.lit(w_info) * F.col("informativeness")
        )
    )


def top_phrases(scores: DataFrame, n: int = 10) -> DataFrame:
    """``rank, w1, w2, score``: the ``n`` best pairs, ties by ``w1`` then ``w2``.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject);
    ranks are then numbered over the ``n`` kept rows only.
    """
    order = [F.desc("score"), F.asc("w1"), F.asc("w2")]
    best = scores.select("w1", "w2", "score").orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "w1", "w2", "score"
    )


def top_phrases_per_period(scores: DataFrame, n: int) -> DataFrame:
    """``period, rank, w1, w2, score``: the ``n`` best pairs of every period.

    The rank filter becomes a window group limit, which keeps at most ``n`` rows
    per period in each task before the shuffle.
    """
    w = Window.partitionBy("period").orderBy(F.desc("score"), F.asc("w1"), F.asc("w2"))
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("period", "rank", "w1", "w2", "score")
    )


def scores_for_periods(
    bigrams: DataFrame,
    unigrams: DataFrame,
    periods: DataFrame | None = None,
    w_info: float = 100.0,
    w_phrase: float = 1.0,
) -> DataFrame:
    """Phrase scores of every pair with each row of ``periods`` (``period, w_phrase``)
    as the foreground, in one job.

    Each pair carries a map from period to its count and each word a map from
    period to its count, so the two word joins run once over the distinct
    pairs.  Pairs absent from a period still score there, so every pair is then
    expanded over the small, size-checked period table; that expansion happens
    inside the tasks and feeds the per-period top-k directly, without a shuffle
    of the expanded rows.

    Without ``periods`` every period of the pairs is a foreground, weighted
    ``w_phrase``.  The per-period sums of pairs and words are stored once as
    tables in the shared folder, since every total and join reads them.
    """
    pair_period = cut_lineage(
        bigrams.groupBy("w1", "w2", "period").agg(F.sum("n").cast("bigint").alias("n"))
    )
    if periods is None:
        periods = pair_period.select("period").distinct().withColumn("w_phrase", F.lit(w_phrase))
    per = periods.select("period", "w_phrase")
    pairs = pair_period.groupBy("w1", "w2").agg(
        F.sum("n").cast("bigint").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("period", "n"))).alias("by_period"),
    )
    word_period = cut_lineage(
        unigrams.groupBy("word", "period").agg(F.sum("n").cast("bigint").alias("n"))
    )
    # Stored, so that adaptive execution can split the pairs of a frequent word.
    words = cut_lineage(
        word_period.groupBy("word").agg(
            F.map_from_entries(F.collect_list(F.struct("period", "n"))).alias("by_period")
        )
    )

    pair_fg_tot = pair_period.groupBy("period").agg(F.sum("n").cast("bigint").alias("fg_tot"))
    word_fg_tot = word_period.groupBy("period").agg(F.sum("n").cast("bigint").alias("ufg"))
    grand = pairs.agg(
        F.count(F.lit(1)).alias("b"), F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("all_n")
    ).crossJoin(words.agg(F.count(F.lit(1)).alias("u")))
    totals = (
        per.join(pair_fg_tot, "period", "left")
        .join(word_fg_tot, "period", "left")
        .crossJoin(grand)
        .select(
            "period",
            "w_phrase",
            "b",
            "u",
            F.coalesce("fg_tot", F.lit(0)).alias("fg_tot"),
            (F.col("all_n") - F.coalesce("fg_tot", F.lit(0))).alias("bg_tot"),
            F.coalesce("ufg", F.lit(0)).alias("ufg"),
        )
    )

    m1 = words.select(F.col("word").alias("w1"), F.col("by_period").alias("m1"))
    m2 = words.select(F.col("word").alias("w2"), F.col("by_period").alias("m2"))
    enriched = pairs.join(m1, "w1", "left").join(m2, "w2", "left")

    def at(m: str) -> Column:
        return F.coalesce(F.try_element_at(F.col(m), F.col("period")), F.lit(0))

    expanded = enriched.crossJoin(F.broadcast(totals)).select(
        "period",
        "w_phrase",
        "w1",
        "w2",
        "b",
        "u",
        "fg_tot",
        "bg_tot",
        "ufg",
        at("by_period").alias("fg"),
        (F.col("total") - at("by_period")).alias("bg"),
        at("m1").alias("u1"),
        at("m2").alias("u2"),
    )
    phr = phraseness_expr(F.col("b"), F.col("fg_tot"), F.col("u"), F.col("ufg"))
    inf = informativeness_expr(F.col("b"), F.col("fg_tot"), F.col("bg_tot"))
    return expanded.select(
        "period",
        "w1",
        "w2",
        (F.col("w_phrase") * phr + F.lit(w_info) * inf).alias("score"),
    )
