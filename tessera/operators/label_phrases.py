"""Phrases typical of each label, counted in the documents themselves, and of each period.

A label's documents are the foreground and all others the background of the score in
:mod:`tessera.operators.phrases`.  Pairs that no document of a label holds have a score there too.  Of
these the score falls with the count elsewhere, so the ``n``-th best pair found so far says how rare another
one would have to be.  Mostly none is rare enough, and only pairs that a label holds are scored for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.phrases import informativeness_expr, phraseness_expr
from tessera.operators.text import each_token
from tessera.session import cut_lineage

#: Scores that agree in so many decimals tie.
DIGITS = 12


def label_pair_counts(docs: DataFrame, stopwords: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``w1, w2, label, n, lines`` and ``word, label, n, lines`` of documents with ``labels`` and ``tokens``.

    ``lines`` counts a document with several labels under the first only, and one without labels under null, so
    that its sum over the labels is the count over all documents.  Words of a pair stand next to each other, and
    neither is a stop word.
    """
    stop = stopwords.select("word")
    nexts = F.slice("tokens", 2, F.greatest(F.size("tokens") - 1, F.lit(0)))
    pairs = docs.select("labels", F.inline_outer(F.arrays_zip(F.col("tokens").alias("w1"), nexts.alias("w2")))).where("w2 is not null")
    for side in ("w1", "w2"):
        pairs = pairs.join(stop.withColumnRenamed("word", side), side, "left_anti")
    words = each_token(docs, "labels").join(stop, "word", "left_anti")

    def counted(rows: DataFrame, *keys: str) -> DataFrame:
        first = F.sum((F.coalesce("place", F.lit(0)) == 0).cast("bigint")).alias("lines")
        return rows.select(*keys, F.posexplode_outer("labels").alias("place", "label")).groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"), first)

    return counted(pairs, "w1", "w2"), counted(words, "word")


def likely_best(rows: DataFrame, totals: DataFrame, n: int, w_info: float, w_phrase: float) -> DataFrame:
    """The rows that can be among the ``n`` best of their label, judged before the counts of their words are known.

    These counts lie between 0 and that of all words, which bounds each score.  A pair whose highest score is below
    the lowest one of ``n`` others is left out, so only few pairs have to be joined to their words.
    """
    p, q = (F.col("fg") + 1) / (F.col("b") + F.col("fg_tot")), F.log(F.col("u") + F.col("ufg"))
    fixed = w_phrase * F.log(p) + w_info * (F.log(p) - F.log((F.col("total") - F.col("fg") + 1) / (F.col("b") + F.col("bg_tot"))))
    low, high = p * (fixed + 2 * w_phrase * (q - F.log(F.col("ufg") + 1))), p * (fixed + 2 * w_phrase * q)
    bounded = rows.join(F.broadcast(totals), "label").select(*rows.columns, low.alias("low"), high.alias("high"))
    order = Window.partitionBy("label").orderBy(F.desc("low"))
    surest = bounded.select("label", "low").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    bars = surest.groupBy("label").agg(F.min(F.when(F.col("rank") == n, F.col("low"))).alias("bar"))
    enough = F.col("bar").isNull() | (F.col("high") + F.abs("high") * 1e-9 + 2 * 10.0**-DIGITS >= F.col("bar"))
    return bounded.join(F.broadcast(bars), "label").where(enough).select(*rows.columns)


def rare_enough(totals: DataFrame, found: DataFrame, n: int, w_info: float, w_phrase: float) -> DataFrame:
    """Adds ``most``: the largest count elsewhere with which a pair without a count of the label can still be
    among the ``n`` best, given the best pairs ``found`` so far."""
    worst = found.groupBy("label").agg(F.count(F.lit(1)).alias("k"), F.min("score").alias("worst"))
    p = 1 / (F.col("b") + F.col("fg_tot"))
    # the score without a count, if neither word occurs in the label's documents either
    best = w_phrase * (F.log(p) + 2 * F.log(F.col("u") + F.col("ufg"))) + w_info * (F.log(p) + F.log(F.col("b") + F.col("bg_tot")))
    most = F.exp((best - (F.col("worst") - 10.0**-DIGITS) / p) / w_info + 1e-9) - 1
    return totals.join(worst, "label", "left").withColumn("most", F.when(F.col("k") >= n, most).otherwise(float("inf")))


def best_pairs(
    pairs: DataFrame, words: DataFrame, totals: DataFrame, n: int, w_info: float, w_phrase: float, digits: int | None = None
) -> DataFrame:
    """``label, rank, w1, w2, fg, score``: the ``n`` best pairs of each label, ties by ``w1``, then ``w2``.

    ``pairs`` has ``w1, w2, total`` and ``by_label``, the ``label, fg`` of each label that holds the pair; ``words``
    has ``word, label, n`` and ``totals`` a row ``label, b, u, fg_tot, bg_tot, ufg`` for each label.  All are read several times.
    """

    def scored(rows: DataFrame) -> DataFrame:
        rows = cut_lineage(likely_best(rows, totals, n, w_info, w_phrase)).withColumn("bg", F.col("total") - F.col("fg"))
        for side, name in (("w1", "u1"), ("w2", "u2")):
            rows = rows.join(words.select("label", F.col("word").alias(side), F.col("n").alias(name)), ["label", side], "left")
        rows = rows.fillna(0, ["u1", "u2"]).join(totals, "label")
        phraseness = phraseness_expr(F.col("b"), F.col("fg_tot"), F.col("u"), F.col("ufg"))
        informativeness = informativeness_expr(F.col("b"), F.col("fg_tot"), F.col("bg_tot"))
        return rows.select("label", "w1", "w2", "fg", (w_phrase * phraseness + w_info * informativeness).alias("score"))

    def best(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("label").orderBy(F.desc("score" if digits is None else F.round("score", digits)), "w1", "w2")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    found = cut_lineage(best(scored(pairs.select("w1", "w2", "total", F.inline("by_label")))))
    wanted = rare_enough(totals, found, n, w_info, w_phrase).where("most >= 1").select("label", "most")
    absent = pairs.join(F.broadcast(wanted), (F.col("total") <= F.col("most")) & ~F.array_contains("by_label.label", F.col("label")))
    both = best(found.drop("rank").unionByName(scored(absent.select("w1", "w2", "total", "label", F.lit(0).cast("bigint").alias("fg")))))
    return both.select("label", F.col("rank").cast("int").alias("rank"), "w1", "w2", "fg", "score")


def _totals(labels: DataFrame, pairs: DataFrame, words: DataFrame, distinct_words: DataFrame) -> DataFrame:
    """The ``totals`` of :func:`best_pairs`, stored."""
    totals = labels
    for rows, value, name in ((pairs.select(F.inline("by_label")), "fg", "fg_tot"), (words, "n", "ufg")):
        totals = totals.join(rows.groupBy("label").agg(F.sum(value).alias(name)), "label", "left").fillna(0, [name])
    grand = pairs.agg(F.count(F.lit(1)).alias("b"), F.sum("total").alias("all_n")).crossJoin(distinct_words.agg(F.count(F.lit(1)).alias("u")))
    return cut_lineage(totals.crossJoin(grand).withColumn("bg_tot", F.col("all_n") - F.col("fg_tot")))


def top_phrases_per_label(
    docs: DataFrame, stopwords: DataFrame, n: int = 10, w_info: float = 100.0, w_phrase: float = 1.0
) -> DataFrame:
    """``label, rank, w1, w2, fg, score``: the ``n`` best pairs of each label, ties by ``w1``, then ``w2``.

    Neither weight may be negative, and ``w_info`` must be positive.
    """
    pairs, words = label_pair_counts(docs, stopwords)
    held = F.collect_list(F.when(F.col("label").isNotNull(), F.struct("label", F.col("n").alias("fg")))).alias("by_label")
    pairs, words = cut_lineage(pairs.groupBy("w1", "w2").agg(F.sum("lines").alias("total"), held)), cut_lineage(words.drop("lines"))
    labels = docs.select(F.explode("labels").alias("label")).distinct()
    totals = _totals(labels, pairs, words.where("label is not null"), words.select("word").distinct())
    return best_pairs(pairs, words.where("label is not null"), totals, n, w_info, w_phrase, DIGITS)


def top_phrases_of_periods(bigrams: DataFrame, unigrams: DataFrame, n: int, w_info: float = 100.0, w_phrase: float = 1.0) -> DataFrame:
    """``period, rank, w1, w2, score``: the ``n`` best pairs with each period of the pairs in turn as the foreground.

    The weights are bounded as for :func:`top_phrases_per_label`.
    """
    summed = bigrams.groupBy("w1", "w2", F.col("period").alias("label")).agg(F.sum("n").cast("bigint").alias("fg"))
    pairs = cut_lineage(summed.groupBy("w1", "w2").agg(F.sum("fg").alias("total"), F.collect_list(F.struct("label", "fg")).alias("by_label")))
    words = cut_lineage(unigrams.groupBy("word", F.col("period").alias("label")).agg(F.sum("n").cast("bigint").alias("n")))
    labels = pairs.select(F.explode("by_label.label").alias("label")).distinct()
    best = best_pairs(pairs, words, _totals(labels, pairs, words, words.select("word").distinct()), n, w_info, w_phrase)
    return best.select(F.col("label").alias("period"), "rank", "w1", "w2", "score")
