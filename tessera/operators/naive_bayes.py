"""Multinomial Naive Bayes over multi-label documents, as joins and aggregates.

``c(w,y)`` counts word ``w`` under label ``y``, ``T(y)`` is its sum over words,
``n(y)`` the training lines carrying ``y``, ``K`` the number of labels and ``V``
the vocabulary size.  A line with several labels counts in full under each::

    log_prior(y) = ln((n(y) + 1) / (sum of n + K))
    score(d, y)  = log_prior(y) + sum over known tokens w of d of ln((c(w,y)+1) / (T(y)+V))

Scoring never expands a document by labels: with ``m`` known tokens,
``score = log_prior + sum(tf * ln(c + 1)) - m * ln(T + V)`` and a zero count adds
nothing to the sum, so a sparse join with the count table is enough.

Inputs are documents with ``line_id``, ``labels`` (array) and ``tokens`` (array).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.relational import portable
from tessera.operators.text import each_token
from tessera.session import cut_lineage


@dataclass
class NaiveBayesModel:
    """The model tables: ``counts(word, label, n)``, ``labels(label, n_docs, n_tokens,
    log_prior)`` and ``vocab(word)``; ``vocab_size`` is a one-row table ``v``.

    Several models can share these tables, told apart by further columns, such as a fold, that
    the functions below take as ``by``."""

    counts: DataFrame
    labels: DataFrame
    vocab: DataFrame
    vocab_size: DataFrame


def word_label_counts(train: DataFrame, first_label_only: bool = False) -> DataFrame:
    """``word, label, n``: token occurrences under each label of the lines.

    Both explodes happen inside one task, and partial aggregation collapses the
    pairs before the shuffle.  With ``first_label_only`` a line's tokens count only
    under its first label.
    """
    labels = F.slice("labels", 1, 1) if first_label_only else F.col("labels")
    pairs = each_token(train.select(F.explode(labels).alias("label"), "tokens"), "label")
    return pairs.groupBy("word", "label").agg(F.count(F.lit(1)).alias("n"))


def label_stats(train: DataFrame) -> DataFrame:
    """``label, n_docs, n_tokens``: lines carrying each label and their token total."""
    return (
        train.select(F.explode("labels").alias("label"), F.size("tokens").alias("k"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("k").cast("bigint").alias("n_tokens"))
    )


def _to_each(rows: DataFrame, few: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Every row with the rows of the same model from a table of labels or totals."""
    return rows.join(few, list(by)) if by else rows.crossJoin(few)


def priors(stats: DataFrame, *by: str) -> DataFrame:
    """Adds ``log_prior = ln((n + 1) / (S + K))`` to label statistics.

    ``S`` and ``K`` come from an aggregate with one row for each model, joined to every label.
    """
    totals = stats.groupBy(*by).agg(
        F.sum("n_docs").alias("_s"), F.count(F.lit(1)).alias("_k")
    )
    return _to_each(stats, totals, by).select(
        *stats.columns,
        F.log((F.col("n_docs") + 1) / (F.col("_s") + F.col("_k"))).alias("log_prior"),
    )


def vocabulary(train: DataFrame) -> DataFrame:
    """Distinct training tokens ``word``, including those of unlabelled lines."""
    return each_token(train).distinct()


def train(train_docs: DataFrame) -> NaiveBayesModel:
    """Fit the model tables from training documents, whose words are counted once and stored."""
    words = cut_lineage(all_word_counts(train_docs))
    n_docs = train_docs.select(F.explode("labels").alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    n_tokens = words.groupBy("label").agg(F.sum("n").alias("n_tokens"))
    return from_counts(words, cut_lineage(n_docs.join(n_tokens, "label", "left").fillna(0, ["n_tokens"])))


def without_each_fold(train_docs: DataFrame, folds: int) -> NaiveBayesModel:
    """One model for each fold of documents with a ``fold`` from 0, trained on all other folds.

    Everything is counted once.  A model is the total less what its own fold counted.
    """

    def others(rows: DataFrame, keys: list[str], *values: str) -> DataFrame:
        own = [F.sum(F.when(F.col("fold") == k, F.col(v)).otherwise(0)).alias(f"{v}_{k}") for v in values for k in range(folds)]
        summed = rows.groupBy(*keys).agg(*own)
        left = [
            F.struct(F.lit(k).alias("fold"), *[sum((F.col(f"{v}_{j}") for j in range(folds) if j != k), F.lit(0)).alias(v) for v in values])
            for k in range(folds)
        ]
        return summed.select(*keys, F.inline(F.array(*left))).where(F.col(values[0]) > 0)

    one = F.lit(1).cast("bigint").alias("n")
    words = train_docs.select("fold", F.explode_outer("labels").alias("label"), "tokens")
    counts = cut_lineage(others(words.select("fold", "label", F.explode("tokens").alias("word"), one), ["word", "label"], "n"))
    stats = train_docs.select("fold", F.explode("labels").alias("label"), one.alias("n_docs"), F.size("tokens").cast("bigint").alias("n_tokens"))
    vocab = counts.select("fold", "word").distinct()
    return NaiveBayesModel(
        counts=counts.where("label is not null"),
        labels=priors(others(stats, ["label"], "n_docs", "n_tokens"), "fold"),
        vocab=vocab,
        vocab_size=vocab.groupBy("fold").agg(F.count(F.lit(1)).alias("v")),
    )


def from_counts(words: DataFrame, stats: DataFrame) -> NaiveBayesModel:
    """The model of ``words(word, label, n)`` and ``stats(label, n_docs, n_tokens)``.

    Words of unlabelled documents have a null label and only count for the vocabulary.
    """
    vocab = words.select("word").distinct()
    return NaiveBayesModel(words.where("label is not null"), priors(stats), vocab, vocab.agg(F.count(F.lit(1)).alias("v")))


def all_word_counts(train_docs: DataFrame) -> DataFrame:
    """``word, label, n`` with a null label for unlabelled documents, for :func:`from_counts`."""
    pairs = train_docs.select(F.explode_outer("labels").alias("label"), "tokens")
    return each_token(pairs, "label").groupBy("word", "label").agg(F.count(F.lit(1)).alias("n"))


def word_rows(model: NaiveBayesModel, *by: str) -> DataFrame:
    """One row per training word, stored: ``word, total, by_label``, with ``ln(n + 1)`` for each label of the word.

    Terms are joined to it once, and since it is a stored table, adaptive execution
    can split the terms of a word that stands in very many lines.
    """
    part = F.when(F.col("label").isNotNull(), F.struct("label", F.log1p("n").alias("part")))
    rows = model.vocab.join(model.counts, [*by, "word"], "left").groupBy(*by, "word")
    return cut_lineage(rows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.collect_list(part).alias("by_label")))


def known_terms(docs: DataFrame, words: DataFrame, *by: str, besides: DataFrame | None = None) -> DataFrame:
    """``line_id, word`` for each token that has a row in ``words``, with its columns, without the few words of ``besides``.

    A line seldom repeats a rare word, so tokens aren't counted per line first, which would shuffle them once more.
    """
    terms = each_token(docs, "line_id", *by)
    if besides is not None:
        terms = terms.join(F.broadcast(besides.select(*by, "word")), [*by, "word"], "left_anti")
    return terms.join(words, [*by, "word"])


#: Label counts of frequent words that are copied to every task, 12 bytes each.
COMMON_COUNTS = 4_000_000


def common_from(words: DataFrame, room: int) -> int:
    """The smallest power of two so that the words with this total or more have at most ``room`` label counts."""
    power = F.floor(F.log2(F.greatest("total", F.lit(1))))
    sizes = words.groupBy(power.alias("power")).agg(F.sum(F.size("by_label") + 1).alias("n")).collect()
    least = 63
    for row in sorted(sizes, key=lambda r: -r["power"]):
        room -= row["n"]
        if room < 0:
            break
        least = row["power"]
    return 2**least if least < 63 else 2**63 - 1


#: Tokens whose label counts are summed up at a time.
AT_ONCE = 20_000


def _copied(common: DataFrame, labels: list[str], by: tuple[str, ...]) -> Broadcast:
    """The label counts of frequent words as arrays for every task.

    These are the distinct words, for each model the row of each word, where each row ends, and the labels and
    parts of all rows.  The last row is empty, for words that a model doesn't have.  The place after the labels
    counts the tokens.
    """
    table = common.select("word", F.col("by_label.label"), F.col("by_label.part"), *by).toArrow().combine_chunks()
    word, label, part = (table.column(i).combine_chunks() for i in range(3))
    models = list(zip(*[c.to_pylist() for c in table.columns[3:]])) if by else [()] * len(table)
    numbers = {m: i for i, m in enumerate(dict.fromkeys(models))}
    coded = word.dictionary_encode()
    rows = np.full((len(numbers) + 1, len(coded.dictionary) + 1), len(table), np.int32)
    rows[[numbers[m] for m in models], coded.indices.to_numpy()] = np.arange(len(table))
    sizes = np.diff(label.offsets.to_numpy())
    first = np.cumsum(sizes) - sizes
    places = np.insert(pc.index_in(label.flatten(), pa.array(labels, pa.string())).to_numpy(), first, len(labels))
    parts = np.insert(part.flatten().to_numpy(), first, 1.0)
    ends = np.append(0, np.append(np.cumsum(sizes + 1), len(parts)))
    return common.sparkSession.sparkContext.broadcast((coded.dictionary, numbers, rows, ends, places.astype(np.int32), parts))


def _near_sums(copied: Broadcast, k: int, by: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each line, the summed parts of its frequent words for each label, how many these are, and its other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, numbers, rows, row_ends, places, parts = copied.value
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                lists = batch.column(0)
                ends = lists.offsets.to_numpy()
                tokens, ends = lists.values.slice(ends[0], ends[-1] - ends[0]), ends - ends[0]
                line = np.repeat(np.arange(len(batch)), np.diff(ends))
                models = zip(*[c.to_pylist() for c in batch.columns[2:]]) if by else [()] * len(batch)
                model = np.array([numbers.get(m, len(numbers)) for m in models])
                row = rows[model[line], pc.fill_null(pc.index_in(tokens, words), len(words)).to_numpy()]
                sums = np.zeros((len(batch), k + 1))
                for first in range(0, len(row), AT_ONCE):
                    some, of = row[first : first + AT_ONCE], line[first : first + AT_ONCE]
                    sizes = row_ends[some + 1] - row_ends[some]
                    found = np.arange(sizes.sum()) + np.repeat(row_ends[some] - np.cumsum(sizes) + sizes, sizes)
                    cells = np.repeat((of - of[0]) * (k + 1), sizes) + places[found]
                    lines = of[-1] - of[0] + 1
                    sums[of[0] : of[-1] + 1] += np.bincount(cells, parts[found], lines * (k + 1)).reshape(lines, k + 1)
                other = row == len(row_ends) - 2
                left = np.append(0, np.cumsum(other))[ends].astype(np.int32)
                cells = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * (k + 1), sums.ravel())
                others = pa.ListArray.from_arrays(left, tokens.filter(pa.array(other)))
                yield pa.record_batch([*batch.columns[1:], cells, others], ["line_id", *by, "sums", "others"])

    return run


def scores(model: NaiveBayesModel, test_docs: DataFrame, *by: str) -> DataFrame:
    """``line_id, label, score`` for every test line with a known token and every label.

    Most tokens are frequent words.  Their counts are copied to every task, which sums them up for each line.
    Only the tokens of other words are shuffled to their counts.
    """
    words = word_rows(model, *by)
    least = common_from(words, COMMON_COUNTS)
    labels = sorted(row["label"] for row in model.labels.select("label").distinct().collect())
    copied = _copied(words.where(F.col("total") >= least), labels, by)
    asked = test_docs.select("tokens", "line_id", *by)
    schema = StructType([*asked.drop("tokens").schema, *StructType.fromDDL("sums array<double>, others array<string>")])
    near = cut_lineage(asked.mapInArrow(portable(_near_sums(copied, len(labels), by)), schema))
    copied.destroy()
    far = known_terms(near.withColumnRenamed("others", "tokens"), words.where(F.col("total") < least), *by)
    # the part without a label adds up to the number of known tokens
    token = F.array(F.struct(F.lit(None).cast("string").alias("label"), F.lit(1.0).alias("part")))
    parts = far.select("line_id", F.inline(F.concat(token, "by_label"))).repartition("line_id")
    sums = parts.groupBy("line_id", "label").agg(F.sum("part").alias("s"))
    labelled = F.when(F.col("label").isNotNull(), F.struct("label", "s"))
    rest = sums.groupBy("line_id").agg(
        F.max(F.when(F.col("label").isNull(), F.col("s"))).alias("m"), F.map_from_entries(F.collect_list(labelled)).alias("by_label")
    )
    known = F.get("sums", F.lit(len(labels))) + F.coalesce("m", F.lit(0.0))
    lines = near.drop("others").join(rest, "line_id", "left").withColumn("m", known).where("m > 0")
    places = model.labels.sparkSession.createDataFrame(list(enumerate(labels)), "place int, label string")
    lab = _to_each(model.labels, model.vocab_size, by).join(F.broadcast(places), "label").select(
        *by, "label", "place", "log_prior", F.log(F.col("n_tokens") + F.col("v")).alias("log_denom")
    )
    s = F.get("sums", F.col("place")) + F.coalesce(F.try_element_at("by_label", F.col("label")), F.lit(0.0))
    return _to_each(lines, F.broadcast(lab), by).select(
        "line_id", "label", (F.col("log_prior") + s - F.col("m") * F.col("log_denom")).alias("score")
    )


def best_label(scored: DataFrame, digits: int | None = None) -> DataFrame:
    """``line_id, label, score``: the highest score per line, ties to the smallest label.

    With ``digits``, scores that are equal after rounding tie.  A single hash aggregate, no sort.
    """
    rounded = F.col("score") if digits is None else F.round("score", digits)
    best = scored.groupBy("line_id").agg(F.min(F.struct((-rounded).alias("ns"), "label", "score")).alias("b"))
    return best.select("line_id", "b.label", "b.score")


def doubtful_labels(docs: DataFrame, scored: DataFrame, digits: int | None = None) -> DataFrame:
    """``line_id, doc_id, labels, suggested, margin`` of labelled lines whose best label isn't among their own.

    ``scored`` comes from a model that has not seen the lines.  ``margin`` is how far the suggested label's score
    exceeds the best one of the line's own labels, null if the model knows none of these.
    """
    rounded = F.col("score") if digits is None else F.round("score", digits)
    own = F.array_contains("labels", F.col("label"))
    labelled = docs.where(F.size("labels") > 0).select("line_id", "doc_id", "labels")
    best = labelled.join(scored, "line_id").groupBy("line_id", "doc_id", "labels").agg(
        F.min(F.struct((-rounded).alias("ns"), "label", "score")).alias("b"), F.max(F.when(own, F.col("score"))).alias("own")
    )
    return best.where(~F.array_contains("labels", F.col("b.label"))).select(
        "line_id", "doc_id", "labels", F.col("b.label").alias("suggested"), (F.col("b.score") - F.col("own")).alias("margin")
    )


def accuracy(test_docs: DataFrame, predictions: DataFrame, *by: str) -> DataFrame:
    """``n_test, n_correct, accuracy`` over all test lines; unpredicted lines are misses."""
    joined = test_docs.select("line_id", *by, "labels").join(
        predictions.select("line_id", F.col("label").alias("pred")), "line_id", "left"
    )
    hit = F.coalesce(F.array_contains("labels", F.col("pred")), F.lit(False))
    return joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(hit.cast("bigint")).alias("n_correct"),
    ).select(
        *by,
        "n_test",
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")).alias("accuracy"),
    )


def event_counts(train_docs: DataFrame, first_label_only: bool = False) -> DataFrame:
    """The four counters ``kind, label, word, n``: ``Y=y`` lines per label, ``Y=*``
    label assignments, ``Y=y,W=w`` tokens per label and word, ``Y=y,W=*`` tokens per
    label.  With ``first_label_only`` only the first label gets word counts."""
    stats = label_stats(train_docs)
    null_s = F.lit(None).cast("string")
    per_label = stats.select(F.lit("Y=y").alias("kind"), "label", null_s.alias("word"), F.col("n_docs").alias("n"))
    per_label_tokens = stats.select(
        F.lit("Y=y,W=*").alias("kind"), "label", null_s.alias("word"), F.col("n_tokens").alias("n")
    )
    assignments = train_docs.agg(
        F.coalesce(F.sum(F.size("labels")), F.lit(0)).cast("bigint").alias("n")
    ).select(F.lit("Y=*").alias("kind"), null_s.alias("label"), null_s.alias("word"), "n")
    words = word_label_counts(train_docs, first_label_only).select(
        F.lit("Y=y,W=w").alias("kind"), "label", "word", "n"
    )
    return per_label.unionByName(assignments).unionByName(words).unionByName(per_label_tokens)


def event_key(kind: str = "kind") -> F.Column:
    """The text key of an event counter: ``Y=y``, ``Y=*``, ``Y=y,W=w`` or ``Y=y,W=*``."""
    k = F.col(kind)
    return (
        F.when(k == "Y=*", F.lit("Y=*"))
        .when(k == "Y=y", F.concat(F.lit("Y="), "label"))
        .when(k == "Y=y,W=*", F.concat(F.lit("Y="), "label", F.lit(",W=*")))
        .otherwise(F.concat(F.lit("Y="), "label", F.lit(",W="), "word"))
    )


def word_label_map(counts: DataFrame) -> DataFrame:
    """``word, counts``: one ``map<label, n>`` per word (keys are unique per word)."""
    return counts.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("counts")
    )


def merge_label_maps(*maps: DataFrame) -> DataFrame:
    """Add per-word label maps key by key: explode, sum per (word, label), regroup."""
    longs = None
    for m in maps:
        part = m.select("word", F.explode("counts").alias("label", "n"))
        longs = part if longs is None else longs.unionByName(part)
    summed = longs.groupBy("word", "label").agg(F.sum("n").alias("n"))
    return word_label_map(summed)
