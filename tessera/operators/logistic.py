"""One-vs-rest logistic regression on hashed binary features.

No intercept; weights start at zero.  For a document ``d`` with feature set
``F(d)`` and label ``y``::

    p(d, y) = 1 / (1 + exp(-clamp(sum of w[y, j] over j in F(d), -20, 20)))

The label set is fixed and small, so weights are kept wide: one row per
feature with one weight column per label.  Hashing bounds their number, so a
training step copies them to every task.  Each task sums the gradient of its own
examples, and one aggregate per feature adds these up.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import portable
from tessera.session import IterationStore, cut_lineage

CLAMP = 20.0
#: Shards of the per-example trainer.  The model depends on it, so it doesn't follow the size of the input.
SHARDS = 16


def label_names(label_set: DataFrame) -> list[str]:
    """Labels of the label set in ``position`` order."""
    rows = label_set.select("label", "position").collect()
    return [r["label"] for r in sorted(rows, key=lambda r: r["position"])]


def _w(i: int) -> str:
    return f"w{i}"


def targets(docs: DataFrame, labels: Sequence[str], *keep: str) -> DataFrame:
    """``line_id``, the columns ``keep`` and ``t0..tK``: 1.0 where the line carries the label, else 0.0."""
    return docs.select(
        "line_id",
        *keep,
        *[F.array_contains("labels", F.lit(lab)).cast("double").alias(f"t{i}") for i, lab in enumerate(labels)],
    )


def long_targets(docs: DataFrame, labels: Sequence[str]) -> DataFrame:
    """``line_id, label, target`` for every line and label of the set."""
    pairs = F.array(
        *[F.struct(F.lit(lab).alias("label"), F.array_contains("labels", F.lit(lab)).cast("int").alias("target"))
          for lab in labels]
    )
    return docs.select("line_id", F.inline(pairs))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.least(F.greatest(z, F.lit(-CLAMP)), F.lit(CLAMP))))


def _copied(weights: DataFrame, k: int) -> Broadcast:
    """The weight table as arrays for every task: each feature's row, and the rows, of which the last is 0 for unknown features.

    A weight table never has more rows than there are hash buckets, which bounds what is copied.
    """
    table = weights.select("feature", *[_w(i) for i in range(k)]).toArrow()
    known, values = table.column(0).to_numpy(), np.zeros((len(table) + 1, k))
    for i in range(k):
        values[:-1, i] = table.column(i + 1).to_numpy()
    row = np.full(int(known.max(initial=-1)) + 2, len(known), np.int32)
    row[known] = np.arange(len(known), dtype=np.int32)
    return weights.sparkSession.sparkContext.broadcast((row, values))


#: Examples whose weights are looked up at a time, so few that these stay in the processor's cache.
AT_ONCE = 50


def _sums(ends: np.ndarray, found: np.ndarray, row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The summed weights of each example, whose features end in ``found`` where ``ends`` says."""
    z = np.zeros((len(ends) - 1, values.shape[1]))
    for first in range(0, len(z), AT_ONCE):
        at = ends[first : first + AT_ONCE + 1]
        own = values.take(row.take(found[at[0] : at[-1]], mode="clip"), axis=0)
        some = np.flatnonzero(np.diff(at))
        if len(some):
            z[first + some] = np.add.reduceat(own, at[some] - at[0], axis=0)
    return z


def _probabilities(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -CLAMP, CLAMP)))


def _columns(batch: pa.RecordBatch, first: int) -> np.ndarray:
    return np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[first:]], axis=1)


def margins(features: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """``line_id, z0..zK``: summed weights of each line's features (0 when unknown)."""
    copied, names = _copied(weights, k), ["line_id", *[f"z{i}" for i in range(k)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            z = _sums(lists.offsets.to_numpy(), lists.values.to_numpy(), *copied.value)
            yield pa.record_batch([batch.column(0), *map(pa.array, z.T)], names)

    schema = "line_id bigint, " + ", ".join(f"{n} double" for n in names[1:])
    return features.select("line_id", "features").mapInArrow(portable(run), schema)


@dataclass
class Examples:
    """Training examples ``line_id, features, t0..tK`` and their count."""

    table: DataFrame
    count: int


def prepare(features: DataFrame, tgt: DataFrame | None = None, store: bool = True) -> Examples:
    """Join features to targets once; without ``tgt``, ``features`` holds them already.

    With ``store`` (for many epochs) the table is persisted with one part for each core, as each part adds a
    gradient to the shuffle of every epoch; lost cache blocks are recomputed from the inputs."""
    table = features if tgt is None else features.join(tgt, "line_id", "right")
    if store:
        table = table.repartition(table.sparkSession.sparkContext.defaultParallelism, "line_id").persist(StorageLevel.MEMORY_AND_DISK)
    return Examples(table, table.count())


def empty_weights(spark, k: int) -> DataFrame:
    schema = "feature int, " + ", ".join(f"{_w(i)} double" for i in range(k))
    return spark.createDataFrame([], schema)


def _log_likelihood(target: np.ndarray, p: np.ndarray) -> float:
    return float(np.log(np.where(target > 0.5, p, 1 - p)).sum())


def _gradient(k: int, scale: float, copied: Broadcast, with_likelihood: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``scale * (target - p)``, summed over a task's examples for each of their features.

    With ``with_likelihood``, feature -1 has the log-likelihood of the examples as its first weight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen, lcl = np.zeros((k, 0)), np.zeros(0, bool), 0.0
        for batch in batches:
            lists = batch.column(0)
            ends = lists.offsets.to_numpy()
            found = lists.values.to_numpy()[ends[0] : ends[-1]]
            ends = ends - ends[0]
            more = int(found.max(initial=-1)) + 1 - len(seen)
            if more > 0:
                total, seen = np.pad(total, ((0, 0), (0, more))), np.pad(seen, (0, more))
            seen[found] = True
            target, p = _columns(batch, 1), _probabilities(_sums(ends, found, *copied.value))
            step = scale * (target - p)
            lcl += _log_likelihood(target, p) if with_likelihood else 0.0
            for i in range(k):
                total[i] += np.bincount(found, np.repeat(step[:, i], np.diff(ends)), len(seen))
        if with_likelihood:
            yield pa.record_batch([pa.array([-1], pa.int32()), *[pa.array([lcl if i == 0 else 0.0]) for i in range(k)]], ["feature", *map(_w, range(k))])
        features = np.flatnonzero(seen).astype(np.int32)
        for first in range(0, len(features), 100_000):
            some = features[first : first + 100_000]
            yield pa.record_batch([pa.array(some), *[pa.array(total[i][some]) for i in range(k)]], ["feature", *map(_w, range(k))])

    return run


def gradient_step(
    ex: Examples, weights: DataFrame, k: int, rate: float, mu: float, keep: Callable[[DataFrame], DataFrame] = cut_lineage,
    likelihoods: list[float] | None = None,
) -> DataFrame:
    """``w = (1 - 2*rate*mu) * w + rate * mean((target - p) * x)`` over all examples, stored by ``keep``.

    The weights are copied to every task, which sums the gradient of its examples.  Decayed weights and
    gradients are then summed per feature, the step's only shuffle.  The log-likelihood under the given
    ``weights``, whose probabilities the step needs anyway, is appended to ``likelihoods``.
    """
    factor = 1.0 - 2.0 * rate * mu
    if factor < 0:
        raise ValueError("rate * mu is too large: the decay factor would be negative")
    copied, columns = _copied(weights, k), [_w(i) for i in range(k)]
    gradient = ex.table.select("features", *[f"t{i}" for i in range(k)]).mapInArrow(
        portable(_gradient(k, rate / max(ex.count, 1), copied, likelihoods is not None)), weights.schema
    )
    decayed = weights.select("feature", *[(F.lit(factor) * F.col(c)).alias(c) for c in columns])
    stepped = keep(decayed.unionByName(gradient).groupBy("feature").agg(*[F.sum(c).alias(c) for c in columns]))
    copied.destroy()
    if likelihoods is None:
        return stepped
    found = stepped.where("feature = -1").first()
    likelihoods.append(found[1] if found and k else 0.0)
    return stepped.where("feature >= 0")


def train_settings(ex: Examples, k: int, epochs: int, settings: Sequence[tuple[float, float]]) -> DataFrame:
    """Full-batch weights under several pairs of ``eta`` and ``mu``, ``k`` columns for each.

    They are trained one after another on the same stored examples, so that a task holds the weights of one only.
    """
    found = None
    for s, (eta, mu) in enumerate(settings):
        weights = _trained(ex, k, epochs, eta, mu).select("feature", *[F.col(_w(i)).alias(_w(s * k + i)) for i in range(k)])
        found = weights if found is None else found.join(weights, "feature")
    ex.table.unpersist()
    return cut_lineage(found)


def setting_outcomes(features: DataFrame, tgt: DataFrame, weights: DataFrame, k: int, settings: int) -> DataFrame:
    """``setting, tp, fp, fn`` of the labels that each of several models side by side gives to some lines."""

    def outcomes(s: int) -> DataFrame:
        own = weights.select("feature", *[F.col(_w(s * k + i)).alias(_w(i)) for i in range(k)])
        rows = tgt.join(margins(features, own, k), "line_id", "left")

        def outcome(true: float, said: bool) -> Column:
            hits = [((F.col(f"t{i}") == true) & ((sigmoid(F.coalesce(f"z{i}", F.lit(0.0))) > 0.5) == said)).cast("bigint") for i in range(k)]
            return F.coalesce(F.sum(sum(hits, F.lit(0))), F.lit(0))

        return rows.agg(outcome(1.0, True).alias("tp"), outcome(0.0, True).alias("fp"), outcome(1.0, False).alias("fn")).select(F.lit(s).alias("setting"), "*")

    return reduce(DataFrame.unionByName, map(outcomes, range(settings)))


def log_likelihood(ex: Examples, weights: DataFrame, k: int) -> float:
    """Sum of ``ln p`` for positive and ``ln(1 - p)`` for negative targets over all
    examples and labels; lines without features have p = 0.5."""
    copied = _copied(weights, k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            p = _probabilities(_sums(lists.offsets.to_numpy(), lists.values.to_numpy(), *copied.value))
            yield pa.record_batch([pa.array([_log_likelihood(_columns(batch, 1), p)])], ["lcl"])

    terms = ex.table.select("features", *[f"t{i}" for i in range(k)]).mapInArrow(portable(run), "lcl double")
    found = terms.agg(F.coalesce(F.sum("lcl"), F.lit(0.0))).first()[0]
    copied.destroy()
    return found


def _trained(ex: Examples, k: int, epochs: int, eta: float, mu: float, likelihoods: list[float] | None = None) -> DataFrame:
    weights, store = empty_weights(ex.table.sparkSession, k), IterationStore()
    for t in range(1, epochs + 1):
        weights = gradient_step(ex, weights, k, eta / (t * t), mu, store.keep, likelihoods)
    return store.final(weights)


def train(
    ex: Examples,
    k: int,
    epochs: int = 20,
    eta: float = 50.0,
    mu: float = 0.01,
    with_likelihood: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Full-batch training, ``rate = eta / t^2`` at epoch ``t``.  Returns the wide
    weights and, when asked, ``epoch, lcl`` after every epoch.

    Each step also gives the likelihood after the step before it, so only the last one needs a pass of its own."""
    found: list[float] | None = [] if with_likelihood else None
    weights = _trained(ex, k, epochs, eta, mu, found)
    rows = list(enumerate([*found[1:], log_likelihood(ex, weights, k)], 1)) if found else []
    ex.table.unpersist()
    return weights, ex.table.sparkSession.createDataFrame(rows, "epoch int, lcl double") if with_likelihood else None


def long_weights(weights: DataFrame, labels: Sequence[str]) -> DataFrame:
    """``label, feature, weight`` from wide weights."""
    pairs = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(_w(i)).alias("weight")) for i, lab in enumerate(labels)])
    return weights.select("feature", F.inline(pairs)).select("label", "feature", "weight")


def score(features: DataFrame, weights: DataFrame, labels: Sequence[str]) -> DataFrame:
    """``line_id, label, p`` for every line of ``features`` and label; a line without
    features scores 0.5 everywhere."""
    z = margins(features, weights, len(labels))
    pairs = F.array(*[F.struct(F.lit(lab).alias("label"), sigmoid(F.col(f"z{i}")).alias("p")) for i, lab in enumerate(labels)])
    return z.select("line_id", F.inline(pairs))


def epoch_order(docs: DataFrame, epochs: int = 20, seed: int = 17, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """``epoch, line_id, rank``: a reproducible permutation of the lines per epoch.

    The sort key is a hash of seed, epoch and line id.  Lines are cut into
    key-range buckets so no task ranks a whole epoch: each bucket is ranked on
    its own and shifted by the sizes of the buckets before it.
    """
    m = docs.count()
    buckets = max(1, math.ceil(m / rows_per_bucket))
    keyed = docs.select("line_id").select(
        F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"),
        "line_id",
    ).withColumn("key", F.xxhash64(F.lit(seed), F.col("epoch"), F.col("line_id")))
    keyed = keyed.withColumn(
        "bucket",
        F.least(F.floor((F.col("key").cast("double") / F.lit(2.0**64) + F.lit(0.5)) * buckets), F.lit(buckets - 1)),
    )
    sizes = keyed.groupBy("epoch", "bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(
        "epoch",
        "bucket",
        (F.sum("n").over(Window.partitionBy("epoch").orderBy("bucket")) - F.col("n")).alias("offset"),
    )
    local = F.row_number().over(Window.partitionBy("epoch", "bucket").orderBy("key", "line_id"))
    return (
        keyed.withColumn("local", local)
        .join(offsets, ["epoch", "bucket"])
        .select(F.col("epoch").cast("int").alias("epoch"), "line_id", (F.col("offset") + F.col("local")).alias("rank"))
    )


def _shard_pass(k: int, rate: float, factor: float, copied: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass of per-example steps over each shard, with lazy regularisation.

    A shard's rows are its examples in the order of the epoch.  Only the weights are held.  A probability uses
    the weights as they stand, before pending decay; decay is applied when a feature is next met and at the end.
    Returned is how far the weight of each feature of the shard ends from its start decayed over the whole shard.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, start = copied.value
        shard, step, w, last = None, 0, start, np.zeros(0, np.int64)

        def closed() -> Iterator[pa.RecordBatch]:
            known = np.flatnonzero(place < len(last))
            known = known[last[place[known]] > 0].astype(np.int32)
            for first in range(0, len(known), 100_000):
                some = known[first : first + 100_000]
                at = place[some]
                moved = w[at] * np.power(factor, step - last[at])[:, None] - start[at] * factor**step
                yield pa.record_batch([pa.array(some), *map(pa.array, moved.T)], ["feature", *map(_w, range(k))])

        for batch in batches:
            of, lists, values = batch.columns
            of, ends, found = of.to_numpy(), lists.offsets.to_numpy(), lists.values.to_numpy()
            values = values.flatten().to_numpy().reshape(len(batch), k)
            for row in range(len(batch)):
                if of[row] != shard:
                    if shard is not None:
                        yield from closed()
                    shard, step, w, last = of[row], 0, start.copy(), np.zeros(len(start) - 1, np.int64)
                step += 1
                at = place[found[ends[row] : ends[row + 1]]]
                own = w[at]
                p = _probabilities(own.sum(axis=0))
                w[at] = own * np.power(factor, step - last[at])[:, None] + rate * (values[row] - p)
                last[at] = step
        if shard is not None:
            yield from closed()

    return run


def by_digest(epoch: int) -> Column:
    """A fixed order of the examples of an epoch, unlike that of any other."""
    return F.unhex(F.md5(F.concat(F.lit(f"{epoch}:"), F.col("line_id").cast("string"))))


def train_sharded(
    features: DataFrame,
    tgt: DataFrame | None,
    k: int,
    epochs: int = 20,
    eta: float = 0.5,
    mu: float = 0.1,
    shards: int = SHARDS,
    order: Callable[[int], Column] = by_digest,
) -> DataFrame:
    """Per-example lazy-regularised SGD on shards, weights averaged after each epoch
    (iterative parameter mixing).  Shard ``s`` has the lines whose ``line_id`` leaves
    ``s`` when divided by ``shards``, in the order of ``order``, a string or binary for
    each line and epoch.  With one shard this is the sequential per-example rule.

    Without ``tgt``, ``features`` holds the targets already.  Shards are dealt out once and stay where they are.
    In each epoch a task gets a copy of the common weights and streams its shard's examples past them."""
    shard = F.pmod("line_id", F.lit(shards)).cast("int").alias("shard")
    # a byte for each target, as every epoch sorts the examples
    values = F.array(*[F.col(f"t{i}").cast("tinyint") for i in range(k)]).alias("values")
    rows = features if tgt is None else features.join(tgt, "line_id")
    examples = rows.select("line_id", shard, "features", values).repartitionByRange(shards, "shard").persist(StorageLevel.MEMORY_AND_DISK)
    sizes = [row["count"] for row in examples.groupBy("shard").count().collect()]
    store, cols = IterationStore(), [_w(i) for i in range(k)]
    weights = store.keep(examples.select(F.explode("features").alias("feature")).distinct().select("feature", *[F.lit(0.0).alias(c) for c in cols]))
    for t in range(1, epochs + 1):
        rate = eta / (t * t)
        factor = 1.0 - 2.0 * rate * mu
        if factor < 0:
            raise ValueError("eta * mu is too large: the decay factor would be negative")
        copied = _copied(weights, k)
        dealt = examples.select("shard", order(t).alias("place"), "features", "values").sortWithinPartitions("shard", "place")
        moved = dealt.select("shard", "features", "values").mapInArrow(portable(_shard_pass(k, rate, factor, copied)), weights.schema)
        kept = sum(factor**n for n in sizes) + shards - len(sizes)
        decayed = weights.select("feature", *[(F.col(c) * F.lit(kept)).alias(c) for c in cols])
        summed = decayed.unionByName(moved).groupBy("feature")
        weights = store.keep(summed.agg(*[(F.sum(c) / F.lit(float(shards))).alias(c) for c in cols]))
        copied.destroy()
    examples.unpersist()
    return store.final(weights)
