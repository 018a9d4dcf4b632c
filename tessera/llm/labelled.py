"""Bounded samples of labelled texts, and linear models fitted to them on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> tuple[list[str], np.ndarray]:
    """At most ``size`` whole texts with their 0/1 labels, picked by a hash of doc_id.

    ``labels`` has doc_id and the column ``label``.  Rows without a doc_id, label or text are not
    used; of several labels for a document the largest counts, of several texts the first in order.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("_label"))
    found = docs.where("text is not null").select("doc_id").distinct().join(known, "doc_id")
    picked = found.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    table = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
    table = table.groupBy("doc_id", "_label").agg(F.min("text").alias("text")).toPandas().sort_values("doc_id")
    return table["text"].tolist(), (table["_label"].to_numpy() > 0).astype(np.int64)


def fit_hinge(
    rows: list[tuple[np.ndarray, np.ndarray]],
    sides: np.ndarray,
    size: int,
    cost: float = 1.0,
    epochs: int = 20,
    bias: float | None = None,
) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent on the hinge loss.

    Each row is (feature numbers, values); ``sides`` holds -1 or 1.  The last of the ``size`` weights
    is the bias, which is learnt unless given.  Sides are weighted so that both count alike.
    """
    weights, alphas = np.zeros(size), np.zeros(len(rows))
    learn = bias is None
    weights[-1] = bias or 0.0
    share = {side: len(rows) / (2 * max(1, (sides == side).sum())) for side in (-1, 1)}
    norms = [float(values @ values) + learn + 1e-9 for _, values in rows]
    random = np.random.Generator(np.random.PCG64(3))
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            at, values = rows[i]
            side = sides[i]
            slope = side * (weights[at] @ values + weights[-1]) - 1
            alpha = min(max(alphas[i] - slope / norms[i], 0.0), cost * share[side])
            if alpha != alphas[i]:
                step = (alpha - alphas[i]) * side
                weights[at] += step * values
                weights[-1] += step * learn
                alphas[i] = alpha
    return weights


def fit_probability(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into the chance of label 1."""
    positive, negative = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    centre, scale = margins.mean(), margins.std() + 1e-9
    x, slope, offset = (margins - centre) / scale, 0.0, np.log((positive + 1) / (negative + 1))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        d, h = p - target, p * (1 - p) + 1e-9
        gradient = np.array([d @ x, d.sum()]) + 1e-4 * np.array([slope, 0.0])
        hessian = np.array([[h @ (x * x) + 1e-3, h @ x], [h @ x, h.sum() + 1e-3]])
        step = np.linalg.solve(hessian, gradient)
        slope, offset = slope - step[0], offset - step[1]
        if abs(step).max() < 1e-8:
            break
    return slope / scale, offset - slope * centre / scale


def probability(margins: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))


def quoted(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def numbered(names: list[str]) -> list[Column]:
    """These columns under plain names, as ``mapInArrow`` takes no input column with a dot in its name."""
    return [quoted(name).alias(f"_{k}") for k, name in enumerate(names)]


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus that no label is learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def score_texts(docs: DataFrame, scorer: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """All columns of ``docs`` but ``text``, with the ``score`` of each text.

    ``scorer`` is called once a task and returns the function that scores a column of texts.
    """
    kept = [c for c in docs.columns if c not in ("text", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            yield pa.record_batch([*batch.columns[1:], pa.array(score(batch.column(0)))], [*kept, "score"])

    schema = StructType([docs.schema[c] for c in kept]).add("score", DoubleType())
    return docs.select("text", *numbered(kept)).mapInArrow(run, schema)
