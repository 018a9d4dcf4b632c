"""Text quality by Naive Bayes support vectors over character n-grams.

Each n-gram that a text contains counts as the logarithm of how much more often good texts contain it
than bad ones; a linear support vector machine weighs these values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import fit_hinge, fit_probability, held_out, labelled_sample, probability, score_texts
from tessera.llm.wordhash import text_blocks
from tessera.session import load_table

#: Labelled texts that the model is fitted to, at most.
SAMPLE = 6000
#: n-grams of three bytes share this many numbers.
BUCKETS = 1 << 18
BLOCK_BYTES = 1 << 18
COST = 1.0


class QualityModel(NamedTuple):
    """``weights`` by n-gram number, with the bias last."""

    weights: np.ndarray
    slope: float
    offset: float


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, start of each row, n-gram numbers): the distinct n-grams of each row, row by row."""
    for part in range(0, len(texts), 1 << 12):
        for block in text_blocks(texts[part : part + (1 << 12)], BLOCK_BYTES):
            data, rows = block.data.astype(np.uint32), len(block.offsets) - 1
            if len(data) < 3:
                yield part + block.first, np.zeros(rows + 1, np.int64), np.zeros(0, np.int64)
                continue
            code = data[:-2] | (data[1:-1] << np.uint32(8)) | (data[2:] << np.uint32(16))
            bucket = ((code * np.uint32(0x9E3779B1)) >> np.uint32(14)).astype(np.int64)
            row = np.repeat(np.arange(rows), np.diff(block.offsets))
            keys = (row[:-2] * BUCKETS + bucket)[row[:-2] == row[2:]]
            keys = np.sort(keys)
            keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
            yield part + block.first, np.searchsorted(keys, np.arange(rows + 1) * BUCKETS), keys % BUCKETS


def fit_quality(texts: list[str], labels: np.ndarray) -> QualityModel:
    """Fit the model to labelled texts; if all labels are alike, every text gets the same score."""
    good, bad = int(labels.sum()), int((1 - labels).sum())
    if not good or not bad:
        return QualityModel(np.zeros(BUCKETS + 1), 0.0, float(np.log((good + 1) / (bad + 1))))
    rows = [
        grams[starts[k] : starts[k + 1]]
        for _, starts, grams in _grams(pa.array(texts, pa.large_string()))
        for k in range(len(starts) - 1)
    ]
    counts = np.ones((2, BUCKETS))
    for grams, label in zip(rows, labels):
        counts[label, grams] += 1
    ratio = np.log(counts[1] / (good + 2)) - np.log(counts[0] / (bad + 2))
    points = [(grams, ratio[grams] / max(1, len(grams)) ** 0.5) for grams in rows]
    weights = fit_hinge(points, 2 * labels - 1, BUCKETS + 1, COST)
    margins = np.array([weights[grams] @ values + weights[-1] for grams, values in points])
    return QualityModel(np.append(weights[:-1] * ratio, weights[-1]), *fit_probability(margins, labels))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` (all columns but ``text``) with ``score``, the chance of being good text.

    The whole text counts.  Null texts and texts of under three bytes are scored as empty.
    """

    def scorer() -> Callable[[pa.Array], np.ndarray]:
        def score(texts: pa.Array) -> np.ndarray:
            margins = np.full(len(texts), model.weights[-1])
            for first, starts, grams in _grams(texts):
                sums = np.append(0, np.cumsum(model.weights[grams]))
                sizes = np.maximum(np.diff(starts), 1)
                margins[first : first + len(sizes)] += np.diff(sums[starts]) / np.sqrt(sizes)
            return probability(margins, model.slope, model.offset)

        return score

    return score_texts(docs, scorer)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels; the rest is held out."""
    docs, labels = load_table(spark, root, "documents"), load_table(spark, root, "labels")
    model = fit_quality(*labelled_sample(docs, labels.where(~held_out(3, 1)), "quality", SAMPLE))
    scored = score_quality(docs.select("doc_id", "text", held_out(3, 1).alias("held_out")), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
