"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes.  A byte is coded by the longest context
in which it was seen; for each longer context that was seen without it, an escape is paid.  The language
with the shortest code for the whole text wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.labelled import held_out, score_texts
from tessera.llm.wordhash import Places, TextBlock, text_blocks
from tessera.session import load_table

ORDER = 3
#: Labelled documents that each language is learnt from, at most.  All their contexts are kept.  Up to a thousand,
#: Spark drops the others before it shuffles (``spark.sql.optimizer.windowGroupLimitThreshold``).
SAMPLE = 1000
BLOCK_BYTES = 1 << 18


class LanguageModel(NamedTuple):
    """Code lengths in bits.

    ``grams[n]`` are sorted codes of n + 1 bytes and ``bits[n]`` the length of their last byte after the
    others, by language.  ``escapes[n]`` is what it costs to leave the context of n bytes ``contexts[n]``.
    """

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]


def _codes(block: TextBlock) -> np.ndarray:
    """Each byte with the three bytes before it in its text, zeros before the first."""
    data = block.data.astype(np.uint32)
    code = data.copy()
    place = np.arange(len(data)) - np.repeat(block.offsets[:-1], np.diff(block.offsets))
    for k in range(1, ORDER + 1):
        code[k:] |= np.where(place[k:] >= k, data[:-k], 0).astype(np.uint32) << np.uint32(8 * k)
    return code


def count_grams(docs: DataFrame) -> DataFrame:
    """``(lang, gram, n)``: how often each byte follows each three bytes, over all of ``(text, lang)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            for at, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch.column(0).filter(pc.equal(langs.indices, at))
                for block in text_blocks(texts, 1 << 22):
                    grams, counts = np.unique(_codes(block), return_counts=True)
                    if lang in found:
                        grams = np.concatenate([found[lang][0], grams])
                        counts = np.concatenate([found[lang][1], counts])
                        grams, place = np.unique(grams, return_inverse=True)
                        counts = np.bincount(place, counts).astype(np.int64)
                    found[lang] = grams, counts
        for lang, (grams, counts) in found.items():
            for k in range(0, len(grams), 10_000):
                part = slice(k, k + 10_000)
                yield pa.record_batch(
                    [pa.array([lang] * len(grams[part])), pa.array(grams[part].astype(np.int64)), pa.array(counts[part])],
                    ["lang", "gram", "n"],
                )

    known = docs.where("lang is not null and text is not null").select("text", "lang")
    table = known.mapInArrow(count, "lang string, gram long, n long")
    return table.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame, size: int = SAMPLE) -> LanguageModel:
    """Frozen statistics of each language over at most ``size`` documents with a ``text`` and that ``lang``.

    They are picked by a hash of ``doc_id``; rows without one are not used, equal rows count once.
    """
    known = docs.where("doc_id is not null and lang is not null and text is not null").select("doc_id", "lang", "text")
    ids, number = known.select("doc_id", "lang").distinct(), F.xxhash64("doc_id")
    # first within parts of each language, so that no task gets all documents of a frequent one
    for by in (["lang", F.pmod(number, F.lit(64))], ["lang"]):
        order = Window.partitionBy(*by).orderBy(number, "doc_id")
        ids = ids.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size).select("doc_id", "lang")
    table = count_grams(known.join(F.broadcast(ids), ["doc_id", "lang"]).distinct()).toPandas()
    languages = sorted(table["lang"].unique())
    grams, bits, contexts, escapes = [], [], [], []
    for order in range(ORDER + 1):
        code = table["gram"].to_numpy(np.int64) & ((1 << 8 * (order + 1)) - 1)
        seen, at = np.unique(code, return_inverse=True)
        above, context_at = np.unique(seen >> 8, return_inverse=True)
        n = np.zeros((len(languages), len(seen)))
        np.add.at(n, (np.searchsorted(languages, table["lang"]), at), table["n"].to_numpy(float))
        total, kinds = np.zeros((2, len(languages), len(above)))
        for k in range(len(languages)):
            total[k] = np.bincount(context_at, n[k], len(above))
            kinds[k] = np.bincount(context_at, n[k] > 0, len(above))
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2((total + kinds) / np.maximum(kinds, 1)), 0)
            direct = np.log2((total + kinds)[:, context_at] / n)
        shorter = np.full(n.shape, 8.0)
        if order:
            shorter = bits[-1][:, np.searchsorted(grams[-1], seen & ((1 << 8 * order) - 1))]
        grams.append(seen)
        bits.append(np.where(n > 0, direct, escape[:, context_at] + shorter).astype(np.float32))
        contexts.append(above)
        escapes.append(escape.astype(np.float32))
    return LanguageModel(languages, grams, bits, contexts, escapes)


class _Coder:
    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.grams = [Places(x) for x in model.grams]
        self.contexts = [Places(x) for x in model.contexts]
        none = np.zeros((len(model.languages), 1), np.float32)
        self.bits = [np.hstack([x, none]) for x in model.bits]
        self.escapes = [np.hstack([x, none]) for x in model.escapes]

    def lengths(self, block: TextBlock) -> np.ndarray:
        """Code length of each row in each language."""
        codes = _codes(block).astype(np.int64)
        rows = len(block.offsets) - 1
        place = self.grams[ORDER].find(codes)
        filled = np.flatnonzero(np.diff(block.offsets))
        out = np.zeros((len(self.bits[0]), rows))
        for k, bits in enumerate(self.bits[ORDER]):
            out[k, filled] = np.add.reduceat(bits[place], block.offsets[filled], dtype=np.float64) if len(filled) else 0
        rest = np.flatnonzero(place == len(self.model.grams[ORDER]))
        row = np.searchsorted(block.offsets, rest, "right") - 1
        codes = codes[rest]
        for order in range(ORDER, -1, -1):
            if not len(codes):
                break
            # the byte is new in this context for every language: leave it and look one byte less far back
            left = self.contexts[order].find(codes >> 8)
            codes = codes & ((1 << 8 * order) - 1)
            place = self.grams[order - 1].find(codes) if order else None
            for k in range(len(out)):
                cost = self.escapes[order][k][left] + (self.bits[order - 1][k][place] if order else 8.0)
                out[k] += np.bincount(row, cost, rows)
            if order:
                more = place == len(self.model.grams[order - 1])
                codes, row = codes[more], row[more]
        return out


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (all columns but ``text``) with ``lang_pred`` and ``score``, its share of the likelihood.

    Texts that are null or hold no letter are ``und`` with score 0, as is every text if no language was
    learnt.  Ties go to the first language by name.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def scorer() -> Callable[[pa.Array], np.ndarray]:
        coder = _Coder(model)

        def score(texts: pa.Array) -> np.ndarray:
            lengths = np.concatenate([coder.lengths(b) for b in text_blocks(texts, BLOCK_BYTES)], axis=1)
            best = lengths.argmin(axis=0)
            share = 1 / np.exp2(np.maximum(lengths.min(axis=0) - lengths, -1000)).sum(axis=0)
            # one number: the language before the point, one minus its share behind it
            return best + (1 - share) / 2

        return score

    if not model.languages:
        return docs.drop("text").withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    scored = score_texts(docs.withColumn("_lettered", lettered), scorer)
    names = F.array(*map(F.lit, model.languages))
    language = F.when(F.col("_lettered"), F.get(names, F.floor("score").cast("int"))).otherwise("und")
    share = F.when(F.col("_lettered"), 1 - 2 * (F.col("score") - F.floor("score"))).otherwise(0.0)
    return scored.withColumns({"lang_pred": language, "score": share}).drop("_lettered")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them; the rest is held out."""
    docs = load_table(spark, root, "documents")
    model = fit_languages(docs.where(~held_out(4, 2)))
    return predict_languages(docs.select("doc_id", "text", held_out(4, 2).alias("held_out")), model)
