"""Near-duplicate documents by consistent weighted sampling of word shingles.

Every document is a bag of five-word shingles weighted by count and inverse document frequency.
Improved consistent weighted sampling turns a bag into samples such that two documents share a
sample with a probability equal to their weighted Jaccard similarity.  Bands of samples propose
groups, and the exact similarity of all pairs within each group decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import link_classes, shared_key_components
from tessera.llm.labelled import quoted
from tessera.llm.shingles import shingle_blocks, shingle_document_counts
from tessera.llm.wordhash import mix
from tessera.session import cut_lineage, load_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 12
BAND_SAMPLES = 4
#: Document frequencies are counted in this many hashed counters, whatever the size of the corpus.
COUNTERS = 1 << 16
#: Share of the inverse document frequency in a weight.  It is small, so that the shingles of a very
#: large group of near copies, which are frequent for that reason alone, keep most of their weight.
IDF_SHARE = 1 / 16
#: Documents and characters compared in one piece of work; larger groups are compared block by block.
BLOCK_DOCS = 1024
BLOCK_CHARS = 6_000_000
#: Candidates are marked in this many words of 64 bits, at most so many rows, before texts are shuffled.
MARK_WORDS = 1 << 18


def _gamma_quantiles(n: int) -> np.ndarray:
    """``n`` equally likely values of a Gamma(2, 1) variable, ascending."""
    x = np.geomspace(1e-4, 64, 1 << 16)
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x)


#: Each sample takes 32 random bits of a shingle: ten name the width of the steps of the weight scale, six
#: their shift, and 16 the logarithm of a Gamma(2, 1) value.
_WIDTH = _gamma_quantiles(1024).astype(np.float32)
_LOG_GAMMA = np.log(_gamma_quantiles(1 << 16)).astype(np.float32)


def shingle_weights(document_counts: np.ndarray, documents: int) -> np.ndarray:
    """Weight of one occurrence of a shingle, by its counter."""
    return (1 + IDF_SHARE * np.log((documents + 1) / (np.minimum(document_counts, documents) + 1))).astype(np.float32)


def _samples(rows: int, row: np.ndarray, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Keys of the bands of each row that has shingles; zeros for the others."""
    keys = np.zeros((rows, BANDS), np.int64)
    if not len(row):
        return keys
    at = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    log_weight = np.log(weights)
    for band in range(BANDS):
        key = np.full(len(at), band + 1, np.uint64)
        for k in range(band * BAND_SAMPLES, (band + 1) * BAND_SAMPLES, 2):
            bits = mix(shingles + np.uint64((k + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)).view(np.uint16)
            for part in (0, 2):
                step = bits[part::4].astype(np.intp)
                width = _WIDTH[step >> 6]
                shift = (step & 63).astype(np.float32) * np.float32(1 / 64)
                level = np.floor(log_weight / width + shift)
                value = _LOG_GAMMA[bits[part + 1 :: 4].astype(np.intp)] - width * (level - shift + np.float32(1))
                least = np.minimum.reduceat(value, at)
                key = mix(key * np.uint64(31) + least.view(np.uint32))
        keys[row[at], band] = key.view(np.int64)
    return keys


def sketch_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(text_key, doc_id, size, bands)`` of each row of ``(text_key, doc_id, text)``.

    ``size`` is the number of bytes.  Texts without words have no bands.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            sizes = pc.binary_length(texts).cast(pa.int64())
            for first, rows, row, shingles, counts in shingle_blocks(texts, SHINGLE_WORDS):
                weight = weights[(shingles % np.uint64(COUNTERS)).astype(np.int64)] * counts.astype(np.float32)
                keys = _samples(rows, row, shingles, weight)
                filled = np.zeros(rows, np.int64)
                filled[row] = BANDS
                ends = np.append(0, np.cumsum(filled)).astype(np.int32)
                bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled > 0].ravel()))
                part = [c[first : first + rows] for c in (batch.column(0), batch.column(1), sizes)]
                yield pa.record_batch([*part, bands], ["text_key", "doc_id", "size", "bands"])

    docs = docs.select("text_key", "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"text_key binary, doc_id {kind}, size long, bands array<long>")


def _similar_pairs(texts: list[str], weights: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i < j of texts whose weighted Jaccard similarity reaches ``similarity``."""
    rows, keys, values = [], [], []
    for first, _, row, shingles, counts in shingle_blocks(pa.array(texts, pa.large_string()), SHINGLE_WORDS):
        weight = weights[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
        for copy in range(int(counts.max(initial=0))):
            # the second, third ... occurrence of a shingle count as shingles of their own, so that the
            # weight of shared shingles is the sum of the smaller counts
            more = counts > copy
            rows.append(row[more] + first)
            keys.append(shingles[more] + np.uint64(copy << 48))
            values.append(weight[more])
            if copy >= 64:  # the rest of a long repetition as one shingle per count
                rest = counts > copy + 1
                for r, s, w, n in zip(row[rest], shingles[rest], weight[rest], counts[rest]):
                    rows.append(np.full(n - copy - 1, r + first))
                    keys.append(mix(s + np.arange(copy + 1, n, dtype=np.uint64) * np.uint64(1 << 48)))
                    values.append(np.full(n - copy - 1, w))
                break
    row, value = np.concatenate(rows), np.concatenate(values)
    _, feature, seen = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    n = len(texts)
    total = np.bincount(row, value, n)
    shared = np.cumsum(seen > 1) - 1
    keep = seen[feature] > 1
    row, value, feature = row[keep], value[keep], shared[feature[keep]]
    order = np.argsort(feature, kind="stable")
    row, value, feature = row[order], value[order], feature[order]
    both = np.zeros((n, n), np.float32)
    features = int(feature[-1]) + 1 if len(feature) else 0
    width = max(1, min(features, max(64, (1 << 22) // n)))
    for low in range(0, features, width):
        a, b = np.searchsorted(feature, (low, low + width))
        part = np.zeros((n, width), np.float32)
        part[row[a:b], feature[a:b] - low] = np.sqrt(value[a:b])
        both += part @ part.T
    i, j = np.nonzero(np.triu(both, 1))
    common = both[i, j]
    enough = common >= (similarity - 1e-5) * (total[i] + total[j] - common)
    return i[enough], j[enough]


def verified_links(groups: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """Rows ``(key, node)`` of classes of similar texts, from ``(component, low, high, node, text)``.

    The first three columns name a group, which must fit into a task.  All its pairs are compared.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def classes() -> pa.RecordBatch:
            found = link_classes(len(texts), *_similar_pairs(texts, weights, similarity))
            keep = np.flatnonzero(np.bincount(found, minlength=len(texts))[found] > 1)
            columns = [pa.array([nodes[k] for k in at], pa.binary()) for at in (found[keep], keep)]
            return pa.record_batch(columns, ["key", "node"])

        group, nodes, texts = None, [], []
        for batch in batches:
            for *g, node, text in zip(*(c.to_pylist() for c in batch.columns)):
                if g != group:
                    if len(nodes) > 1:
                        yield classes()
                    group, nodes, texts = g, [], []
                if not nodes or node != nodes[-1]:
                    nodes.append(node)
                    texts.append(text)
        if len(nodes) > 1:
            yield classes()

    name = ["component", "low", "high"]
    dealt = groups.select(*name, "node", "text").repartition(*name).sortWithinPartitions(*name, "node")
    return dealt.mapInArrow(compare, "key binary, node binary")


def text_key() -> Column:
    """Names a text; a null text is named by its document."""
    of_null = F.concat(F.lit("null "), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.coalesce(F.unhex(F.md5("text")), F.encode(of_null, "UTF-8"))


def marked_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose text_key may be in ``candidates``; none that is in it is missing.

    The marks have a fixed size whatever the input, so they can be broadcast.  They spare most texts
    without candidates a shuffle; a corpus with very many candidates fills them and shuffles more.
    """
    place = F.xxhash64("text_key")
    word, bit = F.pmod(place, F.lit(MARK_WORDS)), F.expr("shiftleft(1L, cast(shiftright(xxhash64(text_key), 40) & 63 as int))")
    marks = candidates.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return texts.join(F.broadcast(marks), (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0), "left_semi")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near copies of each document: ``(doc_id, text_key, class_key, class_id)``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  One row per input row is
    returned.  ``class_id`` is the smallest doc_id of the class.  Documents with equal texts are
    always in one class.  Different texts are linked if the weighted Jaccard similarity of their
    shingles is at least ``similarity``; a class is all that is connected by links.  Texts without
    words only have exact copies.  A null text has none: its class is its own doc_id.
    """
    own = docs.select("doc_id", "text", text_key().alias("text_key"))
    weights = shingle_weights(*shingle_document_counts(own, COUNTERS, SHINGLE_WORDS))
    sketches = cut_lineage(sketch_documents(own, weights))
    distinct = sketches.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("bands").alias("bands")
    )
    distinct = cut_lineage(distinct)
    members = distinct.select(F.explode("bands").alias("key"), F.col("text_key").alias("node"))
    candidates = shared_key_components(members).withColumnRenamed("node", "text_key")

    located = distinct.select("text_key", "doc_id", "size").join(candidates, "text_key")
    sizes = located.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("size") / BLOCK_CHARS)).alias("blocks")
    )
    # With several blocks, each pair of blocks is a group, so that all pairs meet somewhere.
    block, other = F.pmod(F.xxhash64("text_key"), "blocks"), F.col("other")
    grouped = (
        located.join(cut_lineage(sizes), "component")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("text_key", "doc_id", "component", F.least(block, other).alias("low"), F.greatest(block, other).alias("high"))
    )
    grouped = cut_lineage(grouped)
    groups = marked_texts(own, grouped).join(grouped, ["text_key", "doc_id"]).withColumnRenamed("text_key", "node")
    links = cut_lineage(verified_links(groups, weights, similarity))
    classes = shared_key_components(links).select(F.col("node").alias("text_key"), F.col("component").alias("class_key"))

    rows = sketches.select("doc_id", "text_key").join(classes, "text_key", "left")
    rows = cut_lineage(rows.withColumn("class_key", F.coalesce("class_key", "text_key")))
    least = cut_lineage(rows.groupBy("class_key").agg(F.min("doc_id").alias("class_id")))
    return rows.join(least, "class_key")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near copies, one with the smallest doc_id.

    Rows with a null text have no copies; all stay.
    """
    classes = near_duplicate_classes(docs)
    rows = classes.groupBy("class_key", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key", "copies")).alias("first")
    kept = cut_lineage(rows.groupBy("class_key").agg(first).select("first.text_key", "first.doc_id", "first.copies"))
    kept = kept.select(F.col("text_key").alias("_key"), F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    same = (text_key() == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    found = docs.where("text is not null").join(kept, same)
    once = found.where("_copies = 1").select(*map(quoted, docs.columns))
    repeated = found.where("_copies > 1").dropDuplicates(["_key", "_id"]).select(*map(quoted, docs.columns))
    return once.unionByName(repeated).unionByName(docs.where("text is null"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near copies that it belongs to."""
    return near_duplicate_classes(load_table(spark, root, "documents")).select("doc_id", "class_id")
