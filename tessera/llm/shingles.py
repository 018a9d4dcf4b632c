"""Sets of word shingles of whole texts, and in how many texts they occur."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.wordhash import LETTERS, Alphabet, WordBlock, gram_hashes, mix, text_blocks, word_hashes

#: Bytes of text worked on at a time, so that the arrays of a step stay in the processor's cache.
BLOCK_BYTES = 1 << 18


def _whole_row(hashes: np.ndarray) -> np.uint64:
    places = np.arange(1, len(hashes) + 1, dtype=np.uint64)
    return mix(mix(hashes + places).sum(keepdims=True))[0] >> np.uint64(16)


def _shingles(words: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row: row number, 48-bit shingle, count.

    A row of fewer than ``size`` words has one shingle of all its words; a row without words has none.
    """
    sizes = np.diff(words.rows)
    grams, whole = gram_hashes(words, size)
    row = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    keys = (row[whole] << np.uint64(48)) | (grams[whole] >> np.uint64(16))
    short = [
        (np.uint64(i) << np.uint64(48)) | _whole_row(words.hashes[words.rows[i] : words.rows[i + 1]])
        for i in np.flatnonzero((sizes > 0) & (sizes < size))
    ]
    keys = np.sort(np.concatenate([keys, np.array(short, np.uint64)]))
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(first)
    keys = keys[at]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), np.diff(np.append(at, len(first)))


def shingle_blocks(
    column: pa.Array, size: int, alphabet: Alphabet = LETTERS
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, rows, row of each shingle, shingle, count) for runs of at most 32,768 rows."""
    for part in range(0, len(column), 1 << 15):
        for block in text_blocks(column[part : part + (1 << 15)], BLOCK_BYTES):
            yield part + block.first, len(block.offsets) - 1, *_shingles(word_hashes(block, alphabet), size)


def shingle_document_counts(
    texts: DataFrame, counters: int, size: int, alphabet: Alphabet = LETTERS
) -> tuple[np.ndarray, int]:
    """In how many texts the shingles of each hashed counter occur, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(counters + 1, np.int64)
        for batch in batches:
            found[counters] += len(batch)
            for _, _, _, shingles, _ in shingle_blocks(batch.column(0), size, alphabet):
                found[:counters] += np.bincount((shingles % np.uint64(counters)).astype(np.int64), minlength=counters)
        at = np.flatnonzero(found)
        yield pa.record_batch([pa.array(at), pa.array(found[at])], ["counter", "n"])

    table = texts.select("text").mapInArrow(count, "counter long, n long")
    table = table.groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(counters + 1, np.int64)
    out[table["counter"].to_numpy(np.int64)] = table["n"].to_numpy(np.int64)
    return out[:counters], int(out[counters])
