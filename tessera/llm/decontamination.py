"""Training documents that contain benchmark items, whole, edited or paraphrased.

The rarer word n-grams of each item are seeds, so many that no edited copy is without one.  Where a
document contains a seed, the words around it are aligned with the item by the Smith-Waterman method.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import quoted
from tessera.llm.wordhash import Places, WordBlock, gram_hashes, text_blocks, word_hashes
from tessera.session import cut_lineage, load_table

#: Seeds are word pairs.  In an item of fewer than ``SHORT`` words a pair alone would reach the score, so there they have three.
SEED_WORDS, SHORT_SEED_WORDS = 2, 3
SHORT = 4
#: An alignment earns 1 for an equal word and pays this for a different, missing or extra one.
PENALTY = 0.5
#: Share of the score of an exact copy from which a document counts as contaminated.
SCORE = 0.6
#: Missing, different and extra words that an alignment of that score can have, as a share of the item's length.
EDITS = (1 - SCORE) / PENALTY
#: Words of benchmark items that are searched for in one pass over the documents.
BLOCK_WORDS = 500_000


class Seeds(NamedTuple):
    """Seed k stands in the items item[starts[k]:starts[k+1]] at the words place[...]."""

    grams: Places
    sizes: list[int]
    starts: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _item_words(texts: list[str]) -> list[np.ndarray]:
    out = []
    for block in text_blocks(pa.array(texts, pa.large_string())):
        words = word_hashes(block)
        out += [words.hashes[a:b] for a, b in zip(words.rows, words.rows[1:])]
    return out


def _seed_words(item: np.ndarray) -> int:
    return SEED_WORDS if len(item) >= SHORT else SHORT_SEED_WORDS


def _item_grams(words: np.ndarray) -> np.ndarray:
    grams, whole = gram_hashes(WordBlock(words, np.array([0, len(words)]), np.zeros(0)), _seed_words(words))
    return grams[whole]


def _look_up(words: WordBlock, grams: Places, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """(first word, place in ``grams``) of each n-gram of a block that is among ``grams``."""
    found = []
    for size in sizes:
        here, whole = gram_hashes(words, size)
        at = np.flatnonzero(whole)
        place = grams.find(here[at].view(np.int64))
        known = place < len(grams.values) - 1
        found.append((at[known], place[known]))
    return np.concatenate([at for at, _ in found]), np.concatenate([place for _, place in found])


def count_in_documents(docs: DataFrame, grams: np.ndarray, sizes: list[int]) -> np.ndarray:
    """How often each of ``grams``, which have ``sizes`` words, occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, found = Places(grams.view(np.int64)), np.zeros(len(grams), np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                found += np.bincount(_look_up(word_hashes(block), places, sizes)[1], minlength=len(found))
        at = np.flatnonzero(found)
        yield pa.record_batch([pa.array(at), pa.array(found[at])], ["gram", "n"])

    table = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(grams), np.int64)
    out[table["gram"].to_numpy(np.int64)] = table["n"].to_numpy(np.int64)
    return out


def choose_seeds(docs: DataFrame, items: list[np.ndarray]) -> Seeds:
    """The rarest n-grams of each item, by their counts over all documents.

    An edit costs at least ``PENALTY`` for each word pair that it breaks, so an alignment that reaches
    ``SCORE`` breaks at most ``EDITS`` pairs for each word of the item.  One seed more than that is
    looked up, which leaves at least one in every such copy, whichever words were edited.
    """
    grams, sizes = [_item_grams(words) for words in items], sorted({_seed_words(words) for words in items})
    every = np.unique(np.concatenate(grams))
    counts = count_in_documents(docs, every, sizes)
    chosen = []
    for item, own in enumerate(grams):
        gram = np.searchsorted(every, own)
        places = np.argsort(counts[gram], kind="stable")[: int(EDITS * len(items[item])) + 1]
        chosen += [(int(gram[place]), item, int(place)) for place in places]
    table = np.array(sorted(chosen), np.int64).reshape(-1, 3)
    used, starts = np.unique(table[:, 0], return_index=True)
    return Seeds(Places(every[used].view(np.int64)), sizes, np.append(starts, len(table)), table[:, 1], table[:, 2])


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """The best local alignment of an item with words, as a share of an exact copy's score, and its last word."""
    slope = PENALTY * np.arange(len(words))
    row, best, end = np.zeros(len(words)), 0.0, 0
    for word in item:
        step = np.where(words == word, 1.0, -PENALTY)
        step[1:] += row[:-1]
        row = np.maximum(np.maximum(step, row - PENALTY), 0)
        row = np.maximum.accumulate(row + slope) - slope
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best / len(item), end


def _matches(words: WordBlock, seeds: Seeds, items: list[np.ndarray]) -> Iterator[tuple[int, int, float, int, int]]:
    """(row, item, score, first word, last word) of the best place of each item in each row."""
    at, seed = _look_up(words, seeds.grams, seeds.sizes)
    if not len(at):
        return
    sizes = seeds.starts[seed + 1] - seeds.starts[seed]
    entry = np.repeat(seeds.starts[seed] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
    at = np.repeat(at, sizes)
    item, start = seeds.item[entry], at - seeds.place[entry]
    row = np.searchsorted(words.rows, at, "right") - 1
    order = np.lexsort((start, item, row))
    row, item, start = row[order], item[order], start[order]
    length = np.array([len(x) for x in items])[item]
    spare = (EDITS * length).astype(np.int64) + 1  # words that a copy can have besides the item's own
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (start[1:] - start[:-1] > spare[1:])
    found: dict[tuple[int, int], tuple[float, int, int]] = {}
    first = np.flatnonzero(new)
    for a, b in zip(first, np.append(first[1:], len(row))):
        own = items[item[a]]
        low = max(words.rows[row[a]], start[a] - spare[a])
        window = words.hashes[low : min(words.rows[row[a] + 1], start[b - 1] + length[a] + spare[a])]
        if np.isin(own, window).sum() < SCORE * len(own):
            continue  # too few equal words for the score
        score, end = align(own, window)
        key = (int(row[a]), int(item[a]))
        if score >= SCORE and score > found.get(key, (0.0,))[0]:
            begin = end - align(own[::-1], window[end::-1])[1]
            shift = int(low - words.rows[row[a]])
            found[key] = (score, shift + begin, shift + end)
    for key, match in found.items():
        yield *key, *match


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, first_word, last_word)`` of each benchmark item found in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  There is one row for a document row
    and item, for the best-aligned place; ``score`` is 1 for an exact copy.  Of items with equal texts
    only the smallest item_id is reported.  Items of under three words, or without a text, are not
    searched for; items of three words must stand in the document as they are.  The items are searched for
    in blocks of a bounded size, all documents for each.
    """
    kinds = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, first_word long, last_word long"
    found = docs.sparkSession.createDataFrame([], schema)

    def search(ids: list, items: list[np.ndarray]) -> DataFrame:
        seeds = choose_seeds(docs, items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (block.first + row, *match)
                    for block in text_blocks(batch.column(1))
                    for row, *match in _matches(word_hashes(block), seeds, items)
                ]
                if rows:
                    row, item, *rest = zip(*rows)
                    columns = [batch.column(0).take(pa.array(row)), pa.array([ids[k] for k in item]), *map(pa.array, rest)]
                    yield pa.record_batch(columns, ["doc_id", "item_id", "score", "first_word", "last_word"])

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    ids, items, size = [], [], 0
    listed = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    for entry in listed.orderBy("item_id").toLocalIterator():
        words = _item_words([entry["text"]])[0]
        if len(words) < SHORT_SEED_WORDS:
            continue
        if size + len(words) > BLOCK_WORDS and items:
            found, ids, items, size = found.unionByName(search(ids, items)), [], [], 0
        ids, items, size = [*ids, entry["item_id"]], [*items, words], size + len(words)
    return found.unionByName(search(ids, items)) if items else found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item.  Rows without a doc_id stay."""
    found = cut_lineage(find_contamination(docs, benchmark).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(*map(quoted, docs.columns))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the place."""
    return find_contamination(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))
