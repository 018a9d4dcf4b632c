"""Exact search for the vectors with the largest inner products.

Queries are cut into groups that fit in memory, candidates into strips.  Each pair of a group and a strip
is a cell: its task holds the queries with their best matches so far and streams the candidates past them,
one matrix product at a time.  What cells found is merged for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage, load_table

#: Components of all queries in a group, which a task holds.
GROUP_VALUES = 16_000_000
#: Every query is sent to each strip.  There are at most so many, of at least ``CANDIDATE_BLOCK`` candidates on average.
MAX_STRIPS = 64
#: Vectors on both sides of a matrix product.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096
#: Components are counted in whole parts of one over this.
QUANTUM = 256


def _whole(values: np.ndarray) -> np.ndarray:
    return np.floor(QUANTUM * values.astype(np.float64))


class _Matches:
    """The ``count`` best candidates so far of a block of queries, while candidates come by ascending id."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int):
        self.rows, self.ids, self.vectors, self.count = rows, ids, vectors, count
        self.least = np.full(len(ids), -np.inf)
        self.query, self.found, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, columns: np.ndarray) -> None:
        scores = _whole(self.vectors) @ columns.T
        own = np.flatnonzero(np.isin(ids, self.ids))
        scores[:, own] = np.where(self.ids[:, None] == ids[own], -np.inf, scores[:, own])
        # a later candidate has a larger id, so it loses a tie
        better = scores > self.least[:, None]
        if len(ids) > self.count and np.isinf(self.least).any():
            better &= scores >= np.partition(scores, len(ids) - self.count, axis=1)[:, -self.count][:, None]
        query, column = np.nonzero(better)
        if not len(query):
            return
        found, scores = np.concatenate([self.found, ids[column]]), np.concatenate([self.scores, scores[query, column]])
        query = np.concatenate([self.query, query])
        order = np.lexsort((found, -scores, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.count]
        self.query, self.found, self.scores = query[rank < self.count], found[kept], scores[kept]
        last = rank == self.count - 1
        self.least[query[last]] = scores[order[last]]

    def batch(self, cell: int) -> pa.RecordBatch:
        columns = [self.rows[self.query], self.ids[self.query], self.found, self.scores.astype(np.int64), np.full(len(self.query), cell)]
        return pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["query", "query_id", "vec_id", "score", "list"])


def top_inner_products(queries: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """The ``count`` best candidates of each query: ``(query_id, rank, vec_id, score)``.

    Both tables have ``vec_id`` and ``embedding``; components x count as floor(256 x), so scores are
    exact.  Ties go to the smaller vec_id.  A query is not compared with candidates of its own vec_id.
    Vectors that are null or empty, or hold a null or non-finite component, take no part, and only
    vectors of the same length are compared.  Repeated rows are candidates of their own,
    and each row of a repeated query has its own ``count`` results.
    """

    def valid(vectors: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        used = vectors.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0))
        return used.select("vec_id", F.col("embedding").alias("vector"), F.size("embedding").alias("width"))

    asked = cut_lineage(valid(queries).withColumn("row", F.monotonically_increasing_id()))
    against = valid(candidates)
    groups = max(1, -(-(asked.agg(F.sum("width")).first()[0] or 0) // GROUP_VALUES))
    strips = min(MAX_STRIPS, max(1, -(-against.count() // CANDIDATE_BLOCK)))

    group = F.pmod("row", F.lit(groups)).cast("int")
    strip = F.explode(F.sequence(F.lit(0), F.lit(strips - 1)))
    sent = asked.select(group.alias("group"), strip.alias("strip"), "width", "row", "vec_id", "vector")
    each = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    passed = against.select(each.alias("group"), F.pmod(F.xxhash64("vec_id", "vector"), F.lit(strips)).cast("int").alias("strip"), "width", F.lit(-1).cast("long").alias("row"), "vec_id", "vector")
    cells = sent.unionByName(passed).select((F.col("group") * strips + F.col("strip")).alias("cell"), "width", "row", "vec_id", "vector")
    dealt = cells.repartitionById(groups * strips, "cell").sortWithinPartitions("cell", "width", F.col("row") < 0, "vec_id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, blocks = None, [], []
        for batch in batches:
            of = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            is_query = batch.column(2).to_numpy() >= 0
            change = (of[:, 1:] != of[:, :-1]).any(axis=0) | (is_query[1:] != is_query[:-1])
            bounds = [0, *(np.flatnonzero(change) + 1), len(batch)]
            for first, end in zip(bounds, bounds[1:]):
                if cell != tuple(of[:, first]):
                    yield from (block.batch(cell[0]) for block in blocks)
                    cell, held, blocks = tuple(of[:, first]), [], []
                size = QUERY_BLOCK if is_query[first] else CANDIDATE_BLOCK
                for k in range(first, end, size):
                    _, _, rows, ids, vectors = batch.slice(k, min(size, end - k)).columns
                    ids, vectors = ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)
                    if is_query[first]:
                        held.append((rows.to_numpy(), ids, vectors))
                        continue
                    if held:
                        joined = [np.concatenate(x) for x in zip(*held)]
                        blocks = [_Matches(*(x[q : q + QUERY_BLOCK] for x in joined), count) for q in range(0, len(joined[0]), QUERY_BLOCK)]
                        held = []
                    columns = _whole(vectors)
                    for block in blocks:
                        block.add(ids, columns)
        yield from (block.batch(cell[0]) for block in blocks)

    lists = cut_lineage(dealt.mapInArrow(search, "query long, query_id long, vec_id long, score long, list long"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc("vec_id")))
    return lists.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = load_table(spark, root, "embeddings")
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, 5)
