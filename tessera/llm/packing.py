"""Packing documents into training sequences of several permitted lengths.

Pieces of documents are placed by decreasing length into the open sequence that they fill best.  If none
has room, a sequence of the size with the least cost per byte is opened.  At the end each sequence
shrinks to the smallest size that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import load_table

#: Permitted sequence lengths in bytes, the tokens of byte-level models.
CAPACITIES = (2048, 8192, 32768)
#: A sequence of c bytes costs OVERHEAD + c + c * c / ATTENTION.
OVERHEAD, ATTENTION = 256, 131072
#: Documents are packed in groups of about so many bytes, each in one task.
GROUP_BYTES = 64_000_000


def pack(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, and the size of each sequence.

    ``lengths`` are in decreasing order; none exceeds the largest capacity.
    """
    sizes = sorted(capacities)
    cost = {c: OVERHEAD + c + c * c / ATTENTION for c in sizes}
    left, room, used = int(sum(lengths)), [], []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    size_of = []
    for k, length in enumerate(map(int, lengths)):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, chosen = room.pop(at)
        else:
            # what is left to place bounds what a new sequence can hold
            free = min((c for c in sizes if c >= length), key=lambda c: (cost[c] / min(c, left), c))
            chosen = len(used)
            used.append(0)
            size_of.append(free)
        sequence[k], offset[k] = chosen, used[chosen]
        used[chosen] += length
        left -= length
        if free > length:
            insort(room, (free - length, chosen))
    return sequence, offset, np.array([sizes[bisect_left(sizes, u)] for u in used], np.int64)


def pack_documents(docs: DataFrame, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Where each part of each document goes:
    ``(sequence_id, capacity, offset, doc_id, start, length)``, all in bytes of UTF-8.

    Documents longer than the largest capacity are cut into pieces of that size and a rest.  Together the
    rows of a document cover its whole text.  Null and empty texts take no room and have no row.
    """
    largest = max(capacities)
    sized = docs.select("doc_id", F.octet_length("text").cast("long").alias("size")).where("size > 0")
    total = sized.agg(F.sum("size")).first()[0] or 0
    groups = max(1, round(total / GROUP_BYTES))
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(largest).cast("long"))
    pieces = sized.select("doc_id", "size", F.explode(starts).alias("start"))
    pieces = pieces.select(
        F.pmod(F.xxhash64("doc_id", "start", "size"), F.lit(groups)).alias("group"),
        "doc_id", "start", F.least(F.col("size") - F.col("start"), F.lit(largest)).alias("length"),
    )
    names = ["sequence_id", "capacity", "offset", "doc_id", "start", "length"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(parts).combine_chunks()
            sequence, offset, sizes = pack(table["length"].to_numpy(), capacities)
            number = (int(group) << 32) + sequence
            new = [pa.array(x) for x in (number, sizes[sequence], offset)]
            return pa.record_batch([*new, *(table[c].combine_chunks() for c in names[3:])], names)

        group, parts = None, []
        for batch in batches:
            own = batch.column(0).to_numpy()
            cuts = np.append(np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)]), len(own))
            for a, b in zip(cuts[:-1], cuts[1:]):
                if own[a] != group and parts:
                    yield packed()
                    parts = []
                group = own[a]
                parts.append(batch.slice(a, b - a))
        if parts:
            yield packed()

    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = pieces.repartition("group").sortWithinPartitions("group", F.desc("length"), "doc_id", "start")
    return dealt.mapInArrow(run, f"sequence_id long, capacity long, offset long, doc_id {kind}, start long, length long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The packing of all documents."""
    return pack_documents(load_table(spark, root, "documents"))
