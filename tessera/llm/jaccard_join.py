"""All links between texts whose sets of word shingles are nearly equal, found exactly.

Shingles have one order for the whole corpus, rare ones first.  Two sets that are similar enough share one
of their first shingles, so only sets with a common early shingle are compared.  The sets of such a group
are stored in a prefix tree, with the shingles that most of them share at the top.  A walk through the tree
counts what a path shares with every set at once, and leaves a branch as soon as too few shingles remain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import link_classes, shared_key_components
from tessera.llm.near_duplicates import marked_texts, text_key
from tessera.llm.shingles import shingle_blocks, shingle_document_counts
from tessera.llm.wordhash import UNSPACED, mix
from tessera.session import cut_lineage, load_table

SHINGLE_WORDS = 3
#: Sets are linked if their common shingles are at least so many hundredths of all their shingles.
PERCENT = 90
#: The order of shingles follows this many hashed counters of documents, whatever the size of the corpus.
#: Shingles of a counter stand together; the order decides how many sets are compared, not which are linked.
COUNTERS = 1 << 18
#: Shingles of a set are also counted in classes.  Where the counts of two sets differ too much, so do the sets.
#: A class has so many shingles at most on average; the number of classes is 64 or 4, 16 ... times as many.
CLASS_SHINGLES = 16
#: Sets in a group, and shingles of all its sets; larger groups are compared block by block.
GROUP_SETS, GROUP_SHINGLES = 1024, 2_000_000


def least_common(sizes: np.ndarray, other: int | np.ndarray) -> np.ndarray:
    """Shingles that sets of these sizes must share to be linked."""
    return -(-PERCENT * (sizes + other) // (100 + PERCENT))


def class_bits(size: int) -> int:
    """Bits that name the class of a shingle in a set of this size."""
    return 6 + 2 * max(0, ((size - 1) // (64 * CLASS_SHINGLES)).bit_length() + 1 >> 1)


def shingle_order(document_counts: np.ndarray) -> np.ndarray:
    """The place of each counter, from the fewest documents to the most, in 16 bits."""
    places = np.empty(len(document_counts), np.uint64)
    places[np.argsort(document_counts, kind="stable")] = np.arange(len(document_counts)) * (1 << 16) // len(document_counts)
    return places


def describe_sets(docs: DataFrame, order: np.ndarray) -> DataFrame:
    """``(text_key, doc_id, set_id, n_shingles, first, classes)`` of each row of ``(text_key, doc_id, text)``.

    ``first`` has the shingles of which a linked set shares one; ``classes`` the number of shingles in each
    class, up to 255.  Texts without words have no set_id.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, rows, row, shingles, _ in shingle_blocks(batch.column(2), SHINGLE_WORDS, UNSPACED):
                ends = np.searchsorted(row, np.arange(rows + 1))
                placed = order[(shingles % np.uint64(len(order))).astype(np.int64)] << np.uint64(48) | shingles
                mixed = mix(shingles)
                ids, first, classes = [], [], []
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    n = b - a
                    few = n - -(-PERCENT * n // 100) + 1 if n else 0
                    own = placed[a:b]
                    first.append((np.partition(own, few - 1)[:few] if few < n else own).view(np.int64))
                    ids.append(hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest() if n else None)
                    bits = class_bits(n)
                    counts = np.bincount((mixed[a:b] >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
                    classes.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
                keys = [c[start : start + rows] for c in batch.columns[:2]]
                columns = [*keys, pa.array(ids, pa.binary()), pa.array(np.diff(ends)), pa.array(first, pa.list_(pa.int64())), pa.array(classes)]
                yield pa.record_batch(columns, ["text_key", "doc_id", "set_id", "n_shingles", "first", "classes"])

    docs = docs.select("text_key", "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        describe, f"text_key binary, doc_id {kind}, set_id binary, n_shingles long, first array<long>, classes binary"
    )


def _blocks(size: int, weights: np.ndarray, sets: int, shingles: int) -> Iterator[np.ndarray]:
    """Groups of the members 0 .. size - 1 in which each pair meets, none larger than allowed."""
    number = np.maximum(np.arange(size) // max(1, sets // 2), np.cumsum(weights) // max(1, shingles // 2))
    if number[-1] == 0 or (size <= sets and weights.sum() <= shingles):
        yield np.arange(size)
        return
    parts = [np.flatnonzero(number == k) for k in np.unique(number)]
    for i, part in enumerate(parts):
        for other in parts[i + 1 :]:
            yield np.concatenate([part, other])


def similar_counts(sizes: np.ndarray, classes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets, in order of size, whose class counts don't rule out a link."""
    i, j = [], []
    last = np.searchsorted(sizes, 100 * sizes // PERCENT, "right")
    for width in sorted(set(map(len, classes))):
        own = [k for k, counts in enumerate(classes) if len(counts) == width]
        first, end = own[0], int(last[own[-1]])
        # larger sets that may be linked have finer classes, of which neighbours are added up
        counts = np.stack([np.frombuffer(c, np.uint8).astype(np.int32).reshape(width, -1).sum(axis=1) for c in classes[first:end]])
        for k in own:
            others = np.arange(k + 1, last[k])
            differ = np.abs(counts[others - first] - counts[k - first]).sum(axis=1)
            others = others[sizes[k] + sizes[others] - differ >= 2 * least_common(sizes[others], int(sizes[k]))]
            i.append(np.full(len(others), k))
            j.append(others)
    return np.concatenate(i), np.concatenate(j)


def likely_groups(members: DataFrame) -> DataFrame:
    """``(group, set_id)`` of sets that may be linked, from ``(token, low, high, set_id, n_shingles, classes)``.

    The first three columns name sets that are compared by the counts of their classes.  Sets that differ
    too much there can't be linked.  The others form groups by their members, so that groups which meet
    again under another token are the same.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[pa.RecordBatch]:
            n = np.array(sizes)
            found = link_classes(len(ids), *similar_counts(n, classes))
            for name in np.flatnonzero(np.bincount(found) > 1):
                own = np.flatnonzero(found == name)
                for block in _blocks(len(own), n[own], GROUP_SETS, GROUP_SHINGLES):
                    some = sorted(ids[k] for k in own[block])
                    group = hashlib.blake2b(b"".join(some), digest_size=16).digest()
                    yield pa.record_batch([pa.array([group] * len(some)), pa.array(some)], ["group", "set_id"])

        name, ids, sizes, classes = None, [], [], []
        for batch in batches:
            for *of, set_id, size, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if of != name:
                    if len(ids) > 1:
                        yield from groups()
                    name, ids, sizes, classes = of, [], [], []
                ids.append(set_id)
                sizes.append(size)
                classes.append(counts)
        if len(ids) > 1:
            yield from groups()

    names = ["token", "low", "high"]
    dealt = members.select(*names, "set_id", "n_shingles", "classes").repartition(*names).sortWithinPartitions(*names, "n_shingles", "set_id")
    return dealt.mapInArrow(compare, "group binary, set_id binary").distinct()


def _joined_groups(groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """Groups ``(group, set_id)`` that share sets, as one where this fits into a task, so that each text is sent once."""
    whole = shared_key_components(groups.select(F.col("group").alias("key"), F.col("set_id").alias("node")))
    whole = whole.withColumnRenamed("node", "set_id")
    fits = (F.count("*") <= GROUP_SETS) & (F.sum("n_shingles") <= GROUP_SHINGLES)
    small = whole.join(sizes, "set_id").groupBy("component").agg(fits.alias("fits"))
    group = F.when(F.col("fits"), F.col("component")).otherwise(F.col("group")).alias("group")
    return groups.join(whole.join(small, "component"), "set_id").select(group, "set_id").distinct()


def linked_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs of some sets of numbers, once or twice each, by a walk through their prefix tree.

    Within the tree, shingles stand in the order of the number of these sets that have them, most first.
    Shingles of one set only can't be shared and are left out.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, number, used = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(used), np.int64)
    place[np.argsort(-used, kind="stable")] = np.arange(len(used))
    number = place[number]
    kept = number < np.count_nonzero(used > 1)
    owner, number = owner[kept], number[kept]
    holders = owner[np.argsort(number, kind="stable")]
    starts = np.append(0, np.cumsum(np.sort(used)[::-1]))
    by_set = np.lexsort((number, owner))
    paths = np.split(number[by_set], np.cumsum(np.bincount(owner, minlength=len(sets)))[:-1])

    order = sorted(range(len(sets)), key=lambda k: paths[k].astype(">u4").tobytes())
    paths, lengths = [paths[k] for k in order], np.array([len(paths[k]) for k in order])
    same = np.zeros(len(sets), np.int64)  # shingles that each path shares with the one before it, from the top
    for k in range(1, len(sets)):
        least = min(lengths[k - 1], lengths[k])
        differ = np.flatnonzero(paths[k - 1][:least] != paths[k][:least])
        same[k] = differ[0] if len(differ) else least
    ordered = sizes[order]

    found: list[tuple[np.ndarray, np.ndarray]] = []
    branches = [(0, len(sets), 0, np.zeros(len(sets), np.int64))]
    while branches:
        low, high, depth, common = branches.pop()
        end = int(same[low + 1 : high].min()) if high - low > 1 else int(lengths[low])
        if end > depth:
            step = paths[low][depth:end]
            many = starts[step + 1] - starts[step]
            at = np.repeat(starts[step] - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum())
            common = common + np.bincount(holders[at], minlength=len(sets))
        # no set can share more with this branch than the branch, or the set, has left
        left = np.minimum(int(lengths[low:high].max()) - end, sizes - common)
        enough = common + left >= least_common(sizes, int(ordered[low:high].min()))
        if np.count_nonzero(enough) < 2:  # the smaller set of a linked pair is enough for its own branch
            continue
        if high - low == 1:
            others = np.flatnonzero(common >= least_common(sizes, int(ordered[low])))
            found.append((np.full(len(others), order[low]), others))
            continue
        common = np.where(enough, common, -(1 << 40))
        cuts = [low, *(np.flatnonzero(same[low + 1 : high] == end) + low + 1).tolist(), high]
        branches += [(a, b, end, common) for a, b in zip(cuts, cuts[1:])]
    i, j = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    return np.minimum(i, j)[i != j], np.maximum(i, j)[i != j]


def verified_sets(groups: DataFrame) -> DataFrame:
    """Rows ``(key, node)`` of classes of linked sets, from ``(group, set_id, text)``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def classes() -> pa.RecordBatch:
            found = link_classes(len(ids), *linked_sets(sets))
            keep = np.flatnonzero(np.bincount(found, minlength=len(ids))[found] > 1)
            return pa.record_batch([pa.array([ids[k] for k in at], pa.binary()) for at in (found[keep], keep)], ["key", "node"])

        name, ids, sets = None, [], []
        for batch in batches:
            for group, set_id, text in zip(*batch.columns):
                if group != name:
                    if len(ids) > 1:
                        yield classes()
                    name, ids, sets = group, [], []
                if not ids or set_id.as_py() != ids[-1]:
                    ids.append(set_id.as_py())
                    sets.append(np.concatenate([s for *_, s, _ in shingle_blocks(pa.array([text.as_py()]), SHINGLE_WORDS, UNSPACED)]))
        if len(ids) > 1:
            yield classes()

    dealt = groups.select("group", "set_id", "text").repartition("group").sortWithinPartitions("group", "set_id")
    return dealt.mapInArrow(compare, "key binary, node binary")


def linked_documents(docs: DataFrame) -> DataFrame:
    """The component of each document: ``(doc_id, n_shingles, component_id)``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  One row per input row is returned.  A
    document's set has its distinct runs of three words, or all its words if there are fewer; words stand
    between white space, and A-Z count as a-z.  Documents are linked if their sets share ``PERCENT``
    hundredths of all their shingles.  ``component_id`` is the smallest doc_id that links lead to.  A null
    text, or one without words, is linked with nothing; its component is its own doc_id.
    """
    own = docs.select("doc_id", "text", text_key().alias("text_key"))
    order = shingle_order(shingle_document_counts(own, COUNTERS, SHINGLE_WORDS, UNSPACED)[0])
    described = cut_lineage(describe_sets(own, order))
    one = F.min(F.struct("text_key", "doc_id")).alias("one")
    found = described.where("set_id is not null").groupBy("set_id")
    sets = cut_lineage(found.agg(one, *[F.first(c).alias(c) for c in ("n_shingles", "first", "classes")]))

    # Eight bytes name a set here; two sets of one name only cost a comparison.
    place = F.xxhash64("set_id").alias("place")
    tokens = sets.select(F.explode("first").alias("token"), place)
    number = F.count("*").over(Window.partitionBy("token")).alias("n")
    tokens = cut_lineage(tokens.select("token", "place", number).where("n > 1"))
    # tokens of the same sets make one group
    shared = tokens.groupBy("token", "n").agg(F.bit_xor("place").alias("who"))
    shared = cut_lineage(shared.groupBy("n", "who").agg(F.min("token").alias("token")))
    blocks, other = F.ceil(F.col("n") / GROUP_SETS), F.col("other")
    block = F.pmod("place", blocks)
    members = (
        tokens.join(shared.select("token"), "token")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("token", "place", F.least(block, other).alias("low"), F.greatest(block, other).alias("high"))
    )
    likely = cut_lineage(likely_groups(members.join(sets.select(place, "set_id", "n_shingles", "classes"), "place")))

    placed = cut_lineage(_joined_groups(likely, sets.select("set_id", "n_shingles")).join(sets.select("set_id", "one.*"), "set_id"))
    texts = marked_texts(own, placed).join(placed, ["text_key", "doc_id"])
    links = cut_lineage(verified_sets(texts))
    classes = shared_key_components(links).select(F.col("node").alias("set_id"), "component")

    rows = described.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
    rows = cut_lineage(rows.withColumn("component", F.coalesce("component", "set_id")).drop("set_id"))
    least = cut_lineage(rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least")))
    least = F.coalesce("least", "doc_id").alias("component_id"), least
    return rows.join(least[1], "component", "left").select("doc_id", "n_shingles", least[0])


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the component of nearly equal documents that it belongs to."""
    return linked_documents(load_table(spark, root, "documents"))
