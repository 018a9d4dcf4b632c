"""How far the word use of each source of a language lies from its other sources.

The counts of a source are the leaves of segment trees over the terms of its language.  Trees are
hash-consed: equal subtrees, such as those of terms that few sources use, are one node.  Two sources are
compared by walking their trees together, and a pair of nodes that meets again isn't priced again.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage, load_table

#: Documents of a language that must hold a term, and terms reported for each source.
LEAST_DOCUMENTS, TOP_TERMS = 30, 50
#: Occurrences added to every count, and the whole that shares are parts of.
ADDED, WHOLE = 5, 1_000_000_000
#: Terms in one segment tree, a power of two; a language has as many trees as it needs.
LEAVES = 4096
#: Different terms that a task counts before it passes them on.
COUNTED = 1_000_000

#: Lower-cased letters and bytes of non-ASCII characters; all else separates terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: floor(WHOLE * (n + ADDED) / total) + 1 by long division in thousands, so that no step leaves 64 bits.
_SHARE = """1 + ({n} + {added}) * 1000 div {total} * 1000000
 + (({n} + {added}) * 1000 % {total}) * 1000 div {total} * 1000
 + ((({n} + {added}) * 1000 % {total}) * 1000 % {total}) * 1000 div {total}"""


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The share of each count in its smoothed total, in parts of ``WHOLE``, rounded down, plus one."""
    rest, out = counts + ADDED, np.zeros(len(counts), np.int64)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, totals)
        out = out * 1000 + digit
    return out + 1


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term, and documents that hold it.

    Null columns count as empty.  Each source also has a row with a null term, so that one without terms isn't lost.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, Counter] = defaultdict(Counter)
        holding: dict[tuple, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in found.items():
                columns = [[None, *terms], [0, *terms.values()], [0, *map(holding[lang, source].get, terms)]]
                term, n, docs = (pa.array(c, kind) for c, kind in zip(columns, (pa.binary(), pa.int64(), pa.int64())))
                names = [pa.array([x] * len(term), pa.string()) for x in (lang, source)]
                yield pa.record_batch([*names, term.cast(pa.string()), n, docs], ["lang", "source", "term", "n", "docs"])
            found.clear()
            holding.clear()

        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                group = lang.as_py(), source.as_py()
                terms = text.as_py().encode().translate(_LETTERS).split()
                found[group].update(terms)
                holding[group].update(set(terms))
            if sum(map(len, found.values())) > COUNTED:
                yield from counted()
        yield from counted()

    read = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rows = read.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def tree_distances(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Sum of the differences of shares over all terms, for each pair of sources.

    ``counts`` has a row for each source and a column for each term, as many as a power of two less padding
    of -1, which costs nothing.  ``totals`` are the smoothed totals of the sources.
    """
    sources, width = counts.shape
    values, nodes = np.unique(counts, return_inverse=True)
    nodes, children = nodes.reshape(counts.shape), []
    while width > 1:
        width //= 2
        size = int(nodes.max()) + 1
        pairs, nodes = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
        nodes = nodes.reshape(sources, width)
        children.append(np.divmod(pairs, size))
    out = np.zeros((sources, sources), np.int64)
    for a in range(sources - 1):
        # each level holds every pair of nodes once for each other source
        other, left, right, met = np.arange(a + 1, sources), np.full(sources - a - 1, nodes[a, 0]), nodes[a + 1 :, 0], []
        for low, high in reversed(children):
            size = int(max(low.max(), high.max())) + 1
            below = [(other * size + side[left]) * size + side[right] for side in (low, high)]
            keys, place = np.unique(np.concatenate(below), return_inverse=True)
            met.append(place.reshape(2, -1))
            keys, right = np.divmod(keys, size)
            other, left = np.divmod(keys, size)
        price = np.abs(shares(values[left], totals[np.full(len(left), a)]) - shares(values[right], totals[other]))
        price[values[left] < 0] = 0
        for place in reversed(met):
            price = price[place[0]] + price[place[1]]
        out[a, a + 1 :] = out[a + 1 :, a] = price
    return out


def source_distances(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """``(lang, source, other, value)`` summed over the kept terms of each language.

    ``counts`` has ``(lang, source, term, n, of_lang, tree)``, where ``tree`` numbers a part of the language's
    terms and ``of_lang`` is the term's count in the language; ``sources`` has ``(lang, source, total)``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, entries, known in zip(*batch.columns):
                entries, known = entries.values, known.values
                names = known.field("source").to_pylist()
                row = pc.index_in(entries.field("source"), known.field("source")).to_numpy()
                # terms with like counts stand together, which makes more subtrees equal
                order = pc.rank(entries.field("term"), tiebreaker="dense").to_numpy().astype(np.int64)
                total = entries.field("of_lang").to_numpy()
                _, column = np.unique(np.stack([total, order]), axis=1, return_inverse=True)
                column = column.ravel()
                terms = int(column.max()) + 1
                matrix = np.full((len(names), 1 << (terms - 1).bit_length()), -1, np.int64)
                matrix[:, :terms] = 0
                matrix[row, column] = entries.field("n").to_numpy()
                value = tree_distances(matrix, known.field("total").to_numpy())
                a, b = np.nonzero(~np.eye(len(names), dtype=bool))
                names = pa.array(names, pa.string())
                columns = [pa.array([lang.as_py()] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b))]
                yield pa.record_batch([*columns, pa.array(value[a, b])], ["lang", "source", "other", "value"])

    trees = counts.groupBy("lang", "tree").agg(F.collect_list(F.struct("source", "term", "n", "of_lang")).alias("counts"))
    known = sources.groupBy("lang").agg(F.collect_list(F.struct("source", "total")).alias("known"))
    found = trees.join(known, "lang").select("lang", "counts", "known")
    parts = found.mapInArrow(compare, "lang string, source string, other string, value long")
    return parts.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Distances and telling terms of each source: ``(lang, source, part, item, value, rank)``.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty, and repeated rows as documents of
    their own.  A language's terms are those in at least ``least`` of its documents.  Part ``pair``
    has the distance to every other source of the language, part ``term`` the ``TOP_TERMS`` terms that the
    source uses more than its language does.  A language without terms has distances of 0; an empty table no rows.
    """
    counts = cut_lineage(term_counts(docs))
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("of_lang"), F.sum("docs").alias("docs"))
    terms = cut_lineage(terms.where(F.col("docs") >= least).drop("docs"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("of_lang").alias("lang_total"))
    langs = langs.select("lang", "terms", (F.col("lang_total") + ADDED * F.col("terms")).alias("lang_total"))
    kept = counts.join(terms, ["lang", "term"]).join(langs, "lang")
    tree = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / LEAVES))
    kept = cut_lineage(kept.withColumn("tree", tree))

    used = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = counts.where("term is null").select("lang", "source").join(used, ["lang", "source"], "left").join(langs, "lang", "left")
    total = F.coalesce("n", F.lit(0)) + ADDED * F.coalesce("terms", F.lit(0))
    sources = cut_lineage(sources.select("lang", "source", total.alias("total")))

    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("other")), "lang")
    pairs = pairs.where("source != other").join(source_distances(kept, sources), ["lang", "source", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))

    own, of_lang = (F.expr(_SHARE.format(n=n, total=total, added=ADDED)) for n, total in (("n", "total"), ("of_lang", "lang_total")))
    more = kept.where("n > 0").join(sources, ["lang", "source"]).withColumn("value", own - of_lang).where("value > 0")
    more = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(more.select("*", rank).where(F.col("rank") <= TOP_TERMS))


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all sources of the documents."""
    return audit_sources(load_table(spark, root, "documents"))
