import random
from collections import defaultdict

import numpy as np

from tessera.llm import jaccard_join
from tessera.llm.components import shared_key_components
from tessera.llm.jaccard_join import class_bits, linked_documents, linked_sets, similar_counts

COLUMNS = "doc_id long, text string, component int, n_shingles string"


def _components(rows):
    """Each row's set size and component, by comparing all pairs."""
    low = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    sets = []
    for _, text in rows:
        words = "".join(" " if c in "\t\n\x0b\f\r" else c for c in (text or "").translate(low)).split(" ")
        words = [w for w in words if w]
        sets.append(set(zip(words, words[1:], words[2:])) if len(words) > 2 else {tuple(words)} - {()})
    names = list(range(len(rows)))
    for i, own in enumerate(sets):
        for j in range(i):
            if own and 100 * len(own & sets[j]) >= 90 * len(own | sets[j]) and names[i] != names[j]:
                names = [names[j] if name == names[i] else name for name in names]
    least = defaultdict(list)
    for name, (doc_id, _) in zip(names, rows):
        least[name].append(doc_id)
    return sorted((doc_id, len(s), min(least[name])) for (doc_id, _), s, name in zip(rows, sets, names))


def _rows():
    pick, rows = random.Random(3), []
    shared = [pick.choices("abcdefghijk", k=pick.randrange(3, 9)) for _ in range(40)]
    for family in range(40):
        base = ["".join(pick.choices("abcdefgh", k=4)) for _ in range(pick.choice([1, 2, 3, 12, 60, 200]))]
        base += ["".join(w) for w in shared[: pick.choice([0, 40])]]
        for _ in range(pick.randrange(1, 9)):
            words = list(base)
            for _ in range(pick.randrange(0, 4)):
                words[pick.randrange(len(words))] = "".join(pick.choices("xyz", k=6))
            rows.append(pick.choice([" ", "\n", "\t "]).join(words if pick.random() < 0.8 else [w.upper() for w in words]))
    rows += [None, None, "", " \n", "é É", "É é", "a\xa0b", "word " * 30_000]
    return list(enumerate(pick.sample(rows, len(rows)), 5))


def test_components_match_a_comparison_of_all_pairs(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], COLUMNS)
    assert sorted(tuple(r) for r in linked_documents(docs).collect()) == _components(rows)
    for name, value in (("GROUP_SETS", 3), ("GROUP_SHINGLES", 300)):  # groups too large for a task
        monkeypatch.setattr(jaccard_join, name, value)
    assert sorted(tuple(r) for r in linked_documents(docs).collect()) == _components(rows)


def test_tree_finds_every_linked_pair():
    pick = np.random.Generator(np.random.PCG64(1))
    for _ in range(60):
        base = pick.choice(500, 80, replace=False)
        sets = [np.unique(np.append(pick.permutation(base)[: pick.integers(70, 81)], pick.integers(0, 500, pick.integers(0, 7)))) for _ in range(20)]
        wanted = {
            (i, j) for j in range(20) for i in range(j)
            if 100 * (n := len(np.intersect1d(sets[i], sets[j]))) >= 90 * (len(sets[i]) + len(sets[j]) - n)
        }
        assert set(zip(*(x.tolist() for x in linked_sets(sets)))) == wanted


def test_class_counts_rule_out_no_linked_pair():
    pick = np.random.Generator(np.random.PCG64(2))
    sets = []
    for size in (3, 30, 1000, 1024, 1030, 4100, 4000):
        base = np.unique(pick.integers(0, 1 << 62, size))
        sets += [base, *(np.append(pick.permutation(base)[: len(base) - less], pick.integers(0, 1 << 62, more)) for less, more in ((size // 20, size // 21), (0, size // 9), (size // 10, 0)))]
    sets.sort(key=len)
    classes = [np.bincount((s >> 62 - class_bits(len(s))), minlength=1 << class_bits(len(s))).astype(np.uint8).tobytes() for s in sets]
    found = set(zip(*(x.tolist() for x in similar_counts(np.array([len(s) for s in sets]), classes))))
    linked = {(i, j) for j in range(len(sets)) for i in range(j) if 100 * (n := len(np.intersect1d(sets[i], sets[j]))) >= 90 * (len(sets[i]) + len(sets[j]) - n)}
    assert linked and linked <= found
    assert len(found) < 60


def test_empty_and_repeated_rows(spark):
    assert linked_documents(spark.createDataFrame([], COLUMNS)).count() == 0
    rows = [(4, "a b c d", 0, ""), (4, "a b c d", 0, ""), (None, "A b c d", 0, ""), (None, None, 0, ""), (7, None, 0, "")]
    found = linked_documents(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(4, 2, 4), (4, 2, 4), (None, 2, 4), (None, 0, None), (7, 0, 7)]))


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from tessera.llm import components

    kept = []

    class Counted(components.IterationStore):
        def keep(self, df):
            kept.append(1)
            return super().keep(df)

    monkeypatch.setattr(components, "IterationStore", Counted)
    order = random.Random(1).sample(range(300), 300)
    members = [(k, node) for k, pair in enumerate(zip(order, order[1:])) for node in pair]
    found = shared_key_components(spark.createDataFrame(members, "key long, node long")).collect()
    assert sorted((r.node, r.component) for r in found) == [(node, 0) for node in range(300)]
    assert len(kept) <= 3 * 11
