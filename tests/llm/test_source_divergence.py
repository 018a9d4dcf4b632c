import random
import re
from collections import Counter, defaultdict

from tessera.llm import source_divergence
from tessera.llm.source_divergence import audit_sources

COLUMNS = "text string, lang string, source string, value int, item string"


def _plain_audit(rows, least):
    """The same audit with exact whole numbers of any size."""
    low = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(low) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    out = set()
    for lang, found in holding.items():
        terms = [t for t, n in found.items() if n >= least]
        own = {s: c for (of, s), c in counts.items() if of == lang}
        own[None] = sum(own.values(), Counter())

        def share(source, term):
            whole = sum(own[source][t] for t in terms) + 5 * len(terms)
            return 1 + 10**9 * (own[source][term] + 5) // whole

        for source in own.keys() - {None}:
            pairs = [(-sum(abs(share(source, t) - share(o, t)) for t in terms), o.encode()) for o in own.keys() - {source, None}]
            more = [(share(None, t) - share(source, t), t.encode()) for t in terms if own[source][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(m for m in more if m[0] < 0)[:50])):
                out |= {(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


def test_audit_matches_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "LEAVES", 8)  # several trees for a language
    pick = random.Random(2)
    words = ["a", "B", "b", "é", "É", "don't", "x1y", "漢字", *(chr(97 + k) * 2 for k in range(26))]
    rows = [(" ".join(pick.choices(words, k=pick.randrange(30))), pick.choice(["en", "fr", None]), pick.choice("pqrs")) for _ in range(200)]
    rows += [(None, "en", None), ("", "none", "p"), ("1 2", "none", "q"), ("ﬀ", "alone", "p"), *rows[:9], ("aa " * 50_000, "en", "p")]
    found = [tuple(r) for r in audit_sources(spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS), 9).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _plain_audit(rows, 9)
    assert {(r[2], r[3], r[4]) for r in found if r[0] == "none"} == {("pair", "p", 0), ("pair", "q", 0)}


def test_audit_of_an_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], COLUMNS)).count() == 0
