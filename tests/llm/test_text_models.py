import re

import numpy as np
import pyarrow as pa

from tessera.llm.labelled import labelled_sample
from tessera.llm.language import fit_languages, predict_languages
from tessera.llm.licence_texts import PASSAGES
from tessera.llm.licenses import BASE_PHRASES, scan_licences
from tessera.llm.quality import fit_quality, score_quality
from tessera.llm.toxicity import fit_toxicity, score_toxicity
from tessera.llm.wordhash import text_blocks, word_hashes

COLUMNS = "doc_id long, text string"
PLAIN = "the river runs past the old mill and the quiet village near the long road".split()


def _sentences(count, extra=()):
    random = np.random.Generator(np.random.PCG64(5))
    for _ in range(count):
        words = list(random.choice(PLAIN, 12))
        if extra:
            words.insert(int(random.integers(12)), str(random.choice(extra)))
        yield " ".join(words)


def test_equal_words_have_equal_hashes_wherever_they_stand():
    words = word_hashes(next(text_blocks(pa.array(["One two", None, "", "two-ONE é", "two"]))))
    one, two = words.hashes[:2]
    assert words.rows.tolist() == [0, 2, 2, 2, 5, 6]
    assert words.hashes[2] == two and words.hashes[3] == one and words.hashes[5] == two


def test_insults_are_found_with_gaps_and_inserted_letters(spark):
    # Invented texts; the insult marks the toxic ones.
    texts = [*_sentences(150), *_sentences(50, ["blockhead"])]
    model = fit_toxicity(texts, np.repeat([0, 1], [150, 50]))
    rows = [(1, "you blockhead"), (2, "you b.l.o.c.k.h.e.a.d"), (3, "b l o c k h e a d"), (4, "the quiet mill"), (5, None), (6, ""), (7, "the bloxckhead")]
    score = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, COLUMNS), model).collect()}
    assert min(score[1], score[2], score[3]) > 0.5 > max(score[4], score[5], score[6])
    assert score[7] > 2 * score[4]


def test_short_insults_are_found_with_a_letter_inserted(spark):
    # Invented texts; the insults mark the toxic ones.
    insults = ["scum", "clown", "moron", "loser"]
    model = fit_toxicity([*_sentences(300), *_sentences(100, insults)], np.repeat([0, 1], [300, 100]))
    copies = [f"{w[:k]}{letter}{w[k:]}" for w in insults for k in range(1, len(w)) for letter in "aeqx"]
    rows = [(k, f"the old {word} near the mill") for k, word in enumerate(copies)]
    scored = score_toxicity(spark.createDataFrame([*rows, (-1, "the old mill near the village")], COLUMNS), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id >= 0) for r in scored)


def test_each_of_many_insults_is_found(spark):
    # Invented words stand for the insults; each marks ten toxic texts.
    random = np.random.Generator(np.random.PCG64(8))
    insults = ["".join(random.choice(list("bcdfgjkmpqsuxz"), 7)) for _ in range(60)]
    texts = [*_sentences(3000), *(f"{text} {insults[k % 60]}" for k, text in enumerate(_sentences(600)))]
    model = fit_toxicity(texts, np.repeat([0, 1], [3000, 600]))
    rows = [(k, f"the old {word} near the mill") for k, word in enumerate(insults)]
    assert all(r.score >= 0.5 for r in score_toxicity(spark.createDataFrame(rows, COLUMNS), model).collect())


def test_models_without_two_kinds_of_labels_score_all_texts_alike(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], COLUMNS)
    for fit, score in ((fit_toxicity, score_toxicity), (fit_quality, score_quality)):
        for labels in ([], [0, 0]):
            model = fit(["some text"] * len(labels), np.array(labels, np.int64))
            assert len({r.score for r in score(docs, model).collect()}) == 1


def test_quality_separates_held_out_texts(spark):
    good, bad = list(_sentences(120)), [re.sub(" ", " $$ ", t) for t in _sentences(120)]
    model = fit_quality(good[:100] + bad[:100], np.repeat([1, 0], 100))
    rows = [(k, t, k) for k, t in enumerate(good[100:] + bad[100:])]
    scored = score_quality(spark.createDataFrame(rows, COLUMNS + ", `a.b-c` int"), model).collect()
    assert all(r["a.b-c"] == r.doc_id for r in scored)
    assert all((r.score >= 0.5) == (r.doc_id < 20) for r in scored)


def test_sample_skips_nulls_and_is_bounded(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d"), (4, "e")], COLUMNS)
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (3, None), (4, 0)], "doc_id long, toxic int")
    texts, sides = labelled_sample(docs, labels, "toxic", 10)
    assert dict(zip(texts, sides)) == {"a": 1, "e": 0}
    assert len(labelled_sample(docs, labels, "toxic", 1)[0]) == 1


def test_language_of_texts_not_learnt_from(spark):
    nl = "de oude molen staat bij het stille dorp aan de lange weg langs het water".split()
    random = np.random.Generator(np.random.PCG64(2))
    rows = [(k, " ".join(random.choice(w, 15)), lang) for k in range(40) for w, lang in ((PLAIN, "en"), (nl, "nl"))]
    model = fit_languages(spark.createDataFrame([*rows, (99, None, "en"), (99, "x", None)], COLUMNS + ", lang string"))
    new = [(1, "the long road runs near the mill"), (2, "het dorp staat langs de weg"), (3, "123 !?"), (4, None), (5, "")]
    found = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(spark.createDataFrame(new, COLUMNS), model).collect()}
    assert found[1][0] == "en" and found[2][0] == "nl" and found[1][1] > 0.9
    assert all(found[k] == ("und", 0.0) for k in (3, 4, 5))


def test_licence_places_match_a_plain_search(spark):
    texts = [
        "CC BY cc by, all rights\nreserved", "cc", None, "", "General Public License", "by cc bycc by", "x" * 50_000 + " CC-BY",
        "Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "all all rights reserved rights reserved",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), COLUMNS).selectExpr("*", "1 as labels", "2 as words")
    found = {r.doc_id: r for r in scan_licences(docs).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = {(i, label) for label, p in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()}
        starts = [i for i, _ in places]
        assert (found[k].n_words, found[k].n_base) == (len(words), len(places))
        assert (found[k].first_word, found[k].last_word) == (min(starts, default=None), max(starts, default=None))
        assert found[k].base_labels == ",".join(sorted({label for _, label in places}))
    assert found[7].labels == "mit" and found[8].labels == "cc-by,cc-by-nc"


def test_licence_texts_are_found_without_their_names(spark):
    passages = {label: " ".join(text.split()) for label, _, text in PASSAGES}
    mit, bsd = passages["mit"], passages["bsd-3-clause"]
    middle = mit.index("without limitation")
    texts = [
        f"Copyright 2020 The Authors\n\n{mit}\nint main() {{}}", f"{mit[:middle]}but, as agreed, {mit[middle:]}", f"{bsd} {mit}",
        mit.replace("deal in", "trade in"), mit[middle:], " ".join(sorted(mit.split())), passages["gpl-2.0"], passages["lgpl"],
    ]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), COLUMNS)).collect()}
    assert [found[k].labels for k in range(8)] == ["mit", "mit", "bsd-3-clause,mit", "", "", "", "gpl,gpl-2.0", "gpl,lgpl"]
    assert found[0].score > 0.999 and found[1].score > 0.9 and found[3].score == 0
    assert scan_licences(spark.createDataFrame([], COLUMNS)).count() == 0


def test_each_licence_passage_is_found_in_a_long_text(spark):
    texts = [f"{' '.join(_sentences(50))} {text} {' '.join(_sentences(50))}" for _, _, text in PASSAGES]
    found = {r.doc_id: r.labels.split(",") for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), COLUMNS)).collect()}
    assert all(label in found[k] for k, (label, _, _) in enumerate(PASSAGES))
