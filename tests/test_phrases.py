import pytest

from tessera.operators import phrases as ph
from tessera.operators.label_phrases import top_phrases_of_periods

BIGRAMS = [("red", "apple", 1960, 8), ("red", "apple", 1970, 2), ("apple", "pie", 1960, 3),
           ("apple", "pie", 1970, 4), ("apple", "pie", 1980, 5), ("apple", "tart", 1960, 1),
           ("the", "apple", 1960, 50)]
UNIGRAMS = [("red", 1960, 10), ("apple", 1960, 20), ("pie", 1970, 7), ("the", 1960, 99)]


@pytest.fixture(scope="module")
def tables(spark):
    big = spark.createDataFrame(BIGRAMS, "w1 string, w2 string, period int, n long")
    uni = spark.createDataFrame(UNIGRAMS, "word string, period int, n long")
    stop = spark.createDataFrame([("the",)], "word string")
    return ph.drop_stopwords(big, stop), ph.drop_stop_unigrams(uni, stop)


def test_totals_and_scores(tables):
    big, uni = tables
    pairs, words = ph.bigram_fg_bg_counts(big, 1960), ph.unigram_fg_counts(uni, 1960)
    t = ph.ngram_totals(pairs, words).first()
    assert (t.b, t.fg, t.bg, t.u, t.ufg) == (3, 12, 11, 3, 30)
    scores = {(r.w1, r.w2): r for r in ph.phrase_scores(ph.bigram_with_unigrams(pairs, words), ph.ngram_totals(pairs, words)).collect()}
    expect = {("red", "apple"): (0.623863, 0.617772, 62.401028), ("apple", "tart"): (0.257812, 0.083221, 8.579869),
              ("apple", "pie"): (0.700463, -0.262742, -25.573766)}
    for key, (phr, inf, score) in expect.items():
        r = scores[key]
        assert abs(r.phraseness - phr) < 1e-6 and abs(r.informativeness - inf) < 1e-6 and abs(r.score - score) < 1e-6


def test_top_k_and_per_period_agree(spark, tables):
    big, uni = tables
    pairs, words = ph.bigram_fg_bg_counts(big, 1960), ph.unigram_fg_counts(uni, 1960)
    top = ph.top_phrases(ph.phrase_scores(ph.bigram_with_unigrams(pairs, words), ph.ngram_totals(pairs, words)), 2).collect()
    assert [(r.rank, r.w1, r.w2) for r in top] == [(1, "red", "apple"), (2, "apple", "tart")]
    periods = spark.createDataFrame([(1960, 1.0)], "period int, w_phrase double")
    per = ph.top_phrases_per_period(ph.scores_for_periods(big, uni, periods), 2).collect()
    assert [(r.rank, r.w1, r.w2) for r in per] == [(1, "red", "apple"), (2, "apple", "tart")]
    assert all(abs(a.score - b.score) < 1e-12 for a, b in zip(top, per))


def test_best_pairs_of_all_periods_are_those_of_all_scores(spark, tables):
    big, uni = tables
    for n in (1, 2, 5):
        plain = ph.top_phrases_per_period(ph.scores_for_periods(big, uni), n).collect()
        found = top_phrases_of_periods(big, uni, n).collect()
        assert sorted((r.period, r.rank, r.w1, r.w2, round(r.score, 9)) for r in found) == sorted((r.period, r.rank, r.w1, r.w2, round(r.score, 9)) for r in plain)
