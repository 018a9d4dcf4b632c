"""Phrase-finding jobs over word and word-pair counts by period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import sig12
from tessera.operators import phrases as ph
from tessera.operators.label_phrases import top_phrases_of_periods, top_phrases_per_label
from tessera.operators.text import with_tokens
from tessera.plans.documents import PARSED_DOCS_CTE
from tessera.session import cut_lineage, load_table, scratch_path
from tessera.sources.documents import read_labeled_docs
from tessera.sources.ngrams import read_bigram_counts as _bigrams
from tessera.sources.ngrams import read_stopwords as _stop
from tessera.sources.ngrams import read_unigram_counts as _unigrams
from tessera.sources.sinks import read_phrase_scores as _read_scores
from tessera.sources.sinks import write_single_text_file

FOREGROUND = 1960
W_INFO = 100.0
W_PHRASE = 1.0
# Foreground decades of the per-decade job and the phraseness weight of each.
DECADE_WEIGHTS = [(1960, 50.0), (1970, 50.0), (1980, 50.0), (1990, 1.0)]


def read_bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    return _bigrams(load_table(spark, root, "bigram_counts"))


def read_unigram_counts(spark: SparkSession, root: str) -> DataFrame:
    return _unigrams(load_table(spark, root, "unigram_counts"))


def read_stopwords(spark: SparkSession, root: str) -> DataFrame:
    return _stop(load_table(spark, root, "stop_words"))


def bigrams_without_stopwords(spark: SparkSession, root: str) -> DataFrame:
    return ph.drop_stopwords(read_bigram_counts(spark, root), read_stopwords(spark, root))


def _unigrams_without_stopwords(spark: SparkSession, root: str) -> DataFrame:
    return ph.drop_stop_unigrams(read_unigram_counts(spark, root), read_stopwords(spark, root))


def bigram_fg_bg_counts(spark: SparkSession, root: str, fg: int = FOREGROUND) -> DataFrame:
    return ph.bigram_fg_bg_counts(bigrams_without_stopwords(spark, root), fg)


def unigram_fg_counts(spark: SparkSession, root: str, fg: int = FOREGROUND) -> DataFrame:
    return ph.unigram_fg_counts(_unigrams_without_stopwords(spark, root), fg)


def ngram_totals(spark: SparkSession, root: str, fg: int = FOREGROUND) -> DataFrame:
    return ph.ngram_totals(bigram_fg_bg_counts(spark, root, fg), unigram_fg_counts(spark, root, fg))


def bigram_with_unigrams(spark: SparkSession, root: str, fg: int = FOREGROUND) -> DataFrame:
    return ph.bigram_with_unigrams(bigram_fg_bg_counts(spark, root, fg), unigram_fg_counts(spark, root, fg))


def phrase_scores(
    spark: SparkSession, root: str, fg: int = FOREGROUND, w_info: float = W_INFO, w_phrase: float = W_PHRASE
) -> DataFrame:
    pairs = bigram_fg_bg_counts(spark, root, fg)
    words = unigram_fg_counts(spark, root, fg)
    return ph.phrase_scores(ph.bigram_with_unigrams(pairs, words), ph.ngram_totals(pairs, words), w_info, w_phrase)


def phraseness(spark: SparkSession, root: str, fg: int = FOREGROUND) -> DataFrame:
    return phrase_scores(spark, root, fg).select("w1", "w2", "phraseness")


def informativeness(spark: SparkSession, root: str, fg: int = FOREGROUND) -> DataFrame:
    return phrase_scores(spark, root, fg).select("w1", "w2", "informativeness")


def top_phrases(
    spark: SparkSession,
    root: str,
    n: int = 10,
    fg: int = FOREGROUND,
    w_info: float = W_INFO,
    w_phrase: float = W_PHRASE,
) -> DataFrame:
    return ph.top_phrases(phrase_scores(spark, root, fg, w_info, w_phrase), n)


def top_phrases_by_period(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Top ``n`` phrases with every period of the stop-filtered pairs as foreground."""
    pairs = bigrams_without_stopwords(spark, root)
    return top_phrases_of_periods(pairs, _unigrams_without_stopwords(spark, root), n, W_INFO, W_PHRASE)


def phrases_by_label_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` word pairs most typical of each document label against all other documents."""
    docs = with_tokens(read_labeled_docs(load_table(spark, root, "doc_lines"))).select("labels", "tokens")
    return top_phrases_per_label(docs, read_stopwords(spark, root), n, W_INFO, W_PHRASE)


def phrase_finding_job(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    n: int = 10,
    fg: int = FOREGROUND,
    w_info: float = W_INFO,
    w_phrase: float = W_PHRASE,
) -> DataFrame:
    """The ``n`` best phrases of the foreground period as ``w1-w2:score`` lines, written best first."""
    out = out or scratch_path(spark, "phrases")
    lines = cut_lineage(
        top_phrases(spark, root, n, fg, w_info, w_phrase).select(
            "rank", F.concat("w1", F.lit("-"), "w2", F.lit(":"), sig12("score")).alias("value")
        )
    )
    write_single_text_file(lines, out, ["rank"])
    return lines


def phrase_decades_job(spark: SparkSession, root: str, out: str | None = None, n: int = 50) -> DataFrame:
    """Top 50 phrases of each decade 1960-1990 with that decade's weights; one
    text file of ``w1-w2:score`` lines per decade."""
    out = out or scratch_path(spark, "phrase-decades")
    periods = spark.createDataFrame(DECADE_WEIGHTS, "period int, w_phrase double")
    pairs = bigrams_without_stopwords(spark, root)
    scores = ph.scores_for_periods(pairs, _unigrams_without_stopwords(spark, root), periods, W_INFO)
    top = cut_lineage(ph.top_phrases_per_period(scores, n))
    (
        top.repartition("period")
        .sortWithinPartitions("period", "rank")
        .select("period", F.concat("w1", F.lit("-"), "w2", F.lit(":"), sig12("score")).alias("value"))
        .write.mode("overwrite")
        .partitionBy("period")
        .text(out)
    )
    return top


def read_phrase_scores(spark: SparkSession, root: str) -> DataFrame:
    """Write the 1960s phrase lines, then read them back as a weight table."""
    out = scratch_path(spark, "phrase-lines")
    phrase_finding_job(spark, root, out)
    return _read_scores(spark, out)


# Reference statements in DuckDB SQL over the tables registered as views.
_WS = r"[ \t\n\x0B\f\r]"

NGRAMS_CTE = rf"""
WITH bw AS (
  SELECT string_split_regex(regexp_replace(ngram, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+') AS w, year, n
  FROM bigram_counts WHERE year IS NOT NULL AND n IS NOT NULL
), big AS (
  SELECT w[1] AS w1, w[2] AS w2, year AS period, n FROM bw WHERE len(w) >= 2 AND w[1] <> ''
), uni AS (
  SELECT word, year AS period, n FROM unigram_counts WHERE year IS NOT NULL AND n IS NOT NULL
), stop AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL
), bns AS (
  SELECT * FROM big WHERE w1 NOT IN (SELECT word FROM stop) AND w2 NOT IN (SELECT word FROM stop)
), uns AS (SELECT * FROM uni WHERE word NOT IN (SELECT word FROM stop)
)"""

_SCORES_CTE = NGRAMS_CTE + """
, pc AS (
  SELECT w1, w2, CAST(sum(CASE WHEN period = {fg} THEN n ELSE 0 END) AS BIGINT) AS fg,
         CAST(sum(CASE WHEN period = {fg} THEN 0 ELSE n END) AS BIGINT) AS bg
  FROM bns GROUP BY w1, w2
), uc AS (
  SELECT word, CAST(sum(CASE WHEN period = {fg} THEN n ELSE 0 END) AS BIGINT) AS u FROM uns GROUP BY word
), tot AS (
  SELECT (SELECT count(*) FROM pc) AS b, (SELECT coalesce(sum(fg), 0) FROM pc) AS tfg,
         (SELECT coalesce(sum(bg), 0) FROM pc) AS tbg, (SELECT count(*) FROM uc) AS u,
         (SELECT coalesce(sum(u), 0) FROM uc) AS ufg
), bu AS (
  SELECT pc.w1, pc.w2, pc.fg, pc.bg, CAST(coalesce(a.u, 0) AS BIGINT) AS u1, CAST(coalesce(c.u, 0) AS BIGINT) AS u2
  FROM pc LEFT JOIN uc a ON a.word = pc.w1 LEFT JOIN uc c ON c.word = pc.w2
), sc AS (
  SELECT w1, w2,
    ((fg + 1) / (b + tfg)) * (ln((fg + 1) / (b + tfg)) - ln(((u1 + 1) / (u + ufg)) * ((u2 + 1) / (u + ufg)))) AS phraseness,
    ((fg + 1) / (b + tfg)) * (ln((fg + 1) / (b + tfg)) - ln((bg + 1) / (b + tbg))) AS informativeness
  FROM bu CROSS JOIN tot
), scored AS (
  SELECT *, 1.0 * phraseness + 100.0 * informativeness AS score FROM sc
)""".replace("{fg}", "1960")

READ_BIGRAM_COUNTS_SQL = NGRAMS_CTE + "\nSELECT w1, w2, period, n FROM big"
READ_UNIGRAM_COUNTS_SQL = NGRAMS_CTE + "\nSELECT word, period, n FROM uni"
READ_STOPWORDS_SQL = NGRAMS_CTE + "\nSELECT word FROM stop"
BIGRAMS_WITHOUT_STOPWORDS_SQL = NGRAMS_CTE + "\nSELECT w1, w2, period, n FROM bns"
BIGRAM_FG_BG_COUNTS_SQL = _SCORES_CTE + "\nSELECT w1, w2, fg, bg FROM pc"
UNIGRAM_FG_COUNTS_SQL = _SCORES_CTE + "\nSELECT word, u FROM uc"
NGRAM_TOTALS_SQL = _SCORES_CTE + """
SELECT CAST(b AS BIGINT) AS b, CAST(tfg AS BIGINT) AS fg, CAST(tbg AS BIGINT) AS bg,
       CAST(u AS BIGINT) AS u, CAST(ufg AS BIGINT) AS ufg FROM tot"""
BIGRAM_WITH_UNIGRAMS_SQL = _SCORES_CTE + "\nSELECT w1, w2, fg, bg, u1, u2 FROM bu"
PHRASENESS_SQL = _SCORES_CTE + "\nSELECT w1, w2, phraseness FROM scored"
INFORMATIVENESS_SQL = _SCORES_CTE + "\nSELECT w1, w2, informativeness FROM scored"
PHRASE_SCORES_SQL = _SCORES_CTE + "\nSELECT w1, w2, phraseness, informativeness, score FROM scored"
TOP_PHRASES_SQL = _SCORES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, w1, w2) AS INTEGER) AS rank, w1, w2, score
FROM scored ORDER BY score DESC, w1, w2 LIMIT 10"""

_PERIOD_SCORES_CTE = NGRAMS_CTE + """
, pp AS (SELECT w1, w2, period, sum(n) AS n FROM bns GROUP BY w1, w2, period)
, pt AS (SELECT w1, w2, sum(n) AS total FROM pp GROUP BY w1, w2)
, wp AS (SELECT word, period, sum(n) AS n FROM uns GROUP BY word, period)
, g AS (SELECT (SELECT count(*) FROM pt) AS b, (SELECT sum(total) FROM pt) AS all_n,
               (SELECT count(DISTINCT word) FROM uns) AS u)
, per AS ({periods})
, pt_tot AS (
  SELECT per.period, per.w_phrase, g.b, g.u,
         coalesce((SELECT sum(n) FROM pp WHERE pp.period = per.period), 0) AS fg_tot,
         g.all_n - coalesce((SELECT sum(n) FROM pp WHERE pp.period = per.period), 0) AS bg_tot,
         coalesce((SELECT sum(n) FROM wp WHERE wp.period = per.period), 0) AS ufg
  FROM per CROSS JOIN g
), grid AS (
  SELECT t.*, pt.w1, pt.w2, coalesce(pp.n, 0) AS fg, pt.total - coalesce(pp.n, 0) AS bg,
         coalesce(a.n, 0) AS u1, coalesce(c.n, 0) AS u2
  FROM pt CROSS JOIN pt_tot t
  LEFT JOIN pp ON pp.w1 = pt.w1 AND pp.w2 = pt.w2 AND pp.period = t.period
  LEFT JOIN wp a ON a.word = pt.w1 AND a.period = t.period
  LEFT JOIN wp c ON c.word = pt.w2 AND c.period = t.period
), s AS (
  SELECT period, w1, w2,
    w_phrase * ((fg + 1) / (b + fg_tot)) * (ln((fg + 1) / (b + fg_tot)) - ln(((u1 + 1) / (u + ufg)) * ((u2 + 1) / (u + ufg))))
    + 100.0 * ((fg + 1) / (b + fg_tot)) * (ln((fg + 1) / (b + fg_tot)) - ln((bg + 1) / (b + bg_tot))) AS score
  FROM grid
), r AS (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY score DESC, w1, w2) AS rank FROM s
)"""

TOP_PHRASES_BY_PERIOD_SQL = _PERIOD_SCORES_CTE.replace(
    "{periods}", "SELECT DISTINCT period, 1.0 AS w_phrase FROM bns"
) + "\nSELECT CAST(period AS INTEGER) AS period, CAST(rank AS INTEGER) AS rank, w1, w2, score FROM r WHERE rank <= 50"

PHRASE_DECADES_JOB_SQL = _PERIOD_SCORES_CTE.replace(
    "{periods}",
    "SELECT * FROM (VALUES (1960, 50.0), (1970, 50.0), (1980, 50.0), (1990, 1.0)) v(period, w_phrase)",
) + "\nSELECT CAST(period AS INTEGER) AS period, CAST(rank AS INTEGER) AS rank, w1, w2, score FROM r WHERE rank <= 50"

# Every pair is scored for every label.
PHRASES_BY_LABEL_JOB_SQL = PARSED_DOCS_CTE + """
, stop AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL
), tk AS (SELECT line_id, labels, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS pos FROM docs
), wd AS (SELECT * FROM tk WHERE word NOT IN (SELECT word FROM stop)
), pr AS (SELECT a.labels, a.word AS w1, b.word AS w2 FROM wd a JOIN wd b ON a.line_id = b.line_id AND b.pos = a.pos + 1
), al AS (SELECT w1, w2, count(*) AS total FROM pr GROUP BY w1, w2
), fp AS (SELECT w1, w2, label, count(*) AS fg FROM (SELECT w1, w2, unnest(labels) AS label FROM pr) GROUP BY ALL
), fw AS (SELECT word, label, count(*) AS u FROM (SELECT word, unnest(labels) AS label FROM wd) GROUP BY ALL
), lb AS (
  SELECT label, (SELECT count(*) FROM al) AS b, (SELECT sum(total) FROM al) AS n, (SELECT count(DISTINCT word) FROM wd) AS v,
         coalesce((SELECT sum(fg) FROM fp WHERE fp.label = l.label), 0) AS fgt,
         coalesce((SELECT sum(u) FROM fw WHERE fw.label = l.label), 0) AS ufg
  FROM (SELECT DISTINCT unnest(labels) AS label FROM docs) l
), cn AS (
  SELECT lb.*, al.w1, al.w2, coalesce(fg, 0) AS fg, (coalesce(fg, 0) + 1) / (b + fgt) AS p,
         (total - coalesce(fg, 0) + 1) / (b + n - fgt) AS pb, (coalesce(x.u, 0) + 1) / (v + ufg) * ((coalesce(y.u, 0) + 1) / (v + ufg)) AS q
  FROM al CROSS JOIN lb LEFT JOIN fp ON fp.w1 = al.w1 AND fp.w2 = al.w2 AND fp.label = lb.label
  LEFT JOIN fw x ON x.word = al.w1 AND x.label = lb.label LEFT JOIN fw y ON y.word = al.w2 AND y.label = lb.label
), sc AS (SELECT label, w1, w2, fg, p * (ln(p) - ln(q)) + 100 * p * (ln(p) - ln(pb)) AS score FROM cn
), rk AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY round(score, 12) DESC, w1, w2) AS rank FROM sc)
SELECT label, CAST(rank AS INTEGER) AS rank, w1, w2, fg, score FROM rk WHERE rank <= 10"""
