"""Jobs over labelled document lines: parsing, token tables, Naive Bayes and summaries."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import ascii_tokens, fixed6
from tessera.operators import naive_bayes as nb
from tessera.operators.relational import augment_rows, augment_scalar
from tessera.operators.text import each_token
from tessera.operators.text import tokenize_corpus as _tokenize, with_tokens
from tessera.session import cut_lineage, load_table, scratch_path
from tessera.sources.documents import classify_doc_lines
from tessera.sources.documents import doc_line_rejects as _rejects
from tessera.sources.documents import read_labeled_docs as _parse
from tessera.sources.sinks import write_keyed_lines, write_text_lines
from tessera.sources.store import load_or_compute

NB_EVENT_FILES = 5
FOLDS = 5


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Valid document lines of the ``doc_lines`` table."""
    return _parse(load_table(spark, root, "doc_lines"))


def _tokenized(spark: SparkSession, root: str) -> DataFrame:
    return with_tokens(documents(spark, root))


def _split(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    return docs.where(F.col("source") == "train"), docs.where(F.col("source") == "test")


def read_labeled_docs(spark: SparkSession, root: str) -> DataFrame:
    """Parsed documents: ``line_id, file_no, source, doc_id, labels, text``."""
    return documents(spark, root)


def doc_line_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantined lines with their reason, stored as a table at ``out`` and read back."""
    out = out or scratch_path(spark, "rejects")
    _rejects(load_table(spark, root, "doc_lines")).write.parquet(out)
    return spark.read.parquet(out)


def tokenize_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Token occurrences ``line_id, pos, token`` of every valid line."""
    return _tokenize(documents(spark, root))


def _model(spark: SparkSession, root: str) -> tuple[nb.NaiveBayesModel, DataFrame]:
    train, test = _split(_tokenized(spark, root))
    return nb.train(train), test


def nb_word_label_counts(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _split(_tokenized(spark, root))
    return nb.word_label_counts(train)


def nb_priors(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _split(_tokenized(spark, root))
    return nb.priors(nb.label_stats(train)).select("label", "n_docs", "log_prior")


def nb_vocab_size(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _split(_tokenized(spark, root))
    return each_token(train).agg(F.count_distinct("word").alias("v"))


def nb_label_token_totals(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _split(_tokenized(spark, root))
    return nb.label_stats(train).select("label", "n_tokens")


def nb_scores(spark: SparkSession, root: str) -> DataFrame:
    model, test = _model(spark, root)
    ids = test.select("line_id", "doc_id")
    return nb.scores(model, test).join(ids, "line_id").select("line_id", "doc_id", "label", "score")


def nb_predict(spark: SparkSession, root: str) -> DataFrame:
    model, test = _model(spark, root)
    best = nb.best_label(nb.scores(model, test))
    return best.join(test.select("line_id", "doc_id"), "line_id").select(
        "line_id", "doc_id", "label", "score"
    )


def nb_accuracy(spark: SparkSession, root: str) -> DataFrame:
    model, test = _model(spark, root)
    return nb.accuracy(test, nb.best_label(nb.scores(model, test)))


def document_folds(train: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Adds the ``fold`` of each training line; all lines of a document share that of the first."""
    first = F.min(F.struct("line_id", "file_no"))["file_no"]
    return train.join(train.groupBy("doc_id").agg(F.pmod(first, F.lit(folds)).alias("fold")), "doc_id")


def _scored_by_other_folds(spark: SparkSession, root: str, folds: int) -> tuple[DataFrame, DataFrame]:
    """The training documents with their folds, and their scores by models that saw no version of them."""
    train, _ = _split(_tokenized(spark, root))
    train = cut_lineage(document_folds(train.select("line_id", "file_no", "doc_id", "labels", "tokens"), folds))
    return train, nb.scores(nb.without_each_fold(train, folds), train, "fold")


def nb_label_review_job(spark: SparkSession, root: str, folds: int = FOLDS) -> DataFrame:
    """Training documents whose labels are probably wrong, with a better label, for someone to check."""
    return nb.doubtful_labels(*_scored_by_other_folds(spark, root, folds), 6)


def nb_cross_validation(spark: SparkSession, root: str, folds: int = FOLDS) -> DataFrame:
    """Accuracy on each fold of the training documents of a model trained on the others."""
    train, scored = _scored_by_other_folds(spark, root, folds)
    return nb.accuracy(train, nb.best_label(scored, 6), "fold").withColumnRenamed("n_test", "n_docs")


def nb_train_classify(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """End to end: parse and validate lines, quarantine rejects, store the model
    tables, score the test lines and store the predictions, which are returned."""
    out = out or scratch_path(spark, "nb")
    classified = classify_doc_lines(load_table(spark, root, "doc_lines"))
    classified.where(F.col("status").isin("fields", "no_id")).select(
        "line_id", "file_no", "source", "line", F.col("status").alias("reason")
    ).write.mode("overwrite").parquet(f"{out}/rejects")
    docs = with_tokens(
        classified.where(F.col("status") == "valid").select(
            "line_id", "file_no", "source", "doc_id", "labels", "text"
        )
    ).drop("text").persist(StorageLevel.MEMORY_AND_DISK)
    train, test = _split(docs)
    model = nb.train(train)
    model.counts.write.mode("overwrite").parquet(f"{out}/model/word_label_counts")
    model.labels.write.mode("overwrite").parquet(f"{out}/model/label_stats")
    model.vocab.write.mode("overwrite").parquet(f"{out}/model/vocabulary")
    spark.read.parquet(f"{out}/model/vocabulary").agg(F.count(F.lit(1)).alias("v")).write.mode(
        "overwrite"
    ).parquet(f"{out}/model/vocab_size")
    stored = nb.NaiveBayesModel(
        counts=spark.read.parquet(f"{out}/model/word_label_counts"),
        labels=spark.read.parquet(f"{out}/model/label_stats"),
        vocab=spark.read.parquet(f"{out}/model/vocabulary"),
        vocab_size=spark.read.parquet(f"{out}/model/vocab_size"),
    )
    best = nb.best_label(nb.scores(stored, test))
    best.join(test.select("line_id", "doc_id"), "line_id").select(
        "line_id", "doc_id", "label", "score"
    ).write.mode("overwrite").parquet(f"{out}/predictions")
    docs.unpersist()
    return spark.read.parquet(f"{out}/predictions")


def nb_text_files_job(spark: SparkSession, train: str, test: str, out: str | None = None) -> DataFrame:
    """Train on the text files below one folder and label the documents of another: ``doc_id, label, score``.

    Each line is a document ``doc_id TAB label,label TAB text``.  Below ``out``, all lines are judged once in
    ``lines``, with what is wrong with rejected ones as their status, and the predictions are written as a
    table and as text lines ``doc_id TAB label TAB score``.
    """
    out = out or scratch_path(spark, "nb-text")
    lines = [spark.read.option("lineSep", "\n").text(folder).select(F.lit(source).alias("source"), F.col("value").alias("line"))
             for source, folder in (("train", train), ("test", test))]
    judged = classify_doc_lines(lines[0].unionByName(lines[1])).withColumn("line_id", F.monotonically_increasing_id())
    judged.where("status != 'blank'").write.mode("overwrite").partitionBy("status").parquet(f"{out}/lines")
    stored = spark.read.schema(judged.schema).parquet(f"{out}/lines")
    learnt, asked = _split(with_tokens(stored.where("status = 'valid'")).select("line_id", "source", "doc_id", "labels", "tokens"))
    model = nb.from_counts(cut_lineage(nb.all_word_counts(learnt)), nb.label_stats(learnt))
    best = nb.best_label(nb.scores(model, asked)).join(asked.select("line_id", "doc_id"), "line_id")
    best.select("doc_id", "label", "score").write.mode("overwrite").parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    write_text_lines(predictions, f"{out}/text", F.concat_ws("\t", "doc_id", "label", fixed6("score")))
    return predictions


def nb_event_counts(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _split(_tokenized(spark, root))
    return nb.event_counts(train)


def nb_event_counts_first_label(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _split(_tokenized(spark, root))
    return nb.event_counts(train, first_label_only=True)


def nb_event_count_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Event counters as ``key TAB count`` lines in exactly five files, each key in one."""
    out = out or scratch_path(spark, "nb-events")
    train, _ = _split(_tokenized(spark, root))
    events = nb.event_counts(train).select(nb.event_key().alias("key"), "n")
    lines = events.select("key", F.concat("key", F.lit("\t"), F.col("n").cast("string")).alias("value"))
    lines = cut_lineage(lines)
    write_keyed_lines(lines, out, "key", NB_EVENT_FILES)
    return lines.select("value")


def nb_word_label_map(spark: SparkSession, root: str) -> DataFrame:
    return nb.word_label_map(nb_word_label_counts(spark, root))


def nb_merge_batch_maps(spark: SparkSession, root: str) -> DataFrame:
    """Maps of the files 0..31 and 32..63 trained apart, then merged key by key."""
    train, _ = _split(_tokenized(spark, root))
    first = nb.word_label_map(nb.word_label_counts(train.where(F.col("file_no") <= 31)))
    second = nb.word_label_map(nb.word_label_counts(train.where(F.col("file_no") >= 32)))
    return nb.merge_label_maps(first, second)


def format_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predictions as ``doc_id TAB label TAB score`` lines, also written as text."""
    out = out or scratch_path(spark, "nb-lines")
    lines = nb_predict(spark, root).select(
        "line_id",
        F.concat_ws("\t", "doc_id", "label", fixed6("score")).alias("value"),
    )
    lines.write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_text_lines(stored, f"{out}/lines", "value")
    return stored


def store_and_reuse(
    spark: SparkSession, root: str, path: str | None = None, overwrite: bool = False
) -> DataFrame:
    """The word-label count table, stored at ``path`` on the first run and read
    back, not recomputed, on later runs."""
    path = path or scratch_path(spark, "nb-counts")
    return load_or_compute(spark, path, lambda: nb_word_label_counts(spark, root), overwrite)


def gold_labels(spark: SparkSession, root: str) -> DataFrame:
    return documents(spark, root).select(
        "line_id", "doc_id", "source", F.explode("labels").alias("label")
    )


def docs_with_label(spark: SparkSession, root: str, label: str = "Plant") -> DataFrame:
    return documents(spark, root).where(F.array_contains("labels", label)).select(
        "line_id", "doc_id", "source", "labels"
    )


def doc_stats(spark: SparkSession, root: str) -> DataFrame:
    return _tokenized(spark, root).select(
        "line_id",
        "doc_id",
        "source",
        F.size("labels").alias("n_labels"),
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.char_length("text").cast("bigint").alias("n_chars"),
    )


def doc_label_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Unordered pairs of different labels of each line (``label_a < label_b``)."""
    pairs = F.expr(
        "flatten(transform(labels, (a, i) -> transform(slice(labels, i + 2, size(labels)), "
        "b -> named_struct('label_a', least(a, b), 'label_b', greatest(a, b)))))"
    )
    return (
        documents(spark, root)
        .where(F.size("labels") >= 2)
        .select("line_id", F.explode(pairs).alias("p"))
        .select("line_id", "p.label_a", "p.label_b")
    )


def doc_ids_in_both_splits(spark: SparkSession, root: str) -> DataFrame:
    train, test = _split(documents(spark, root))
    return train.select("doc_id", F.col("line_id").alias("train_line_id")).join(
        test.select("doc_id", F.col("line_id").alias("test_line_id")), "doc_id"
    )


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    c = classify_doc_lines(load_table(spark, root, "doc_lines"))
    valid = F.col("status") == "valid"

    def n_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return c.agg(
        F.count(F.lit(1)).alias("n_lines"),
        n_if(F.col("status") == "blank").alias("n_blank"),
        n_if(F.col("status").isin("fields", "no_id")).alias("n_rejected"),
        n_if(valid).alias("n_valid"),
        n_if(valid & (F.col("source") == "train")).alias("n_train"),
        n_if(valid & (F.col("source") == "test")).alias("n_test"),
        F.count_distinct(F.when(valid, F.col("doc_id"))).alias("n_doc_ids"),
        F.sum(F.when(valid, F.size(ascii_tokens("text"))).otherwise(0)).cast("bigint").alias("n_tokens"),
    ).select(*[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in (
        "n_lines", "n_blank", "n_rejected", "n_valid", "n_train", "n_test", "n_doc_ids", "n_tokens"
    )])


def doc_versions(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document id, their ids and files in line order, and distinct texts.

    Texts are compared by their SHA-256 digest, so the shuffle carries 32 bytes
    per line instead of the text.
    """
    grouped = documents(spark, root).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_list(F.struct("line_id", "file_no"))).alias("_v"),
        F.count_distinct(F.sha2("text", 256)).alias("n_texts"),
    )
    return grouped.select(
        "doc_id",
        "n_lines",
        F.transform("_v", lambda s: s["line_id"]).alias("line_ids"),
        F.transform("_v", lambda s: s["file_no"]).alias("file_nos"),
        "n_texts",
    )


def doc_length_vs_mean(spark: SparkSession, root: str) -> DataFrame:
    stats = doc_stats(spark, root).select("line_id", "n_tokens")
    mean = stats.agg(F.avg("n_tokens").alias("mean_tokens"))
    return augment_scalar(stats, mean).select(
        "line_id",
        "n_tokens",
        "mean_tokens",
        F.try_divide(F.col("n_tokens").cast("double"), F.col("mean_tokens")).alias("ratio"),
    )


def doc_label_positions(spark: SparkSession, root: str) -> DataFrame:
    """Label-set positions of each line's labels, from the label set attached to
    every row as a small lookup array."""
    label_set = load_table(spark, root, "label_set").select("label", "position")
    docs = augment_rows(documents(spark, root).select("line_id", "labels"), label_set, "_set")
    positions = F.transform(
        F.filter("_set", lambda s: F.array_contains("labels", s["label"])), lambda s: s["position"]
    )
    return docs.select("line_id", F.array_sort(positions).alias("positions"))


def label_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    used = gold_labels(spark, root).groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    label_set = load_table(spark, root, "label_set").select("label", "position")
    return used.join(label_set, "label", "full").select("label", "position", "n_docs")


def label_set_doc_counts(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _split(documents(spark, root))
    counts = train.select(F.explode("labels").alias("label")).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_docs")
    )
    label_set = load_table(spark, root, "label_set").select("label", "position")
    return counts.join(label_set, "label", "right").select("label", "position", "n_docs")



def label_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How many valid lines carry each unordered pair of different labels: the
    co-occurrence table behind multi-label analysis."""
    return doc_label_pairs(spark, root).groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("n_docs"))


def nb_top_words_per_label(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent training words of every label, ties by word: a
    per-label report read from the count table with a ranking window, whose rank
    filter keeps at most ``n`` rows per label in each task before the shuffle."""
    counts = nb_word_label_counts(spark, root)
    w = Window.partitionBy("label").orderBy(F.desc("n"), F.asc("word"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "label", "rank", "word", "n"
    )

# Reference statements in DuckDB SQL over the tables registered as views.
# ASCII white space in RE2 needs \x0B spelled out: its \s leaves out VT.
_WS = r"[ \t\n\x0B\f\r]"

PARSED_DOCS_CTE = rf"""
WITH cl AS (
  SELECT line_id, file_no, source, line, regexp_replace(line, '[\r\n]+$', '') AS clean
  FROM doc_lines
), fs AS (
  SELECT *, string_split(clean, chr(9)) AS f FROM cl
), judged AS (
  SELECT *, CASE WHEN regexp_matches(clean, '^{_WS}*$') THEN 'blank'
                 WHEN len(f) <> 3 THEN 'fields'
                 WHEN f[1] = '' THEN 'no_id' ELSE 'valid' END AS status
  FROM fs
), raw_labels AS (
  SELECT *, list_filter(
      list_transform(string_split(f[2], ','),
                     lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')),
      lambda x: x <> '') AS rl
  FROM judged WHERE status = 'valid'
), docs AS (
  SELECT line_id, file_no, source, f[1] AS doc_id,
         list_filter(rl, lambda x, i: list_position(rl, x) = i) AS labels,
         f[3] AS text,
         list_filter(string_split_regex(
             regexp_replace(f[3], '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'), '{_WS}+'),
             lambda x: x <> '') AS tokens
  FROM raw_labels
), train AS (SELECT * FROM docs WHERE source = 'train'
), test AS (SELECT * FROM docs WHERE source = 'test'
)"""

READ_LABELED_DOCS_SQL = PARSED_DOCS_CTE + """
SELECT line_id, file_no, source, doc_id, labels, text FROM docs"""

DOC_LINE_REJECTS_SQL = PARSED_DOCS_CTE + """
SELECT line_id, file_no, source, line, status AS reason FROM judged
WHERE status IN ('fields', 'no_id')"""

TOKENIZE_CORPUS_SQL = PARSED_DOCS_CTE + """
SELECT line_id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS token
FROM docs"""

NB_WORD_LABEL_COUNTS_SQL = PARSED_DOCS_CTE + """
, lt AS (SELECT unnest(labels) AS label, tokens FROM train)
, wl AS (SELECT label, unnest(tokens) AS word FROM lt)
SELECT word, label, CAST(count(*) AS BIGINT) AS n FROM wl GROUP BY word, label"""

_LABEL_STATS_CTE = """
, ls AS (
  SELECT label, CAST(count(*) AS BIGINT) AS n_docs, CAST(sum(len(tokens)) AS BIGINT) AS n_tokens
  FROM (SELECT unnest(labels) AS label, tokens FROM train) GROUP BY label
), pri AS (
  SELECT *, ln((n_docs + 1) / (sum(n_docs) OVER () + count(*) OVER ())) AS log_prior FROM ls
)"""

NB_PRIORS_SQL = PARSED_DOCS_CTE + _LABEL_STATS_CTE + """
SELECT label, n_docs, log_prior FROM pri"""

NB_LABEL_TOKEN_TOTALS_SQL = PARSED_DOCS_CTE + _LABEL_STATS_CTE + """
SELECT label, n_tokens FROM ls"""

NB_VOCAB_SIZE_SQL = PARSED_DOCS_CTE + """
SELECT CAST(count(DISTINCT w) AS BIGINT) AS v FROM (SELECT unnest(tokens) AS w FROM train)"""

_NB_SCORES_CTE = PARSED_DOCS_CTE + _LABEL_STATS_CTE + """
, vocab AS (SELECT DISTINCT unnest(tokens) AS word FROM train)
, vs AS (SELECT count(*) AS v FROM vocab)
, c AS (
  SELECT word, label, count(*) AS n
  FROM (SELECT label, unnest(tokens) AS word FROM (SELECT unnest(labels) AS label, tokens FROM train))
  GROUP BY word, label
), tt AS (
  SELECT line_id, doc_id, word, count(*) AS tf
  FROM (SELECT line_id, doc_id, unnest(tokens) AS word FROM test)
  WHERE word IN (SELECT word FROM vocab)
  GROUP BY line_id, doc_id, word
), sc AS (
  SELECT tt.line_id, tt.doc_id, pri.label,
         max(pri.log_prior) + sum(tt.tf * ln((coalesce(c.n, 0) + 1) / (pri.n_tokens + vs.v))) AS score
  FROM tt CROSS JOIN pri CROSS JOIN vs
  LEFT JOIN c ON c.word = tt.word AND c.label = pri.label
  GROUP BY tt.line_id, tt.doc_id, pri.label
), best AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, label) AS rk FROM sc
)"""

NB_SCORES_SQL = _NB_SCORES_CTE + """
SELECT line_id, doc_id, label, score FROM sc"""

NB_PREDICT_SQL = _NB_SCORES_CTE + """
SELECT line_id, doc_id, label, score FROM best WHERE rk = 1"""

NB_TRAIN_CLASSIFY_SQL = NB_PREDICT_SQL

NB_ACCURACY_SQL = _NB_SCORES_CTE + """
SELECT CAST(count(*) AS BIGINT) AS n_test,
       CAST(coalesce(sum(CASE WHEN list_contains(t.labels, b.label) THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         coalesce(sum(CASE WHEN list_contains(t.labels, b.label) THEN 1 ELSE 0 END), 0) / count(*) END AS accuracy
FROM test t LEFT JOIN (SELECT * FROM best WHERE rk = 1) b ON t.line_id = b.line_id"""

# Every fold's model is counted anew from the lines of the other folds.
_HELD_OUT_SCORES_CTE = PARSED_DOCS_CTE + """
, folded AS (
  SELECT *, first_value(file_no) OVER (PARTITION BY doc_id ORDER BY line_id) % 5 AS fold FROM train
), learnt AS (
  SELECT h.fold AS held, l.* FROM (SELECT DISTINCT fold FROM folded) h JOIN folded l ON l.fold <> h.fold
), ls AS (
  SELECT held, label, count(*) AS n_docs, sum(len(tokens)) AS n_tokens
  FROM (SELECT held, unnest(labels) AS label, tokens FROM learnt) GROUP BY held, label
), pri AS (
  SELECT *, ln((n_docs + 1) / (sum(n_docs) OVER (PARTITION BY held) + count(*) OVER (PARTITION BY held))) AS log_prior FROM ls
), vocab AS (SELECT DISTINCT held, unnest(tokens) AS word FROM learnt
), vs AS (SELECT held, count(*) AS v FROM vocab GROUP BY held
), c AS (
  SELECT held, word, label, count(*) AS n
  FROM (SELECT held, label, unnest(tokens) AS word FROM (SELECT held, unnest(labels) AS label, tokens FROM learnt))
  GROUP BY held, word, label
), tt AS (
  SELECT line_id, fold AS held, word, count(*) AS tf
  FROM (SELECT line_id, fold, unnest(tokens) AS word FROM folded) GROUP BY line_id, fold, word
), sc AS (
  SELECT tt.line_id, label, max(log_prior) + sum(tf * ln((coalesce(n, 0) + 1) / (n_tokens + v))) AS score
  FROM tt JOIN vocab USING (held, word) JOIN pri USING (held) JOIN vs USING (held) LEFT JOIN c USING (held, word, label)
  GROUP BY tt.line_id, label
), best AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY round(score, 6) DESC, label) AS rk FROM sc
)"""

NB_CROSS_VALIDATION_SQL = _HELD_OUT_SCORES_CTE + """
SELECT CAST(fold AS INTEGER) AS fold, count(*) AS n_docs,
       CAST(sum(CASE WHEN list_contains(labels, label) THEN 1 ELSE 0 END) AS BIGINT) AS n_correct,
       avg(CASE WHEN list_contains(labels, label) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM folded LEFT JOIN (SELECT * FROM best WHERE rk = 1) USING (line_id) GROUP BY fold"""

NB_LABEL_REVIEW_JOB_SQL = _HELD_OUT_SCORES_CTE + """
SELECT line_id, doc_id, labels, label AS suggested,
       score - (SELECT max(o.score) FROM sc o WHERE o.line_id = b.line_id AND list_contains(f.labels, o.label)) AS margin
FROM folded f JOIN best b USING (line_id)
WHERE rk = 1 AND len(labels) > 0 AND NOT list_contains(labels, label)"""

FORMAT_LINES_SQL = _NB_SCORES_CTE + """
SELECT line_id, doc_id || chr(9) || label || chr(9) || printf('%.6f', round(score, 6)) AS value
FROM best WHERE rk = 1"""

_EVENTS_CTE = PARSED_DOCS_CTE + _LABEL_STATS_CTE + """
, ev AS (
  SELECT 'Y=y' AS kind, label, CAST(NULL AS VARCHAR) AS word, n_docs AS n FROM ls
  UNION ALL
  SELECT 'Y=*', NULL, NULL, CAST(coalesce(sum(len(labels)), 0) AS BIGINT) FROM train
  UNION ALL
  SELECT 'Y=y,W=w', label, word, CAST(count(*) AS BIGINT)
  FROM (SELECT label, unnest(tokens) AS word FROM (SELECT unnest({labels}) AS label, tokens FROM train))
  GROUP BY label, word
  UNION ALL
  SELECT 'Y=y,W=*', label, NULL, n_tokens FROM ls
)"""

NB_EVENT_COUNTS_SQL = _EVENTS_CTE.replace("{labels}", "labels") + """
SELECT kind, label, word, n FROM ev"""

NB_EVENT_COUNTS_FIRST_LABEL_SQL = _EVENTS_CTE.replace("{labels}", "labels[1:1]") + """
SELECT kind, label, word, n FROM ev"""

NB_EVENT_COUNT_JOB_SQL = _EVENTS_CTE.replace("{labels}", "labels") + """
SELECT CASE kind WHEN 'Y=*' THEN 'Y=*'
                 WHEN 'Y=y' THEN 'Y=' || label
                 WHEN 'Y=y,W=*' THEN 'Y=' || label || ',W=*'
                 ELSE 'Y=' || label || ',W=' || word END || chr(9) || CAST(n AS VARCHAR) AS value
FROM ev"""

NB_WORD_LABEL_MAP_SQL = NB_WORD_LABEL_COUNTS_SQL.replace(
    "SELECT word, label, CAST(count(*) AS BIGINT) AS n FROM wl GROUP BY word, label",
    """, wln AS (SELECT word, label, CAST(count(*) AS BIGINT) AS n FROM wl GROUP BY word, label)
SELECT word, map_from_entries(list(struct_pack(k := label, v := n))) AS counts FROM wln GROUP BY word""",
)

NB_MERGE_BATCH_MAPS_SQL = NB_WORD_LABEL_MAP_SQL

STORE_AND_REUSE_SQL = NB_WORD_LABEL_COUNTS_SQL

GOLD_LABELS_SQL = PARSED_DOCS_CTE + """
SELECT line_id, doc_id, source, unnest(labels) AS label FROM docs"""

DOCS_WITH_LABEL_SQL = PARSED_DOCS_CTE + """
SELECT line_id, doc_id, source, labels FROM docs WHERE list_contains(labels, 'Plant')"""

DOC_STATS_SQL = PARSED_DOCS_CTE + """
SELECT line_id, doc_id, source, CAST(len(labels) AS INTEGER) AS n_labels,
       CAST(len(tokens) AS BIGINT) AS n_tokens, CAST(length(text) AS BIGINT) AS n_chars
FROM docs"""

DOC_LABEL_PAIRS_SQL = PARSED_DOCS_CTE + """
, l AS (SELECT line_id, unnest(labels) AS lab FROM docs)
SELECT a.line_id, a.lab AS label_a, b.lab AS label_b
FROM l a JOIN l b ON a.line_id = b.line_id AND a.lab < b.lab"""

DOC_IDS_IN_BOTH_SPLITS_SQL = PARSED_DOCS_CTE + """
SELECT a.doc_id, a.line_id AS train_line_id, b.line_id AS test_line_id
FROM train a JOIN test b ON a.doc_id = b.doc_id"""

CORPUS_SUMMARY_SQL = PARSED_DOCS_CTE + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM doc_lines) AS n_lines,
       (SELECT CAST(count(*) AS BIGINT) FROM judged WHERE status = 'blank') AS n_blank,
       (SELECT CAST(count(*) AS BIGINT) FROM judged WHERE status IN ('fields', 'no_id')) AS n_rejected,
       (SELECT CAST(count(*) AS BIGINT) FROM docs) AS n_valid,
       (SELECT CAST(count(*) AS BIGINT) FROM train) AS n_train,
       (SELECT CAST(count(*) AS BIGINT) FROM test) AS n_test,
       (SELECT CAST(count(DISTINCT doc_id) AS BIGINT) FROM docs) AS n_doc_ids,
       (SELECT CAST(coalesce(sum(len(tokens)), 0) AS BIGINT) FROM docs) AS n_tokens"""

DOC_VERSIONS_SQL = PARSED_DOCS_CTE + """
SELECT doc_id, CAST(count(*) AS BIGINT) AS n_lines,
       list(line_id ORDER BY line_id) AS line_ids,
       list(file_no ORDER BY line_id) AS file_nos,
       CAST(count(DISTINCT text) AS BIGINT) AS n_texts
FROM docs GROUP BY doc_id"""

DOC_LENGTH_VS_MEAN_SQL = PARSED_DOCS_CTE + """
, s AS (SELECT line_id, CAST(len(tokens) AS BIGINT) AS n_tokens FROM docs)
, m AS (SELECT avg(n_tokens) AS mean_tokens FROM s)
SELECT line_id, n_tokens, mean_tokens,
       CASE WHEN mean_tokens = 0 THEN NULL ELSE n_tokens / mean_tokens END AS ratio
FROM s CROSS JOIN m"""

DOC_LABEL_POSITIONS_SQL = PARSED_DOCS_CTE + """
, hits AS (
  SELECT d.line_id, ls.position FROM (SELECT line_id, unnest(labels) AS label FROM docs) d
  JOIN label_set ls ON ls.label = d.label
)
SELECT d.line_id,
       coalesce((SELECT list(position ORDER BY position) FROM hits h WHERE h.line_id = d.line_id),
                CAST([] AS INTEGER[])) AS positions
FROM docs d"""

LABEL_RECONCILIATION_SQL = PARSED_DOCS_CTE + """
, used AS (SELECT label, CAST(count(*) AS BIGINT) AS n_docs
           FROM (SELECT unnest(labels) AS label FROM docs) GROUP BY label)
SELECT coalesce(u.label, s.label) AS label, s.position, u.n_docs
FROM used u FULL OUTER JOIN label_set s ON u.label = s.label"""

LABEL_SET_DOC_COUNTS_SQL = PARSED_DOCS_CTE + _LABEL_STATS_CTE + """
SELECT s.label, s.position, ls.n_docs FROM label_set s LEFT JOIN ls ON ls.label = s.label"""

LABEL_COOCCURRENCE_SQL = DOC_LABEL_PAIRS_SQL.replace(
    "SELECT a.line_id, a.lab AS label_a, b.lab AS label_b",
    "SELECT a.lab AS label_a, b.lab AS label_b, CAST(count(*) AS BIGINT) AS n_docs",
) + "\nGROUP BY a.lab, b.lab"

NB_TOP_WORDS_PER_LABEL_SQL = NB_WORD_LABEL_COUNTS_SQL.replace(
    "SELECT word, label, CAST(count(*) AS BIGINT) AS n FROM wl GROUP BY word, label",
    """, c AS (SELECT word, label, CAST(count(*) AS BIGINT) AS n FROM wl GROUP BY word, label)
, r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, word) AS rank FROM c)
SELECT label, CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 20""",
)
