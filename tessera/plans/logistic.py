"""Logistic-regression jobs: features, targets, training, scoring and prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import fixed6
from tessera.operators import logistic as lr
from tessera.operators.text import DEFAULT_BUCKETS
from tessera.operators.text import hashed_features as _hashed
from tessera.operators.relational import label_report
from tessera.plans.documents import PARSED_DOCS_CTE, document_folds, documents, nb_predict
from tessera.session import cut_lineage, load_table, scratch_path
from tessera.sources.sinks import write_text_lines

EPOCHS = 20
# Full-batch steps average the gradient, so they take a larger rate than the
# per-example rule; 2 * eta * mu = 1.
ETA = 50.0
MU = 0.01
# Per-example (sharded) training keeps a usual rate with a smaller mu.
SGD_ETA = 0.5
SGD_MU = 0.1
# Rates and regularisation that are tried.
SETTINGS = [(0.5, 1.0), (5.0, 0.1), (50.0, 0.01), (50.0, 0.001)]


def hashed_features(spark: SparkSession, root: str) -> DataFrame:
    return _hashed(documents(spark, root), DEFAULT_BUCKETS)


def _labels(spark: SparkSession, root: str) -> list[str]:
    return lr.label_names(load_table(spark, root, "label_set"))


def _train_docs(spark: SparkSession, root: str) -> DataFrame:
    return documents(spark, root).where(F.col("source") == "train")


def _test_docs(spark: SparkSession, root: str) -> DataFrame:
    return documents(spark, root).where(F.col("source") == "test")


def lr_targets(spark: SparkSession, root: str) -> DataFrame:
    return lr.long_targets(_train_docs(spark, root), _labels(spark, root))


def lr_epoch_shuffle(spark: SparkSession, root: str, seed: int = 17) -> DataFrame:
    return lr.epoch_order(_train_docs(spark, root).select("line_id"), EPOCHS, seed)


def _rows(spark: SparkSession, root: str, labels: list[str]) -> DataFrame:
    """Features and targets of the training lines."""
    return lr.targets(_hashed(_train_docs(spark, root), DEFAULT_BUCKETS, "labels"), labels, "features")


def _examples(spark: SparkSession, root: str, labels: list[str]) -> lr.Examples:
    return lr.prepare(_rows(spark, root, labels))


def _weights(
    spark: SparkSession, root: str, epochs: int = EPOCHS, eta: float = ETA, mu: float = MU
) -> tuple[DataFrame, list[str]]:
    labels = _labels(spark, root)
    weights, _ = lr.train(_examples(spark, root, labels), len(labels), epochs, eta, mu)
    return weights, labels


def lr_train(spark: SparkSession, root: str, epochs: int = EPOCHS, eta: float = ETA, mu: float = MU) -> DataFrame:
    weights, labels = _weights(spark, root, epochs, eta, mu)
    return lr.long_weights(weights, labels)


def lr_log_likelihood(spark: SparkSession, root: str) -> DataFrame:
    labels = _labels(spark, root)
    _, lcl = lr.train(_examples(spark, root, labels), len(labels), EPOCHS, ETA, MU, with_likelihood=True)
    return lcl


def lr_train_sharded(spark: SparkSession, root: str, shards: int = lr.SHARDS) -> DataFrame:
    labels = _labels(spark, root)
    weights = lr.train_sharded(_rows(spark, root, labels), None, len(labels), EPOCHS, SGD_ETA, SGD_MU, shards)
    return lr.long_weights(weights, labels)


def lr_train_sharded_fixed_order(spark: SparkSession, root: str) -> DataFrame:
    """Sharded training with the full regularisation of the per-example rule, ``eta`` 0.5 and ``mu`` 1."""
    labels = _labels(spark, root)
    weights = lr.train_sharded(_rows(spark, root, labels), None, len(labels), EPOCHS, SGD_ETA, 1.0, 16)
    return lr.long_weights(weights, labels)


def lr_score(spark: SparkSession, root: str) -> DataFrame:
    weights, labels = _weights(spark, root)
    return lr.score(_hashed(_test_docs(spark, root), DEFAULT_BUCKETS), weights, labels)


def lr_predict(spark: SparkSession, root: str) -> DataFrame:
    scored = lr_score(spark, root).where(F.col("p") > 0.5)
    return scored.join(_test_docs(spark, root).select("line_id", "doc_id"), "line_id").select(
        "line_id", "doc_id", "label", "p"
    )


def lr_tuning_job(spark: SparkSession, root: str, out: str | None = None, epochs: int = EPOCHS) -> DataFrame:
    """Try all ``SETTINGS`` on held-out documents, then train with the best one on all training documents.

    Held out is the first fold of the cross-validation.  The final weights are stored at ``out`` as
    ``label, feature, weight``.  Of settings with the same result the first is best.
    """
    labels = _labels(spark, root)
    rows = cut_lineage(document_folds(_hashed(_train_docs(spark, root), DEFAULT_BUCKETS, "labels", "doc_id", "file_no")))
    learnt, held = (lr.targets(rows.where(of), labels, "features") for of in ("fold != 0", "fold = 0"))
    weights = lr.train_settings(lr.prepare(learnt), len(labels), epochs, SETTINGS)
    found = lr.setting_outcomes(held, held.drop("features"), weights, len(labels), len(SETTINGS)).collect()
    f1 = {r.setting: 2 * r.tp / (2 * r.tp + r.fp + r.fn) if r.tp + r.fp + r.fn else 0.0 for r in found}
    best = min(f1, key=lambda s: (-f1[s], s))
    lr_train(spark, root, epochs, *SETTINGS[best]).write.mode("overwrite").parquet(out or scratch_path(spark, "lr-tuned"))
    report = [(*SETTINGS[r.setting], r.tp, r.fp, r.fn, f1[r.setting], r.setting == best) for r in found]
    return spark.createDataFrame(report, "eta double, mu double, tp bigint, fp bigint, fn bigint, f1 double, best boolean")


def classifier_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall per label of both classifiers, trained and tested on the same documents."""
    labels = load_table(spark, root, "label_set").select("label")
    test = _test_docs(spark, root).select("line_id", F.explode("labels").alias("label"))
    given = {"nb": nb_predict(spark, root), "lr": lr_predict(spark, root)}
    return label_report(labels, test, {model: rows.select("line_id", "label") for model, rows in given.items()})


def lr_train_test(
    spark: SparkSession, root: str, out: str | None = None, epochs: int = EPOCHS, eta: float = ETA, mu: float = MU
) -> DataFrame:
    """Train, then write one line per test document: the passing labels in label-set
    order as ``label TAB p`` joined by commas, or an empty line."""
    out = out or scratch_path(spark, "lr-predictions")
    weights, labels = _weights(spark, root, epochs, eta, mu)
    test = _test_docs(spark, root)
    z = lr.margins(_hashed(test, DEFAULT_BUCKETS), weights, len(labels))
    parts = [
        F.when(
            lr.sigmoid(F.coalesce(F.col(f"z{i}"), F.lit(0.0))) > 0.5,
            F.concat(F.lit(lab + "\t"), fixed6(lr.sigmoid(F.coalesce(F.col(f"z{i}"), F.lit(0.0))))),
        )
        for i, lab in enumerate(labels)
    ]
    lines = test.select("line_id", "doc_id").join(z, "line_id", "left").select(
        "line_id", "doc_id", F.concat_ws(",", *parts).alias("value")
    )
    lines.write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_text_lines(stored, f"{out}/lines", "value")
    return stored


# Reference statements in DuckDB SQL: the hash as a fold over characters, and the
# full-batch training unrolled into one materialised step per epoch.
HASHED_FEATURES_SQL = PARSED_DOCS_CTE + """
, ht AS (
  SELECT line_id, list_distinct(tokens) AS toks FROM docs
), hv AS (
  SELECT line_id, list_transform(toks, lambda w: list_reduce(
           list_transform(string_split(w, ''), lambda c: CAST(ascii(c) AS BIGINT)),
           lambda h, c: (h * 31 + c) % 4294967296, CAST(0 AS BIGINT))) AS u
  FROM ht
)
SELECT line_id,
       CAST(list_sort(list_distinct(list_transform(u, lambda x:
         (((CASE WHEN x >= 2147483648 THEN x - 4294967296 ELSE x END) % 1000000) + 1000000) % 1000000)))
         AS INTEGER[]) AS features
FROM hv"""


def _lr_training_sql(epochs: int, eta: float, mu: float) -> str:
    parts = [HASHED_FEATURES_SQL.replace("\nSELECT line_id,", "\n, hf AS (SELECT line_id,", 1) + ")"]
    parts.append("""
, fx AS MATERIALIZED (SELECT h.line_id, unnest(h.features) AS feature FROM hf h JOIN train t ON t.line_id = h.line_id)
, tg AS MATERIALIZED (
  SELECT d.line_id, s.label, CASE WHEN list_contains(d.labels, s.label) THEN 1.0 ELSE 0.0 END AS t
  FROM train d CROSS JOIN label_set s)
, mm AS (SELECT count(*) AS m FROM train)
, w0 AS MATERIALIZED (SELECT CAST(NULL AS VARCHAR) AS label, CAST(NULL AS INTEGER) AS feature,
                             CAST(NULL AS DOUBLE) AS weight WHERE false)""")
    for t in range(1, epochs + 2):
        parts.append(f"""
, z{t} AS MATERIALIZED (
  SELECT fx.line_id, w.label, sum(w.weight) AS z FROM fx JOIN w{t - 1} w ON w.feature = fx.feature
  GROUP BY fx.line_id, w.label)
, g{t} AS MATERIALIZED (
  SELECT tg.line_id, tg.label, tg.t,
         1.0 / (1.0 + exp(-greatest(-20.0, least(20.0, coalesce(z.z, 0.0))))) AS p
  FROM tg LEFT JOIN z{t} z ON z.line_id = tg.line_id AND z.label = tg.label)""")
        if t > epochs:
            break
        rate = eta / (t * t)
        factor = 1.0 - 2.0 * rate * mu
        parts.append(f"""
, gr{t} AS MATERIALIZED (
  SELECT g.label, fx.feature, sum(g.t - g.p) AS s FROM fx JOIN g{t} g ON g.line_id = fx.line_id
  GROUP BY g.label, fx.feature)
, w{t} AS MATERIALIZED (
  SELECT gr.label, gr.feature,
         {factor!r} * coalesce(p.weight, 0.0) + {rate!r} / (SELECT m FROM mm) * gr.s AS weight
  FROM gr{t} gr LEFT JOIN w{t - 1} p ON p.label = gr.label AND p.feature = gr.feature)""")
    return "".join(parts)


_LR_TRAINING_CTE = _lr_training_sql(EPOCHS, ETA, MU)

LR_TRAIN_SQL = _LR_TRAINING_CTE + f"\nSELECT label, feature, weight FROM w{EPOCHS}"

LR_LOG_LIKELIHOOD_SQL = _LR_TRAINING_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({t} AS INTEGER) AS epoch, sum(CASE WHEN t > 0.5 THEN ln(p) ELSE ln(1 - p) END) AS lcl FROM g{t + 1}"
    for t in range(1, EPOCHS + 1)
)

LR_TARGETS_SQL = PARSED_DOCS_CTE + """
SELECT d.line_id, s.label, CASE WHEN list_contains(d.labels, s.label) THEN 1 ELSE 0 END AS target
FROM train d CROSS JOIN label_set s"""

_LR_SCORE_CTE = _LR_TRAINING_CTE + f"""
, tfx AS (SELECT h.line_id, unnest(h.features) AS feature FROM hf h JOIN test t ON t.line_id = h.line_id)
, tz AS (SELECT tfx.line_id, w.label, sum(w.weight) AS z FROM tfx JOIN w{EPOCHS} w ON w.feature = tfx.feature
         GROUP BY tfx.line_id, w.label)
, tp AS (
  SELECT t.line_id, t.doc_id, s.label, s.position,
         1.0 / (1.0 + exp(-greatest(-20.0, least(20.0, coalesce(tz.z, 0.0))))) AS p
  FROM test t CROSS JOIN label_set s LEFT JOIN tz ON tz.line_id = t.line_id AND tz.label = s.label)"""

LR_SCORE_SQL = _LR_SCORE_CTE + "\nSELECT line_id, label, p FROM tp"

LR_PREDICT_SQL = _LR_SCORE_CTE + "\nSELECT line_id, doc_id, label, p FROM tp WHERE p > 0.5"

LR_TRAIN_TEST_SQL = _LR_SCORE_CTE + """
SELECT t.line_id, t.doc_id,
       coalesce((SELECT string_agg(label || chr(9) || printf('%.6f', round(p, 6)), ',' ORDER BY position)
                 FROM tp WHERE tp.line_id = t.line_id AND p > 0.5), '') AS value
FROM test t"""
