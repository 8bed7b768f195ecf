"""Jobs over stored outputs: two earlier classifier models (``model_lines``) and prediction runs
(``prediction_lines``), both kept as the text lines of their tab-separated files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import metrics as M
from wordloom.operators import naive_bayes as nb
from wordloom.plans.common import REGION, corpus_files, output_folder
from wordloom.session import materialize
from wordloom.sources.corpus import documents_with_terms, read_table
from wordloom.sources.sinks import write_metrics, write_predictions, write_table
from wordloom.sources.stored import parse_model_lines, parse_prediction_lines

NEWEST_MODEL = "region-2026-05"
OLDER_MODEL = "region-2026-02"

_TYPED_MODEL_LINES = """
WITH v AS (
  SELECT model, file, line_no, f FROM (
    SELECT model, file, line_no, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f
    FROM model_lines)
  WHERE len(f) = CASE file WHEN 'class_counts.tsv' THEN 2 WHEN 'term_counts.tsv' THEN 3 END
    AND regexp_full_match(f[-1], '[0-9]+') AND TRY_CAST(f[-1] AS BIGINT) IS NOT NULL)
SELECT model, file, line_no, f[1] AS label, CASE WHEN file = 'term_counts.tsv' THEN f[2] END AS term,
       f[-1]::BIGINT AS n
FROM v
"""
STORED_MODEL_LOAD_SQL = f"""
SELECT model, label, term, arg_max(n, line_no) AS n
FROM ({_TYPED_MODEL_LINES}) t WHERE file = 'term_counts.tsv'
GROUP BY model, label, term
"""
_CLASS_COUNTS_SQL = f"""
SELECT model, label, arg_max(n, line_no) AS n_docs
FROM ({_TYPED_MODEL_LINES}) t WHERE file = 'class_counts.tsv'
GROUP BY model, label
"""
STORED_MODEL_SUMMARY_SQL = f"""
WITH c AS ({_CLASS_COUNTS_SQL}),
t AS (SELECT model, label, sum(n)::BIGINT AS class_total, count(*)::BIGINT AS class_terms
      FROM ({STORED_MODEL_LOAD_SQL}) x GROUP BY model, label),
m AS (SELECT model, sum(class_total)::BIGINT AS total FROM t GROUP BY model)
SELECT c.model, c.label, c.n_docs, (c.n_docs / sum(c.n_docs) OVER (PARTITION BY c.model))::DOUBLE AS prior,
       coalesce(t.class_total, 0)::BIGINT AS class_total, coalesce(t.class_terms, 0)::BIGINT AS class_terms,
       coalesce(m.total, 0)::BIGINT AS total
FROM c LEFT JOIN t ON t.model = c.model AND t.label = c.label LEFT JOIN m ON m.model = c.model
"""
MODEL_VERSION_DIFF_SQL = f"""
WITH o AS (SELECT label, term, n FROM ({STORED_MODEL_LOAD_SQL}) x WHERE model = 'region-2026-02'),
w AS (SELECT label, term, n FROM ({STORED_MODEL_LOAD_SQL}) x WHERE model = 'region-2026-05')
SELECT coalesce(o.label, w.label) AS label, coalesce(o.term, w.term) AS term, o.n AS n_old, w.n AS n_new,
       CASE WHEN o.n IS NULL THEN 'added' WHEN w.n IS NULL THEN 'removed'
            WHEN o.n <> w.n THEN 'changed' ELSE 'same' END AS change
FROM o FULL OUTER JOIN w ON o.label = w.label AND o.term = w.term
"""


# Reference SQL (DuckDB) for the stored-prediction queries, used by the tests.
STORED_PREDICTIONS_LOAD_SQL = """
WITH f AS (SELECT run, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
           FROM prediction_lines),
v AS (SELECT run, line_no, f[1] AS label, f[2] AS doc_name, f[3] AS predicted FROM f
      WHERE len(f) = 3),
r AS (SELECT *, row_number() OVER (PARTITION BY run, label, doc_name ORDER BY line_no) AS rn FROM v)
SELECT run, label, doc_name, predicted, line_no FROM r WHERE rn = 1
"""
CONFUSION_COUNTS_SQL = f"""
WITH p AS ({STORED_PREDICTIONS_LOAD_SQL}),
q AS (SELECT p.*, min(label) OVER (PARTITION BY run) AS positive FROM p)
SELECT run, positive,
       count_if(label = positive AND predicted = positive)::BIGINT AS tp,
       count_if(label <> positive AND predicted = positive)::BIGINT AS fp,
       count_if(label = positive AND predicted <> positive)::BIGINT AS fn,
       count_if(label <> positive AND predicted <> positive)::BIGINT AS tn
FROM q GROUP BY run, positive
"""
EVALUATION_JOB_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
m AS (SELECT run, positive,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END::DOUBLE AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END::DOUBLE AS recall FROM c)
SELECT run, positive, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END::DOUBLE AS f1
FROM m
"""
MULTICLASS_CONFUSION_MATRIX_SQL = f"""
SELECT run, label, predicted, count(*)::BIGINT AS n
FROM ({STORED_PREDICTIONS_LOAD_SQL}) p GROUP BY run, label, predicted
"""
PER_CLASS_METRICS_SQL = f"""
WITH p AS ({STORED_PREDICTIONS_LOAD_SQL}),
c AS (SELECT DISTINCT run, label AS class_label FROM p
      UNION SELECT DISTINCT run, predicted FROM p WHERE predicted <> ''),
k AS (SELECT c.run, c.class_label,
             count_if(p.label = c.class_label AND p.predicted = c.class_label)::BIGINT AS tp,
             count_if(p.label <> c.class_label AND p.predicted = c.class_label)::BIGINT AS fp,
             count_if(p.label = c.class_label AND p.predicted <> c.class_label)::BIGINT AS fn
      FROM c JOIN p ON p.run = c.run GROUP BY c.run, c.class_label),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END::DOUBLE AS precision,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END::DOUBLE AS recall FROM k)
SELECT run, class_label, (tp + fn)::BIGINT AS support, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END::DOUBLE AS f1
FROM m
"""
AVERAGED_METRICS_SQL = f"""
WITH p AS ({STORED_PREDICTIONS_LOAD_SQL}),
a AS (SELECT run, count(*)::BIGINT AS rows, (count_if(label = predicted) / count(*))::DOUBLE AS accuracy
      FROM p GROUP BY run),
m AS (SELECT run, count(*)::BIGINT AS classes, avg(precision) AS macro_precision,
             avg(recall) AS macro_recall, avg(f1) AS macro_f1
      FROM ({PER_CLASS_METRICS_SQL}) x GROUP BY run)
SELECT a.run, a.rows, m.classes, a.accuracy, m.macro_precision, m.macro_recall, m.macro_f1
FROM a JOIN m ON a.run = m.run
"""
RUN_COMPARISON_SQL = f"""
WITH p AS ({STORED_PREDICTIONS_LOAD_SQL}),
a AS (SELECT label, doc_name, predicted AS pred_a FROM p WHERE run = 'run-a'),
b AS (SELECT label, doc_name, predicted AS pred_b FROM p WHERE run = 'run-b')
SELECT coalesce(a.label, b.label) AS label, coalesce(a.doc_name, b.doc_name) AS doc_name,
       pred_a, pred_b,
       coalesce(pred_a = pred_b, false) AS agree,
       coalesce(pred_a = coalesce(a.label, b.label), false) AS a_correct,
       coalesce(pred_b = coalesce(a.label, b.label), false) AS b_correct
FROM a FULL OUTER JOIN b ON a.label = b.label AND a.doc_name = b.doc_name
"""


# ---------------------------------------------------------------------------------------------
# Stored models
# ---------------------------------------------------------------------------------------------


def _models(spark: SparkSession, tables: str):
    return parse_model_lines(read_table(spark, tables, "model_lines"))


def stored_model(spark: SparkSession, tables: str, model: str = NEWEST_MODEL) -> nb.NaiveBayesModel:
    """One stored model, validated and typed, ready to score (document counts, plus-one rule)."""
    parsed = _models(spark, tables)
    return nb.NaiveBayesModel(
        materialize(parsed.class_counts.where(F.col("model") == model).drop("model")),
        materialize(parsed.term_counts.where(F.col("model") == model).drop("model")),
    )


def stored_model_load(
    spark: SparkSession, tables: str, out: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Parse every stored model into typed counts and quarantine malformed lines.

    Stores class counts, term counts and the quarantine (model, file, line_no, line, reason);
    returns the stored term counts (model, label, term, n).
    """
    folder = output_folder(spark, "stored_model_load", out)
    parsed = _models(spark, tables)
    write_table(parsed.class_counts, f"{folder}/class_counts", sort_by=["model", "label"], overwrite=overwrite)
    write_table(
        parsed.term_counts, f"{folder}/term_counts", sort_by=["model", "label", "term"], overwrite=overwrite
    )
    write_table(parsed.rejects, f"{folder}/quarantine", overwrite=overwrite)
    return spark.read.parquet(f"{folder}/term_counts")


def stored_model_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per model and class: n_docs, prior, class_total, class_terms and the model's total."""
    parsed = _models(spark, tables)
    priors = nb.class_priors(parsed.class_counts, ["model"])
    totals = nb.class_term_totals(parsed.term_counts, ["model"])
    model_total = totals.groupBy("model").agg(F.sum("class_total").alias("total"))
    return (
        priors.join(totals, ["model", "label"], "left")
        .join(model_total, "model", "left")
        .select(
            "model", "label", "n_docs", "prior",
            F.coalesce("class_total", F.lit(0)).cast("bigint").alias("class_total"),
            F.coalesce("class_terms", F.lit(0)).cast("bigint").alias("class_terms"),
            F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        )
    )


def model_version_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Term counts of the older and the newest model side by side, with the kind of change."""
    terms = _models(spark, tables).term_counts
    old = terms.where(F.col("model") == OLDER_MODEL).select("label", "term", F.col("n").alias("n_old"))
    new = terms.where(F.col("model") == NEWEST_MODEL).select("label", "term", F.col("n").alias("n_new"))
    change = (
        F.when(F.col("n_old").isNull(), "added")
        .when(F.col("n_new").isNull(), "removed")
        .when(F.col("n_old") != F.col("n_new"), "changed")
        .otherwise("same")
    )
    return old.join(new, ["label", "term"], "full").select(
        "label", "term", "n_old", "n_new", change.alias("change")
    )


def stored_model_prediction(
    spark: SparkSession, tables: str, out: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Classify every region corpus file with the newest stored model: (doc_id, label, predicted).

    The model is validated (malformed lines quarantined) before scoring; predictions are stored
    sorted by label then file name.
    """
    folder = output_folder(spark, "stored_model_prediction", out)
    parsed = _models(spark, tables)
    write_table(
        parsed.rejects.where(F.col("model") == NEWEST_MODEL), f"{folder}/quarantine", overwrite=overwrite
    )
    model = stored_model(spark, tables)
    docs = documents_with_terms(corpus_files(spark, tables), REGION).select(
        "doc_id", "label", "doc_name", "terms"
    )
    predicted = nb.predict(model, docs).join(docs.select("doc_id", "doc_name"), "doc_id")
    write_predictions(
        predicted.select("label", "doc_name", "predicted", "doc_id"), f"{folder}/predictions",
        overwrite=overwrite,
    )
    stored = spark.read.parquet(f"{folder}/predictions")
    return stored.select(
        F.concat("label", F.lit("/"), "doc_name").alias("doc_id"), "label", "predicted"
    )


# ---------------------------------------------------------------------------------------------
# Stored prediction runs
# ---------------------------------------------------------------------------------------------


def _predictions(spark: SparkSession, tables: str):
    return parse_prediction_lines(read_table(spark, tables, "prediction_lines"))


def stored_predictions_load(
    spark: SparkSession, tables: str, out: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Typed prediction rows (run, label, doc_name, predicted, line_no); malformed lines are
    stored in a quarantine table with run, line_no and reason."""
    folder = output_folder(spark, "stored_predictions_load", out)
    parsed = _predictions(spark, tables)
    write_table(parsed.rejects, f"{folder}/quarantine", overwrite=overwrite)
    return parsed.predictions


def evaluation_job(
    spark: SparkSession, tables: str, out: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Precision, recall and F1 of each stored run for its default positive class.

    Stores the count of invalid lines per run and the metrics row per run; returns
    (run, positive, precision, recall, f1).
    """
    folder = output_folder(spark, "evaluation", out)
    parsed = _predictions(spark, tables)
    write_table(
        parsed.rejects.groupBy("run").agg(F.count(F.lit(1)).alias("invalid_lines")),
        f"{folder}/invalid_lines", overwrite=overwrite,
    )
    write_metrics(M.evaluate(parsed.predictions, ["run"]), f"{folder}/metrics", overwrite=overwrite)
    return spark.read.parquet(f"{folder}/metrics").select(
        "run", "positive", "precision", "recall", "f1"
    )


def confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    """One-against-rest counts of each run for its smallest true label: (run, positive, tp, fp, fn, tn)."""
    return M.confusion_counts(_predictions(spark, tables).predictions, ["run"])


def multiclass_confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Count of every (true, predicted) pair per run: (run, label, predicted, n)."""
    return M.confusion_matrix(_predictions(spark, tables).predictions, ["run"])


def per_class_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Precision, recall and F1 of every class in every run."""
    return M.per_class_metrics(_predictions(spark, tables).predictions, ["run"])


def averaged_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and macro-averaged metrics per run."""
    return M.averaged_metrics(_predictions(spark, tables).predictions, ["run"])


def run_comparison(spark: SparkSession, tables: str, run_a: str = "run-a", run_b: str = "run-b") -> DataFrame:
    """Two runs compared document by document, matched on (label, doc_name)."""
    preds = _predictions(spark, tables).predictions
    a = preds.where(F.col("run") == run_a).select("label", "doc_name", F.col("predicted").alias("pred_a"))
    b = preds.where(F.col("run") == run_b).select("label", "doc_name", F.col("predicted").alias("pred_b"))
    joined = a.join(b, ["label", "doc_name"], "full")
    return joined.select(
        "label", "doc_name", "pred_a", "pred_b",
        F.coalesce(F.col("pred_a") == F.col("pred_b"), F.lit(False)).alias("agree"),
        F.coalesce(F.col("pred_a") == F.col("label"), F.lit(False)).alias("a_correct"),
        F.coalesce(F.col("pred_b") == F.col("label"), F.lit(False)).alias("b_correct"),
    )
