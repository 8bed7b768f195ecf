"""Split, train, predict and evaluate any table of labelled texts in one call, and the jobs that
apply it to the ``documents`` table (prose with a language code)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import tokenize
from wordloom.operators import naive_bayes as nb
from wordloom.operators import words as W
from wordloom.operators.documents import assign_split, spread
from wordloom.operators.metrics import evaluate
from wordloom.session import materialize
from wordloom.sources.corpus import read_table


@dataclass
class ClassificationRun:
    """The fitted model, one prediction per test row and the metrics row."""

    model: nb.NaiveBayesModel
    predictions: DataFrame  # doc_id, label, predicted, score
    metrics: DataFrame  # positive, tp, fp, fn, tn, precision, recall, f1


def run_classification(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    label_col: str = "label",
    text_col: str = "text",
    tokenizer: str = "lines",
    weighting: str = "document",
    smoothing: str = "plus_one",
    seed: int = 42,
    train_fraction: float = 0.5,
    positive: str | None = None,
) -> ClassificationRun:
    """Split ``docs`` by the seeded id hash, train on one side and predict and evaluate the other.

    Column names are parameters, so any table with an id, a text and a label works; ids are compared
    as strings. Rows with a null label are scored but left out of training and evaluation. The
    tokenized table is stored once, since training and scoring both read it.
    """
    prepared = spread(docs).select(
        F.col(id_col).cast("string").alias("doc_id"),
        F.col(label_col).cast("string").alias("label"),
        tokenize(F.col(text_col), tokenizer).alias("terms"),
    )
    prepared = materialize(assign_split(prepared, seed, train_fraction))
    model = nb.fit(
        prepared.where(F.col("split") == "train"), weighting=weighting, smoothing=smoothing,
        tokenizer=tokenizer,
    )
    model = nb.NaiveBayesModel(
        materialize(model.class_counts), materialize(model.term_counts), weighting, smoothing,
        tokenizer,
    )
    predictions = nb.predict(model, prepared.where(F.col("split") == "test"))
    metrics = evaluate(predictions.where(F.col("label").isNotNull()), positive=positive)
    return ClassificationRun(model, predictions, metrics)


def language_classification_job(spark: SparkSession, tables: str) -> DataFrame:
    """Classify every test-side document of ``documents`` by its language code.

    Whitespace terms, document-frequency counts, plus-one smoothing, seed-42 split at 0.5.
    Returns (doc_id, label, predicted).
    """
    run = run_classification(
        read_table(spark, tables, "documents"), label_col="lang", tokenizer="whitespace"
    )
    return run.predictions.select("doc_id", "label", "predicted")


def document_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts over every line of every text in ``documents``, with the word-count rules."""
    docs = spread(read_table(spark, tables, "documents").select("text"))
    lines = docs.select(F.explode(F.split(F.coalesce("text", F.lit("")), r"\r\n|\r|\n", -1)).alias("line"))
    return W.word_count(lines)

