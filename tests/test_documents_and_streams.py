"""The prose jobs over `documents`, and restarts of the streaming feed jobs."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F
from wordloom.plans.text_classification import document_word_count, language_classification_job


def test_language_classification_accuracy(spark, sf001):
    preds = language_classification_job(spark, sf001)
    row = preds.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("predicted")).alias("ok")).collect()[0]
    assert (row.n, row.ok) == (497, 495)


def test_document_word_count_totals(spark, sf001):
    row = document_word_count(spark, sf001).agg(F.count(F.lit(1)), F.sum("n")).collect()[0]
    assert tuple(row) == (93796, 390171)
