"""Inputs at the edges of the formats. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from wordloom.operators.metrics import confusion_counts, per_class_metrics
from wordloom.operators.words import file_text_stats
from wordloom.sources.corpus import read_corpus_files
from wordloom.sources.stored import parse_model_lines


def split_feed(spark, sf0001, folder):
    """The feed as a folder of four files, the newest messages in the first."""
    rows = spark.read.parquet(f"{sf0001}/doc_feed.parquet")
    for name in ("corpus_files", "model_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rows.repartitionByRange(4, F.desc("arrival_time")).write.parquet(f"{folder}/doc_feed.parquet")
    return rows


def test_an_empty_prediction_matches_no_label(spark):
    rows = spark.createDataFrame([("", ""), ("a", "a")], "label string, predicted string")
    assert confusion_counts(rows).select("tp", "fp", "fn", "tn").first()[:] == (0, 0, 1, 1)
    assert {r["fp"] for r in per_class_metrics(rows).collect()} == {0}


def test_only_spaces_make_a_blank_line(spark):
    rows = spark.createDataFrame([("f", x) for x in ("", "  ", " \r", " ")], "path string, line string")
    assert file_text_stats(rows).first()["blank_lines"] == 2


def test_one_carriage_return_is_dropped(spark):
    rows = [("m", "class_counts.tsv", k, line) for k, line in enumerate(("a\t1\r", "b\t1\r\r", "c\t1\n"), 1)]
    parsed = parse_model_lines(spark.createDataFrame(rows, "model string, file string, line_no long, line string"))
    assert [r["label"] for r in parsed.class_counts.collect()] == ["a"]


def test_markers_are_no_documents_and_patterns_work(spark, out_dir):
    os.makedirs(f"{out_dir}/UK")
    for name, text in (("a.txt", "x"), ("empty.txt", ""), ("_SUCCESS", "")):
        with open(f"{out_dir}/UK/{name}", "w") as file:
            file.write(text)
    assert read_corpus_files(spark, [f"{out_dir}/U*"]).count() == 2
