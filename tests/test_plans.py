"""Physical plan checks: no Python UDFs, no cartesian or nested-loop joins, pruned scans."""

from __future__ import annotations

import re
import time
from math import ceil

import pytest
from pyspark.sql import functions as F

from wordloom.llm import jaccard
from wordloom.operators import documents, joins
from wordloom.operators import naive_bayes as nb
from wordloom.plans import classification as C
from wordloom.plans import words as W
from wordloom.plans.common import split_documents
from wordloom.session import materialize

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [C.document_class_scores, C.term_likelihoods_laplace, C.cross_validation_accuracy,
     C.mode_comparison, W.file_text_stats],
)
def test_no_python_or_cartesian_operators(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for name in FORBIDDEN:
        assert name not in plan, name


@pytest.mark.parametrize("limit, join", [(joins.BROADCAST_BYTES, "BroadcastHashJoin"), (-1, "SortMergeJoin")])
def test_scoring_follows_the_size_of_the_model(spark, sf0001, monkeypatch, limit, join):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    docs = split_documents(spark, sf0001)
    model = nb.fit(docs.where("split = 'train'"))
    for scored in (nb.score_documents(model, docs.where("split = 'test'")), nb.predict(model, docs.where("split = 'test'"))):
        plan = _plan(scored)
        assert [line for line in plan.splitlines() if join in line and "term" in line]
        # The side that is sent to every task, or hashed, is never the documents: those are told by doc_id.
        assert not re.search(r"BuildLeft|ShuffledHashJoin", plan)
        if join == "SortMergeJoin":
            assert "HashedRelationBroadcastMode" not in plan


@pytest.mark.parametrize("limit", [joins.BROADCAST_BYTES, -1])
def test_terms_and_scores_of_single_documents_are_not_shuffled(spark, sf0001, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    docs = split_documents(spark, sf0001)
    model = nb.fit(docs.where("split = 'train'"))
    for scored in (nb.score_documents(model, docs.where("split = 'test'")), nb.predict(model, docs.where("split = 'test'"))):
        # Whole documents move by block; nothing is joined or summed per document.
        assert not re.search(r"(Join|Aggregate|Exchange)[^\n]*doc_id#", _plan(scored))


def test_totals_meet_term_counts_where_they_are(spark, sf0001):
    model = nb.fit(split_documents(spark, sf0001).where("split = 'train'"))
    plan = _plan(nb.term_likelihoods(model))
    assert not re.search(r"hashpartitioning\(label#\d+, \d+\)", plan)


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(k).getName() for k in range(files.size())) if name.startswith("shuffle_")}

    before = shuffled()
    assert len(materialize(spark.range(1000).repartition(3, "id").groupBy((F.col("id") % 7).alias("k")).count()).collect()) == 7
    deadline = time.time() + 20
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffled() - before


def test_texts_without_similar_ones_are_not_shuffled(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(jaccard, "materialize", lambda df: plans.append(_plan(df)) or materialize(df))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(k, f"a b c d e {k // 2}") for k in range(8)], "doc_id long, text string")
        assert jaccard.similar_documents(docs, 90, 3).select("component_id").distinct().count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    search = [plan for plan in plans if "FlatMapGroupsInArrow" in plan]
    assert search and all("BroadcastHashJoin" in plan for plan in search)
