"""What the feed jobs store: the document table, model versions, closed hours, and self-training."""

from __future__ import annotations

import datetime as dt
import glob
import random
import re

import pandas as pd
import pytest

import brute_force as bf
from wordloom.operators import naive_bayes as nb
from wordloom.operators.self_training import self_train


def messages(tables: str) -> list[dict]:
    return pd.read_parquet(f"{tables}/doc_feed.parquet").drop_duplicates("delivery_id").to_dict("records")


def current(tables: str) -> dict[str, dict]:
    newest = {}
    for m in sorted(messages(tables), key=lambda m: (m["revision"], m["delivery_id"])):
        newest[m["doc_key"]] = m
    docs = {k: m for k, m in newest.items() if m["op"] != "delete"}
    for m in docs.values():
        m["label"] = None if pd.isna(m["label"]) else m["label"].strip(" ").upper()
        m["terms"] = re.findall(r"[^ \t\r\n]+", "" if pd.isna(m["body"]) else m["body"])
    return docs


def in_files(spark, tables: str, folder: str, parts: int) -> str:
    """The feed as files that arrive one after another, in delivery order."""
    rows = pd.read_parquet(f"{tables}/doc_feed.parquet")
    for i in range(parts):
        piece = rows.iloc[i * len(rows) // parts : (i + 1) * len(rows) // parts]
        piece.to_parquet(f"{folder}/{i:02}.parquet", coerce_timestamps="us", index=False)
    return folder


@pytest.fixture()
def arriving(spark, sf0001, tmp_path):
    return in_files(spark, sf0001, str(tmp_path), 5), spark.read.parquet(f"{sf0001}/doc_feed.parquet").schema


def self_trained(labelled, unlabelled, rounds):
    """(first, last) prediction of each unlabelled document, by the definition."""
    predictions = []
    while len(predictions) < rounds:
        guesses = predictions[-1] if predictions else {}
        model = bf.fit(labelled + [{"label": guesses[k], "terms": t} for k, t in unlabelled.items() if guesses])
        predictions.append({k: bf.predict(*model, t) for k, t in unlabelled.items()})
        if len(predictions) > 1 and predictions[-1] == predictions[-2]:
            break
    return {k: (predictions[0][k], predictions[-1][k]) for k in unlabelled}, model


@pytest.mark.parametrize("rounds", [2, 20])
def test_self_training(spark, rounds):
    # Made-up documents, some with few words of their class: their predictions change for four rounds.
    pick = random.Random(4)
    terms = lambda c: [f"{c if pick.random() < 0.6 else 'x'}{pick.randrange(12)}" for _ in range(pick.randrange(1, 9))]
    labelled = [{"label": c, "terms": terms(c)} for c in "ABC" for _ in range(2)]
    unlabelled = {f"{c}{i}": terms(c) for c in "ABC" for i in range(12)} | {"none": []}
    rows = spark.createDataFrame([(d["label"], d["terms"]) for d in labelled], "label string, terms array<string>")
    asked = spark.createDataFrame(list(unlabelled.items()), "doc_id string, terms array<string>")
    model, found = self_train(rows, asked, rounds)
    expected, (d_c, n) = self_trained(labelled, unlabelled, rounds)
    assert {r.doc_id: (r.first_predicted, r.predicted) for r in found.collect()} == expected
    assert any(a != b for a, b in expected.values())
    assert {r.label: r.n_docs for r in model.class_counts.collect()} == d_c
    assert {(r.label, r.term): r.n for r in model.term_counts.collect()} == {(c, t): k for c in n for t, k in n[c].items()}


def test_self_training_without_labels(spark):
    none = spark.createDataFrame([], "label string, terms array<string>")
    model, found = self_train(none, spark.createDataFrame([("a", ["x"])], "doc_id string, terms array<string>"))
    assert found.count() == 0 and model.class_counts.count() == 0
