"""Jobs from the split to the metrics, and the stored model on the feed, against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

import brute_force as bf
from test_feed_state import current
from wordloom.plans import classification as C


def predictions(docs):
    train, test = bf.split(docs)
    model = bf.fit(train)
    return sorted((d["doc_id"], d["label"], bf.predict(*model, d["terms"])) for d in test)


def metrics(predicted):
    """(positive, tp, fp, fn, tn) for the smallest true label."""
    positive = min(label for _, label, _ in predicted)
    count = Counter((label == positive, guess == positive) for _, label, guess in predicted)
    return positive, count[True, True], count[False, True], count[True, False], count[False, False]


def stored_model(tables: str, model: str = "region-2026-05"):
    """Class and term counts of the valid lines; of repeated keys the last line counts."""
    lines = pd.read_parquet(f"{tables}/model_lines.parquet").sort_values("line_no")
    d_c, n = Counter(), defaultdict(Counter)
    for _, row in lines[lines["model"] == model].iterrows():
        fields = row["line"].removesuffix("\r").split("\t")
        if len(fields) == (2 if row["file"] == "class_counts.tsv" else 3) and re.fullmatch("[0-9]+", fields[-1]):
            if len(fields) == 2:
                d_c[fields[0]] = int(fields[1])
            else:
                n[fields[0]][fields[1]] = int(fields[2])
    return d_c, n


def test_corpus_split(spark, sf0001, out_dir):
    train, test = bf.split(bf.documents(sf0001))
    expected = sorted((d["doc_id"], d["label"], d["doc_name"], side, d["content"]) for side, docs in (("train", train), ("test", test)) for d in docs)
    found = C.corpus_split_job(spark, sf0001, out_dir)
    assert sorted((r.doc_id, r.label, r.doc_name, r.split, bytes(r.content)) for r in found.collect()) == expected
    assert set(os.listdir(f"{out_dir}/split")) >= {"split=train", "split=test"}


def test_classification_of_the_regions(spark, sf0001, out_dir):
    row = C.classification_job(spark, sf0001, out_dir).first()
    expected = metrics(predictions(bf.documents(sf0001)))
    assert (row.positive, row.tp, row.fp, row.fn, row.tn) == expected


def test_classification_of_the_sectors(spark, sf0001):
    assert sorted(map(tuple, C.sector_classification_job(spark, sf0001).collect())) == predictions(bf.documents(sf0001, "sector"))


def test_classification_of_two_regions(spark, sf0001, out_dir):
    docs = bf.documents(sf0001)
    largest = sorted(Counter(d["label"] for d in docs).items(), key=lambda x: (-x[1], x[0]))[:2]
    expected = predictions([d for d in docs if d["label"] in dict(largest)])
    assert sorted(map(tuple, C.two_class_classification_job(spark, sf0001, out=out_dir).collect())) == expected
    row = spark.read.parquet(f"{out_dir}/metrics").first()
    assert (row.positive, row.tp, row.fp, row.fn, row.tn) == metrics(expected)


@pytest.fixture(scope="module")
def model(sf0001):
    return stored_model(sf0001)
