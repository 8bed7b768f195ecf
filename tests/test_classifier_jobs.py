"""The corpus and classifier jobs against plain-Python versions computed from the definitions."""

from __future__ import annotations

import math
from collections import Counter

import pytest

import brute_force as bf
from wordloom.plans import classification as C


@pytest.fixture(scope="module")
def region(sf001):
    docs = bf.documents(sf001)
    train, test = bf.split(docs)
    return docs, train, test


def test_model_training_counts_documents(spark, sf001, region, out_dir):
    _, train, _ = region
    _, n = bf.fit(train)
    expected = sorted((c, t, k) for c, cnt in n.items() for t, k in cnt.items())
    got = sorted(tuple(r) for r in C.model_training_job(spark, sf001, out=out_dir).collect())
    assert got == expected


def test_occurrence_counts(spark, sf001, region):
    _, train, _ = region
    _, n = bf.fit(train, "occurrence")
    expected = sorted((c, t, k) for c, cnt in n.items() for t, k in cnt.items())
    got = sorted(tuple(r) for r in C.class_term_occurrence_counts(spark, sf001).collect())
    assert got == expected


def test_totals(spark, sf001, region):
    _, train, _ = region
    _, n = bf.fit(train)
    expected = sorted((c, sum(cnt.values()), len(cnt)) for c, cnt in n.items() if cnt)
    got = sorted(tuple(r) for r in C.class_term_totals(spark, sf001).collect())
    assert got == expected
    total = sum(sum(cnt.values()) for cnt in n.values())
    pairs = sum(len(cnt) for cnt in n.values())
    vocab = len({t for cnt in n.values() for t in cnt})
    assert [tuple(r) for r in C.corpus_term_totals(spark, sf001).collect()] == [(total, pairs, vocab)]


def test_likelihoods(spark, sf001, region):
    _, train, _ = region
    _, n = bf.fit(train)
    n_c = {c: sum(cnt.values()) for c, cnt in n.items()}
    got = {(r.label, r.term): r.likelihood for r in C.term_likelihoods(spark, sf001).collect()}
    assert len(got) == sum(len(cnt) for cnt in n.values())
    for (c, t), v in got.items():
        assert v == pytest.approx((n[c][t] + 1) / n_c[c], rel=1e-12)


def test_laplace_likelihoods_sum_to_one(spark, sf001):
    rows = C.term_likelihoods_laplace(spark, sf001).groupBy("label").sum("likelihood").collect()
    assert rows
    for r in rows:
        assert r[1] == pytest.approx(1.0, abs=1e-9)


@pytest.mark.parametrize(
    "job, weighting, smoothing",
    [
        (C.prediction_job, "document", "plus_one"),
        (C.classify_laplace_job, "document", "laplace"),
        (C.classify_occurrence_job, "occurrence", "plus_one"),
    ],
)
def test_predictions_match_dense_scoring(spark, sf001, region, out_dir, job, weighting, smoothing):
    _, train, test = region
    d_c, n = bf.fit(train, weighting)
    expected = {
        (d["label"], d["doc_name"]): bf.predict(d_c, n, d["terms"], smoothing) for d in test
    }
    rows = job(spark, sf001, out=out_dir).collect()
    if "doc_name" in rows[0].asDict():
        got = {(r.label, r.doc_name): r.predicted for r in rows}
    else:
        got = {(r.label, r.doc_id.split("/", 1)[1]): r.predicted for r in rows}
    assert got == expected


def test_document_class_scores_match_dense_scoring(spark, sf001, region):
    _, train, test = region
    d_c, n = bf.fit(train)
    expected = {}
    for d in test:
        for c, s in bf.scores(d_c, n, d["terms"]).items():
            expected[(d["doc_id"], c)] = s
    got = {(r.doc_id, r.candidate): r.score for r in C.document_class_scores(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-3)


def test_unseen_term_rate(spark, sf001, region):
    _, train, test = region
    vocab = {t for d in train for t in d["terms"]}
    got = {r.doc_id: (r.terms, r.unseen) for r in C.unseen_term_rate(spark, sf001).collect()}
    for d in test:
        unseen = sum(1 for t in d["terms"] if t not in vocab)
        assert got[d["doc_id"]] == (len(d["terms"]), unseen)


def test_mode_comparison_agrees_with_single_jobs(spark, sf001, region):
    _, train, test = region
    rows = {(r.weighting, r.smoothing): (r.test_docs, r.correct) for r in C.mode_comparison(spark, sf001).collect()}
    for weighting in ("document", "occurrence"):
        d_c, n = bf.fit(train, weighting)
        for smoothing in ("plus_one", "laplace"):
            correct = sum(bf.predict(d_c, n, d["terms"], smoothing) == d["label"] for d in test)
            assert rows[(weighting, smoothing)] == (len(test), correct)


def test_cross_validation_matches_per_fold_training(spark, sf001, region):
    docs, _, _ = region
    got = {r.fold: (r.test_docs, r.correct) for r in C.cross_validation_accuracy(spark, sf001).collect()}
    for f in range(5):
        held = [d for d in docs if bf.split_hash(42, d["doc_id"]) % 5 == f]
        rest = [d for d in docs if bf.split_hash(42, d["doc_id"]) % 5 != f]
        d_c, n = bf.fit(rest)
        correct = sum(bf.predict(d_c, n, d["terms"]) == d["label"] for d in held)
        assert got[f] == (len(held), correct)


def test_learning_curve_matches_per_fraction_training(spark, sf001, region):
    docs, _, _ = region
    got = {round(r.fraction, 1): (r.train_docs, r.test_docs, r.correct) for r in C.learning_curve(spark, sf001).collect()}
    hold = [d for d in docs if bf.split_hash(42, d["doc_id"]) >= 0.9 * 4294967296]
    for k in (1, 5, 9):
        f = k / 10
        train = [d for d in docs if bf.split_hash(42, d["doc_id"]) < f * 4294967296]
        d_c, n = bf.fit(train)
        correct = sum(bf.predict(d_c, n, d["terms"]) == d["label"] for d in hold)
        assert got[f] == (len(train), len(hold), correct)


def test_split_seed_stability_matches_per_seed_training(spark, sf001, region):
    docs, _, _ = region
    got = {r.seed: (r.test_docs, r.correct) for r in C.split_seed_stability(spark, sf001).collect()}
    for seed in (1, 7):
        train, test = bf.split(docs, seed)
        d_c, n = bf.fit(train)
        correct = sum(bf.predict(d_c, n, d["terms"]) == d["label"] for d in test)
        assert got[seed] == (len(test), correct)


def _line_ends(body: bytes) -> str:
    crlf = body.count(b"\r\n")
    cr = body.count(b"\r") - crlf
    lf = body.count(b"\n") - crlf
    kinds = [k for k, n in (("crlf", crlf), ("cr", cr), ("lf", lf)) if n > 0]
    return "none" if not kinds else ("mixed" if len(kinds) > 1 else kinds[0])


def test_top_and_discriminative_terms(spark, sf001, region):
    _, train, _ = region
    _, n = bf.fit(train)
    got = {(r.label, r["rank"]): (r.term, r.n) for r in C.top_terms_per_class(spark, sf001).collect()}
    for c, cnt in n.items():
        ranked = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        for i, (t, k) in enumerate(ranked, start=1):
            assert got[(c, i)] == (t, k)
    vocab = len({t for cnt in n.values() for t in cnt})
    n_c = {c: sum(cnt.values()) for c, cnt in n.items()}
    total = sum(n_c.values())
    term_total = Counter()
    for cnt in n.values():
        term_total.update(cnt)
    got = {(r.label, r["rank"]): (r.term, r.ratio) for r in C.discriminative_terms(spark, sf001).collect()}
    for c, cnt in n.items():
        scored = []
        for t, k in cnt.items():
            if k >= 2:
                p_in = (k + 1) / (n_c[c] + vocab)
                p_out = (term_total[t] - k + 1) / (total - n_c[c] + vocab)
                scored.append((t, math.log(p_in / p_out)))
        ranked = sorted(scored, key=lambda kv: (-round(kv[1], 9), kv[0]))[:20]
        for i, (t, ratio) in enumerate(ranked, start=1):
            assert got[(c, i)][0] == t
            assert got[(c, i)][1] == pytest.approx(ratio, abs=1e-8)


def test_score_margins(spark, sf001, region):
    _, train, test = region
    d_c, n = bf.fit(train)
    expected = {}
    for d in test:
        ranked = sorted(bf.scores(d_c, n, d["terms"]).items(), key=lambda kv: (-round(kv[1], 9), kv[0]))
        margin = ranked[0][1] - ranked[1][1]
        if margin < 1.0:
            expected[d["doc_id"]] = (ranked[0][0], ranked[1][0], margin)
    got = {r.doc_id: (r.predicted, r.runner_up, r.margin) for r in C.score_margin_review(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for k, (p, ru, m) in expected.items():
        assert got[k][:2] == (p, ru) and got[k][2] == pytest.approx(m, abs=1e-3)


def test_sketch_estimates_within_bounds(spark, sf001):
    import pandas as pd
    from wordloom.plans import words as Wp

    lines = pd.read_parquet(f"{sf001}/text_lines.parquet")

    def words_of(line):
        t = line.rstrip(" ")
        return [] if t == "" else t.split(" ")

    per_path = {}
    total = Counter()
    for path, line in zip(lines["path"], lines["line"]):
        ws = words_of(line)
        per_path.setdefault(path, set()).update(ws)
        total.update(ws)
    exact = {p: len(s) for p, s in per_path.items()}
    exact[None] = len(total)
    got = {r.path: r.estimate for r in Wp.approx_distinct_words(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for p, e in exact.items():
        if e < 50:
            assert abs(got[p] - e) <= 2
        else:
            assert abs(got[p] - e) <= 0.1 * e
    w = sum(total.values())
    heavy = {r.word: r.n_est for r in Wp.approx_top_words(spark, sf001).collect()}
    for word, c in total.items():
        if c > 0.001 * w:
            assert word in heavy
    for word, est in heavy.items():
        assert total[word] >= (0.001 - 0.0001) * w
        assert total[word] <= est <= total[word] + 0.0001 * w


def test_deduplicated_training(spark, sf001, region, out_dir):
    _, train, test = region
    kept = {}
    for d in sorted(train, key=lambda d: d["doc_id"]):
        kept.setdefault((d["label"], d["content"]), d)
    d_c, n = bf.fit(list(kept.values()))
    expected = {d["doc_id"]: bf.predict(d_c, n, d["terms"]) for d in test}
    got = {r.doc_id: r.predicted for r in C.deduplicated_training_job(spark, sf001, out=out_dir).collect()}
    assert got == expected


def _stored_model(sf001, name="region-2026-05"):
    import pandas as pd

    lines = pd.read_parquet(f"{sf001}/model_lines.parquet")
    lines = lines[lines["model"] == name].sort_values("line_no")
    d_c, n = {}, {}
    for file, line in zip(lines["file"], lines["line"]):
        f = (line[:-1] if line.endswith("\r") else line).split("\t")
        want = 2 if file == "class_counts.tsv" else 3
        if len(f) != want or not f[-1].isdigit() or not f[-1].isascii():
            continue
        if file == "class_counts.tsv":
            d_c[f[0]] = int(f[-1])
        else:
            n.setdefault(f[0], Counter())[f[1]] = int(f[-1])
    return Counter(d_c), n


def test_stored_model_prediction(spark, sf001, region, out_dir):
    docs, _, _ = region
    d_c, n = _stored_model(sf001)
    expected = {d["doc_id"]: bf.predict(d_c, n, d["terms"]) for d in docs}
    from wordloom.plans import stored as S

    got = {r.doc_id: r.predicted for r in S.stored_model_prediction(spark, sf001, out=out_dir).collect()}
    assert got == expected
