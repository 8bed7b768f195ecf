"""Pairs of neighbouring words and weekly trends against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from test_feed_state import current
from test_operators import _normalized_words
from wordloom.operators.words import normalized_word_count, weekly_trends, word_pairs
from wordloom.plans.words import word_pair_associations


def check_pairs(found, lines):
    pairs = Counter()
    for line in lines:
        words = _normalized_words(line or "")
        pairs.update(zip(words, words[1:]))
    left, right = Counter(), Counter()
    for (a, b), n in pairs.items():
        left[a] += n
        right[b] += n
    rows = {(r.left_word, r.right_word): r for r in found.collect()}
    assert {k: (r.n, r.left_n, r.right_n) for k, r in rows.items()} == {(a, b): (n, left[a], right[b]) for (a, b), n in pairs.items()}
    for (a, b), r in rows.items():
        assert r.lift == pytest.approx(r.n * pairs.total() / (left[a] * right[b]))


def test_pairs_of_all_lines(spark, sf0001):
    check_pairs(word_pair_associations(spark, sf0001), pd.read_parquet(f"{sf0001}/text_lines.parquet")["line"])


def test_pairs_of_odd_lines(spark):
    # Made-up lines: repeats, spacing, punctuation between words, decomposed accents, and none.
    lines = ["a a  a", "A, -- b!", "Café\tcafé", "one", "", None, "..."]
    check_pairs(word_pairs(spark.createDataFrame([(x,) for x in lines], "line string")), lines)
    assert word_pairs(spark.createDataFrame([], "line string")).count() == 0


def check_trends(found, texts):
    weeks: dict[dt.date, Counter] = {}
    for text, time in texts:
        day = time.date()
        weeks.setdefault(day - dt.timedelta(days=day.weekday()), Counter()).update(_normalized_words(text or ""))
    weeks = {week: words for week, words in weeks.items() if words}
    expected = {}
    for week, words in weeks.items():
        before = weeks.get(week - dt.timedelta(days=7), Counter())
        for word in words | before:
            share = words[word] / words.total()
            expected[week, word] = (words[word], share, before[word], share / (before[word] / before.total()) if before[word] else None)
    rows = {(r.week, r.word): (r.n, r.share, r.previous_n, r.growth) for r in found.collect()}
    assert rows.keys() == expected.keys()
    for key, row in rows.items():
        assert row == pytest.approx(expected[key])


def test_trends_over_gaps(spark):
    time = lambda day, hour=12: dt.datetime(2026, 3, 1, hour) + dt.timedelta(days=day)
    # Made-up texts: a Sunday and a Monday, a week without words, one without texts.
    rows = [("a b", time(0, 23)), ("A c\nc", time(1, 0)), (None, time(9)), ("", time(9)), ("a", time(23)), ("d a", time(30))]
    check_trends(weekly_trends(spark.createDataFrame(rows, "text string, at timestamp_ntz"), "text", "at"), rows)


def test_words_are_counted_before_python_sees_them(spark):
    # Made-up text: one word in composed and decomposed form, set off by different white space.
    rows = [("a", "Café, café CAFÉ"), ("a", "tea"), ("b", "café — tea　tea"), ("b", None)]
    texts = spark.createDataFrame(rows, "shelf string, text string")
    found = normalized_word_count(texts, "text", ("shelf",))
    assert {tuple(r) for r in found.collect()} == {("a", "café", 3), ("a", "tea", 1), ("b", "café", 1), ("b", "tea", 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [shelf" in plan.split("ArrowEvalPython")[1]
