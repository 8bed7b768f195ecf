"""License notices found by patience alignment.

A text and a notice are aligned on the words that occur exactly once in both. The longest increasing
run of these anchors is kept, and the gaps between them are aligned in the same way, so changed,
missing and added words cost only themselves. Coverage is the share of the notice's words aligned.

Licenses and their versions often differ in a few words only. So each notice has a phrase that tells it
apart, which a text must have word for word; alignment goes out from there to both sides.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordloom.llm.arrays import LOWER, slices, text_bytes, word_hashes, word_spans
from wordloom.llm.license_templates import NOTICES

NO_WORD = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def increasing(places: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence, by patience sorting."""
    tops, piles, before = [], [], []
    for k, place in enumerate(places):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(place)
            piles.append(k)
        else:
            tops[pile], piles[pile] = place, k
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(k)
        k = before[k]
    return out[::-1]


def align(text: list, notice: list) -> list[tuple[int, int]]:
    """Pairs of positions (text, notice) of aligned words, both increasing."""
    out, open_ = [], [(0, len(text), 0, len(notice))]
    while open_:
        a, b, c, d = open_.pop()
        # Equal words at either end of a gap belong together.
        while a < b and c < d and text[a] == notice[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(notice[c:d])
        place = {w: k for k, w in enumerate(notice[c:d], c) if there[w] == 1}
        anchors = [(k, place[w]) for k, w in enumerate(text[a:b], a) if here[w] == 1 and w in place]
        chosen = [anchors[k] for k in increasing([p for _, p in anchors])]
        if not chosen:
            continue
        out += chosen
        edges = [(a - 1, c - 1), *chosen, (b, d)]
        open_ += [(x + 1, y, u + 1, v) for (x, u), (y, v) in zip(edges[:-1], edges[1:])]
    return sorted(out)


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str, str]] = NOTICES, coverage: float = 0.8, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per notice found: id, ``license``, ``coverage``, and the first word and the end of the passage.

    ``notices`` are (license, notice, a phrase of it that other licenses don't have). Words are letters and
    digits in any case; their numbers count from 0. Every place of a text with a notice's phrase is aligned,
    so a repeated notice is found each time.
    Where notices overlap, the one with more aligned words counts. Null and empty texts have no rows;
    repeated rows of ``docs`` are scanned each; other columns are ignored.
    """

    def hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, NO_WORD)
        return word_hashes(data, starts, ends), first

    # Notices by the first word of their phrase: license, words before the phrase, phrase, words after it.
    templates: dict[int, list[tuple[str, list, list, list]]] = {}
    for name, *parts in notices:
        words, first = hashed(pa.array(parts))
        notice, phrase = words[: first[1]].tolist(), words[first[1] :].tolist()
        at = next((k for k in range(len(notice)) if phrase and notice[k : k + len(phrase)] == phrase), None)
        if at is None:
            raise ValueError(f"the phrase {parts[1]!r} is not in the notice of {name}")
        templates.setdefault(phrase[0], []).append((name, notice[:at], phrase, notice[at + len(phrase) :]))
    openings = np.array(sorted(templates), np.uint64)

    def found(words: np.ndarray, hits: np.ndarray) -> Iterator[tuple]:
        """Notices in one text; ``hits`` are the places of words that open a phrase."""
        passages, done = [], {}
        for place in hits.tolist():
            for template in templates[int(words[place])]:
                name, left, phrase, right = template
                after = place + len(phrase)
                if place < done.get(id(template), 0) or words[place:after].tolist() != phrase:
                    continue
                size = len(left) + len(phrase) + len(right)
                start = max(done.get(id(template), 0), place - len(left) - size // 2)
                before = align(words[start:place].tolist(), left)
                behind = align(words[after : after + len(right) + size // 2].tolist(), right)
                aligned = len(before) + len(phrase) + len(behind)
                if aligned >= coverage * size:
                    begin, end = start + before[0][0] if before else place, after + behind[-1][0] + 1 if behind else after
                    done[id(template)] = end
                    passages.append((-aligned, begin, end, name, aligned / size))
        taken: list[tuple[int, int]] = []
        for _, start, end, name, share in sorted(passages):
            if all(end <= a or b <= start for a, b in taken):
                taken.append((start, end))
                yield name, share, start, end

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words, first = hashed(rows.column("text"))
            at = np.flatnonzero(np.isin(words, openings))
            bounds = np.searchsorted(at, first)
            out = []
            for k in np.flatnonzero(np.diff(bounds)).tolist():
                out += [(k, *x) for x in found(words[first[k] : first[k + 1]], at[bounds[k] : bounds[k + 1]] - first[k])]
            if out:
                row, *columns = zip(*out)
                yield pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(row)), *map(pa.array, columns)], ["id", "license", "coverage", "start_word", "end_word"])

    source = docs.selectExpr(f"`{id_col}` as id", f"`{text}` as text")
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scanned, f"id {kind}, license string, coverage double, start_word long, end_word long").withColumnRenamed("id", id_col)


def license_notices(spark, tables: str) -> DataFrame:
    """License notices in every text of the ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
