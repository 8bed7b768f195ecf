"""Operators on documents against brute force, on small made-up rows with nulls, copies and extra columns."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from wordloom.llm.byte_bpe import Encoder, encode_documents, read_ranks
from wordloom.llm.exact_dedup import block_key, documents_without_copies, exact_duplicates
from wordloom.llm.jaccard import similar_documents
from wordloom.llm.language_model import score_texts
from wordloom.llm.license_templates import NOTICES
from wordloom.llm.licenses import align, scan_licenses
from wordloom.llm.nearest import nearest_neighbours
from wordloom.llm.packing import pack
from wordloom.llm.repeated_passages import occurrences, without_repeats
from wordloom.llm.token_counts import section_token_counts
from wordloom.llm.toxicity import score_toxicity, train_toxicity

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, row int, name string, word string, key string, level int"


def invented(seed: int = 5) -> list[tuple[int | None, str | None]]:
    """Random words with copies, near copies, shared passages and repeated rows."""
    pick = random.Random(seed)
    words = lambda n: [f"w{pick.randrange(3000)}" for _ in range(n)]
    passage, long = words(30), words(3000)
    texts = [None, "", " \t\n", "one", "one two", "One  TWO", "a b " * 40, " ".join(long), " ".join(long[:2990])]
    for _ in range(25):
        own = words(pick.randrange(20, 200))
        changed = own.copy()
        changed[pick.randrange(len(own))] = "new"
        texts += [" ".join(own), "\n".join(own), " ".join(changed), " ".join(own[:10] + passage + own[10:])]
    rows = [(k, t) for k, t in enumerate(texts)]
    return rows + [rows[9], (None, "no id here")]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture()
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "n", "w", "k", 2) for r in rows], SCHEMA).repartition(3)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, rows, empty):
    plain = [(i, re.sub(r"[ \t-\r]+", " ", t or "")) for i, t in rows]
    groups: dict[str, list] = {}
    for i, t in plain:
        groups.setdefault(t, []).append(i)
    expected = sorted((str(i), str(min(groups[t], key=lambda x: (x is None, x))), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain)
    # Short blocks take several rounds; the first keys given here collide and must be drawn anew.
    weak = lambda block, seed: F.struct(F.length(block)) if seed == 0 else block_key(block, seed)
    for found in (exact_duplicates(docs, block_chars=7), exact_duplicates(docs, key=weak)):
        got = found.collect()
        assert sorted((str(r[0]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in got) == expected
        assert sum(r["kept"] for r in got) == len(groups)
    assert {r["text"] for r in documents_without_copies(docs).collect()} <= {t for _, t in rows}
    assert exact_duplicates(empty).count() == 0


@pytest.mark.parametrize(("percent", "n"), [(90, 3), (80, 5)])
def test_similar_documents(docs, rows, empty, percent, n):
    sets = []
    for _, text in rows:
        words = words_of((text or "").lower())
        sets.append({tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    expected = []
    for k, (i, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[k] and rows[j][0] is not None]
        expected.append((str(i), len(sets[k]), str(min(ids, default=None))))
    got = [(str(r[0]), r["n_shingles"], str(r["component_id"])) for r in similar_documents(docs, percent, n).collect()]
    assert sorted(got) == sorted(expected)
    assert similar_documents(empty, percent, n).count() == 0


@pytest.mark.parametrize(("percent", "n"), [(90, 3), (80, 5)])
def test_long_texts_at_the_threshold(spark, percent, n):
    """Long texts are linked to a copy with as many scattered changes as the similarity allows, not to one with one more."""
    pairs = []
    for k, size in enumerate((10_000, 20_000, 35_000, 50_000)):
        # Each change replaces n of the n-grams, which makes the similarity exactly percent hundredths.
        step = n * (100 + percent) // (100 - percent)
        changes = size // step
        words = [f"w{k}-{i}" for i in range(changes * step + n - 1)]
        copy = [f"new{i}" if i % step == n else w for i, w in enumerate(words)]
        assert sum(a != b for a, b in zip(words, copy)) == changes
        pairs += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(copy))]
        if k == 0:
            copy[2 * n + 1] = "more"
            pairs.append((100, " ".join(f"x{w}" for w in words)))
            pairs.append((101, " ".join(f"x{w}" for w in copy)))
    got = {r["doc_id"]: r["component_id"] for r in similar_documents(spark.createDataFrame(pairs, "doc_id long, text string"), percent, n).collect()}
    assert got == {i: i if i >= 100 else i - i % 2 for i, _ in pairs}


def test_repeated_passages(docs, rows, empty):
    seen, expected = set(), {}
    for i, text in sorted(dict(rows).items(), key=lambda r: (r[0] is None, r[0])):
        words = words_of(text)
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = without_repeats(docs).collect()
    assert len(got) == len(rows)
    assert all((r["n_words"], r["n_removed"], r["kept_sha256"]) == expected[r["doc_id"]] for r in got)
    assert without_repeats(empty).count() == 0


def test_encoding_equals_the_library(docs, rows, empty):
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(1)
    signs = [*"ab '  \n\t srtvemldé1٣²’中😀 　.!?-S", "'re", "'ll", "'ve", "'s"]
    texts = ["".join(pick.choices(signs, k=pick.randrange(40))) for _ in range(3000)] + ["a" * 5000, "xy'z" * 500]
    ids, first = Encoder(read_ranks(RANKS)).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [library.encode_ordinary(t) for t in texts]
    texts = dict(rows)
    for r in encode_documents(docs, RANKS).collect():
        own = library.encode_ordinary(texts[r["doc_id"]] or "")
        assert r["n_tokens"] == len(own) and r["ids_sha256"] == hashlib.sha256(",".join(map(str, own)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()
    assert encode_documents(empty, RANKS).count() == 0


def test_line_counts_add_up(spark, docs, rows):
    text = "Ein Satz.\n\n\nÜber zwei\nZeilen 😀\n"
    got = section_token_counts(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), RANKS).collect()
    lines = [r for r in got if r["doc_id"] == 1]
    assert [text[r["start"] : r["end"]] for r in sorted(lines, key=lambda r: r["section"])] == text.splitlines(True)
    assert [r[1:] for r in got if r["doc_id"] == 2] == [(0, 0, 0, 0, 0)]
    total = section_token_counts(docs, RANKS).agg(F.sum("n_tokens")).first()[0]
    assert total == encode_documents(docs, RANKS).agg(F.sum("n_tokens")).first()[0]


def test_packing(docs, rows, empty):
    library = tokenizers.Tokenizer.from_file(MODEL)
    got = [r.asDict() for r in pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), MODEL, window=256).collect()]
    texts, sequences = dict(rows), {}
    for i in {r["doc_id"] for r in got}:
        ids, at = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids[at : at + r["length"]]))
            at += r["length"]
        assert at == len(ids)
    for r in sorted(got, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 256 and all(n & (n - 1) == 0 for n in sequences.values())
    assert {r["doc_id"] for r in got} == {i for i in texts if i is not None}
    assert pack(empty, MODEL).count() == 0


def test_nearest_neighbours(spark):
    random_ = np.random.default_rng(0)
    vectors = random_.standard_normal((2000, 32)).astype(np.float32)
    vectors[5] = vectors[6] = vectors[7]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [1.0]), (None, [1.0] * 32), (9005, [None] * 32)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 5 or vec_id > 9000"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q, found in got.items():
        scores = vectors.astype(float) @ vectors[q].astype(float)
        scores[q] = -np.inf
        hits += len(set(found) & set(np.lexsort((np.arange(2000), -scores))[:10].tolist()))
    assert len(got) == 100 and hits >= 0.9 * 1000
    assert got[5][:2] == [6, 7]
    few = table.where("vec_id < 4")
    assert nearest_neighbours(few, few, k=10).count() == 12
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_license_notices(spark, empty):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [notice, f"a b c {notice} the rest {notice}", "Licensed under the Apache License version 2", "the license is under review", None, ""]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["start_word"]) for r in got) == [(0, "Apache-2.0", 0), (1, "Apache-2.0", 3), (1, "Apache-2.0", 13), (2, "Apache-2.0", 0)]
    assert align(list("xaybzc"), list("abc")) == [(1, 0), (3, 1), (5, 2)]
    assert scan_licenses(empty).count() == 0


def test_license_texts_headers_and_variants(spark):
    """Every known text is found as itself, also with other line ends and a word changed, and unknown variants aren't named."""
    texts = {k: (name, "\n * ".join(notice.split("\n")).replace("merchantability", "sale") + " own words follow") for k, (name, notice, _) in enumerate(NOTICES)}
    unknown = ["Licensed under CC BY-XX 4.0", "This work is licensed under the GNU General Public License, version 9.", "Licensed under the Apache License, Version 1.1."]
    rows = [(k, text) for k, (_, text) in texts.items()] + [(1000 + k, text) for k, text in enumerate(unknown)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(k, name) for k, (name, _) in texts.items()]


def test_toxicity_on_unseen_texts(spark, empty):
    # Made-up insults among made-up words.
    pick = random.Random(2)
    words = lambda n: [f"w{int(pick.paretovariate(0.6)) % 5000}" for _ in range(n)]
    rows = []
    for k in range(800):
        text = words(pick.randrange(5, 150))
        if k % 4 == 0:
            for _ in range(3):
                text.insert(pick.randrange(len(text)), pick.choice(["blorg", "snarf", "glump"]))
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learnt = table.where("doc_id < 600")
    model = train_toxicity(learnt.drop("toxic"), learnt.select("doc_id", "toxic"))
    scored = score_toxicity(table.where("doc_id >= 600"), model).collect()
    assert sum((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scored) >= 190
    odd = score_toxicity(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert len(odd) == 2 and all(0 <= r["toxicity"] <= 1 for r in odd)
    assert score_toxicity(empty, train_toxicity(empty, learnt)).count() == 0


def test_language_model_counts(docs, rows, empty):
    training = docs.where("doc_id % 3 != 0")
    counts: dict[str | None, int] = {}
    for i, text in rows:
        for w in [*words_of((text or "").lower()), None] if i is not None and i % 3 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    texts = dict(rows)
    for r in score_texts(docs, training, RANKS).collect():
        own = [*words_of((texts[r["doc_id"]] or "").lower()), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own))
        assert r["score"] < 0
    assert score_texts(empty, empty, RANKS).count() == 0


def test_language_model_learns_from_all_texts(spark):
    """A style that only texts with large hashes have is learnt too: its usual word order scores better than another."""
    rows = [(k, f"{words * 4} {k}") for k in range(5000) for words in ("zee zff zgg zhh ", "qaa qbb qcc qdd ")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    training = table.where((F.xxhash64("text") >= 0) == F.col("text").startswith("q"))
    probes = spark.createDataFrame([(1, "qaa qbb qcc qdd " * 3), (2, "qdd qcc qbb qaa " * 3)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in score_texts(probes, training, RANKS).collect()}
    assert scores[1] > scores[2] + 1


@pytest.mark.parametrize("window", [4, 7, 20])
def test_occurrences_of_passages(window):
    """Every window that a text shares with a passage is found, none that reaches into the next text."""
    drawn = np.random.default_rng(3)
    passages = [" ".join(f"p{k}-{i}" for i in range(window + 5 * k)) for k in range(4)]
    texts = ["", "one"]
    for k in (3, 0, 2, 1, 3):
        words = passages[k].split()
        cut = int(drawn.integers(0, len(words) - window + 1))
        texts += [" ".join(["a", *words[cut:], "é"]), "\t".join(words[:-1]), words[-1]]
    place, passage, inner = occurrences(passages, texts, window)
    expected, before = set(), 0
    for text in texts:
        words = text.split()
        for at in range(len(words) - window + 1):
            for k, other in enumerate(p.split() for p in passages):
                expected |= {(before + at, k, i) for i in range(len(other) - window + 1) if other[i : i + window] == words[at : at + window]}
        before += len(words)
    assert set(zip(place.tolist(), passage.tolist(), inner.tolist())) == expected
    assert len(place) == len(expected) > 0


def test_occurrences_in_columns():
    """Passages and texts may come as columns; any ASCII white space separates words, other white space is part of them."""
    passages, texts = pa.array(["a b b c"]), pa.array(["x a\vb b\r\nc", "a b b c", "", "a b b", "c"])
    assert [found.tolist() for found in occurrences(passages, texts, 3)] == [[1], [0], [0]]
