"""Plain-Python versions of the corpus and classifier jobs, written for clarity, not speed.

They read the same Parquet tables with pandas and compute every result directly from its
definition (dense scoring over every class and every term occurrence), so the tests can check the
distributed jobs against them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import pandas as pd

EOL = re.compile(r"\r\n|\r|\n")


def segments(path: str) -> list[str]:
    p = re.sub(r"/+$", "", path)
    p = re.sub(r"^/", "", p)
    return p.split("/")


def decode(content: bytes) -> str:
    text = bytes(content).decode("utf-8", errors="replace")
    return text[1:] if text.startswith("\ufeff") else text


def line_terms(text: str) -> list[str]:
    if text == "":
        return []
    parts = EOL.split(text)
    if parts[-1] == "":
        parts = parts[:-1]
    return parts


def split_hash(seed, doc_id: str) -> int:
    return int(hashlib.md5(f"{seed}:{doc_id}".encode("utf-8")).hexdigest()[:8], 16)


def documents(tables: str, facet: str | None = "region") -> list[dict]:
    files = pd.read_parquet(f"{tables}/corpus_files.parquet")
    docs = []
    for path, content in zip(files["path"], files["content"]):
        seg = segments(path)
        if facet is not None and (len(seg) < 3 or seg[2] != facet):
            continue
        label = seg[-2] if len(seg) >= 2 else None
        name = seg[-1]
        doc_id = None if label is None else f"{label}/{name}"
        text = decode(content)
        docs.append(
            {"path": path, "label": label, "doc_name": name, "doc_id": doc_id, "text": text,
             "terms": line_terms(text), "content": bytes(content)}
        )
    return docs


def split(docs: list[dict], seed=42, fraction=0.5) -> tuple[list[dict], list[dict]]:
    train, test = [], []
    for d in docs:
        (train if split_hash(seed, d["doc_id"]) < fraction * 4294967296 else test).append(d)
    return train, test


def fit(train: list[dict], weighting="document"):
    d_c = Counter(d["label"] for d in train)
    n = defaultdict(Counter)
    for d in train:
        terms = set(d["terms"]) if weighting == "document" else d["terms"]
        for t in terms:
            n[d["label"]][t] += 1
    return d_c, n


def scores(d_c, n, terms: list[str], smoothing="plus_one") -> dict[str, float]:
    total_docs = sum(d_c.values())
    n_c = {c: sum(n[c].values()) for c in d_c}
    big_n = sum(sum(cnt.values()) for cnt in n.values())
    vocab = len({t for cnt in n.values() for t in cnt})
    out = {}
    for c in d_c:
        s = math.log(d_c[c] / total_docs)
        for t in terms:
            k = n[c].get(t, 0) if c in n else 0
            if smoothing == "plus_one":
                s += math.log((k + 1) / n_c[c]) if k > 0 else math.log(1 / big_n)
            else:
                s += math.log((k + 1) / (n_c[c] + vocab))
        out[c] = s
    return out


def predict(d_c, n, terms, smoothing="plus_one") -> str:
    sc = scores(d_c, n, terms, smoothing)
    return sorted(sc.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[0][0]
