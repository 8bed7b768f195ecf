"""The Merkle manifest against a plain-Python tree."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wordloom.llm.manifest import folded_root, leaf_digest, manifest, path_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(digests):
    """The root of a list of digests and each one's siblings, level by level."""
    paths, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, at in zip(paths, places):
            first = at - at % 3
            path += [d for i, d in enumerate(digests[first : first + 3], first) if i != at]
        digests = [sha(*digests[i : i + 3]) for i in range(0, len(digests), 3)]
        places = [at // 3 for at in places]
    return digests[0], paths


def expected(rows):
    groups = {}
    for source, doc_id, leaf in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf in sorted(groups[s])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    return sorted(
        (str(doc_id if known else None), leaf, trees[s][0], root, sha(*path, *above[i]))
        for i, s in enumerate(order) for (known, doc_id, leaf), path in zip(sorted(groups[s]), trees[s][1]))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "b": 4}, {None: 5, "é": 1, "z": 28, "": 2, "Z": 82}, {f"s{i}": 1 + i % 3 for i in range(11)}])
def test_equals_plain_tree(spark, sizes):
    ids = list(range(-5, sum(sizes.values()) - 5))
    random.Random(len(sizes)).shuffle(ids)
    rows = [(source, ids.pop(), "x") for source, n in sizes.items() for _ in range(n)]
    rows = [(s, i, sha(str(i))) for s, i, _ in rows] + [("r", 7, sha("7"))] * 4 + [("r", None, sha("-"))]
    # Columns whose names the operator uses itself.
    table = spark.createDataFrame([(*r, 1, 2, "p") for r in rows], "source string, doc_id long, leaf string, tree int, rank int, path string").repartition(5)
    found = manifest(table, "source", "doc_id")
    assert found.columns == ["source", "doc_id", "leaf", "tree", "rank", "subroot", "root", "path"]
    found = found.select("doc_id", "leaf", "subroot", "root", path_digest().alias("proof"), folded_root("leaf").alias("folded")).collect()
    assert all(r.folded == r.root for r in found)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in found) == expected(rows)


def test_changed_leaf_does_not_verify(spark):
    rows = spark.range(50).select(F.col("id").alias("doc_id"), (F.col("id") % 4).alias("source"), leaf_digest(F.col("id")).alias("leaf"))
    found = manifest(rows, "source", "doc_id").withColumn("other", F.sha2("leaf", 256))
    assert found.where(folded_root("other") == F.col("root")).count() == 0


def test_leaf_digest_separates_values(spark):
    row = spark.createDataFrame([("é", None, 12)], "a string, b string, c long").select(leaf_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert row == sha("2:é", "-", "2:12")


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], "source string, doc_id long, leaf string"), "source", "doc_id").count() == 0
