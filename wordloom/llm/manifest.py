"""Merkle manifest of a dataset: one digest for each row, each group and the whole, and proofs for every row.

Each group of rows (a source, say) is a tree of its own: its rows, in order, are the leaves, and every
``FAN`` neighbours are hashed to one node until a single one, the group's root, is left. The groups'
roots, in the groups' order, are hashed alike to the root of the dataset.

A node is labelled with the interval of leaf ranks that it covers. The node above another is the one
whose interval holds the other's, found by a join on the node's place within its level; the rest of
that interval belongs to the siblings. Paths are handed down level by level, so each join meets at most
``FAN`` rows for a key, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import materialize

FAN = 3

PATH = "array<struct<before:string,after:string>>"


def digest_of(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the texts one after another."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row's values, each written as its length in bytes, a colon and the value; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return digest_of(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def ranked(leaves: DataFrame, group: str, *order: str) -> DataFrame:
    """``leaves`` with ``tree`` (a number for each group, in the groups' order), ``rank`` within it and ``size``.

    Sorts over all partitions, so a group may be larger than any of them; nulls come first.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    placed = materialize(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    pieces = placed.groupBy(F.col(group).alias("of"), part).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    # One row for each partition that holds some of a group.
    whole = Window.partitionBy("of")
    pieces = pieces.select(
        "of", F.col("part").alias("in"), "first", F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"),
        (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before"),
    )
    same = F.col(group).eqNullSafe(F.col("of")) & (F.shiftright("at", 33) == F.col("in"))
    return placed.join(pieces, same).select(*leaves.columns, "tree", (F.col("at") - F.col("first") + F.col("before")).alias("rank"), "size")


def _place(width: int) -> Column:
    return F.expr(f"lo div {width}")


def _nodes(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The top node of every tree, and the nodes of each level above the leaves with their ``members``."""
    whole = "lo = 0 and hi = size"
    nodes = leaves.select("tree", "size", F.col("rank").alias("lo"), (F.col("rank") + 1).alias("hi"), F.col("leaf").alias("digest"))
    tops, levels, width = nodes.where(whole).select("tree", "digest"), [], 1
    longest = leaves.agg(F.max("size")).first()[0] or 0
    while width < longest:
        width *= FAN
        runs = nodes.where(f"not ({whole})").groupBy("tree", "size", _place(width).alias("place")).agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("members"))
        nodes = materialize(runs.drop("place").withColumn("digest", digest_of(F.array_join("members.digest", ""))))
        levels.append(nodes)
        tops = tops.unionByName(nodes.where(whole).select("tree", "digest"))
    return tops, levels


def _with_paths(nodes: DataFrame, above: DataFrame, width: int) -> DataFrame:
    """``nodes`` with their ``path``: the siblings in the node above, then that node's own path. Top nodes have none."""
    above = above.select(
        F.col("tree").alias("in"), _place(width).alias("place"), F.col("lo").alias("from"), F.col("hi").alias("to"),
        F.col("members").alias("family"), F.col("path").alias("further"))
    inside = (F.col("tree") == F.col("in")) & (_place(width) == F.col("place")) & (F.col("lo") >= F.col("from")) & (F.col("hi") <= F.col("to"))
    digests = lambda outside: F.array_join(F.transform(F.filter("family", outside), lambda m: m["digest"]), "")
    siblings = F.struct(digests(lambda m: m["hi"] <= F.col("lo")).alias("before"), digests(lambda m: m["lo"] >= F.col("hi")).alias("after"))
    path = F.when(F.col("in").isNull(), F.array().cast(PATH)).otherwise(F.concat(F.array(siblings), "further"))
    return nodes.join(above, inside, "left").select(*nodes.columns, path.alias("path"))


def _proved(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The top node of every tree, and ``leaves`` with the path of each to its tree's top."""
    tops, levels = _nodes(leaves)
    leaves = leaves.withColumns({"lo": F.col("rank"), "hi": F.col("rank") + 1})
    if not levels:
        return tops, leaves.withColumn("path", F.array().cast(PATH))
    above = levels[-1].withColumn("path", F.array().cast(PATH))
    for level in range(len(levels) - 1, 0, -1):
        above = _with_paths(levels[level - 1], above, FAN ** (level + 1))
    return tops, _with_paths(leaves, above, FAN)


def manifest(leaves: DataFrame, group: str, *order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the digests that lead from each leaf to the root.

    ``leaf`` holds the rows' digests. Within a ``group`` leaves stand in the given ``order``, nulls
    first, equal ones by digest; a null group is one of its own and comes first. Repeated rows are
    leaves each. An empty table stays empty. Other columns are kept but for those of the three names.
    """
    own = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    packed = leaves.select(F.struct(*own).alias("row"), F.col(group).alias("group"), *(F.col(c).alias(f"by{i}") for i, c in enumerate(order)), F.col(leaf).alias("leaf"))
    # Spread repeated rows, which sort alike, over partitions too.
    packed = materialize(packed.withColumn("nth", F.monotonically_increasing_id()))
    tops, proved = _proved(ranked(packed, "group", *(f"by{i}" for i in range(len(order))), "leaf", "nth"))
    groups = tops.select(F.lit(0).alias("all"), F.col("tree").alias("group_tree"), F.col("digest").alias("leaf"))
    roots, groups = _proved(ranked(groups, "all", "group_tree"))
    groups = groups.join(roots.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("group_tree").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("path").alias("further"))
    return proved.join(groups, "tree").select("row.*", "subroot", "root", F.concat("path", "further").alias("path"))


def path_digest(path: str = "path") -> Column:
    """One digest of all siblings on a path, from the leaf to the root, left to right."""
    return digest_of(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""))


def folded_root(leaf: str, path: str = "path") -> Column:
    """The root that a leaf's digest gives with its path. It is the dataset's if neither was changed."""
    return F.aggregate(path, F.col(leaf), lambda digest, s: digest_of(s["before"], digest, s["after"]))


def verified_documents(spark, tables: str) -> DataFrame:
    """Every row of ``documents`` with its place in the manifest, checked against texts that lost their line feeds.

    Rows whose id has an even CRC-32 are folded from the text without line feeds, so those that had any
    don't verify; the others are folded as they are.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    leaf = lambda text: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    leaves = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), F.when(altered, leaf(F.replace("text", F.lit("\n"), F.lit("")))).alias("changed"))
    found = manifest(leaves, "source", "doc_id").withColumn("changed", F.coalesce("changed", "leaf"))
    return found.select("doc_id", "leaf", "subroot", "root", path_digest().alias("proof_sha256"), folded_root("changed").alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
