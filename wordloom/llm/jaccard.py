"""Documents whose sets of word n-grams are nearly equal, and the groups they form.

Two sets with a Jaccard similarity of at least t differ in few elements. Dealt by hash into more parts
than that, they agree in a whole part; so documents that share no part can't be linked. That splits the
documents into candidate groups without comparing any, and a passage that many documents share links
none of them, as it fills no part.

Within a group, links come from a T-occurrence search over inverted lists: the short lists of a
document's n-grams are merged to count how often others appear in them, the long ones are only probed
for those counted often enough, and documents that reach the required overlap are linked. Documents
already known to be in one component need no further comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, log, log1p, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.arrays import LOWER, mix, sequence_hashes, signed, slices, text_bytes, word_hashes, word_spans
from wordloom.llm.components import components
from wordloom.operators.joins import join_by_size
from wordloom.session import materialize

# Elements of all sets that one task searches together.
BLOCK_ELEMENTS = 2_000_000

# Sets in a size class differ by this factor at most.
CLASS_FACTOR = 1.5

# The chance that two similar large sets agree in no part, which is that of a hash collision among billions.
MISSED = 1e-9


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word n-grams of each text, and the index of each text's first (with the end last).

    A text with fewer words has one, its whole sequence. A to Z count as lower case.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    words, counts = word_hashes(data, starts, ends), np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    out = np.zeros(len(words), np.uint64)
    for length in range(1, n + 1):
        # Sequences shorter than n stand only for whole texts of that length.
        hashes = sequence_hashes(words, length)
        whole = (counts == length)[text[: len(hashes)]] if length < n else (counts >= n)[text[: len(hashes)]]
        out[: len(hashes)][whole] = mix(hashes[whole] + np.uint64(length))
    place = np.arange(len(words)) - first[text]
    kept = place <= np.maximum(counts - n, 0)[text]
    out, text = out[kept], text[kept]
    new = ~pd.Series(mix(out ^ mix(text.astype(np.uint64)))).duplicated().to_numpy()
    out, text = out[new], text[new]
    return out, np.searchsorted(text, np.arange(len(counts) + 1))


def parts_of_class(k: int, percent: int) -> tuple[int, int]:
    """(number of parts, how many of them may be weak) for sets of class ``k``.

    Weak parts have at most one element and aren't used, unless a set has more of them than allowed for.
    Small sets get so many parts that two similar ones must agree in another one. Large sets need fewer:
    hashing spreads the differences, and the chance that these meet every part is below ``MISSED``.
    """
    largest, smallest = CLASS_FACTOR ** (k + 1), max(1.0, CLASS_FACTOR**k)
    share = 2 * (100 - percent) / (100 + percent)
    certain, weak = int(share * largest + 1e-9) + 1, 0
    while True:
        mean = smallest / (certain + weak)
        expected = (certain + weak) * (1 + mean) * exp(-mean)
        if weak >= min(certain, expected + 2 * expected**0.5):
            break
        weak += 1
    for parts in range(1, certain + weak):
        agreeing = [exp(-share * n / parts) - (1 + n / parts) * exp(-n / parts) for n in (smallest, largest)]
        if min(agreeing) > 0 and parts * log1p(-min(agreeing)) < log(MISSED):
            return parts, parts
    return certain + weak, weak


def signatures(elements: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of all sets, and the set each belongs to. Similar sets have one in common."""
    sizes = np.diff(first)
    live = np.flatnonzero(sizes)
    low = np.floor(np.log(np.maximum(sizes, 1)) / log(CLASS_FACTOR) + 1e-9).astype(np.int64)
    high = np.floor(np.log(np.maximum(sizes, 1) * 100 / percent) / log(CLASS_FACTOR) + 1e-9).astype(np.int64)
    table = np.array([parts_of_class(k, percent) for k in range(int(high.max(initial=0)) + 1)])
    out, owners = [], []
    # A set close to the next class's border is in both.
    for sets, kind in ((live, low), (live[high[live] > low[live]], high)):
        counts = table[kind[sets], 0]
        base = np.zeros(len(sizes), np.int64)
        base[sets] = np.cumsum(counts) - counts
        member = np.zeros(len(sizes), bool)
        member[sets] = True
        text = np.repeat(np.arange(len(sizes)), sizes)
        own = member[text]
        text, own = text[own], elements[own]
        slot = base[text] + ((own >> np.uint64(20)) % table[kind[text], 0].astype(np.uint64)).astype(np.int64)
        total = int(counts.sum())
        sums = np.zeros(total, np.uint64)
        np.add.at(sums, slot, mix(own))
        filled = np.bincount(slot, minlength=total)
        owner = np.repeat(sets, counts)
        part = np.arange(total) - base[owner]
        weak = filled <= 1
        many = np.bincount(owner[weak], minlength=len(sizes)) > table[np.minimum(kind, len(table) - 1), 1]
        used = ~weak | many[owner]
        out.append(mix(sums + mix((part << 8 | kind[owner]).astype(np.uint64)))[used])
        owners.append(owner[used])
    return np.concatenate(out), np.concatenate(owners)


def linked(elements: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """A label for each set; sets have the same one where links connect them.

    Two sets are linked when 100 * intersection >= percent * union.
    """
    sizes, count = np.diff(first), len(first) - 1
    owner = np.repeat(np.arange(count), sizes)
    number, _ = pd.factorize(elements)
    frequency = np.bincount(number)
    # Sets of frequent elements first: an original before its changed copies, which then need one comparison each.
    rank = np.empty(count, np.int64)
    common = np.bincount(owner, frequency[number], minlength=count) / np.maximum(sizes, 1)
    order = np.argsort(-common, kind="stable")
    rank[order] = np.arange(count)
    by = np.lexsort((rank[owner], number))
    lists, begins = rank[owner[by]], np.r_[0, np.cumsum(frequency)]
    size_of, label = sizes[order], np.arange(count)
    for x, own in enumerate(order.tolist()):
        n = int(sizes[own])
        mine = number[first[own] : first[own + 1]]
        mine = mine[frequency[mine] > 1]
        need = -(-percent * n // 100)
        if len(mine) < need or not n:
            continue
        mine = mine[np.argsort(frequency[mine], kind="stable")]
        long = min(need - 1, int(need / (0.01 * log2(int(frequency[mine[-1]]) + 1) + 1)))
        short = len(mine) - long
        merged = np.concatenate([lists[begins[e] : begins[e + 1]] for e in mine[:short].tolist()])
        found, seen = np.unique(merged[merged < x], return_counts=True)
        fits = (seen >= need - long) & (100 * size_of[found] >= percent * n) & (percent * size_of[found] <= 100 * n) & (label[found] != label[x])
        found, seen = found[fits], seen[fits]
        best = np.argsort(-seen, kind="stable")
        found, seen, step = found[best], seen[best], 1
        while len(found):
            probed, overlap = found[:step], seen[:step].copy()
            by_rank = np.argsort(probed)
            for e in mine[short:].tolist():
                there = lists[begins[e] : begins[e + 1]]
                at = np.searchsorted(there, probed[by_rank])
                overlap[by_rank] += there[np.minimum(at, len(there) - 1)] == probed[by_rank]
            for y in probed[overlap * (100 + percent) >= percent * (n + size_of[probed])].tolist():
                label[label == label[y]] = label[x]
            rest = label[found[step:]] != label[x]
            found, seen, step = found[step:][rest], seen[step:][rest], step * 4
    return label[rank]


def similar_documents(docs: DataFrame, percent: int, words: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Documents are linked when the Jaccard similarity of their sets of ``words``-grams is at least
    ``percent`` hundredths. A null text, or one without words, has no n-grams and no links. Documents with
    equal sets are one for the search. Repeated ids keep a row each; a null id is no component id unless
    a component has no other. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def keys(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.r_[np.uint64(0), np.cumsum(mix(elements ^ np.uint64(0x5851F42D4C957F2D)))]
        return signed(mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            elements, first = shingles(rows.column("text"), words)
            parts, owner = signatures(elements, first, percent)
            by = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[by], np.arange(len(rows) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(np.diff(first)), pa.array(keys(elements, first)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(signed(parts[by])))],
                ["id", "n_shingles", "node", "parts"],
            )

    stored = materialize(source.mapInArrow(sets, f"id {kind}, n_shingles long, node long, parts array<long>"))
    # Similar sets may agree in a single part, so one in common is enough to be compared.
    parts = stored.select(F.explode("parts").alias("part"), "node")
    shared = materialize(parts.groupBy("part").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last").select("part", "hub"))
    # Few parts are shared and few texts are in groups, so mostly the rest needn't move to be passed over.
    groups = components(join_by_size(parts, shared, ["part"], row_bytes=80).where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")))

    # One document stands for each set in a group; sets of small groups are searched together.
    nodes = stored.groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n")).join(groups, "node")
    nodes = materialize(nodes)
    total = nodes.agg(F.sum("n")).first()[0] or 0
    blocks = nodes.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_ELEMENTS).alias("blocks"))
    bins = F.pmod(F.xxhash64("root"), F.lit(ceil(total / BLOCK_ELEMENTS) * 2 + 6))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # A large group is cut into blocks, and each pair of its blocks is searched.
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    placed = nodes.join(blocks, "root").select(
        "node", "id", F.when(F.col("blocks") == 1, bins).otherwise(F.col("root")).alias("bin"), (F.col("blocks") > 1).alias("large"), F.explode(others).alias("pair"))
    ids = nodes.select(F.col("id").alias("chosen"), F.col("node").alias("wanted"))
    texts = join_by_size(source, ids, F.col("id").eqNullSafe(F.col("chosen"))).select("wanted", "text")

    def elements_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            elements, first = shingles(rows.column("text"), words)
            right = pa.array(keys(elements, first) == rows.column("wanted").to_numpy())
            arrays = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(signed(elements)))
            yield pa.RecordBatch.from_arrays([rows.column("wanted"), arrays], ["node", "elements"]).filter(right)

    def search(group: pa.Table) -> pa.Table:
        arrays, nodes = group["elements"].combine_chunks(), group["node"].to_numpy()
        first = np.r_[0, np.cumsum(arrays.value_lengths().to_numpy())]
        label = linked(arrays.flatten().to_numpy().view(np.uint64), first, percent)
        smallest = pd.Series(nodes).groupby(label).transform("min").to_numpy()
        return pa.table({"node": nodes, "root": smallest, "large": group["large"]})

    found = texts.mapInArrow(elements_of, "node long, elements array<long>").join(placed.drop("id"), "node")
    found = materialize(found.groupBy("bin", "large", "pair").applyInArrow(search, "node long, root long, large boolean"))
    roots = found.where("not large").select("node", "root").distinct()
    large = found.where("large")
    if not large.isEmpty():
        roots = roots.unionByName(components(large.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    classes = stored.drop("parts").join(roots, "node", "left").withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")))
    smallest = classes.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return classes.join(smallest, "root", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def similar_document_groups(spark, tables: str) -> DataFrame:
    """Groups of nearly equal texts in the whole ``documents`` table: 3-word n-grams, a similarity of 0.9."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"), percent=90, words=3)
