"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Every vector is projected on many random lines. Around a vector lies a window on each line, wide enough
to hold nearly all projections of vectors within the wanted distance. The number of lines on which
another vector falls into the window tells near ones from the rest: pairs with enough collisions are
compared exactly. How many are enough follows from the share of true pairs that may be lost.

Vectors to compare are brought together by cells: lines cut at random places, several for a cell, with
several tables of cells so that near vectors share one at least. Small collections are one cell. Cells
are compared in blocks of bounded size, and of a pair that shares several only the first counts. Tasks
return counts and one link for each vector, never all pairs, so groups of copies may be of any size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.components import components
from wordloom.session import materialize

# Lines on which collisions are counted, the half-width of a window in standard deviations of the
# farthest true pair's difference, and the share of such pairs that the count, and the cells, may lose.
LINES, WINDOW, LOSS = 20, 3.0, 1e-4

# The width of a cell on its lines, in the spread of unit vectors, and the vectors of one block.
CELL, BLOCK = 2.0, 2048


def enough_collisions(lines: int = LINES, window: float = WINDOW, loss: float = LOSS) -> int:
    """The largest number of collisions that a pair at the limit reaches with a probability of ``1 - loss`` at least."""
    inside = math.erf(window / math.sqrt(2))
    missed = 0.0
    for count in range(lines + 1):
        missed += math.comb(lines, count) * inside**count * (1 - inside) ** (lines - count)
        if missed > loss:
            return count


def cell_plan(size: int, distance: float, loss: float = LOSS) -> tuple[int, int]:
    """Tables, and lines for a cell of each, that compare ``size`` vectors with the least work.

    Work is counted in comparisons; to move a vector to a cell costs as much as a few thousand.
    """
    near = 1 - distance * math.sqrt(2 / math.pi) / CELL
    plans = []
    for lines in range(0, 65):
        tables = 1 if lines == 0 else math.ceil(math.log(loss) / math.log1p(-(near**lines)))
        plans.append((tables * (size * 0.55**lines + 4096), tables, lines))
    return min(plans)[1:]


def directions(length: int, lines: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, length]).standard_normal((length, lines))


def links_in_block(left: dict, right: dict | None, cosine: float, least: int, half: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the near pairs between two parts of a cell, or within one, each pair once.

    Each part has ``unit`` vectors, their ``lines`` and the ``cells`` they were in before, one column a table.
    """
    other = right or left
    order = np.argsort(other["lines"][:, 0], kind="stable")
    sorted_lines, at = other["lines"][order], np.argsort(left["lines"][:, 0], kind="stable")
    firsts, seconds = [], []
    for start in range(0, len(at), 128):
        rows = at[start : start + 128]
        lines = left["lines"][rows]
        # On the first line the windows of neighbouring vectors are one stretch of the sorted others.
        low, high = np.searchsorted(sorted_lines[:, 0], [lines[0, 0] - half, lines[-1, 0] + half], side="left")
        counts = np.zeros((len(rows), high - low), np.uint8)
        for line in range(lines.shape[1]):
            counts += np.abs(lines[:, line, None] - sorted_lines[None, low:high, line]) <= half
        first, second = np.nonzero(counts >= least)
        first, second = rows[first], order[low + second]
        if right is None:
            first, second = first[first < second], second[first < second]
        for piece in range(0, len(first), 1 << 16):
            a, b = first[piece : piece + (1 << 16)], second[piece : piece + (1 << 16)]
            near = (left["unit"][a] * other["unit"][b]).sum(axis=1) >= cosine
            near &= ~(left["cells"][a] == other["cells"][b]).any(axis=1)
            firsts.append(a[near])
            seconds.append(b[near])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *firsts]), np.concatenate([none, *seconds])


def _smallest(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each of ``size`` positions the smallest that it reaches over the pairs."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, first, root[second])
        np.minimum.at(root, second, root[first])
        root = root[root]
        if (root == before).all():
            return root


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
    plan: tuple[int, int] | None = None,
) -> DataFrame:
    """For every row how many other vectors of its ``label`` are as near as ``cosine``, and its group.

    Returns ``n_links``, ``component_id`` (the smallest id reachable by links, its own included) and
    ``kept`` (whether that is its own). Rows with a null id or label, and vectors that are null, empty,
    zero or hold null or non-finite entries, are linked with nothing; vectors of different lengths
    aren't compared. Repeated rows are vectors each. An empty table gives an empty result; other columns
    are ignored. ``plan`` sets the tables of cells and the lines for a cell instead of ``cell_plan``.
    """
    distance = math.sqrt(max(0.0, 2 - 2 * cosine))
    half, least = WINDOW * distance, enough_collisions()
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = F.col(id_col).isNotNull() & F.col(label).isNotNull() & F.coalesce(fine, F.lit(False))
    rows = materialize(vectors.select(F.col(id_col).alias("id"), F.when(usable, F.col(label)).alias("label"), F.when(usable, F.col(vector)).alias("vector")))
    # Equal vectors are one with a weight.
    points = materialize(rows.where("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("point"), F.count(F.lit(1)).alias("copies")))
    sizes = points.groupBy("label", F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("size"))
    points = points.withColumn("length", F.size("vector")).join(sizes, ["label", "length"])

    def dealt(batches):
        for batch in batches:
            sizes, lengths = batch.column("size").to_numpy(), batch.column("length").to_numpy()
            entries, starts = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float), np.r_[0, np.cumsum(lengths)]
            # Vectors of one length and a similar number of others share a plan.
            scale = np.frexp(sizes)[1]
            for length, power in set(zip(lengths.tolist(), scale.tolist())):
                at = np.flatnonzero((lengths == length) & (scale == power))
                unit = entries[starts[at][:, None] + np.arange(length)]
                unit = unit / np.abs(unit).max(axis=1)[:, None]
                unit /= np.sqrt((unit * unit).sum(axis=1))[:, None]
                tables, lines = plan or cell_plan(2**power, distance)
                places = np.random.default_rng([2, length]).random(tables * lines) * CELL
                cut = np.floor((unit @ directions(length, tables * lines, 1) + places) / CELL).astype(np.int64).reshape(len(at), tables, lines)
                # A cell's number mixes its places on all lines; should two cells share one, they are compared for nothing.
                cells = np.zeros((len(at), tables), np.uint64)
                for line in range(lines):
                    cells = (cells ^ cut[:, :, line].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                    cells ^= cells >> np.uint64(29)
                numbers = cells.view(np.int64)
                for table in range(tables):
                    taken = batch.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [taken.column("label"), taken.column("length"), pa.array(np.full(len(at), table, np.int32)), pa.array(numbers[:, table]),
                         taken.column("point"), taken.column("copies"), pa.array(list(unit)), pa.array(list(numbers[:, :table]), pa.list_(pa.int64()))],
                        names)

    kinds = {f.name: f.dataType.simpleString() for f in points.schema}
    names = ["label", "length", "table", "cell", "point", "copies", "unit", "cells"]
    shape = f"label {kinds['label']}, length int, table int, cell long, point {kinds['point']}, copies long, unit array<double>, cells array<long>"
    dealt_points = points.mapInArrow(dealt, shape)
    cell = ["label", "length", "table", "cell"]
    parts = dealt_points.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("parts", F.ceil(F.col("n") / BLOCK))
    part = F.pmod(F.xxhash64("point"), F.col("parts"))
    pairs = dealt_points.join(parts, cell).withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    pairs = pairs.withColumns({"a": F.least("part", "other"), "b": F.greatest("part", "other")})

    def compared(group: pa.Table) -> pa.Table:
        part, n = group["part"].to_numpy(), group.num_rows
        matrix = lambda name: group[name].combine_chunks().flatten().to_numpy().reshape(n, -1)
        columns = {name: matrix(name) for name in ("unit", "cells")}
        columns["lines"] = columns["unit"] @ directions(columns["unit"].shape[1], LINES, 0)
        sides = [np.flatnonzero(part == p) for p in np.unique(part)]
        whole = group["a"][0] == group["b"][0]
        first = second = np.zeros(0, np.int64)
        # Two parts meet here unless one of them is empty.
        if whole or len(sides) == 2:
            left, *right = [{k: v[side] for k, v in columns.items()} for side in sides]
            first, second = links_in_block(left, right[0] if right else None, cosine, least, half)
            first, second = sides[0][first], sides[-1][second]
        copies, points = group["copies"].to_numpy(), group["point"].to_numpy()
        links = np.bincount(first, copies[second], n) + np.bincount(second, copies[first], n)
        root = _smallest(n, first, second)
        at = np.flatnonzero(links)
        return pa.table({"point": group["point"].take(pa.array(at)), "links": pa.array(links[at].astype(np.int64)), "root": group["point"].take(pa.array(root[at]))})

    found = pairs.groupBy(*cell, "a", "b").applyInArrow(compared, f"point {kinds['point']}, links long, root {kinds['point']}")
    found = materialize(found)
    groups = components(found.select(F.col("point").alias("a"), F.col("root").alias("b"))).select(F.col("node").alias("point"), "root")
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    points = points.select("label", "vector", "point", "copies").join(links, "point", "left").join(groups, "point", "left")
    points = points.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "point").alias("component"))
    return rows.join(points, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce("component", "id").eqNullSafe(F.col("id")).alias("kept"))


def near_duplicate_embeddings(spark, tables: str) -> DataFrame:
    """Near duplicates among all rows of ``embeddings`` that share a label."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
