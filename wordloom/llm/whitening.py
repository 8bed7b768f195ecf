"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed. Every step multiplies a narrow block of vectors by it, in one
distributed pass over the centred rows. Between such passes a polynomial recurrence damps the part of
the spectrum that isn't wanted; then the block is made orthogonal again and the best approximations in
it are taken (Rayleigh-Ritz). This goes on until the residuals are as small as rounding allows and the
space outside the block is shown to hold no larger eigenvalue.

Vectors are taken in fixed point, so counts and sums are exact and don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import materialize

# Steps of an entry of 1.0 in fixed point. Entries beyond LARGEST steps can't be told apart any more.
SCALE, LARGEST = 64, 2**53

# Vectors in the block for each one wanted, passes between two orthogonalisations, and residuals, as a
# share of the largest eigenvalue, that count as none.
BLOCK, DEGREE, RESIDUAL = 1.5, 12, 2e-14

# Steps of the short Lanczos runs that find the ends of the spectrum.
PROBES = 12

Product = Callable[[np.ndarray], np.ndarray]


def fixed_point(vectors: DataFrame, id_col: str, vector: str, scale: int = SCALE) -> tuple[DataFrame, int]:
    """Stored rows of ``id`` and ``steps`` (64-bit integers as bytes), and their length.

    Leaves out vectors that are null, hold null, non-finite or too large entries, or are of another
    length than most.
    """
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)) & ~F.isnan(x))
    rows = vectors.where(F.col(vector).isNotNull() & fine & (F.size(vector) > 0)).select(F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = length["n"] if length else 0

    def packed(batches):
        for batch in batches:
            entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), length)
            steps = np.floor(entries * scale).astype("<i8")
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([row.tobytes() for row in steps], pa.binary())], ["id", "steps"])

    kind = rows.schema["id"].dataType.simpleString()
    return materialize(rows.where(F.size("vector") == length).mapInArrow(packed, f"id {kind}, steps binary")), length


def _steps(batch: pa.RecordBatch, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("steps").to_pylist()), "<i8").reshape(len(batch), length)


def exact_sums(rows: DataFrame, length: int) -> tuple[int, list[int]]:
    """The number of rows and the sum of each dimension."""
    def summed(batches):
        n, total = 0, np.zeros(length, object)
        for batch in batches:
            n += len(batch)
            # Two halves, so that no sum of a batch leaves 64 bits.
            steps = _steps(batch, length)
            total = total + (steps >> 32).sum(axis=0).astype(object) * 2**32 + (steps & 0xFFFFFFFF).sum(axis=0).astype(object)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(-1, length), pa.int32()), pa.array([Decimal(int(x)) for x in (n, *total)], pa.decimal128(38, 0))], ["dimension", "total"])

    totals = rows.select("steps").mapInArrow(summed, "dimension int, total decimal(38,0)").groupBy("dimension").agg(F.sum("total").alias("total"))
    n, *sums = [int(r.total) for r in totals.orderBy("dimension").collect()] or [0]
    return n, sums


def covariance_product(rows: DataFrame, n: int, mean: np.ndarray) -> Product:
    """A function that multiplies a block of columns by the covariance matrix, in one pass over the rows."""
    length = len(mean)

    def multiply(block: np.ndarray) -> np.ndarray:
        def partial(batches):
            total = np.zeros(block.shape)
            for batch in batches:
                centred = _steps(batch, length) - mean
                total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_arrays([pa.array(range(length), pa.int32()), pa.array(list(total))], ["dimension", "products"])

        def summed(group: pa.Table) -> pa.Table:
            products = group["products"].combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1)
            return pa.table({"dimension": group["dimension"][:1], "products": pa.array([products.sum(axis=0)])})

        kind = "dimension int, products array<double>"
        sums = rows.select("steps").mapInArrow(partial, kind).groupBy("dimension").applyInArrow(summed, kind)
        return np.array([r.products for r in sorted(sums.collect(), key=lambda r: r.dimension)]) / n

    return multiply


def spectrum_ends(multiply: Product, length: int, found: np.ndarray, seed: int) -> tuple[float, float]:
    """Estimates of the smallest and largest eigenvalue outside the space of the ``found`` columns (Lanczos)."""
    def outside(x, *spaces):
        for _ in range(2):
            for space in spaces:
                x = x - space @ (space.T @ x)
        return x

    x = outside(np.random.default_rng(seed).standard_normal((length, 1)), found)
    basis, images = np.zeros((length, 0)), np.zeros((length, 0))
    for _ in range(min(PROBES, length - found.shape[1])):
        norm = np.linalg.norm(x)
        if norm < 1e-12 * (1 + np.abs(images).max(initial=0)):
            break
        basis = np.hstack([basis, x / norm])
        images = np.hstack([images, multiply(basis[:, -1:])])
        x = outside(images[:, -1:], found, basis)
    values = np.linalg.eigvalsh((basis.T @ images + images.T @ basis) / 2)
    return values[0], values[-1]


def leading_eigenvectors(multiply: Product, length: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors as columns, of a symmetric matrix without negative ones."""
    size = min(length, max(count + 2, int(count * BLOCK)))
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((length, size)))[0]
    lowest = spectrum_ends(multiply, length, np.zeros((length, 0)), seed)[0] if size < length else 0.0
    image, best = multiply(block), np.inf
    while True:
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        worst = np.linalg.norm(image - block * values, axis=0)[:count].max() / max(values[0], 1e-300)
        # Near the limit of rounding residuals stop falling.
        if size == length or worst < RESIDUAL or (worst < 100 * RESIDUAL and worst > best / 2):
            if size == length or spectrum_ends(multiply, length, block[:, :count], seed + 1)[1] <= values[count - 1] * (1 + 1e-9):
                return values[:count], block[:, :count]
            # The block missed a direction: go on from another one.
            seed += 2
            block[:, count:] = np.random.default_rng(seed).standard_normal((length, size - count))
            block, best = np.linalg.qr(block)[0], np.inf
            image = multiply(block)
            continue
        best = min(best, worst)
        # Chebyshev polynomials stay small between the two ends and grow fast beyond the upper one.
        upper = values[-1]
        middle, half = (upper + lowest) / 2, max((upper - lowest) / 2, 1e-9 * values[0])
        scale = half / (values[0] - middle)
        last, now, first = block, (image - middle * block) * (scale / half), scale
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            last, now = now, 2 * (following / half) * (multiply(now) - middle * now) - scale * following * last
            scale = following
        block = np.linalg.qr(now)[0]
        image = multiply(block)


def whiten(vectors: DataFrame, count: int = 32, id_col: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Every vector's first ``count`` principal components, each with variance 1.

    Returns for each vector and component (from 1, by falling variance): ``n`` (vectors used),
    ``deviation`` (sum of the squared entries of ``n`` times the fixed-point vector less the sum of all,
    exact), ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``
    (the largest difference between the covariance matrix of the results and the identity).

    Vectors that are null or hold null, non-finite or very large entries, or are of another length than
    most, are left out. Repeated rows count each. Components without variance, as in a table of equal
    vectors, are left out, so an empty table gives an empty result. Other columns are ignored.
    """
    rows, length = fixed_point(vectors, id_col, vector, scale)
    n, sums = exact_sums(rows, length)
    count = min(count, length)
    values, axes, explained, error = np.zeros(0), np.zeros((length, 0)), np.zeros(0), 0.0
    mean = np.array([s / n for s in sums])
    if n:
        multiply = covariance_product(rows, n, mean)
        values, axes = leading_eigenvectors(multiply, length, count)
        real = values > 1e-12 * max(values[0], 1e-300)
        values, axes = values[real], axes[:, real]
        explained = values / total_variance(rows, n, mean) if len(values) else values
        axes = axes / np.sqrt(values)
        error = float(np.abs(axes.T @ multiply(axes) - np.eye(len(values))).max()) if len(values) else 0.0
    squares, largest, found = sum(s * s for s in sums), max([1, *(abs(s) for s in sums)]), len(values)

    def projected(batches):
        for batch in batches:
            steps = _steps(batch, length)
            most = int(np.abs(steps).max(initial=0))
            whole = steps.astype(object) if length * max(most, 1) * max(largest, most) >= 2**63 else steps
            own, across = (whole * whole).sum(axis=1), (whole * np.array(sums, whole.dtype)).sum(axis=1)
            deviation = pa.array([Decimal(n * n * int(a) - 2 * n * int(b) + squares) for a, b in zip(own, across)], pa.decimal128(38, 0))
            at = pa.array(np.repeat(np.arange(len(batch)), found))
            component = np.tile(np.arange(found, dtype=np.int32), len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), pa.array(component + 1), deviation.take(at), pa.array(((steps - mean) @ axes).ravel()), pa.array(explained[component])],
                ["id", "component", "deviation", "whitened", "explained"])

    kind = rows.schema["id"].dataType.simpleString()
    result = rows.mapInArrow(projected, f"id {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    return result.select(
        F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def total_variance(rows: DataFrame, n: int, mean: np.ndarray) -> float:
    """The sum of all dimensions' variances."""
    def partial(batches):
        total = sum(float(np.square(_steps(batch, len(mean)) - mean).sum()) for batch in batches)
        yield pa.RecordBatch.from_arrays([pa.array([float(total)])], ["total"])

    return rows.select("steps").mapInArrow(partial, "total double").agg(F.sum("total")).first()[0] / n


def whitened_embeddings(spark, tables: str) -> DataFrame:
    """The whole ``embeddings`` table, whitened to 32 components. A deviation beyond 64 bits is null."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet")).withColumn("deviation", F.expr("try_cast(deviation as long)"))
