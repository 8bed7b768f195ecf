"""Document-level operators: seeded splits, term frequencies and corpus-wide term statistics."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.text import split_hash, split_side


# Larger tables are never shuffled only to use more cores.
SPREAD_BYTES = 1 << 30


def spread(df: DataFrame) -> DataFrame:
    """Spread the scan of a small table over the cluster when it arrives in fewer partitions than there are cores.

    A table stored as one row group is read by one task; re-partitioning it round-robin lets tokenizing
    use every core. A table of more than ``SPREAD_BYTES``, or one that is split already, stays as it is.
    """
    small = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= SPREAD_BYTES
    cores = df.sparkSession.sparkContext.defaultParallelism
    if small and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Bytes of text whose terms one task counts; its table of terms takes a few dozen times as much.
COUNTED_BYTES = 8 << 20


def in_parts(files: DataFrame, key: str = "path", size: str = "length") -> DataFrame:
    """Deal files by ``key`` into parts of about ``COUNTED_BYTES``, however large the table is.

    Counting within a file then needs no other shuffle, so a file moves once and not as a row for each term.
    """
    total = files.agg(F.sum(size)).first()[0] or 0
    return files.repartition(max(files.sparkSession.sparkContext.defaultParallelism, ceil(total / COUNTED_BYTES)), key)


def assign_split(
    docs: DataFrame, seed: int = 42, train_fraction: float = 0.5, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``h`` (the seeded hash of the id) and ``split`` ('train' or 'test').

    Each document is placed independently, so sizes are not exact or stratified; the placement
    depends only on the seed and the id, never on row order, partitioning or retries.
    """
    return docs.withColumn("h", split_hash(id_col, seed)).withColumn(
        "split", split_side("h", train_fraction)
    )


def sampled(docs: DataFrame, fraction: float, seed: int, id_col: str = "doc_id") -> DataFrame:
    """Documents whose seeded hash falls below fraction * 2^32: the same rate for every label."""
    return docs.where(split_hash(id_col, seed) < F.lit(float(fraction) * 4294967296.0))


def document_term_frequencies(
    docs: DataFrame, id_cols: list[str] | tuple[str, ...] = ("doc_id",), terms_col: str = "terms"
) -> DataFrame:
    """One row per (document, distinct term): the id columns, ``term`` and ``tf``.

    The count combines partially in the task that tokenized the document, so the shuffle carries one
    row per distinct (document, term), never one per occurrence.
    """
    exploded = docs.select(*id_cols, F.explode(terms_col).alias("term"))
    return exploded.groupBy(*id_cols, "term").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(term_freqs: DataFrame) -> DataFrame:
    """Per term: df = documents containing it, cf = total occurrences."""
    return term_freqs.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("cf")
    )


def tfidf(term_freqs: DataFrame, id_col: str = "doc_id", n_docs: DataFrame | None = None) -> DataFrame:
    """tf * ln(D / df) per (document, term).

    ``n_docs`` is a one-row table holding D in column ``docs`` (documents without terms count too);
    by default D counts the distinct ids of ``term_freqs``.
    """
    dfs = term_freqs.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    if n_docs is None:
        n_docs = term_freqs.agg(F.count_distinct(id_col).alias("docs"))
    d = n_docs.select("docs").scalar()
    return term_freqs.join(dfs, "term").select(
        id_col, "term", "tf", "df", (F.col("tf") * F.ln(d / F.col("df"))).alias("tfidf")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    k: int,
    salt_buckets: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    """The first k rows of each group under ``order_cols``, ranked 1..k.

    Two rounds keep a hot group from landing in one task: each group is first cut into
    ``salt_buckets`` slices by a hash of the row, each slice keeps its own top k, and only those
    k * salt_buckets survivors per group meet in the final ranking.
    """
    salted = df.withColumn(
        "_slice", F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
    )
    w1 = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    local = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        local.withColumn(rank_col, F.row_number().over(w2))
        .where(F.col(rank_col) <= k)
        .drop("_slice", "_r")
    )
