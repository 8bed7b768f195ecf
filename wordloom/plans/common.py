"""Shared steps of the jobs: loading the corpus tables and preparing labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.documents import assign_split, spread
from wordloom.session import materialize, run_folder
from wordloom.sources.corpus import corpus_listing, documents_with_terms, read_table

DEFAULT_SEED = 42
DEFAULT_TRAIN_FRACTION = 0.5
REGION = "region"


def corpus_files(spark: SparkSession, tables: str) -> DataFrame:
    """The raw corpus table, spread over the cores when it arrives in few partitions."""
    return spread(read_table(spark, tables, "corpus_files"))


def facet_listing(spark: SparkSession, tables: str, facet: str | None = REGION) -> DataFrame:
    """Documents of a facet from their paths only: the file bodies are never read."""
    listing = corpus_listing(read_table(spark, tables, "corpus_files"))
    if facet is not None:
        listing = listing.where(F.col("facet") == facet)
    return listing


def split_documents(
    spark: SparkSession,
    tables: str,
    facet: str | None = REGION,
    seed: int = DEFAULT_SEED,
    train_fraction: float = DEFAULT_TRAIN_FRACTION,
) -> DataFrame:
    """Tokenized documents of a facet with their seeded split, computed once and checkpointed:
    (doc_id, label, doc_name, length, terms, h, split, digest); ``digest`` identifies the body."""
    docs = documents_with_terms(corpus_files(spark, tables), facet)
    docs = assign_split(docs, seed, train_fraction).select(
        "doc_id", "label", "doc_name", "length", "terms", "h", "split",
        F.concat(F.sha2("content", 256), F.lit(":"), F.octet_length("content").cast("string")).alias(
            "digest"
        ),
    )
    return materialize(docs)


def output_folder(spark: SparkSession, job: str, out: str | None) -> str:
    """The caller's output folder, or a fresh one below the shared checkpoint folder."""
    return out if out is not None else run_folder(spark, job)
