"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and returns the same columns, but for the last, which
returns the pieces of the packed sequences. Columns other than ``doc_id``, ``text`` and ``n_chars`` pass
through unread, whatever their names. Rows that repeat both id and text count as one document, of which every
row stays or goes; rows that repeat only the id are documents of their own. An empty table gives an empty
one. ``run`` stores every stage's result, so a lost executor
costs no more than the stage at hand.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.exact_dedup import documents_without_copies
from wordloom.llm.jaccard import similar_documents
from wordloom.llm.packing import pack
from wordloom.llm.repeated_passages import without_repeats
from wordloom.llm.toxicity import score_toxicity, train_toxicity
from wordloom.session import materialize


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_plain_names(stage: Stage) -> Stage:
    """Let a stage see columns it doesn't read under names that can't clash with its own."""

    @functools.wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        plain = [name if name in ("doc_id", "text", "n_chars") else f"passed_through_{k}" for k, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*plain), sf_dir).toDF(*docs.columns)

    return renamed


@with_plain_names
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model of the labelled ones finds more likely harmless than toxic.

    Null and empty texts get the score of a text without words. Without labels every document stays.
    """
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


@with_plain_names
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of those whose texts differ in white space at most.

    Null texts are copies of empty ones.
    """
    return documents_without_copies(docs)


@with_plain_names
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of at least 0.8 on runs of five words.

    The smallest id stays, a null id only where there is no other. Null texts and those without words stay.
    """
    # The text's hash tells documents apart that share an id.
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"))
    groups = similar_documents(docs.select(own.alias("own"), "text"), percent=80, words=5, id_col="own")
    kept = groups.where("own = component_id").select("own.*").select(F.col("doc_id").alias("kept_id"), "hash")
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("hash")), "left_semi")


@with_plain_names
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that occurred before.

    Texts without any stay as they are, null and empty ones too; a text that is cut has its words joined by
    one space.
    """
    cut = without_repeats(docs).where("n_removed > 0").select(F.col("doc_id").alias("cut_id"), "text_key", "kept_text").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.xxhash64("text") == F.col("text_key"))
    text = F.coalesce("kept_text", "text")
    changed = {"text": text} | ({"n_chars": F.when(F.col("kept_text").isNull(), F.col("n_chars")).otherwise(F.length(text)).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return docs.join(cut, same, "left").withColumns(changed).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of at most 2048 tokens.

    Null and empty texts are a single token, the end of a document.
    """
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
