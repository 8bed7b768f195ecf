"""Corpus sources: labelled documents from a whole-file table or from class folders on disk.

A corpus is a set of files laid out as ``.../<facet>/<label>/<file name>``; the label is the folder
that holds the file. Every reader returns the raw-file schema ``(path, modified, length, content)``
that Spark's ``binaryFile`` scan produces, so the operators work the same on a stored table and on
a live directory tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import (
    decode_utf8,
    doc_id_of,
    line_terms,
    path_doc_name,
    path_facet,
    path_label,
)
from wordloom.sources.folders import by_depth, is_visible, list_files, listed_files, local_path, read_files

RAW_FILE_COLUMNS = ["path", "modified", "length", "content"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_corpus_files(spark: SparkSession, class_dirs: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """Scan class folders (or whole corpus trees) into one row per file with its bytes.

    Several folders are read as one scan, which is the union of the classes; patterns are allowed, and
    ``exact_path`` protects names that look like one. Without ``recursive`` only files right in the
    folders count. Hidden files and folders are passed over. Paths come back exactly as stored on disk.
    Tasks list the folders and read the files, many small ones together, so a large tree spreads over the
    cluster. Empty files are documents too. A file system that only Spark reaches is read by Spark's own
    scan, which lists all files in the driver and knows no modification time of empty ones.
    """
    files = list_files(spark, class_dirs, recursive) if class_dirs else None
    if files is not None:
        return read_files(files).select(
            local_path(F.col("path")).alias("path"), F.timestamp_millis("modified").cast("timestamp_ntz").alias("modified"), "length", "content")
    found = None
    for depth, folders in by_depth(spark, class_dirs).items():
        raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
        seen = is_visible(F.col("path"), depth, recursive)
        scanned = raw.select(
            local_path(F.col("path")).alias("path"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
            F.col("length"),
            F.col("content"),
        ).where(seen)
        empty = listed_files(raw).where(seen).join(scanned.select("path"), "path", "left_anti").select(
            "path",
            F.lit(None).cast("timestamp_ntz").alias("modified"),
            F.lit(0).cast("bigint").alias("length"),
            F.lit(b"").cast("binary").alias("content"),
        )
        files = scanned.unionByName(empty)
        found = files if found is None else found.unionByName(files)
    if found is None:
        raise ValueError("no folder is given")
    return found


def with_path_labels(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add facet, label, doc_name and doc_id, all taken from the path alone."""
    return (
        df.withColumn("facet", path_facet(path_col))
        .withColumn("label", path_label(path_col))
        .withColumn("doc_name", path_doc_name(path_col))
        .withColumn("doc_id", doc_id_of("label", "doc_name"))
    )


def corpus_listing(files: DataFrame) -> DataFrame:
    """One row per file with its label and name from the path, without touching its bytes.

    Only the path, length and modified columns are read, so a Parquet scan prunes the content column.
    """
    return with_path_labels(files.select("path", "length", "modified")).select(
        "path", "facet", "label", "doc_name", "doc_id", "length", "modified"
    )


def corpus_documents(files: DataFrame) -> DataFrame:
    """One labelled document per file: the bytes decoded as UTF-8 (see ``decode_utf8``)."""
    return with_path_labels(files.select("path", "content")).select(
        "path", "facet", "label", "doc_name", "doc_id", decode_utf8("content").alias("text")
    )


def facet_documents(files: DataFrame, facet: str | None) -> DataFrame:
    """Documents of one facet (or all when ``facet`` is None), keyed by doc_id.

    The facet filter runs on the path before any body is decoded.
    """
    labelled = with_path_labels(files.select("path", "length", "content"))
    if facet is not None:
        labelled = labelled.where(F.col("facet") == facet)
    return labelled.select(
        "doc_id", "label", "doc_name", "path", "length", "content",
        decode_utf8("content").alias("text"),
    )


def documents_with_terms(files: DataFrame, facet: str | None = "region") -> DataFrame:
    """Documents of a facet with their line terms: (doc_id, label, doc_name, path, content, terms)."""
    docs = facet_documents(files, facet)
    return docs.withColumn("terms", line_terms("text")).drop("text")


def list_corpus(spark: SparkSession, class_dirs: str | Sequence[str]) -> DataFrame:
    """One row per file of the class folders, labelled from its path, without reading bodies:
    (doc_id, label, doc_name). The binary scan prunes the content column."""
    return corpus_listing(read_corpus_files(spark, class_dirs)).select("doc_id", "label", "doc_name")


def read_corpus(spark: SparkSession, class_dirs: str | Sequence[str]) -> DataFrame:
    """One row per file with its decoded body: (doc_id, label, doc_name, text)."""
    return corpus_documents(read_corpus_files(spark, class_dirs)).select(
        "doc_id", "label", "doc_name", "text"
    )


def read_terms(spark: SparkSession, class_dirs: str | Sequence[str]) -> DataFrame:
    """One row per line of each file, the whole line being the term: (doc_id, label, term)."""
    docs = documents_with_terms(read_corpus_files(spark, class_dirs), facet=None)
    return docs.select("doc_id", "label", F.explode("terms").alias("term"))
