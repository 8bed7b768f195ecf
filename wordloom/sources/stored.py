"""Readers for stored tab-separated outputs: classifier models and prediction runs.

Stored text is parsed with column expressions only. Malformed lines are never dropped silently: each
parser returns the good rows and a quarantine table that says which line failed and why.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLASS_FILE = "class_counts.tsv"
TERM_FILE = "term_counts.tsv"

# A count field: a base-10 non-negative integer that fits in 64 bits.
_COUNT_PATTERN = r"^[0-9]+\z"


def _fields(line_col: str = "line"):
    """The line without one trailing CR, split at every tab."""
    return F.split(F.regexp_replace(F.col(line_col), "\r\\z", ""), "\t", -1)


@dataclass
class ParsedModels:
    """Typed counts of one or more stored models, plus the lines that failed to parse."""

    class_counts: DataFrame  # model, label, n_docs
    term_counts: DataFrame  # model, label, term, n
    rejects: DataFrame  # model, file, line_no, line, reason


def parse_model_lines(lines: DataFrame) -> ParsedModels:
    """Parse ``(model, file, line_no, line)`` rows of stored class and term count files.

    A class line is ``label<TAB>n_docs`` and a term line ``label<TAB>term<TAB>n``, where the count is
    a non-negative base-10 integer. Other lines are rejected with a reason. When one key has several
    valid lines, the highest line number wins; the choice is an aggregate, so it partially aggregates
    before the shuffle and a repeated key costs nothing extra.
    """
    parsed = lines.select(
        "model", "file", "line_no", "line", _fields().alias("f")
    ).withColumn("nf", F.size("f"))
    expected = F.when(F.col("file") == CLASS_FILE, 2).when(F.col("file") == TERM_FILE, 3)
    last = F.element_at("f", -1)
    count = F.when(last.rlike(_COUNT_PATTERN), last.try_cast("bigint"))
    parsed = parsed.withColumn("n", F.when(F.col("nf") == expected, count))
    reason = (
        F.when(expected.isNull(), "unknown file")
        .when(F.regexp_replace("line", "\r\\z", "") == "", "blank line")
        .when(F.col("nf") < expected, "missing field")
        .when(F.col("nf") > expected, "extra field")
        .when(F.col("n").isNull(), "bad count")
    )
    parsed = parsed.withColumn("reason", reason)
    good = parsed.where(F.col("reason").isNull())

    class_counts = (
        good.where(F.col("file") == CLASS_FILE)
        .select("model", F.element_at("f", 1).alias("label"), "line_no", "n")
        .groupBy("model", "label")
        .agg(F.max_by("n", "line_no").alias("n_docs"))
    )
    term_counts = (
        good.where(F.col("file") == TERM_FILE)
        .select(
            "model",
            F.element_at("f", 1).alias("label"),
            F.element_at("f", 2).alias("term"),
            "line_no",
            "n",
        )
        .groupBy("model", "label", "term")
        .agg(F.max_by("n", "line_no").alias("n"))
    )
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        "model", "file", "line_no", "line", "reason"
    )
    return ParsedModels(class_counts, term_counts, rejects)


@dataclass
class ParsedPredictions:
    """Typed prediction rows, plus the lines that failed to parse."""

    predictions: DataFrame  # run, label, doc_name, predicted, line_no
    rejects: DataFrame  # run, line_no, line, reason


def parse_prediction_lines(lines: DataFrame) -> ParsedPredictions:
    """Parse ``(run, line_no, line)`` rows of ``label<TAB>file<TAB>predicted`` prediction files.

    One trailing CR is dropped. A valid line has exactly three fields; the predicted label may be
    empty (nothing won). A (run, label, doc_name) on several lines is kept once, from its lowest line.
    """
    parsed = lines.select("run", "line_no", "line", _fields().alias("f")).withColumn(
        "nf", F.size("f")
    )
    reason = (
        F.when(F.regexp_replace("line", "\r\\z", "") == "", "blank line")
        .when(F.col("nf") < 3, "missing field")
        .when(F.col("nf") > 3, "extra field")
    )
    parsed = parsed.withColumn("reason", reason)
    good = parsed.where(F.col("reason").isNull()).select(
        "run",
        F.element_at("f", 1).alias("label"),
        F.element_at("f", 2).alias("doc_name"),
        F.element_at("f", 3).alias("predicted"),
        "line_no",
    )
    kept = good.groupBy("run", "label", "doc_name").agg(
        F.min_by("predicted", "line_no").alias("predicted"), F.min("line_no").alias("line_no")
    )
    rejects = parsed.where(F.col("reason").isNotNull()).select("run", "line_no", "line", "reason")
    return ParsedPredictions(kept, rejects)


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a tab-separated text output folder as ``(line, line_no)``.

    ``line_no`` only breaks ties between repeated keys; it increases within each part file, which is
    all our own writers need, since they never repeat a key.
    """
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("line_no")
    )
