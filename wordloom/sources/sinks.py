"""Writers for counts, models, predictions, split sets and metrics, and the matching model reader.

Formats are ``"parquet"`` (default, any string round-trips) or ``"tsv"``: headerless tab-separated
text, one record per line. The TSV writer refuses a field holding a tab or a line break, since it
would shift columns on reading; the check runs inside the write job, not in a separate pass.
Every writer fails on an existing path unless ``overwrite=True``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.naive_bayes import NaiveBayesModel
from wordloom.session import path_exists
from wordloom.sources.stored import (
    CLASS_FILE,
    TERM_FILE,
    parse_model_lines,
    parse_prediction_lines,
    read_tsv_lines,
)

FORMATS = ("parquet", "tsv")


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def _tsv_field(name: str):
    c = F.col(name).cast("string")
    return F.when(
        c.rlike("[\t\r\n]"),
        F.raise_error(F.concat(F.lit(f"field {name} holds a tab or line break: "), c)),
    ).otherwise(F.coalesce(c, F.lit("")))


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    *,
    sort_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    overwrite: bool = False,
) -> None:
    """Write ``df`` to ``path``, globally sorted by ``sort_by`` when given.

    Sorting is a range-partitioned sort, so part files hold consecutive key ranges and each part is
    sorted: reading the parts in name order gives the sorted table. The range boundaries come from a
    sampling pass; with adaptive execution the upstream shuffle stages are materialized once and
    both the sampling pass and the sort read their output, so no stored copy is needed first.

    A partitioned table's rows are brought together by partition before they are written, so the number
    of files follows the data and not tasks times partitions; adaptive execution splits large partitions.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {list(FORMATS)}")
    out = df.orderBy(*sort_by) if sort_by else df
    if partition_by and not sort_by:
        out = df.hint("rebalance", *map(F.col, partition_by))
    if fmt == "parquet":
        writer = out.write.mode(_mode(overwrite))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return
    if partition_by:
        raise ValueError("tsv output cannot be partitioned")
    line = F.concat_ws("\t", *[_tsv_field(c) for c in df.columns]).alias("value")
    out.select(line).write.mode(_mode(overwrite)).text(path)


def write_counts(df: DataFrame, path: str, fmt: str = "parquet", overwrite: bool = False) -> None:
    """Word counts ``(word, n)``, sorted by word."""
    write_table(df.select("word", "n"), path, fmt, sort_by=["word"], overwrite=overwrite)


def write_count_lines(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Word counts as text lines ``word<TAB>n``, sorted by word. Words may hold tabs: the count follows the last one."""
    df.orderBy("word").select(F.concat_ws("\t", "word", F.col("n").cast("string"))).write.mode(_mode(overwrite)).text(path)


def read_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """The (word, n) rows that ``write_count_lines`` stored."""
    tab = F.length("value") - F.length(F.substring_index("value", "\t", -1))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.substring("value", F.lit(1), tab - 1).alias("word"), F.substring_index("value", "\t", -1).cast("bigint").alias("n"))


def save_model(
    model: NaiveBayesModel, path: str, fmt: str = "parquet", overwrite: bool = False
) -> None:
    """Store the two count tables (sorted by label, and by label then term) and the settings.

    Probabilities are not stored: they follow from the counts and the settings.
    """
    keys = list(model.keys)
    ext = ".tsv" if fmt == "tsv" else ""
    write_table(
        model.class_counts.select(*keys, "label", "n_docs"),
        f"{path}/class_counts{ext}", fmt, sort_by=[*keys, "label"], overwrite=overwrite,
    )
    write_table(
        model.term_counts.select(*keys, "label", "term", "n"),
        f"{path}/term_counts{ext}", fmt, sort_by=[*keys, "label", "term"], overwrite=overwrite,
    )
    spark = model.class_counts.sparkSession
    settings = spark.createDataFrame(
        [(model.weighting, model.smoothing, model.tokenizer, ",".join(keys))],
        "weighting string, smoothing string, tokenizer string, keys string",
    )
    write_table(settings, f"{path}/settings", "parquet", overwrite=overwrite)


def load_model(spark: SparkSession, path: str, fmt: str = "parquet") -> NaiveBayesModel:
    """Read a model stored by ``save_model``; TSV count files are parsed and validated.

    Without a settings table (count files written elsewhere), the defaults apply: document
    weighting, plus-one smoothing, line terms.
    """
    weighting, smoothing, tokenizer, keys = "document", "plus_one", "lines", ()
    if path_exists(spark, f"{path}/settings"):
        row = spark.read.parquet(f"{path}/settings").first()
        weighting, smoothing, tokenizer = row.weighting, row.smoothing, row.tokenizer
        keys = tuple(k for k in (row["keys"] or "").split(",") if k)
    if fmt == "parquet":
        classes = spark.read.parquet(f"{path}/class_counts")
        terms = spark.read.parquet(f"{path}/term_counts")
    else:
        if keys:
            raise ValueError("keyed models are stored as parquet")
        lines = read_tsv_lines(spark, f"{path}/{CLASS_FILE}").select(
            F.lit("model").alias("model"), F.lit(CLASS_FILE).alias("file"), "line_no", "line"
        ).unionByName(
            read_tsv_lines(spark, f"{path}/{TERM_FILE}").select(
                F.lit("model").alias("model"), F.lit(TERM_FILE).alias("file"), "line_no", "line"
            )
        )
        parsed = parse_model_lines(lines)
        classes = parsed.class_counts.drop("model")
        terms = parsed.term_counts.drop("model")
    return NaiveBayesModel(classes, terms, weighting, smoothing, tokenizer, keys)


def write_predictions(
    df: DataFrame, path: str, fmt: str = "parquet", file_col: str = "doc_name", overwrite: bool = False
) -> None:
    """Predictions ``(label, file, predicted)`` sorted by label then file."""
    write_table(
        df.select("label", F.col(file_col), "predicted"), path, fmt,
        sort_by=["label", file_col], overwrite=overwrite,
    )


def read_predictions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored predictions (label, file, predicted); TSV lines are parsed and malformed ones skipped."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    lines = read_tsv_lines(spark, path).select(F.lit("stored").alias("run"), "line_no", "line")
    return parse_prediction_lines(lines).predictions.select("label", "doc_name", "predicted")


def write_split(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Train and test sets stored by split and class; the source files are left in place."""
    write_table(df, path, "parquet", partition_by=["split", "label"], overwrite=overwrite)


def write_metrics(df: DataFrame, path: str, fmt: str = "parquet", overwrite: bool = False) -> None:
    """The evaluation rows, as an ordinary table."""
    write_table(df, path, fmt, overwrite=overwrite)
