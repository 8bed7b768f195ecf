"""Plain text sources read line by line, for word counting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import decode_utf8, line_terms
from wordloom.sources.folders import by_depth, decoded_path, exact_path, is_visible, list_files, local_path, read_files

# Larger files are split across tasks.
WHOLE_BYTES = 32 << 20


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the given files or of all files below the given folders: (path, line).

    Line ends are LF, CRLF or CR, as Hadoop's line reader accepts them; the break is not part of the
    line. One byte-order mark at the start of a file is dropped, and invalid bytes become U+FFFD, which
    gives the same text as decoding the whole file. Hidden files and folders are passed over. Small files
    are listed and read by tasks, many at a time; large ones split across tasks, so no file has to fit in memory.
    """
    files = list_files(spark, paths) if paths else None
    if files is None:
        return _scanned_lines(spark, paths)
    lines = read_files(files.where(F.col("length") <= WHOLE_BYTES)).select(
        local_path(F.col("path")).alias("path"), F.explode(line_terms(decode_utf8("content"))).alias("line"))
    large = [exact_path(r.path) for r in files.where(F.col("length") > WHOLE_BYTES).select("path").collect()]
    return lines.unionByName(_scanned_lines(spark, large)) if large else lines


def _scanned_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The lines as Spark's text source reads them, which lists all files in the driver."""
    found = None
    for depth, folders in by_depth(spark, paths).items():
        text = spark.read.option("recursiveFileLookup", "true").text(folders)
        lines = text.select(decoded_path(F.col("_metadata.file_path")).alias("path"), F.make_valid_utf8("value").alias("line"))
        lines = lines.where(is_visible(F.col("path"), depth))
        found = lines if found is None else found.unionByName(lines)
    if found is None:
        raise ValueError("no path is given")
    return found
