"""Word-count jobs over the ``text_lines`` table (one row per line of a text file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import words as W
from wordloom.operators.documents import spread
from wordloom.plans.common import output_folder
from wordloom.sources.corpus import read_table
from wordloom.sources.sinks import write_counts


# Reference SQL (DuckDB) stating what the word-count queries return, used by the tests.
_WORDS_OF_LINE = (
    "CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)
WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_WORDS_OF_LINE}) AS word FROM text_lines)
GROUP BY word
"""
FILE_WORD_COUNT_SQL = f"""
SELECT path, word, count(*)::BIGINT AS n
FROM (SELECT path, unnest({_WORDS_OF_LINE}) AS word FROM text_lines)
GROUP BY path, word
"""
FILE_TEXT_STATS_SQL = f"""
SELECT path,
       count(*)::BIGINT AS lines,
       count_if(regexp_full_match(line, ' *'))::BIGINT AS blank_lines,
       sum(len({_WORDS_OF_LINE}))::BIGINT AS words,
       sum(length(line))::BIGINT AS chars,
       sum(strlen(line))::BIGINT AS bytes,
       max(length(line))::BIGINT AS max_line_chars
FROM text_lines
GROUP BY path
"""
TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n
FROM ({WORD_COUNT_SQL}) c
ORDER BY n DESC, word
LIMIT 100
"""


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, "text_lines"))


def word_count_job(
    spark: SparkSession, tables: str, out: str | None = None, overwrite: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Count every space-separated word over all lines and store the counts sorted by word.

    Fails if the output exists unless ``overwrite``; returns the stored (word, n).
    """
    path = f"{output_folder(spark, 'word_count', out)}/counts"
    write_counts(W.word_count(_lines(spark, tables)), path, fmt, overwrite)
    return spark.read.parquet(path) if fmt == "parquet" else W.word_count(_lines(spark, tables))


def file_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts per file: (path, word, n)."""
    return W.file_word_count(_lines(spark, tables))


def file_text_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Line, word, character and byte statistics per file."""
    return W.file_text_stats(_lines(spark, tables))


def normalized_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts insensitive to case, Unicode form, edge punctuation and white space."""
    return W.normalized_word_count(_lines(spark, tables))


def top_words(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The k most frequent words: (rank, word, n)."""
    return W.top_words(W.word_count(_lines(spark, tables)), k)


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct words per file and overall: (path, estimate)."""
    return W.approx_distinct_words(_lines(spark, tables))


def approx_top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Heavy-hitter words with bounded memory: (word, n_est)."""
    return W.approx_top_words(_lines(spark, tables))


def word_pair_associations(spark: SparkSession, tables: str) -> DataFrame:
    """Neighbouring words of all text lines, and how much more often than by chance they meet."""
    return W.word_pairs(_lines(spark, tables))
