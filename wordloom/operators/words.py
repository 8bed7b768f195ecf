"""Word counting over text lines.

``line_words`` applies the word-count splitting rules (see ``wordloom.functions.space_words``); every
count here is an aggregate that combines partially on each task before it shuffles, so a word or a
file holding a large share of the rows costs one row per task in the exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.text import space_words
from wordloom.session import materialize


def line_words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: (keep columns, word)."""
    return lines.select(*keep, F.explode(space_words(line_col)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every distinct word (byte-exact): (word, n)."""
    return line_words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def file_word_count(lines: DataFrame, path_col: str = "path", line_col: str = "line") -> DataFrame:
    """Occurrences of every word in every file: (path, word, n)."""
    return (
        line_words(lines, line_col, (path_col,))
        .groupBy(path_col, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def file_text_stats(lines: DataFrame, path_col: str = "path", line_col: str = "line") -> DataFrame:
    """Per file: lines, blank lines, words, code points, UTF-8 bytes and the longest line."""
    line = F.col(line_col)
    return lines.groupBy(path_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.rtrim(line) == "").alias("blank_lines"),
        F.sum(F.size(space_words(line))).cast("bigint").alias("words"),
        F.sum(F.char_length(line)).cast("bigint").alias("chars"),
        F.sum(F.octet_length(line)).cast("bigint").alias("bytes"),
        F.max(F.char_length(line)).cast("bigint").alias("max_line_chars"),
    )


def _nfc(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC")


def nfc(text: F.Column) -> F.Column:
    """Unicode NFC form of each string (composed accents), as an Arrow-batched pandas UDF."""
    return F.pandas_udf(_nfc, "string")(text)


# Any character with the Unicode White_Space property, and any Unicode punctuation (categories P*).
_WHITE_SPACE = r"[\p{IsWhite_Space}]+"
_EDGE_PUNCTUATION = r"^\p{P}+|\p{P}+$"


def normalized_word_count(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Word counts where case, Unicode form, surrounding punctuation and spacing do not matter: (keep columns, word, n).

    Lines are put in NFC form, split at runs of white space, stripped of leading and trailing
    punctuation and lower-cased; empty pieces are dropped. Inner punctuation (x-ray, it's) stays.
    Only the NFC step runs in Python. White space never composes with a letter, so that step comes after
    counting: Python gets each spelling once and never whole texts.
    """
    pieces = lines.select(*keep, F.explode(F.split(line_col, _WHITE_SPACE, -1)).alias("piece"))
    counted = pieces.groupBy(*keep, "piece").agg(F.count(F.lit(1)).alias("n"))
    word = F.lower(F.regexp_replace(nfc(F.col("piece")), _EDGE_PUNCTUATION, ""))
    return counted.select(*keep, word.alias("word"), "n").where(F.col("word") != "").groupBy(*keep, "word").agg(F.sum("n").alias("n"))


def normalized_words(texts: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """The words of ``normalized_word_count`` in their order, one row per text: (keep columns, words)."""
    pieces = F.split(nfc(F.col(text_col)), _WHITE_SPACE, -1)
    cleaned = F.transform(pieces, lambda w: F.lower(F.regexp_replace(w, _EDGE_PUNCTUATION, "")))
    words = F.filter(cleaned, lambda w: w != "")
    # Through explode the array is made once, however often it is used after.
    return texts.select(*keep, F.explode(F.array(words)).alias("words")).where("words is not null")


def word_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Counts and lift of all pairs of neighbouring words of a line.

    Returns (left_word, right_word, n, left_n, right_n, lift): ``left_n`` and ``right_n`` count the pairs
    that start or end with the same word, and a lift above 1 means that the two words meet more often
    than by chance. Words are normalized as in ``normalized_word_count``.
    """
    others = F.greatest(F.size("words") - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice("words", 1, others).alias("left_word"), F.slice("words", 2, others).alias("right_word"))
    pairs = normalized_words(lines, line_col).select(F.inline(neighbours))
    counts = materialize(pairs.groupBy("left_word", "right_word").agg(F.count(F.lit(1)).alias("n")))
    # All other figures follow from the distinct pairs: each adds its count to both of its words.
    sides = [F.struct(F.lit(side).alias("side"), F.col(f"{side}_word").alias("word"), "n") for side in ("left", "right")]
    totals = counts.select(F.inline(F.array(*sides))).groupBy("side", "word").agg(F.sum("n").alias("total"))
    total = lambda side: totals.where(F.col("side") == side).select(F.col("word").alias(f"{side}_word"), F.col("total").alias(f"{side}_n"))
    all_pairs = counts.agg(F.sum("n")).first()[0] or 0
    return counts.join(total("left"), "left_word").join(total("right"), "right_word").select(
        "left_word", "right_word", "n", "left_n", "right_n",
        (F.col("n").cast("double") * all_pairs / (F.col("left_n").cast("double") * F.col("right_n"))).alias("lift"))


def weekly_trends(texts: DataFrame, text_col: str, time_col: str) -> DataFrame:
    """How often each word occurs from week to week: (week, word, n, share, previous_n, growth).

    ``week`` is a Monday. A week that has any words lists those of its own and of the seven days before;
    ``growth`` compares a word's share of all words with its share then, and is null for new words.
    """
    day = F.to_date(time_col)
    dated = texts.select(F.date_sub(day, F.weekday(day)).alias("week"), F.col(text_col).alias("text"))
    counts = normalized_word_count(dated, "text", ("week",))

    def with_previous(rows: DataFrame, *keys: str) -> DataFrame:
        """Each row's count for its own week and, as the previous one, for the next."""
        none = F.lit(0).cast("long")
        own = F.struct("week", *keys, "n", none.alias("previous_n"))
        following = F.struct(F.date_add("week", 7).alias("week"), *keys, none.alias("n"), F.col("n").alias("previous_n"))
        return rows.select(F.inline(F.array(own, following))).groupBy("week", *keys).agg(F.sum("n").alias("n"), F.sum("previous_n").alias("previous_n"))

    counts = materialize(counts)
    weeks = with_previous(counts.groupBy("week").agg(F.sum("n").alias("n"))).where("n > 0").select("week", F.col("n").alias("_all"), F.col("previous_n").alias("_all_before"))
    share = F.col("n") / F.col("_all")
    # One row a week, however many texts there are.
    return with_previous(counts, "word").join(F.broadcast(weeks), "week").select(
        "week", "word", "n", share.alias("share"), "previous_n",
        F.try_divide(share, F.try_divide(F.col("previous_n"), F.col("_all_before"))).alias("growth"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words, ties by word in code point order: (rank, word, n).

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a merge of k rows per task.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word")).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def approx_distinct_words(
    lines: DataFrame, path_col: str = "path", line_col: str = "line", lg_k: int = 14
) -> DataFrame:
    """Estimated distinct words per file, plus one row with a null path for the whole table.

    Each file gets an HLL sketch (relative error about 1.04 / sqrt(2^lg_k)); the whole-table
    estimate is the union of the file sketches, so the words are scanned once.
    """
    words = line_words(lines, line_col, (path_col,))
    per_file = words.groupBy(path_col).agg(F.hll_sketch_agg("word", lg_k).alias("sketch"))
    whole = per_file.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("string").alias(path_col), "sketch"
    )
    return per_file.unionByName(whole).select(
        path_col, F.hll_sketch_estimate("sketch").cast("bigint").alias("estimate")
    )


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition's words with at most k counters.

    Every word whose count in the partition exceeds (partition size) / (k + 1) keeps a counter, and
    each counter undercounts by at most that much. One extra row (null word) carries the partition's
    word total.
    """
    counters: dict[str, int] = {}
    total = 0
    for batch in batches:
        words = batch["word"]
        total += len(words)
        for word, c in words.value_counts(dropna=False).items():
            counters[word] = counters.get(word, 0) + int(c)
        if len(counters) > k:
            cut = sorted(counters.values(), reverse=True)[k]
            counters = {w: c - cut for w, c in counters.items() if c > cut}
    out = pd.DataFrame({"word": list(counters.keys()), "c": list(counters.values())})
    out = pd.concat([out, pd.DataFrame({"word": [None], "c": [total]})], ignore_index=True)
    yield out.astype({"c": "int64"})


def approx_top_words(
    lines: DataFrame, phi: float = 0.001, eps: float = 0.0001, line_col: str = "line"
) -> DataFrame:
    """Heavy-hitter words (count above phi * W) found with bounded memory: (word, n_est).

    Pass one keeps a Misra-Gries summary of k = 1/eps counters per partition and sums them; a word
    above phi * W keeps a summed counter above (phi - 1/(k+1)) * W, and at most 1/(phi - 1/(k+1))
    words can, so the candidate list has a proven bound and is broadcast. Pass two counts the
    candidates exactly, so n_est is the exact count.
    """
    k = int(round(1.0 / eps))
    words = line_words(lines, line_col)
    summaries = words.mapInPandas(lambda it: _misra_gries(it, k), "word string, c long")
    merged = summaries.groupBy("word").agg(F.sum("c").alias("c"))
    total = merged.where(F.col("word").isNull()).select(F.col("c").alias("W"))
    w = total.select("W").scalar()
    floor = F.lit(phi - 1.0 / (k + 1)) * w
    candidates = merged.where(F.col("word").isNotNull() & (F.col("c") > floor)).select("word")
    exact = (
        words.join(F.broadcast(candidates), "word", "left_semi")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_est"))
    )
    return exact.where(F.col("n_est") >= F.lit(phi) * w)
