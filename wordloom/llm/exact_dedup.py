"""Exact duplicates by deterministic block naming.

Every text is cut into fixed-size blocks. The distinct blocks are sorted and numbered, so each block
has one integer name; adjacent names are paired and the distinct pairs numbered in turn, until one
name is left for each text. Two texts end with the same name exactly when they are equal: names stand
for contents, not for hashes that might collide.

Only the distinct blocks themselves cross the network, once, combined per task before. A block's
occurrences find its name by a 128-bit key, and the keys in use are checked to belong to one block
each; if two blocks ever shared one, all keys would be drawn again with another seed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.session import materialize

# Characters in a block. Longer blocks mean fewer rounds of pairing, shorter ones smaller rows.
BLOCK_CHARS = 4096

WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def normalized(text: str = "text") -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def block_key(block: Column, seed: int) -> Column:
    """A 128-bit key of a block, as two longs."""
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(F.lit(~seed), block, F.lit(1)).alias("b"))


def _number(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Give each of the distinct rows an integer: rows are sorted within their partitions and counted."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def name_texts(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS,
    key: Callable[[Column, int], Column] = block_key,
) -> DataFrame:
    """One row per document: its id, ``level`` and ``name``, equal for equal texts only, and ``text_sha256``.

    Texts are compared after ``normalized``. A null text is an empty one. Repeated and null ids are
    kept as rows of their own; an empty table gives an empty result; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), normalized(text).alias("text"))
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(cut)
    seed = 0
    while True:
        distinct = source.select(F.explode(blocks).alias("block")).select(key(F.col("block"), seed).alias("key"), "block").distinct()
        names = materialize(_number(distinct, ["block"]).select("key", "name"))
        if names.groupBy("key").count().where("count > 1").isEmpty():
            break
        seed += 1
    texts = materialize(
        source.select("id", F.sha2("text", 256).alias("text_sha256"), F.transform(blocks, lambda b: key(b, seed)).alias("keys"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    parts = (
        texts.select("row", F.posexplode("keys").alias("pos", "key")).join(names, "key").select("row", "pos", "name")
    )
    parts = materialize(parts)
    level, finished = 0, None
    longest = texts.agg(F.max(F.size("keys"))).first()[0] or 1
    sizes = texts.select("row", F.size("keys").alias("n"))
    while longest > 1:
        # Texts of one part are done; the others' parts are paired, the last of an odd number with nothing.
        pairs = parts.groupBy("row", F.expr("pos div 2").cast("int").alias("pos")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))).alias("right"),
            F.max("pos").alias("last"),
        )
        done = parts.groupBy("row").agg(F.max("pos").alias("last"), F.max("name").alias("name")).where("last = 0")
        done = done.select("row", F.lit(level).alias("level"), "name")
        finished = done if finished is None else finished.unionByName(done)
        open_pairs = materialize(
            pairs.where("pos > 0 or last > 0").select("row", "pos", "left", F.coalesce("right", F.lit(-1)).alias("right"))
        )
        numbered = _number(open_pairs.select("left", "right").distinct(), ["left", "right"])
        parts = materialize(open_pairs.join(numbered, ["left", "right"]).select("row", "pos", "name"))
        longest, level = (longest + 1) // 2, level + 1
    done = parts.select("row", F.lit(level).alias("level"), "name")
    finished = done if finished is None else finished.unionByName(done)
    return texts.select("row", "id", "text_sha256").join(finished, "row").select(F.col("id").alias(id_col), "level", "name", "text_sha256", "row")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document with the copy that stays: ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the smallest id stays; of rows that repeat this id too, one. A null id stays only
    where its group has no other.
    """
    named = materialize(name_texts(docs, id_col, text, **options))
    smallest = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), "row")
    groups = named.groupBy("level", "name").agg(F.min(smallest).alias("first"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        id_col, F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )


def documents_without_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no kept row has: one row of every group of equal texts, all columns.

    Where a table repeats an id, all its rows with the kept id and the kept text are one row.
    """
    kept = exact_duplicates(docs, id_col, text).where("kept").select(
        F.col(id_col).alias("_kept_id"), F.col("text_sha256").alias("_kept_text"))
    same = F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.sha2(normalized(text), 256) == F.col("_kept_text"))
    return docs.join(kept, same, "left_semi")


def exact_duplicate_report(spark, tables: str) -> DataFrame:
    """Exact copies in the whole ``documents`` table: which row of each group of equal texts stays."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
