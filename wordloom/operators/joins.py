"""Joins that are planned by measured sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What every task may get of a table, in bytes as they lie in memory.
BROADCAST_BYTES = 64 << 20


def join_by_size(left: DataFrame, stored: DataFrame, on: Sequence[str] | Column, how: str = "inner", row_bytes: Column | int = 200) -> DataFrame:
    """Join ``left``, however large, with a stored table.

    When the table is measured to fit, every task gets it and ``left`` stays where it is. Otherwise both
    are sorted by the key, which may spill to disk, and adaptive execution splits what one key piles up.
    ``row_bytes`` says how much a row of the table takes, as a number or from its columns.
    """
    size = stored.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return left.join(stored.hint("broadcast" if size <= BROADCAST_BYTES else "merge"), on if isinstance(on, Column) else list(on), how)
