"""Pack token sequences into training windows with little padding.

Documents longer than a window fill whole windows on their own. What is left of each has a length
below the window, and only the histogram of these lengths decides how they combine: the ways in which
up to three lengths fill a window exactly are enumerated, non-negative least squares finds how often
to use each, and the counts are rounded down to what the histogram holds. Documents that no
combination takes are laid end to end and cut at window borders.

The plan has one entry for a combination, however many documents there are. A document finds its
place by its number among those of the same length, so no task ever holds a group of documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.arrays import slices
from wordloom.llm.byte_bpe import SLICE_BYTES, Encoder, read_tokenizer_json
from wordloom.session import materialize

WINDOW = 2048


def combinations(window: int, spread: int = 12) -> np.ndarray:
    """Lengths (shortest first, 0 for none) whose sum is the window: all pairs, and triples whose middle
    length takes ``spread`` values between its bounds."""
    pairs = [(0, a, window - a) for a in range(1, window // 2 + 1)]
    triples = {
        (a, b, window - a - b)
        for a in range(1, window // 3 + 1) for b in np.linspace(a, (window - a) // 2, spread).astype(int).tolist()
    }
    return np.array(pairs + sorted(triples), np.int64).reshape(-1, 3)


def repeats(fills: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: how often each combination is used so that the sums of lengths used
    come closest to the histogram. Multiplicative updates keep every count at 0 or above."""
    size, used = len(histogram), fills > 0
    total = lambda x: np.bincount(fills.ravel(), np.repeat(x, 3), size) * (np.arange(size) > 0)
    gain = lambda y: (y[fills] * used).sum(axis=1)
    wanted, x = gain(histogram.astype(float)), np.ones(len(fills))
    for _ in range(rounds):
        x *= wanted / np.maximum(gain(total(x)), 1e-12)
    return x


@dataclass
class Plan:
    """For each length: up to which number its documents go to which combination, and at which offset."""

    window: int
    limits: list[np.ndarray]
    sequences: list[np.ndarray]
    offsets: list[np.ndarray]
    rest_at: np.ndarray
    rest_sequence: int
    rest_total: int

    @classmethod
    def solve(cls, histogram: np.ndarray, window: int) -> Plan:
        fills, left = combinations(window), histogram.astype(np.int64).copy()
        wanted = np.floor(repeats(fills, histogram)).astype(np.int64)
        slots: list[list[tuple[int, int, int]]] = [[] for _ in range(window)]
        sequence = 0
        # Twice: as often as solved, then as often as what is left allows.
        for limit in (wanted, np.full(len(fills), np.iinfo(np.int64).max)):
            possible = np.where(fills > 0, left[fills], np.iinfo(np.int64).max).min(axis=1)
            for k in np.flatnonzero((possible > 0) & (limit > 0)).tolist():
                lengths = [n for n in fills[k].tolist() if n]
                times = min(int(limit[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
                if times:
                    offset = 0
                    for n in lengths:
                        slots[n].append((times, sequence, offset))
                        left[n] -= times
                        offset += n
                    sequence += times
        taken = [np.array(s, np.int64).reshape(-1, 3) for s in slots]
        rest = left * np.arange(window)
        return cls(
            window, [np.r_[0, np.cumsum(t[:, 0])] for t in taken], [t[:, 1] for t in taken], [t[:, 2] for t in taken],
            np.cumsum(rest) - rest, sequence, int(rest.sum()),
        )

    def place(self, length: int, number: int) -> list[tuple[int, int, int]]:
        """(sequence, offset, length) of the pieces of the ``number``-th document of this length."""
        limits = self.limits[length]
        if number < limits[-1]:
            k = int(np.searchsorted(limits, number, "right")) - 1
            return [(int(self.sequences[length][k] + number - limits[k]), int(self.offsets[length][k]), length)]
        at, pieces = int(self.rest_at[length] + (number - limits[-1]) * length), []
        while length:
            sequence, offset, room = self._rest(at)
            pieces.append((sequence, offset, min(room, length)))
            at, length = at + pieces[-1][2], length - pieces[-1][2]
        return pieces

    def _rest(self, at: int) -> tuple[int, int, int]:
        """Where a token of the remaining documents goes. The last, unfilled window becomes shorter ones
        whose sizes are powers of two, which need no padding."""
        whole, tail = divmod(self.rest_total, self.window)
        sequence, offset = divmod(at, self.window)
        if sequence < whole:
            return self.rest_sequence + sequence, offset, self.window - offset
        sequence = self.rest_sequence + whole
        for bit in range(self.window.bit_length() - 1, -1, -1):
            if tail >> bit & 1:
                if offset < 1 << bit:
                    break
                offset, sequence = offset - (1 << bit), sequence + 1
        return sequence, offset, (1 << bit) - offset


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text: str = "text", window: int = WINDOW, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: where it starts in its document and where it lies in which sequence.

    A document's ids are those of the byte-level BPE model in ``tokenizer`` (a JSON file that every
    executor can read), without special tokens, then ``end_id``; so a null or empty text has one id.
    ``ids_crc32`` is the CRC of the piece's ids as little-endian 32-bit integers. Repeated and null ids
    are documents of their own; an empty table gives no rows. ``window`` must be a power of two.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = Encoder(read_tokenizer_json(tokenizer)), TaskContext.get().partitionId()
        seen, whole = np.zeros(window, np.int64), 0
        for rows in slices(batches, size=SLICE_BYTES):
            ids, bounds = encoder.encode(rows.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            lengths = np.diff(bounds)
            rest, numbers = lengths % window, np.empty(len(lengths), np.int64)
            for k, n in enumerate(rest.tolist()):
                numbers[k] = seen[n]
                seen[n] += 1
            wholes = np.cumsum(lengths // window)
            # Two bytes hold an id of this vocabulary; four are kept where one doesn't fit.
            small = "<u2" if len(encoder.vocabulary.tokens) <= 1 << 16 else "<u4"
            data, width = ids.astype(small), int(small[2])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id"), pa.array(np.full(len(lengths), task)), pa.array(rest), pa.array(numbers),
                    pa.array(whole + wholes - lengths // window), pa.array(lengths),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds * width), pa.py_buffer(data)]).cast(pa.binary()),
                ],
                ["id", "task", "rest", "number", "whole", "tokens", "ids"],
            )
            whole += int(wholes[-1])

    source = docs.selectExpr(f"`{id_col}` as id", f"`{text}` as text")
    kind = source.schema["id"].dataType.simpleString()
    stored = materialize(source.mapInArrow(encoded, f"id {kind}, task long, rest long, number long, whole long, tokens long, ids binary"))
    counts = stored.groupBy("task", "rest").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("rest").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    histogram = np.zeros(window, np.int64)
    for row in starts.groupBy("rest").agg(F.sum("n").alias("n")).where("rest > 0").collect():
        histogram[row["rest"]] = row["n"]
    plan = Plan.solve(histogram, window)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            columns = (batch.column(c) for c in ("id", "task", "rest", "number", "whole", "tokens", "ids"))
            for key, task, rest, number, whole, tokens, ids in zip(*(c.to_pylist() for c in columns)):
                ids = np.frombuffer(ids, "<u2" if len(ids) == 2 * tokens else "<u4").astype("<u4")
                # Sequences of one document are numbered by task, above all those of the plan.
                pieces = [((task + 1 << 40) + whole + k, 0, window) for k in range(tokens // window)]
                start = 0
                for sequence, offset, length in pieces + (plan.place(rest, number) if rest else []):
                    out.append((key, start, length, zlib.crc32(ids[start : start + length]), tokens, sequence, offset))
                    start += length
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [batch.schema.field("id").type] + [pa.int64()] * 6)]
            if out:
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    numbered = stored.join(starts.drop("n"), ["task", "rest"]).withColumn("number", F.col("number") + F.col("before")).drop("before")
    out = numbered.mapInArrow(
        placed, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    return out.withColumnRenamed("id", id_col)


def packed_documents(spark, tables: str) -> DataFrame:
    """The whole ``documents`` table packed into training sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer)
