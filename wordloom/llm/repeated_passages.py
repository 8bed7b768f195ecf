"""Passages that occur again elsewhere, and texts without them.

A passage repeats when a window of its words has the same words as an earlier window, in a document
with a smaller id or further up in the same one. Three steps find them:

- Suspects. Each window has an anchor, the smallest hash of the short word runs in it, and equal windows
  have equal anchors. One anchor stands for several windows in a row, so counting anchors is cheap, and
  only windows whose anchor occurs again are looked at.
- Recurring passages. The hashes of those windows say where each first occurs and which shards of
  documents hold it again. Each task hands on one row for a window, however many texts share it.
- Occurrences. Each shard of documents compiles the passages that recur in it, in the words of their
  first occurrence, to an Aho-Corasick automaton and streams its texts through it once. Matches are of
  words, so a hash collision removes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.arrays import SEPARATORS, mix, sequence_hashes, signed, slices, text_bytes, word_hashes, word_spans
from wordloom.session import materialize

# Words in the runs that anchors are chosen from.
RUN = 8

# Bytes of text in a shard. Its automaton has a few nodes for each word at most.
SHARD_BYTES = 4 << 20

# Bytes of texts with every white space as a space.
SPACED = np.where(SEPARATORS, 0x20, np.arange(256)).astype(np.uint8)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class Texts:
    """The words of some texts and the windows that lie within one text."""

    def __init__(self, texts: pa.Array, window: int):
        self.data, offsets = text_bytes(texts)
        self.starts, self.ends, self.first = word_spans(self.data, offsets)
        self.words = word_hashes(self.data, self.starts, self.ends)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        at = np.arange(max(0, len(self.words) - window + 1))
        self.at = at[self.text[at] == self.text[at + window - 1]] if len(at) else at
        # The hash of each short run of words, and of each window the smallest one in it.
        self.runs, self.width = mix(sequence_hashes(self.words, min(RUN, window))), window - min(RUN, window) + 1
        self.anchors = _sliding(self.runs, self.width, np.minimum) if len(at) else self.runs[:0]

    def anchor_runs(self) -> np.ndarray:
        """Places of all runs that are the anchor of a window around them."""
        if not len(self.at):
            return self.at
        ends = np.zeros(self.width - 1, np.uint64)
        inside = np.zeros(len(self.anchors), np.uint64)
        inside[self.at] = self.anchors[self.at]
        return np.flatnonzero(_sliding(np.concatenate([ends, inside, ends]), self.width, np.maximum) == self.runs)

    def kept_text(self, k: int, kept: np.ndarray) -> bytes:
        """The kept words of one text with a space between each two. ``kept`` is for all words of the text."""
        a, b = self.first[k], self.first[k + 1]
        starts, ends = self.starts[a:b][kept], self.ends[a:b][kept]
        if not len(starts):
            return b""
        # Each kept word goes with the white space right after it, which becomes the space before the next one.
        begin, edges = starts[0], np.zeros(ends[-1] - starts[0] + 2, np.int8)
        edges[starts - begin] += 1
        edges[ends - begin + 1] -= 1
        inside = np.cumsum(edges[:-2], dtype=np.int8).view(bool)
        return SPACED[self.data[begin : ends[-1]][inside]].tobytes()


def _word_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word, the same for the same words only, and how many words each text has."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    bounds, letters = np.r_[0, np.cumsum(ends - starts)], data[~SEPARATORS[data]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64), np.diff(first)


def _groups(words: np.ndarray, size: int) -> np.ndarray:
    """A number for each ``size`` consecutive words, the same for the same words only."""
    groups = words
    for k in range(1, size):
        groups, _ = pd.factorize(groups[:-1] * (int(words.max(initial=0)) + 1) + words[k:])
    return groups


def occurrences(passages: pa.Array | list[str], texts: pa.Array | list[str], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place where a text has ``window`` words in a row that a passage has too.

    Returns the places in the words of all texts together, and the passage and the word in it where the same
    words start. No two passages may share a window. The automaton reads words in groups: a window is a short
    sequence of them, and a text has one such sequence for each place in a group that it can start from. Each
    group is written as three letters from alphabets of their own, so nodes have few children.
    """
    numbers, lengths = _word_numbers(pa.concat_arrays([pa.array(part, pa.large_string()) for part in (passages, texts)]))
    if lengths.sum() < window:
        return (np.zeros(0, np.int64),) * 3
    size = next(k for k in (5, 4, 3, 2, 1) if window % k == 0)
    groups = _groups(numbers, size)
    base = ceil((int(groups.max()) + 1) ** (1 / 3)) + 1
    letters = np.stack([groups // base**2, groups // base % base + base, groups % base + 2 * base], 1).astype("<u4") + 1
    starts = np.cumsum(lengths) - lengths
    counts = np.maximum(lengths[: len(passages)] - window + 1, 0)
    passage = np.repeat(np.arange(len(passages)), counts)
    inner = np.arange(len(passage)) - np.repeat(np.cumsum(counts) - counts, counts)
    if not len(passage):
        return (np.zeros(0, np.int64),) * 3
    keys = letters[(starts[passage] + inner)[:, None] + np.arange(0, window, size)].tobytes().decode("utf-32-le")
    automaton, width = ahocorasick.Automaton(ahocorasick.STORE_INTS), 3 * window // size
    for k in range(len(passage)):
        automaton.add_word(keys[k * width : (k + 1) * width], k)
    automaton.make_automaton()
    begin, places, matches = int(lengths[: len(passages)].sum()), [], []
    for phase in range(size):
        stream = letters[begin + phase :: size].tobytes().decode("utf-32-le")
        found = np.array(list(automaton.iter(stream)), np.int64).reshape(-1, 2)
        places.append((found[:, 0] + 1) // 3 * size - window + phase)
        matches.append(found[:, 1])
    places, matches = np.concatenate(places), np.concatenate(matches)
    # Windows that reach from one text into the next are none.
    ends = np.cumsum(lengths[len(passages) :])
    inside = places + window <= ends[np.searchsorted(ends, places, "right")]
    return places[inside], passage[matches[inside]], inner[matches[inside]]


def without_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed``, ``kept_sha256`` and, where words went, ``kept_text``.

    Words are runs without ASCII white space. A word goes when it lies in a window of ``window`` words whose
    sequence also starts earlier. Windows are judged on the input, not on what is left. ``kept_text`` is null
    where nothing is removed, and the words joined by one space otherwise. Null and short texts are kept.
    Rows that repeat both id and text count as one document and each get its result; of rows that repeat
    only the id, the one with the smaller hash of its text comes first. A null id comes last.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("key"))
    kind = source.schema["id"].dataType.simpleString()

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            own = Texts(rows.column("text"), window)
            at = own.anchor_runs()
            bounds = np.searchsorted(own.text[at], np.arange(len(rows) + 1)).astype(np.int32)
            everything = [b" ".join((text or "").encode().split()) for text in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id"), rows.column("key"), pa.array(np.diff(own.first)), pa.array([hashlib.sha256(x).hexdigest() for x in everything]),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(signed(own.runs[at]))),
                ],
                ["id", "key", "n_words", "sha", "anchors"],
            )

    stored = materialize(source.mapInArrow(anchored, f"id {kind}, key long, n_words long, sha string, anchors array<long>"))
    texts = stored.select("id", "key", F.explode("anchors").alias("anchor"))
    # Stored, so that the join below can split an anchor that very many texts have.
    again = materialize(texts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    # Repeated rows of one document would find themselves; they are one document from here on.
    suspects = texts.join(again, "anchor").groupBy("id", "key").agg(F.collect_set("anchor").alias("anchors"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))
    chosen = suspects.select(F.col("id").alias("_id"), F.col("key").alias("_key"), "anchors")
    suspects = materialize(source.join(chosen, same).dropDuplicates(["id", "key"]).select("id", "key", "text", "anchors"))

    shards = ceil((suspects.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / SHARD_BYTES) + 1
    shard = F.pmod(F.xxhash64("id", "key"), F.lit(shards)).cast("int").alias("shard")

    def recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows that may repeat: the first place of each in a slice, how many there are, and in which shards."""
        for rows in slices(batches, size=16 << 20):
            own = Texts(rows.column("text"), window)
            known = np.unique(rows.column("anchors").flatten().to_numpy())
            at = own.at[np.isin(signed(own.anchors[own.at]), known)]
            hashes = signed(sequence_hashes(own.words, window)[at])
            ids, keys = rows.column("id").to_pandas(), rows.column("key").to_numpy()
            rank = np.empty(len(rows), np.int64)
            rank[np.lexsort((keys, ids.fillna(0), ids.isna()))] = np.arange(len(rows))
            owner = own.text[at]
            by = np.lexsort((at, rank[owner]))
            at, hashes, owner = at[by], hashes[by], owner[by]
            number, distinct = pd.factorize(hashes)
            first = np.flatnonzero(~pd.Series(number).duplicated().to_numpy())
            pairs = np.unique(number * shards + rows.column("shard").to_numpy()[owner])
            bounds = np.searchsorted(pairs, np.arange(len(distinct) + 1) * shards).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(distinct, pa.int64()), rows.column("id").take(pa.array(owner[first])), pa.array(keys[owner[first]]),
                    pa.array((at - own.first[owner])[first].astype(np.int32)), pa.array(np.bincount(number, minlength=len(distinct)).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array((pairs % shards).astype(np.int32))),
                ],
                ["window", "id", "key", "start", "n", "shards"],
            )

    windows = suspects.select("id", "key", "text", "anchors", shard).mapInArrow(
        recurring, f"window long, id {kind}, key long, start int, n int, shards array<int>")
    equal = Window.partitionBy("window")
    ordered = equal.orderBy(F.col("id").asc_nulls_last(), "key", "start")
    places = windows.select(
        *(F.first(c).over(ordered).alias(f"_{c}") for c in ("id", "key", "start")), "shards",
        F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"))
    places = places.where("n > 1").select("_id", "_key", "_start", F.explode("shards").alias("shard"))
    places = places.groupBy("_id", "_key", "shard").agg(F.collect_set("_start").alias("starts"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of the first occurrences, windows that follow each other as one passage."""
        for rows in slices(batches):
            own, row, start, out = Texts(rows.column("text"), window), [], [], []
            for k, starts in enumerate(rows.column("starts")):
                starts = np.sort(starts.values.to_numpy())
                breaks = np.flatnonzero(np.diff(starts) > 1)
                for a, b in zip(starts[np.r_[0, breaks + 1]].tolist(), starts[np.r_[breaks, -1]].tolist()):
                    own_words = int(own.first[k])
                    row.append(k)
                    start.append(a)
                    out.append(own.data[own.starts[own_words + a] : own.ends[own_words + b + window - 1]].tobytes().decode())
            columns = [rows.column(c).take(pa.array(row, pa.int64())) for c in ("shard", "id", "key")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(start, pa.int32()), pa.array(out, pa.string())], ["shard", "id", "key", "start", "passage"])

    first = suspects.select("id", "key", "text").join(places, same).select("shard", "id", "key", "text", "starts")
    first = first.mapInArrow(passages, f"shard int, id {kind}, key long, start int, passage string")

    def cut(texts: pa.Table, known: pa.Table) -> pa.Table:
        """The texts of a shard without the windows that an earlier place has."""
        place, passage, inner = occurrences(*(column.combine_chunks().cast(pa.large_string()) for column in (known["passage"], texts["text"])), window)
        own = Texts(texts["text"].combine_chunks(), window)
        rows = {row: k for k, row in enumerate(zip(texts["id"].to_pylist(), texts["key"].to_pylist()))}
        origin = np.array([rows.get(row, -1) for row in zip(known["id"].to_pylist(), known["key"].to_pylist())], np.int64)
        # A window stays where it occurs first.
        there = origin[passage]
        itself = (there >= 0) & (own.first[there] + known["start"].to_numpy()[passage] + inner == place)
        edges = np.zeros(len(own.words) + 1, np.int64)
        np.add.at(edges, place[~itself], 1)
        np.add.at(edges, place[~itself] + window, -1)
        covered, changed, out = np.cumsum(edges[:-1]) > 0, [], []
        for k, (a, b) in enumerate(zip(own.first[:-1], own.first[1:])):
            if covered[a:b].any():
                text = own.kept_text(k, ~covered[a:b])
                changed.append(k)
                out.append((int(covered[a:b].sum()), hashlib.sha256(text).hexdigest(), text.decode()))
        columns = [pa.array([row[k] for row in out], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
        changed = texts.take(pa.array(changed, pa.int64()))
        return pa.table([changed["id"], changed["key"], *columns], names=["_id", "_key", "n_removed", "new_sha", "kept_text"])

    changed = suspects.select("id", "key", "text", shard).groupBy("shard").cogroup(first.groupBy("shard")).applyInArrow(
        cut, f"_id {kind}, _key long, n_removed long, new_sha string, kept_text string")
    return stored.join(changed, same, "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("new_sha", "sha").alias("kept_sha256"), "kept_text", F.col("key").alias("text_key"))


def repeated_passage_report(spark, tables: str) -> DataFrame:
    """What is left of every text in ``documents`` when passages of 20 words and more stay only where they first occur."""
    return without_repeats(spark.read.parquet(f"{tables}/documents.parquet")).select("doc_id", "n_words", "n_removed", "kept_sha256")
