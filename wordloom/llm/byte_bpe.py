"""Byte-level BPE over whole columns of text.

Texts are split into pieces without a regular expression. Each character gets a class, and each class
is a function on the states of a small automaton that knows where pieces begin. Composing functions
is associative, so the state before every character of a slice comes from a blocked prefix scan over
arrays. The distinct pieces are then merged pair by pair, together, and remembered for later slices.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordloom.llm.arrays import slices, text_bytes

SLICE_BYTES = 4 << 20

# Pieces remembered by a task; the memory starts anew beyond that, which costs time but no result.
CACHED_PIECES = 400_000

# Longer pieces are merged one by one with a heap, whose time doesn't grow with the square of the length.
SHORT_PIECE = 48

# Character classes, and what the automaton reads: the first three, then an apostrophe that opens a
# one- or two-letter ending, a space before a non-space, other white space before one, other white space.
LETTER, NUMBER, OTHER, SHORT_ENDING, LONG_ENDING, SPACE, LONE_WHITE, WHITE = range(8)

# States: what the last character belongs to. FRESH: whatever comes next begins a piece.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_WHITE, TWO_LEFT, ONE_LEFT = range(8)


def _step(state: int, read: int) -> tuple[int, bool]:
    """The next state, and whether the character begins a piece."""
    if state in (TWO_LEFT, ONE_LEFT):
        return (ONE_LEFT if state == TWO_LEFT else FRESH), False
    if read in (LETTER, NUMBER):
        inside = IN_LETTERS if read == LETTER else IN_NUMBERS
        return inside, state not in (inside, AFTER_SPACE)
    if read in (OTHER, SHORT_ENDING, LONG_ENDING):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return {OTHER: IN_OTHERS, SHORT_ENDING: ONE_LEFT, LONG_ENDING: TWO_LEFT}[read], True
    if read == WHITE:
        return IN_WHITE, state != IN_WHITE
    return (AFTER_SPACE if read == SPACE else FRESH), True


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(product of two functions, value of a function at a state, whether a character begins a piece).

    Functions 0 to 7 are those of the classes, 8 to 15 the same at the start of a text, 16 the identity;
    the others arise by composing them.
    """
    steps = [[_step(s, c) for s in range(8)] for c in range(8)]
    functions = [tuple(x for x, _ in row) for row in steps] + [(row[FRESH][0],) * 8 for row in steps] + [tuple(range(8))]
    number = {}
    for k, f in enumerate(functions):
        number.setdefault(f, k)
    done = 0
    while done < len(functions):
        for other in functions[:17]:
            product = tuple(other[x] for x in functions[done])
            if product not in number:
                number[product] = len(functions)
                functions.append(product)
        done += 1
    values = np.array(functions, np.uint8)
    products = np.array([[number[tuple(g[x] for x in f)] for g in functions] for f in functions], np.uint16)
    begins = np.array([[b for _, b in row] for row in steps] + [[True] * 8] * 8)
    return products, values, begins


def _states_before(functions: np.ndarray, width: int = 256) -> np.ndarray:
    """The state before each element, when its function and those before it are applied in order."""
    products, values, _ = _automaton()
    m, rows = len(products), -(-len(functions) // width)
    if len(functions) <= width:
        states, state = np.empty(len(functions), np.uint8), FRESH
        for k, f in enumerate(functions.tolist()):
            states[k] = state
            state = values[f, state]
        return states
    blocks = np.full(rows * width, 16, np.uint16)
    blocks[: len(functions)] = functions
    blocks = np.ascontiguousarray(blocks.reshape(rows, width).T)
    before, total, flat = np.empty_like(blocks), np.full(rows, 16, np.uint16), products.ravel()
    for k in range(width):
        before[k] = total
        total = flat[total.astype(np.intp) * m + blocks[k]]
    first = _states_before(total, width)
    return values.ravel()[before.astype(np.intp) * 8 + first].T.ravel()[: len(functions)]


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point; white space is WHITE."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    # Unicode's White_Space characters.
    table[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = WHITE
    return table


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of the texts begin."""
    if not len(data):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    read = _classes()[points]
    bounds = np.searchsorted(at, offsets)
    firsts = np.unique(bounds[bounds < len(at)])

    def ahead(values: np.ndarray, by: int, end) -> np.ndarray:
        """The value ``by`` characters on in the same text."""
        moved = np.full(len(values), end, values.dtype)
        moved[:-by] = values[by:]
        for back in range(1, by + 1):
            last = bounds[bounds >= back] - back
            moved[last] = end
        return moved

    white = read == WHITE
    alone = white & ~ahead(white, 1, True)
    read[alone] = np.where(points[alone] == 0x20, SPACE, LONE_WHITE)
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        one, two = ahead(points, 1, 0)[quotes], ahead(points, 2, 0)[quotes]
        read[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_ENDING
        for a, b in ("re", "ve", "ll"):
            read[quotes[(one == ord(a)) & (two == ord(b))]] = LONG_ENDING
    read[firsts] += 8
    return at[_automaton()[2][read, _states_before(read)]]


class PairTable:
    """Places of (left id, right id) pairs, looked up for whole arrays by open addressing."""

    BITS = 21

    def __init__(self, keys: np.ndarray):
        self.keys = np.r_[keys, -1]
        self.slots = np.full(1 << self.BITS, len(keys), np.int32)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.slots[slot] == len(keys)
            self.slots[slot[free]] = left[free]
            out = self.slots[slot] != left
            left, slot = left[out], slot[out] + 1 & (1 << self.BITS) - 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or the number of keys where there is none."""
        slot = self._slot(keys)
        found = self.slots[slot]
        left = np.flatnonzero((self.keys[found] != keys) & (found < len(self.keys) - 1))
        while len(left):
            slot[left] = slot[left] + 1 & (1 << self.BITS) - 1
            found[left] = self.slots[slot[left]]
            left = left[(self.keys[found[left]] != keys[left]) & (found[left] < len(self.keys) - 1)]
        return found


# Rank of a pair that doesn't merge.
NEVER = np.iinfo(np.int64).max


@dataclass
class Vocabulary:
    """Bytes of each id, ids of single bytes, and what pairs of ids merge to and in which order."""

    tokens: list[bytes]
    single: np.ndarray
    pairs: PairTable
    order: np.ndarray
    merged: np.ndarray
    by_pair: dict[int, tuple[int, int]]

    @classmethod
    def build(cls, tokens: list[bytes], single: list[int], pairs: list[tuple[int, int, int, int]]) -> Vocabulary:
        """``pairs``: left id, right id, place in the order, merged id."""
        table = np.array(pairs, np.int64).reshape(-1, 4)
        keys = table[:, 0] << 32 | table[:, 1]
        by_pair = dict(zip(keys.tolist(), map(tuple, table[:, 2:].tolist())))
        return cls(tokens, np.array(single), PairTable(keys), np.r_[table[:, 2], NEVER], table[:, 3], by_pair)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the number of each piece's ids."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids, piece = self.single[np.frombuffer(b"".join(pieces), np.uint8)], np.repeat(np.arange(len(pieces)), sizes)
        long = np.flatnonzero(sizes > SHORT_PIECE)
        live = sizes[piece] <= SHORT_PIECE
        done_ids, done_pieces = [], []
        for k in long.tolist():
            done_ids.append(own := np.array(self._merge_long(pieces[k]), np.int64))
            done_pieces.append(np.full(len(own), k))
        ids, piece = ids[live], piece[live]
        while len(ids):
            place = np.full(len(ids), len(self.merged), np.int32)
            together = np.flatnonzero(piece[:-1] == piece[1:])
            place[together] = self.pairs.find(ids[together] << 32 | ids[together + 1])
            rank = self.order[place]
            firsts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            lengths = np.diff(np.r_[firsts, len(ids)])
            best = np.repeat(np.minimum.reduceat(rank, firsts), lengths)
            open_ = best < NEVER
            done_ids.append(ids[~open_])
            done_pieces.append(piece[~open_])
            at = np.flatnonzero(open_ & (rank == best))
            if not len(at):
                break
            at = at[np.r_[True, piece[at[1:]] != piece[at[:-1]]]]
            ids[at] = self.merged[place[at]]
            open_[at + 1] = False
            ids, piece = ids[open_], piece[open_]
        ids, piece = np.concatenate([*done_ids, ids[:0]]), np.concatenate([*done_pieces, piece[:0]])
        by = np.argsort(piece, kind="stable")
        return ids[by], np.bincount(piece, minlength=len(pieces))

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one long piece with a heap of its pairs."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(t[0], k, ids[k], ids[k + 1], t[1]) for k in range(len(ids) - 1) if (t := self.by_pair.get(ids[k] << 32 | ids[k + 1]))]
        heapify(heap)
        while heap:
            _, k, left, right, merged = heappop(heap)
            j = after[k]
            if ids[k] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[k], ids[j], after[k] = merged, -1, after[j]
            if after[k] < len(ids):
                before[after[k]] = k
            for a in (before[k], k):
                b = after[a] if a >= 0 else len(ids)
                if b < len(ids) and (t := self.by_pair.get(ids[a] << 32 | ids[b])):
                    heappush(heap, (t[0], a, ids[a], ids[b], t[1]))
        return [x for x in ids if x >= 0]


@functools.cache
def read_ranks(path: str, size: int | None = None) -> Vocabulary:
    """A rank file: any two neighbours whose bytes together are a token merge, the lowest rank first.

    With ``size``, only the ids below it. Each merges from earlier ones, so they are a vocabulary too.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines) if size is None or int(b) < size}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    pairs = [
        (ranks[token[:k]], ranks[token[k:]], rank, rank)
        for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
    ]
    return Vocabulary.build(tokens, [ranks[bytes([b])] for b in range(256)], pairs)


@functools.cache
def read_tokenizer_json(path: str) -> Vocabulary:
    """A byte-level BPE model in the JSON form of the tokenizers library: pairs merge in the order listed."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Printable characters stand for their own byte, those from U+0100 on for the others in turn.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
    vocab = model["vocab"]
    tokens = [b""] * (max(vocab.values()) + 1)
    for token, k in vocab.items():
        tokens[k] = bytes(byte.get(c, 0x3F) for c in token)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    single = [vocab[c] for c in sorted(byte, key=byte.get)]
    return Vocabulary.build(tokens, single, [(vocab[a], vocab[b], k, vocab[a + b]) for k, (a, b) in enumerate(merges)])


class Encoder:
    """Encodes slices of texts and remembers the pieces it has merged."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.bytes_of = pa.array(vocabulary.tokens, pa.large_binary())
        self.lengths = np.fromiter(map(len, vocabulary.tokens), np.int64)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the index of each text's first id (with the end last)."""
        data, offsets = text_bytes(texts)
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.r_[starts, len(data)]), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > CACHED_PIECES:
            self._forget()
        new = [p for p in distinct if p not in self.known]
        if new:
            ids, sizes = self.vocabulary.merge(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        slot = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        first, sizes = self.starts[slot], self.starts[slot + 1] - self.starts[slot]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.r_[0, ends][np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """The bytes of all ids in a row, and the offset of each id's first byte (with the end last)."""
        taken = self.bytes_of.take(pa.array(ids))
        offsets = np.frombuffer(taken.buffers()[1], np.int64)[: len(ids) + 1]
        return memoryview(taken.buffers()[2] or b""), offsets


def decimal_text(ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """Ids in decimal, each followed by a comma, and the offset of each."""
    digits = _decimals(int(ids.max()) + 1 if len(ids) else 1).take(pa.array(ids))
    return memoryview(digits.buffers()[2] or b""), np.frombuffer(digits.buffers()[1], np.int64)[: len(ids) + 1]


@functools.lru_cache(maxsize=1)
def _decimal_table(n: int) -> pa.Array:
    return pa.array([b"%d," % k for k in range(n)], pa.large_binary())


def _decimals(n: int) -> pa.Array:
    return _decimal_table(1 << max(16, (n - 1).bit_length()))


def encode_documents(docs: DataFrame, ranks: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode its ids again: ``n_tokens`` and digests of the ids and of the bytes.

    ``ids_sha256`` is that of the decimal ids joined by commas. Null texts are empty ones and have no
    ids; ids and repeated rows are passed through; other columns are ignored. ``ranks`` is the path of
    a rank file that every executor can read.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(ranks))
        for rows in slices(batches, size=SLICE_BYTES):
            ids, bounds = encoder.encode(rows.column("text"))
            decimals, at = decimal_text(ids)
            decoded, byte_at = encoder.decode(ids)
            spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id"), pa.array(np.diff(bounds)),
                    pa.array([hashlib.sha256(decimals[at[a] : max(at[b] - 1, at[a])]).hexdigest() for a, b in spans]),
                    pa.array([hashlib.sha256(decoded[byte_at[a] : byte_at[b]]).hexdigest() for a, b in spans]),
                ],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    source = docs.selectExpr(f"`{id_col}` as id", f"`{text}` as text")
    kind = source.schema["id"].dataType.simpleString()
    out = source.mapInArrow(digests, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("id", id_col)


def encoded_documents(spark, tables: str) -> DataFrame:
    """Every text of the ``documents`` table encoded with the multilingual byte-level vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), ranks)
