"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads a text in overlapping windows of words. Each word enters with what its characters
look like and with how strongly it went along with the label in the training rows. Attention pools a
window's states to one logit, and the highest logit of all windows is that of the text, so one bad
passage counts in a long text as in a short one. Everything is trained in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.arrays import LOWER, slices, text_bytes, word_hashes, word_spans

# The most labelled rows that the network learns from, drawn by a hash of their id.
TRAINING_ROWS = 6_000

WINDOW, STRIDE = 32, 24
STATES, LETTER_FEATURES = 8, 8

# Letters, digits and all bytes of other scripts make words here.
NO_WORD = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """The words of some texts: the hash and input features of the distinct ones, and the texts as indexes."""

    index: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    letters: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array) -> Words:
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, NO_WORD)
        index, hashes = pd.factorize(word_hashes(data, starts, ends))
        # Each distinct word once: the mean of short fixed random vectors, one for each pair of adjacent bytes.
        one = np.zeros(len(hashes), np.int64)
        one[index] = np.arange(len(index))
        sizes = ends[one] - starts[one]
        at = np.repeat(starts[one] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        pairs = data[at].astype(np.int64) << 8
        pairs[:-1] |= data[at[1:]]
        begins = np.cumsum(sizes) - sizes
        pairs[(begins[1:] - 1)] &= 0xFF00
        vectors = np.random.default_rng(0).standard_normal((1 << 16, LETTER_FEATURES)).astype(np.float32) / 16
        letters = np.add.reduceat(vectors[pairs], begins) / sizes[:, None] if len(hashes) else np.zeros((0, LETTER_FEATURES), np.float32)
        return cls(index, first, hashes, letters.astype(np.float32))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word indexes of all windows (one behind the last for none), and the text of each window."""
        lengths = np.diff(self.first)
        counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
        text = np.repeat(np.arange(len(lengths)), counts)
        number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = (self.first[text] + number * STRIDE)[:, None] + np.arange(WINDOW)
        inside = at < self.first[text + 1][:, None]
        index = np.r_[self.index, len(self.hashes)]
        return np.where(inside, index[np.where(inside, at, -1)], len(self.hashes)), text


def evidence(words: Words, toxic: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that go along with the label more than by chance, sorted, and how strongly.

    A word counts once for each different word that follows it in the labelled or in the other texts,
    so copies of one text count as one. Among so many words some stand out by chance; only those whose
    likelihood ratio is beyond what the best of them would reach are returned. Their strength is how
    much larger the label's share is with the word than without, from 0 to 3 (never without the label).
    ``texts`` says which texts take part.
    """
    size = len(words.hashes) + 1
    text = np.repeat(np.arange(len(toxic)), np.diff(words.first))
    follows = np.r_[words.index[1:], 0].astype(np.int64)
    follows[words.first[1:][np.diff(words.first) > 0] - 1] = size - 1
    pairs = np.unique(((words.index.astype(np.int64) * size + follows) * 2 + (toxic[text] > 0))[texts[text]])
    word = pairs // (2 * size)
    n, t = np.bincount(word, minlength=size - 1).astype(float), np.bincount(word, pairs % 2, minlength=size - 1)
    if not 0 < t.sum() < n.sum():
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    share = t.sum() / n.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(t > 0, t * np.log(t / n / share), 0) + np.where(n > t, (n - t) * np.log((n - t) / n / (1 - share)), 0)
    found = np.flatnonzero((t > n * share) & (ratio > np.log((n > 0).sum())))
    found = found[np.argsort(words.hashes[found])]
    return words.hashes[found], (3 * np.log(t[found] / n[found] / share) / -np.log(share)).astype(np.float32)


def _inputs(words: Words, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of features for each distinct word, and a row of zeros for no word."""
    known, strength = table
    out = np.zeros((len(words.hashes) + 1, LETTER_FEATURES + 2), np.float32)
    out[:-1, 0], out[:-1, 2:] = 1, words.letters
    if len(known):
        at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
        out[:-1, 1] = np.where(known[at] == words.hashes, strength[at], 0)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Two gated recurrent passes over windows, attention pooling and one logit."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
        size, h = LETTER_FEATURES + 2, STATES
        self.weights = {
            "forth_in": draw(size, 3 * h), "forth": draw(h, 3 * h), "back_in": draw(size, 3 * h), "back": draw(h, 3 * h),
            "attend": draw(2 * h), "out": draw(2 * h), "bias": np.array([-1], np.float32),
        }

    def _pass(self, steps: np.ndarray, u: np.ndarray, kept: list | None) -> np.ndarray:
        """States after each step. ``steps``: [time, window, 3 x states], the inputs' part of update, reset and new."""
        h, n = np.zeros((steps.shape[1], STATES), np.float32), STATES
        out = np.empty((*steps.shape[:2], n), np.float32)
        for t, step in enumerate(steps):
            own = h @ u
            gates = _sigmoid(step[:, : 2 * n] + own[:, : 2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(step[:, 2 * n :] + reset * own[:, 2 * n :])
            if kept is not None:
                kept.append((h, own, update, reset, new))
            h = out[t] = new + update * (h - new)
        return out

    def logits(self, features: np.ndarray, windows: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """One logit for each window. Words come as indexes, so inputs are weighted once for each distinct word."""
        w, sides = self.weights, []
        for name, order in (("forth", slice(None)), ("back", slice(None, None, -1))):
            inside = windows.T[order]
            steps = (features @ w[f"{name}_in"])[inside] if len(features) < inside.size else features[inside] @ w[f"{name}_in"]
            own = None if kept is None else kept.setdefault(name, [])
            sides.append(self._pass(steps, w[name], own)[order])
        states = np.concatenate(sides, axis=2)
        share = states @ w["attend"]
        share = np.exp(share - share.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        if kept is not None:
            kept |= {"states": states, "share": share, "pooled": pooled}
        return pooled @ w["out"] + w["bias"][0]

    def gradients(self, features: np.ndarray, windows: np.ndarray, kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """``error``: how the loss changes with each window's logit."""
        w, n = self.weights, STATES
        states, share, pooled = kept["states"], kept["share"], kept["pooled"]
        to_pooled = error[:, None] * w["out"]
        to_share = np.einsum("tbh,bh->tb", states, to_pooled)
        to_score = share * (to_share - (share * to_share).sum(axis=0))
        to_states = share[..., None] * to_pooled + to_score[..., None] * w["attend"]
        out = {"out": error @ pooled, "bias": np.array([error.sum()]), "attend": np.einsum("tb,tbh->h", to_score, states)}
        for k, (name, order) in enumerate((("forth", slice(None)), ("back", slice(None, None, -1)))):
            into = to_states[order][:, :, k * n : (k + 1) * n]
            inputs = features[windows.T[order]]
            d, out[name], out[f"{name}_in"] = 0, np.zeros_like(w[name]), np.zeros_like(w[f"{name}_in"])
            for t in range(len(into) - 1, -1, -1):
                h, own, update, reset, new = kept[name][t]
                d = d + into[t]
                to_new = d * (1 - update) * (1 - new * new)
                to_gates = np.concatenate([d * (h - new) * update * (1 - update), to_new * own[:, 2 * n :] * reset * (1 - reset)], axis=1)
                to_own = np.concatenate([to_gates, to_new * reset], axis=1)
                out[name] += h.T @ to_own
                out[f"{name}_in"] += inputs[t].T @ np.concatenate([to_gates, to_new], axis=1)
                d = d * update + to_own @ w[name].T
        return out

    def fit(self, features: np.ndarray, windows: np.ndarray, text: np.ndarray, toxic: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.02) -> None:
        """Adam on the texts' log loss, at a falling rate. Only the window with a text's highest logit passes its error back."""
        random = np.random.default_rng(2)
        first = np.searchsorted(text, np.arange(len(toxic) + 1))
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            own = random.choice(len(toxic), min(batch, len(toxic)), replace=False)
            sizes = first[own + 1] - first[own]
            begins = np.cumsum(sizes) - sizes
            chosen = np.repeat(first[own] - begins, sizes) + np.arange(sizes.sum())
            highest = _highest(self.logits(features, windows[chosen]), begins)
            kept: dict = {}
            top = windows[chosen[highest]]
            error = (_sigmoid(self.logits(features, top, kept)) - toxic[own]) / len(own)
            for k, g in self.gradients(features, top, kept, error.astype(np.float32)).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


def _highest(logits: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The place of the highest logit from each beginning to the next."""
    text = np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(logits)]))
    order = np.lexsort((logits, text))
    return order[np.r_[begins[1:], len(logits)] - 1]


@dataclass
class ToxicityModel:
    """A network and the words that speak for the label. Without both kinds of training rows it scores 0."""

    network: Network | None
    table: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
        toxic = toxic.astype(np.float32)
        if not 0 < toxic.sum() < len(toxic):
            return cls(None, (np.zeros(0, np.uint64), np.zeros(0, np.float32)))
        # The network sees each half with the word evidence of the other one, as it will see new texts.
        network, words = Network(), Words.read(texts)
        halves = np.random.default_rng(5).permutation(len(toxic)) % 2
        windows, text = words.windows()
        features = [_inputs(words, evidence(words, toxic, halves != half)) for half in (0, 1)]
        windows = windows + (halves[text] * len(features[0]))[:, None]
        network.fit(np.concatenate(features), windows, text, toxic)
        return cls(network, evidence(words, toxic, halves >= 0))

    def scores(self, texts: pa.Array, at_once: int = 20_000) -> np.ndarray:
        """The probability of the label for each text, over all of its windows."""
        if self.network is None or not len(texts):
            return np.zeros(len(texts))
        words = Words.read(texts)
        windows, text = words.windows()
        features = _inputs(words, self.table)
        logits = np.concatenate([self.network.logits(features, windows[k : k + at_once]) for k in range(0, len(windows), at_once)])
        return _sigmoid(np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(texts)))).astype(float))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the documents of at most ``rows`` labelled ids. Rows with a null id, label or text are left out."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label).cast("int").alias("toxic"))
    source = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    chosen = known.join(source.select("id").distinct(), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(rows)
    sample = source.join(F.broadcast(chosen), "id").where("text is not null").toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    return ToxicityModel.fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``toxicity``, from 0 to 1. Null and empty texts get the score of no words.

    A column of that name in ``docs`` is replaced.
    """
    docs = docs.drop("toxicity")
    shape = docs.withColumn("toxicity", F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.scores(rows.column(text)))], [*rows.schema.names, "toxicity"])

    return docs.mapInArrow(scored, shape)


def held_out(id_col: str = "doc_id"):
    """Whether a row belongs to the fifth that the model never learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark, tables: str) -> DataFrame:
    """Scores of every text in ``documents``, learnt from ``labels`` without the held-out fifth."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = train_toxicity(docs.where(~held_out()), labels.where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
