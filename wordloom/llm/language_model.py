"""Log probabilities of texts from a causal self-attention model over subword ids and exact word counts.

Every word is spelled in a small byte-level vocabulary, so there is no word that the model can't read. At
each place the model sees up to a window of earlier words, each as the sum of the vectors of its subword
ids, and predicts the last subword of the next word, which tells most about language and grammar. How likely
the word is among those that end so, its count in all training texts says:

    P(word | context) = P(last subword | context) * (c + 1) / (N_l + V_l + 1)

with c the word's count, and N_l and V_l the tokens and distinct words that end with this subword. The
model starts from the frequencies of last subwords, so before it has learnt anything it is the plain word
count. It learns from each training text once: the texts are dealt to a fixed number of steps by hash, and
in every step all tasks add up their gradients at the same weights. How a table is partitioned therefore
changes a score by rounding at most. A bounded table of the most frequent words goes to all tasks; the
occurrences of all other words find their counts in a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.arrays import LOWER, signed, slices, text_bytes, word_hashes, word_spans
from wordloom.llm.byte_bpe import read_ranks
from wordloom.session import materialize

# The most words whose counts every task holds, at 16 bytes each.
COMMON_WORDS = 400_000

# Steps in which the attention model goes through all training texts, and its learning rate in the first.
STEPS, RATE = 64, 0.03

# Distinct words that a task gathers before it hands on their counts, and those whose spelling it remembers.
GATHERED_WORDS, SPELLED_WORDS = 1_000_000, 300_000

# Bytes of text that a task looks at together.
TOGETHER = 2 << 20

# Subword ids in use: ``SIDE`` groups of ``SIDE``. Predicting the group and then the id in it takes two short sums.
SIDE = 32
SUBWORDS = SIDE * SIDE

WINDOW, STRIDE, WIDTH = 32, 16, 16

# Windows that go through the model together.
BATCH = 1024

# Stands for the end of a text among the word hashes. It is spelled as a line feed, which no word holds.
END = np.uint64(0x9E3779B97F4A7C15)


class Speller:
    """Subword ids of words, remembered from one slice of texts to the next."""

    def __init__(self, ranks: str):
        self.vocabulary = read_ranks(ranks, SUBWORDS)
        self._forget()

    def _forget(self) -> None:
        self.known = {int(END): 0}
        self.ids, self.starts = self.vocabulary.single[[ord("\n")]], np.array([0, 1])

    def spell(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and the place of each word's first id."""
        if len(self.known) > SPELLED_WORDS:
            self._forget()
        keys = hashes.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.known]
        if new:
            pieces = [b" " + data[a:b].tobytes() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            ids, sizes = self.vocabulary.merge(pieces)
            self.known.update(zip((keys[k] for k in new), range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        slot = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
        first, sizes = self.starts[slot], self.starts[slot + 1] - self.starts[slot]
        own = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(first - own, sizes) + np.arange(sizes.sum())], own


class Tokens:
    """The words of some texts, each text closed by an end: ``word`` says which of the distinct ones each is.

    The first distinct word is the end. ``ids`` and ``starts`` spell the distinct words, ``last`` has the last
    subword of each.
    """

    def __init__(self, texts: pa.Array, speller: Speller):
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets)
        word, distinct = pd.factorize(np.r_[END, word_hashes(data, starts, ends)])
        at = np.zeros(len(distinct), np.int64)
        at[word[1:]] = np.arange(len(starts))
        self.ids, self.starts = speller.spell(distinct, data, np.r_[starts, 0][at], np.r_[ends, 0][at])
        self.last = self.ids[np.r_[self.starts[1:], len(self.ids)] - 1]
        self.distinct, self.word = distinct, np.insert(word[1:], first[1:], 0)
        self.first = first + np.arange(len(first))


def context_windows(words: np.ndarray, first: np.ndarray, stride: int = STRIDE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of overlapping windows: the word before each place, which places are scored, and their tokens.

    Each token is scored in one window, with at least ``WINDOW - stride`` tokens before it there where the
    text has them.
    """
    lengths = np.diff(first)
    counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // stride))
    text = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    for k in range(0, len(text), BATCH):
        own, later = text[k : k + BATCH], number[k : k + BATCH, None] > 0
        at = (first[own] + number[k : k + BATCH] * stride)[:, None] + np.arange(WINDOW)
        inside = at < first[own + 1][:, None]
        before = np.where(inside & (at > first[own][:, None]), words[np.where(inside, at, 0) - 1], 0)
        scored = inside & (~later | (np.arange(WINDOW) >= WINDOW - stride))
        yield before, scored, at[scored]


def _choose(states: np.ndarray, weights: np.ndarray, prior: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of the chosen columns, and the gradient of their sum's opposite by the logits."""
    logits = states @ weights
    logits += prior
    logits -= logits.max(axis=1, keepdims=True)
    rows = np.arange(len(chosen))
    found = logits[rows, chosen]
    np.exp(logits, out=logits)
    total = logits.sum(axis=1)
    logits /= total[:, None]
    logits[rows, chosen] -= 1
    return found - np.log(total), logits


class AttentionModel:
    """One layer of causal self-attention over words spelled in subword ids.

    ``mass`` is the weight of each last subword in the training texts, above 0.
    """

    def __init__(self, mass: np.ndarray, seed: int = 3):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * 0.15).astype(np.float32)
        self.weights = {
            "token": draw(SUBWORDS, WIDTH), "place": draw(WINDOW, WIDTH), "query": draw(WIDTH, WIDTH), "key": draw(WIDTH, WIDTH),
            "value": draw(WIDTH, WIDTH), "group": np.zeros((WIDTH, SIDE), np.float32), "member": np.zeros((SIDE, WIDTH, SIDE), np.float32),
        }
        mass = mass.reshape(SIDE, SIDE)
        self.group_prior = np.log(mass.sum(axis=1) / mass.sum()).astype(np.float32)
        self.member_prior = np.log(mass / mass.sum(axis=1, keepdims=True)).astype(np.float32)
        self.mask = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)

    def run(self, tokens: Tokens, stride: int = STRIDE, sums: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """Natural logarithms of the probability of every token's last subword. Adds gradients to ``sums``."""
        w, scale = self.weights, np.float32(WIDTH**-0.5)
        vectors = np.add.reduceat(w["token"][tokens.ids], tokens.starts)
        to_vectors = None if sums is None else np.zeros(vectors.shape)
        targets, found = tokens.last[tokens.word], np.zeros(len(tokens.word))
        for before, scored, at in context_windows(tokens.word, tokens.first, stride):
            x = vectors[before] + w["place"]
            q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
            share = q @ k.transpose(0, 2, 1)
            share *= scale
            share += self.mask
            share -= share.max(axis=2, keepdims=True)
            np.exp(share, out=share)
            share /= share.sum(axis=2, keepdims=True)
            states = (x + share @ v)[scored]
            group, member = np.divmod(targets[at], SIDE)
            logs, error = _choose(states, w["group"], self.group_prior, group)
            if sums is not None:
                sums["group"] += states.T @ error
                to_states = error @ w["group"].T
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(SIDE + 1))
            for g in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[g] : cuts[g + 1]]
                more, error = _choose(states[own], w["member"][g], self.member_prior[g], member[own])
                logs[own] += more
                if sums is not None:
                    sums["member"][g] += states[own].T @ error
                    to_states[own] += error @ w["member"][g].T
            found[at] = logs
            if sums is None:
                continue
            to_mixed = np.zeros_like(x)
            to_mixed[scored] = to_states
            to_share = to_mixed @ v.transpose(0, 2, 1)
            to_share -= np.einsum("bij,bij->bi", share, to_share)[..., None]
            to_share *= share
            to_share *= scale
            parts = {"query": to_share @ k, "key": to_share.transpose(0, 2, 1) @ q, "value": share.transpose(0, 2, 1) @ to_mixed}
            for name, part in parts.items():
                sums[name] += x.reshape(-1, WIDTH).T @ part.reshape(-1, WIDTH)
                to_mixed += part @ w[name].T
            sums["place"] += to_mixed.sum(axis=0)
            add_rows(to_vectors, before.ravel(), to_mixed.reshape(-1, WIDTH))
        if sums is not None:
            add_rows(sums["token"], tokens.ids, np.repeat(to_vectors, np.diff(np.r_[tokens.starts, len(tokens.ids)]), axis=0))
        return found


def add_rows(sums: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the row of ``sums`` that ``at`` names, repeated ones too."""
    for k in range(sums.shape[1]):
        sums[:, k] += np.bincount(at, rows[:, k], minlength=len(sums))


def learn_context(texts: DataFrame, mass: np.ndarray, ranks: str) -> AttentionModel:
    """An attention model of all ``texts`` (columns ``step`` and ``text``), learnt in ``STEPS`` steps with Adam."""
    model = AttentionModel(mass)
    shapes = {name: w.shape for name, w in model.weights.items()}
    mean, square = ({name: np.zeros(shape) for name, shape in shapes.items()} for _ in range(2))
    cuts = np.cumsum([w.size for w in model.weights.values()])

    def gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, seen, sums = Speller(ranks), 0, {name: np.zeros(shape) for name, shape in shapes.items()}
        for rows in slices(batches, size=TOGETHER):
            tokens = Tokens(rows.column("text"), speller)
            seen += len(model.run(tokens, WINDOW, sums))
        if seen:
            flat = np.concatenate([*(s.ravel() for s in sums.values()), [seen]])
            yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary())], ["sums"])

    def add(total: np.ndarray | None, more) -> np.ndarray | None:
        more = np.frombuffer(more["sums"]) if hasattr(more, "sums") else more
        return more if total is None else total if more is None else total + more

    taken = 0
    for step in range(STEPS):
        # The tasks' gradients are added up on the executors, in a tree.
        total = texts.where(F.col("step") == step).select("text").mapInArrow(gradients, "sums binary").rdd.treeAggregate(None, add, add)
        if total is None:
            continue
        taken += 1
        for name, part in zip(shapes, np.split(total[:-1], cuts[:-1])):
            gradient = part.reshape(shapes[name]) / total[-1]
            mean[name] += 0.1 * (gradient - mean[name])
            square[name] += 0.02 * (gradient**2 - square[name])
            change = mean[name] / (1 - 0.9**taken) / (np.sqrt(square[name] / (1 - 0.98**taken)) + 1e-8)
            model.weights[name] = (model.weights[name] - RATE * (1 - 0.8 * step / STEPS) * change).astype(np.float32)
    return model


def count_words(texts: DataFrame, ranks: str) -> DataFrame:
    """``word`` (hash), ``last`` (its last subword) and ``n`` of every distinct token of the ``text`` column."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def gathered(parts: list[pd.DataFrame]) -> pd.DataFrame:
            return pd.concat(parts).groupby("word", sort=False).agg({"last": "first", "n": "sum"}).reset_index()

        speller, parts, size = Speller(ranks), [], 0
        for rows in slices(batches, size=TOGETHER):
            tokens = Tokens(rows.column("text"), speller)
            parts.append(pd.DataFrame({"word": signed(tokens.distinct), "last": tokens.last, "n": np.bincount(tokens.word)}))
            size += len(tokens.distinct)
            if size > GATHERED_WORDS:
                parts = [gathered(parts)]
                size = len(parts[0])
                if size > GATHERED_WORDS // 2:
                    yield pa.RecordBatch.from_pandas(parts[0], preserve_index=False)
                    parts, size = [], 0
        if parts:
            yield pa.RecordBatch.from_pandas(gathered(parts), preserve_index=False)

    return texts.mapInArrow(counted, "word long, last long, n long").groupBy("word").agg(F.first("last").alias("last"), F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, ranks: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every text, with the word counts behind them.

    Words are runs without ASCII white space, with A to Z in lower case; the end of a text counts as a
    token, so a null or empty text has one. ``base_score`` is the sum of log10((c + 1) / (N + V + 1)) over
    the tokens, ``score`` that of the model above. Repeated rows and ids stay apart; other columns of
    ``docs`` are ignored. Without training texts every count is 0. ``ranks`` is the path of a byte-level
    rank file that every executor can read. Returns id, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score``, ``score``.
    """
    step = F.pmod(F.xxhash64(F.col(id_col), F.col(text)), F.lit(STEPS)).cast("int")
    # Sorted by step, so that a step reads little more than its own texts.
    texts = materialize(training.select(step.alias("step"), F.col(text).alias("text")).sortWithinPartitions("step"))
    counts = materialize(count_words(texts.select("text"), ranks))
    mass, total, distinct = np.ones(SUBWORDS), 0, 0
    for row in counts.groupBy("last").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        mass[row["last"]] += row["n"] + row["v"]
        total, distinct = total + row["n"], distinct + row["v"]
    model = learn_context(texts, mass, ranks)
    # The smallest count that no more than COMMON_WORDS words reach.
    least, reached = None, 0
    for row in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).limit(COMMON_WORDS).collect():
        reached += row["words"]
        if reached > COMMON_WORDS:
            break
        least = row["n"]
    common = counts.where(F.col("n") >= F.lit(least)).select("word", "n").toArrow()
    words = common["word"].to_numpy()
    order = np.argsort(words)
    words, logs = words[order], np.log10(common["n"].to_numpy()[order] + 1)
    log_mass = np.log10(mass)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text, and one for each of its words that isn't common, with the number of times."""
        speller = Speller(ranks)
        for rows in slices(batches, size=TOGETHER):
            tokens = Tokens(rows.column("text"), speller)
            index, distinct_words = tokens.word, signed(tokens.distinct)
            ratio = model.run(tokens) / np.log(10) - log_mass[tokens.last][index]
            at = np.minimum(np.searchsorted(words, distinct_words), max(0, len(words) - 1))
            is_common = words[at] == distinct_words if len(words) else np.zeros(len(distinct_words), bool)
            log = np.where(is_common, logs[at], 0)[index] if len(words) else np.zeros(len(index))
            sums = lambda x: np.add.reduceat(x, tokens.first[:-1])
            row, found = rows.column("row").to_numpy(), is_common[index]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("row"), rows.column("id"), pa.nulls(len(row), pa.int64()), pa.array(np.diff(tokens.first)),
                    pa.array(sums(found.astype(np.int64))), pa.array(sums(log)), pa.array(sums(ratio)),
                ],
                names,
            )
            rare = np.flatnonzero(~found)
            if len(rare):
                owner = np.repeat(row, np.diff(tokens.first))[rare]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(owner), pa.nulls(len(rare), rows.column("id").type), pa.array(distinct_words[index[rare]]),
                        *[pa.nulls(len(rare), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())],
                    ],
                    names,
                )

    names = ["row", "id", "word", "n_tokens", "n_known", "log_counts", "ratio"]
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    parts = materialize(source.mapInArrow(
        scored, f"row long, id {kind}, word long, n_tokens long, n_known long, log_counts double, ratio double"))
    rare = parts.where("word is not null").select("row", "word").join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    sums = parts.where("word is null").drop("word").join(rare, "row", "left")
    log_counts = F.col("log_counts") + F.coalesce("more_logs", F.lit(0.0))
    return sums.select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (log_counts + F.col("ratio")).alias("score"),
    )


def held_out(id_col: str = "doc_id"):
    """Whether a row belongs to the seventh that nothing is learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def language_model_scores(spark, tables: str) -> DataFrame:
    """The log10 probability of every text in ``documents``, learnt without the held-out seventh."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    scores = score_texts(docs, docs.where(~held_out()), ranks)
    return scores.withColumn("held_out", held_out()).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
