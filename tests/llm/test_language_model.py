"""The attention model on small made-up texts: windows, gradients and the spelling of words."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from wordloom.llm.byte_bpe import read_ranks
from wordloom.llm.language_model import SUBWORDS, WINDOW, AttentionModel, Speller, Tokens, context_windows

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
TEXTS = [None, "", " \n", "one", "Größe 東京 one", " ".join(f"w{k % 13}" for k in range(90)), "x" * 3000]


def drawn_model() -> AttentionModel:
    """A model in double precision whose weights are all at work."""
    random = np.random.default_rng(1)
    model = AttentionModel(1 + random.random(SUBWORDS))
    model.weights = {name: w + 0.1 * random.standard_normal(w.shape) for name, w in model.weights.items()}
    return model


def gradients(model: AttentionModel, texts: list[str | None]) -> dict[str, np.ndarray]:
    sums = {name: np.zeros(w.shape) for name, w in model.weights.items()}
    model.run(Tokens(pa.array(texts), Speller(RANKS)), WINDOW, sums)
    return sums


def test_every_word_is_spelled_completely():
    tokens = Tokens(pa.array(TEXTS), Speller(RANKS))
    pieces = read_ranks(RANKS, SUBWORDS).tokens
    spelled = [b"".join(pieces[k] for k in own) for own in np.split(tokens.ids, tokens.starts[1:])]
    expected = [[*(b" " + w.encode() for w in (text or "").lower().split()), b"\n"] for text in TEXTS]
    assert [spelled[k] for k in tokens.word] == [word for text in expected for word in text]


@pytest.mark.parametrize("stride", [5, 16, WINDOW])
def test_each_token_is_scored_once_after_its_own_text(stride):
    tokens = Tokens(pa.array(TEXTS), Speller(RANKS))
    seen = []
    for before, scored, at in context_windows(tokens.word, tokens.first, stride):
        seen += at.tolist()
        starts = np.isin(at, tokens.first)
        assert (before[scored] == np.where(starts, 0, tokens.word[at - 1])).all()
    assert sorted(seen) == list(range(len(tokens.word)))


def test_gradients_match_differences():
    model, texts = drawn_model(), TEXTS[:6]
    tokens, sums, random = Tokens(pa.array(texts), Speller(RANKS)), gradients(drawn_model(), texts), np.random.default_rng(2)
    for name, weights in model.weights.items():
        way, ends = random.standard_normal(weights.shape), []
        for step in (1e-5, -1e-5):
            model.weights[name] = weights + step * way
            ends.append(model.run(tokens, WINDOW).sum())
        model.weights[name] = weights
        assert (sums[name] * way).sum() == pytest.approx((ends[1] - ends[0]) / 2e-5, rel=1e-4, abs=1e-5)


def test_gradients_do_not_depend_on_how_texts_are_dealt_to_tasks():
    model = drawn_model()
    whole, parts = gradients(model, TEXTS), [gradients(model, [text]) for text in reversed(TEXTS)]
    for name, sums in whole.items():
        np.testing.assert_allclose(sum(p[name] for p in parts), sums, rtol=1e-4, atol=1e-5)
