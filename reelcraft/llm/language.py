"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word byte by byte in both directions and labels every
byte position with language probabilities.  A document's probabilities are
pooled from all its positions.  Words are independent of each other, so each
distinct word of a batch is read once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .annotate import WORD_PIECE_BYTES, annotate, sums_by_text, words_of
from .sampling import fold, sample_by_key

UNDETERMINED = "und"
READ_BYTES = 24     # longer words are read in pieces of so many bytes
POOLED = 40         # positions beyond this number no longer sharpen a document's probabilities


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class ByteNetwork:
    """Weights by name; ``f`` and ``b`` are the forward and backward readers."""

    labels: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, labels: list[str], hidden: int, seed: int) -> ByteNetwork:
        draw = np.random.default_rng(seed).normal
        shapes = {"out": (2 * hidden, len(labels)), "bias": (len(labels),)}
        for d in "fb":
            shapes |= {d + "in": (256, 3 * hidden), d + "gate": (hidden, 2 * hidden), d + "new": (hidden, hidden)}
        return cls(labels, {k: draw(0, 0.3, s).astype(np.float32) for k, s in shapes.items()})

    def read(self, codes: np.ndarray, d: str, trace: list | None = None) -> np.ndarray:
        """Hidden state after each byte; ``codes`` is one word per row, all of one length."""
        w, size = self.weights, len(self.weights[d + "new"])
        state = np.zeros((len(codes), size), np.float32)
        states = np.empty((codes.shape[1], len(codes), size), np.float32)
        steps = range(codes.shape[1]) if d == "f" else range(codes.shape[1] - 1, -1, -1)
        for t in steps:
            x = w[d + "in"][codes[:, t]]
            gates = _sigmoid(x[:, :2 * size] + state @ w[d + "gate"])
            keep, reset = gates[:, :size], gates[:, size:]
            inner = state @ w[d + "new"]
            new = np.tanh(x[:, 2 * size:] + reset * inner)
            if trace is not None:
                trace.append((t, state, keep, reset, inner, new))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def log_probabilities(self, states: np.ndarray) -> np.ndarray:
        score = states @ self.weights["out"] + self.weights["bias"]
        score -= score.max(axis=-1, keepdims=True)
        return score - np.log(np.exp(score).sum(axis=-1, keepdims=True))

    def gradients(self, codes: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy over all positions, by backpropagation through time."""
        w, size = self.weights, len(self.weights["fnew"])
        traces = {"f": [], "b": []}
        states = np.concatenate([self.read(codes, d, traces[d]) for d in "fb"], axis=2)
        wrong = np.exp(self.log_probabilities(states))
        wrong[:, np.arange(len(codes)), label] -= 1
        wrong /= codes.size
        grads = {"out": np.einsum("tbh,tbk->hk", states, wrong), "bias": wrong.sum(axis=(0, 1))}
        back = wrong @ w["out"].T
        for d, part in (("f", slice(0, size)), ("b", slice(size, None))):
            g = {k: np.zeros_like(w[d + k]) for k in ("in", "gate", "new")}
            carried = np.zeros((len(codes), size), np.float32)
            for t, state, keep, reset, inner, new in reversed(traces[d]):
                into = back[t][:, part] + carried
                new_in = into * (1 - keep) * (1 - new ** 2)
                gate_in = np.concatenate([into * (state - new) * keep * (1 - keep),
                                          new_in * inner * reset * (1 - reset)], axis=1)
                g["gate"] += state.T @ gate_in
                g["new"] += state.T @ (new_in * reset)
                np.add.at(g["in"], codes[:, t], np.concatenate([gate_in, new_in], axis=1))
                carried = into * keep + gate_in @ w[d + "gate"].T + (new_in * reset) @ w[d + "new"].T
            grads |= {d + k: v for k, v in g.items()}
        return grads

    def word_evidence(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Summed log probabilities over the positions of each word, and their number."""
        codes, first, size, owner = word_bytes(words)
        total = np.zeros((len(size), len(self.labels)), np.float32)
        for n in np.unique(size):
            same = np.flatnonzero(size == n)
            for some in np.array_split(same, len(same) // 8192 + 1):
                block = codes[first[some, None] + np.arange(n)]
                states = np.concatenate([self.read(block, d) for d in "fb"], axis=2)
                total[some] = self.log_probabilities(states).sum(axis=0)
        evidence = np.zeros((len(words), len(self.labels)))
        np.add.at(evidence, owner, total)
        return evidence, np.bincount(owner, size, len(words))


def word_bytes(words: pa.Array, piece: int = READ_BYTES, step: int = READ_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all words, and the start, length and word number of each piece to read.

    Words over READ_BYTES are read in pieces of ``piece`` bytes that start ``step`` bytes apart."""
    sizes = np.asarray(pc.binary_length(words), dtype=np.int64)
    codes = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8)
    parts = np.where(sizes > READ_BYTES, 1 - (piece - sizes) // step, np.minimum(1, sizes))
    owner = np.repeat(np.arange(len(words)), parts)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    first = (np.cumsum(sizes) - sizes)[owner] + turn * step
    longest = np.where(sizes > READ_BYTES, piece, READ_BYTES)[owner]
    return codes, first, np.minimum(longest, sizes[owner] - turn * step), owner


def train(texts: list[str], labels: list[str], hidden: int = 12, steps: int = 900, batch: int = 512,
          rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled texts; every position of a text carries the text's label."""
    names = sorted(set(labels))
    net = ByteNetwork.start(names, hidden, seed)
    words, index, offsets = words_of(pa.array(texts, pa.string()))
    if not len(index) or len(names) < 2:
        return net
    owner = np.repeat([names.index(x) for x in labels], np.diff(offsets))
    codes, first, size, piece_word = word_bytes(words)
    piece = np.searchsorted(piece_word, index)  # the first piece of every word met
    used = np.unique(np.stack([piece[size[piece] > 0], owner[size[piece] > 0]]), axis=1)
    by_size = {int(n): used[:, size[used[0]] == n] for n in np.unique(size[used[0]])}
    share = np.array([v.shape[1] * n for n, v in by_size.items()], float)
    chance = np.random.default_rng(seed)
    mean, spread = ({k: np.zeros_like(v) for k, v in net.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        n = int(chance.choice([*by_size], p=share / share.sum()))
        some, label = by_size[n][:, chance.integers(0, by_size[n].shape[1], batch)]
        for k, g in net.gradients(codes[first[some, None] + np.arange(n)], label).items():  # Adam
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.01 * (g * g - spread[k])
            net.weights[k] -= (rate * min(1, 2 * (1 - step / (steps + 1))) * mean[k] / (1 - 0.9 ** step)
                               / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return net


def _predictor(net: ByteNetwork):
    names = np.array([*net.labels, UNDETERMINED], dtype=object)

    def predict(texts: pa.Array) -> list:
        none = ~np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
        if not net.labels:
            return [pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))]
        words, index, offsets = words_of(texts)
        evidence, positions = net.word_evidence(words)
        count = np.maximum(1, sums_by_text(positions[index], offsets))
        pooled = sums_by_text(evidence[index], offsets) * (np.minimum(count, POOLED) / count)[:, None]
        share = np.exp(pooled - pooled.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best = np.where(none, len(net.labels), share.argmax(axis=1))
        return [pa.array(names[best], pa.string()), np.where(none, 0.0, share.max(axis=1))]

    return predict


def identify_language(docs: DataFrame, net: ByteNetwork, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` from 0 to 1.

    A null text or one without a letter is ``und`` with score 0."""
    return annotate(docs, partial(_predictor, net), "lang_pred string, score double", keep, text, WORD_PIECE_BYTES)


def train_on(docs: DataFrame, rows: int = 1500) -> ByteNetwork:
    """Fit the network on at most ``rows`` documents with a language label."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sample = sample_by_key(labelled, rows).orderBy("doc_id", "lang", "text").toPandas()
    return train(sample.text.tolist(), sample.lang.tolist())


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Language of every document by a network fitted on two of three folds; ``held_out`` marks the third."""
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    net = train_on(docs.where(~held_out))
    return identify_language(docs, net, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
