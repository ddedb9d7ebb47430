"""Toxicity scores from a subsequence string kernel.

Two strings are alike when they share many three-character subsequences;
characters may lie between the three, at a discount, so an insult still matches
with characters inserted or left out.  The kernel is approximated by its
values against a few landmark strings (Nystroem).  A support vector machine is
trained on labelled sentences whose offending word is not marked: it learns from
the word it finds most telling in each.  Letters written apart are also read as one
word, and very long words in short overlapping windows, so insults don't hide there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .annotate import WORD_PIECE_BYTES, annotate, words_of
from .language import word_bytes
from .sampling import fold, sample_by_key

WINDOW, STRIDE = 10, 3                                          # very long words are compared in windows of so many bytes
OPENING = 63                                                    # stands before the first character
STEPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]        # places of the second and third character
WEIGHTS = np.array([0.6 ** (last - 2) for _, last in STEPS], np.float32)
# Letters, then the bytes of other scripts, which keep nearly all of their letters apart; 0 is a gap.
CODES = np.array([b - 96 if 97 <= b <= 122 else 27 + b % 36 if b > 127 else 0 for b in range(256)], np.int32)
KEYS = 1 << 18                                                  # three codes of six bits


def subsequences(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the subsequences in words of one length (one per row), 0 where there is none, and their weights."""
    padded = np.zeros((len(words), words.shape[1] + 5), np.int32)
    padded[:, 0] = OPENING
    padded[:, 1:-4] = CODES[words]
    n = words.shape[1]
    found = []
    for second, third in STEPS:
        a, b, c = padded[:, :n], padded[:, second:n + second], padded[:, third:n + third]
        found.append(np.where((a > 0) & (b > 0) & (c > 0), a << 12 | b << 6 | c, 0))
    return np.concatenate(found, axis=1), np.repeat(WEIGHTS, n)


def units_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """As ``words_of``, with three or more single letters in a row as a further word of the text."""
    words, index, offsets = words_of(texts)
    single = np.asarray(pc.and_(pc.equal(pc.utf8_length(words), 1), pc.utf8_is_alpha(words)), dtype=bool)[index]
    first = np.zeros(len(index) + 1, bool)
    first[offsets] = True
    after = np.append(False, single[:-1]) & ~first[:-1]              # the word before belongs to the same run
    starts = np.flatnonzero(single & ~after)
    stops = np.flatnonzero(single & ~(np.append(single[1:], False) & ~first[1:])) + 1
    starts, stops = starts[stops - starts > 2], stops[stops - starts > 2]
    if not len(starts):
        return words, index, offsets
    spelled = pa.array(["".join(words.take(pa.array(index[a:b])).to_pylist()) for a, b in zip(starts, stops, strict=True)],
                       words.type).dictionary_encode()
    numbers = len(words) + np.asarray(spelled.indices, dtype=np.int64)
    return (pa.concat_arrays([words, spelled.dictionary]), np.insert(index, starts, numbers),
            offsets + np.searchsorted(starts, offsets))


def by_length(words: pa.Array, rows: int = 2048):
    """Pieces of the words in blocks of one length: their subsequences, weights and word numbers."""
    codes, first, size, owner = word_bytes(words, WINDOW, STRIDE)
    for n in np.unique(size):
        same = np.flatnonzero(size == n)
        for some in np.array_split(same, len(same) // rows + 1):
            yield *subsequences(codes[first[some, None] + np.arange(n)]), owner[some]


@dataclass
class Machine:
    """``row`` finds a subsequence among ``shared``, which holds each landmark's normalised weight of it."""

    row: np.ndarray
    shared: np.ndarray
    support: np.ndarray
    bias: float
    document: np.ndarray

    @classmethod
    def over(cls, landmarks: pa.Array) -> Machine:
        table = np.zeros((KEYS, len(landmarks)), np.float32)
        for found, weights, owner in by_length(landmarks):
            for keys, i in zip(found, owner, strict=True):
                np.add.at(table[:, i], keys, weights)
        table[0] = 0
        table /= np.maximum(1e-6, np.sqrt((table ** 2).sum(axis=0)))
        used = np.flatnonzero(table.any(axis=1))
        row = np.zeros(KEYS, np.int32)
        row[used] = np.arange(1, len(used) + 1)
        return cls(row, np.concatenate([np.zeros_like(table[:1]), table[used]]), np.zeros(len(landmarks)), -1.0, np.zeros(3))

    def kernel(self, found: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Squared normalised kernel of each word with each landmark."""
        values = np.zeros((len(found), self.shared.shape[1]), np.float32)
        part = np.empty_like(values)
        at = self.row[found.T]
        for weight in np.unique(weights):
            weighted = self.shared * weight
            for rows in at[weights == weight]:
                values += np.take(weighted, rows, axis=0, out=part, mode="clip")
        return values ** 2 / np.maximum(np.float32(1e-6), (found > 0).astype(np.float32) @ weights ** 2)[:, None]

    def margins(self, words: pa.Array) -> np.ndarray:
        """Signed distance of each word from the boundary, its worst piece's if it is long."""
        margin, support = np.full(len(words), self.bias), self.support.astype(np.float32)
        for found, weights, owner in by_length(words):
            np.maximum.at(margin, owner, self.kernel(found, weights) @ support + self.bias)
        return margin

    def score(self, worst: np.ndarray) -> np.ndarray:
        """Probability that a text is toxic, given its two worst margins."""
        return 1 / (1 + np.exp(-np.clip(np.c_[worst, np.ones(len(worst))] @ self.document, -30, 30)))


def two_worst(margin: np.ndarray, index: np.ndarray, offsets: np.ndarray, bias: float) -> np.ndarray:
    """The two highest margins among the words of each text; ``bias`` stands for a missing word."""
    worst = np.full((len(offsets) - 1, 2), bias)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if b - a > 1:
            worst[i] = np.partition(margin[index[a:b]], b - a - 2)[-2:]
        elif b > a:
            worst[i, 1] = max(bias, margin[index[a]])
    return worst


def _fit(x: np.ndarray, sign: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last column of x is constant."""
    w = np.zeros(x.shape[1])
    for _ in range(20):
        inside = sign * (x @ w) < 1
        xi, wi = x[inside], weight[inside]
        new = np.linalg.solve((xi * wi[:, None]).T @ xi + ridge * np.eye(len(w)), (xi * wi[:, None]).T @ sign[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _top(score: np.ndarray, text: np.ndarray, index: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the ``n`` highest-scoring distinct words of each text, and their texts."""
    order = np.lexsort((-score[index], text))
    rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
    return index[order[rank < n]], text[order[rank < n]]


def altered(words: list[str], chance: np.random.Generator) -> pa.Array:
    """Each word with a letter or hyphen put in at a random place, as writers do to get past filters."""
    places = chance.integers(1, np.maximum(2, [len(w) for w in words]))
    letters = chance.choice([*"abcdefghijklmnopqrstuvwxyz-----"], len(words))
    return pa.array([w[:p] + c + w[p:] for w, p, c in zip(words, places, letters, strict=True)], pa.string())


def train(texts: list[str], toxic: list[int], landmarks: int = 96, rounds: int = 4, seed: int = 3) -> Machine:
    """Fit on labelled sentences or longer texts; ``toxic`` is 1 where a text holds an insult somewhere.

    Without both labels the machine calls every text clean."""
    words, index, offsets = units_of(pa.array(texts, pa.string()))
    label = np.array(toxic, dtype=np.int64)
    if not len(index) or label.min() == label.max():
        machine = Machine.over(pa.array(["none"]))
        machine.document = np.array([0.0, 0.0, -5.0])
        return machine
    pairs = np.unique(np.repeat(np.arange(len(texts)), np.diff(offsets)) * len(words) + index)
    text, index = np.divmod(pairs, len(words))
    chance = np.random.default_rng(seed)
    # How much more often each subsequence occurs in toxic texts: the first guess at telling words.
    seen = [np.bincount(index[label[text] == k], minlength=len(words)) for k in (0, 1)]
    counts = np.zeros((2, KEYS))
    for found, _, owner in by_length(words):
        for k in (0, 1):
            counts[k] += np.bincount(found.ravel(), np.repeat(seen[k][owner], found.shape[1]), KEYS)
    rate = (counts + 2) / (counts.sum(axis=1, keepdims=True) + 2)
    telling = np.log(rate[1] / rate[0])
    telling[0] = 0
    score = np.full(len(words), -9.0)
    for found, weights, owner in by_length(words):
        np.maximum.at(score, owner, (telling[found] * weights).sum(axis=1) / (6 + (found > 0).astype(np.float32) @ weights))
    # Words in so many toxic texts, and in no clean one, that chance can't explain it stay examples throughout.
    enough = np.log(0.1 / len(words)) / np.log((label == 1).mean())
    toxic_texts, clean_texts = (np.bincount(index[label[text] == k], minlength=len(words)) for k in (1, 0))
    known = np.flatnonzero((toxic_texts > enough) & (clean_texts == 0))
    for turn in range(rounds):
        bad, _ = _top(score, text[label[text] == 1], index[label[text] == 1], 2)
        bad = np.union1d(bad, known)
        clean_text, clean_index = text[label[text] == 0], index[label[text] == 0]
        good = np.unique(np.concatenate([_top(score, clean_text, clean_index, 4)[0], chance.choice(clean_index, 4000)]))
        bad = bad[~np.isin(bad, good)] if turn else bad
        if not len(bad):
            break
        if turn < 3:  # landmarks follow the telling words of the first rounds
            chosen = np.concatenate([known[np.argsort(-toxic_texts[known], kind="stable")][:landmarks // 3],
                                     chance.permutation(bad)[:landmarks // 3],
                                     chance.permutation(good)[:landmarks // 3]])
            machine = Machine.over(words.take(pa.array(np.unique(chosen))))
            gram = np.zeros((machine.shared.shape[1],) * 2)
            for found, weights, owner in by_length(words.take(pa.array(np.unique(chosen)))):
                gram[owner] = machine.kernel(found, weights)
            values, vectors = np.linalg.eigh((gram + gram.T) / 2)
            whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
        variants = altered(words.take(pa.array(bad)).to_pylist(), chance)
        used = pa.concat_arrays([words.take(pa.array(np.concatenate([bad, good]))), variants])
        features = np.zeros((len(used), len(gram)))
        for found, weights, owner in by_length(used):
            features[owner] = np.maximum(features[owner], machine.kernel(found, weights))
        sign = np.repeat([1.0, -1.0, 1.0], [len(bad), len(good), len(bad)])
        weight = np.where(sign > 0, 0.25 / len(bad), 0.5 / len(good)) * len(used)
        fitted = _fit(np.c_[features @ whiten, np.ones(len(used))], sign, weight, ridge=1.0)
        machine.support, machine.bias = whiten @ fitted[:-1], float(fitted[-1])
        score = machine.margins(words)
    _, index, offsets = units_of(pa.array(texts, pa.string()))
    worst = two_worst(score, index, offsets, machine.bias)
    worst = np.c_[worst, np.ones(len(worst))]
    for _ in range(25):  # logistic calibration over the texts
        machine.document += np.linalg.solve(
            (worst * (p := machine.score(worst[:, :2]))[:, None] * (1 - p)[:, None]).T @ worst + 0.05 * np.eye(3),
            worst.T @ (label - p) - 0.05 * machine.document)
    return machine


def _scorer(machine: Machine):
    def score(texts: pa.Array) -> list:
        words, index, offsets = units_of(texts)
        value = machine.score(two_worst(machine.margins(words), index, offsets, machine.bias))
        return [value, (value >= 0.5).astype(np.int32)]

    return score


def score_toxicity(docs: DataFrame, machine: Machine, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for each whole text.

    A null or empty text gets the score of a text without a telling word."""
    return annotate(docs, partial(_scorer, machine), "score double, predicted int", keep, text, WORD_PIECE_BYTES)


def train_on(docs: DataFrame, labels: DataFrame, rows: int = 800) -> Machine:
    """Fit on at most ``rows`` toxic and twice as many clean labelled documents."""
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = sample_by_key(known.where("toxic = 1"), rows).union(sample_by_key(known.where("toxic = 0"), 2 * rows))
    sample = (docs.select("doc_id", "text").where("text IS NOT NULL")
              .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toPandas())
    return train(sample.text.tolist(), sample.toxic.tolist())


def held_out_fold():
    """The fifth of the documents whose labels are never learned from."""
    return F.coalesce(fold("doc_id", 5) == 0, F.lit(False))


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document by a machine fitted on four of five folds; ``held_out`` marks the fifth."""
    machine = train_on(docs, labels.where(~held_out_fold()))
    return (score_toxicity(docs, machine, keep=["doc_id"])
            .select("doc_id", held_out_fold().alias("held_out"), "score", "predicted"))
