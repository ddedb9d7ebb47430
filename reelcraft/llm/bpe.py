"""Byte-level BPE encoding and decoding.

A text is cut into pre-tokens by the vocabulary's split rule.  For each
distinct pre-token a segment tree stands over its adjacent symbol pairs; a leaf
holds the pair's merge rank and position, so the root is the leftmost pair of
lowest rank.  A merge changes three leaves and their paths to the root, and the
work ends when no pair can merge.  Many trees of the same size are updated
together as rows of one array.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .annotate import annotate

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int64).max
MEMO = 400_000     # stretches remembered by a task before it starts afresh
STRETCH = 64       # longer stretches are cut into their pre-tokens
TREE_CELLS = 1 << 18  # cells of the trees updated together


def byte_letters() -> dict[str, int]:
    """The printable letter by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """Token bytes by id, special tokens by text, and merges sorted by (left id, right id)."""

    tokens: list[bytes]
    special: dict[str, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    def __post_init__(self):
        self.byte_ranks = self.rank(self.byte_ids[:, None], self.byte_ids[None, :])

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a byte-level BPE ``tokenizer.json``."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            if token not in special:
                tokens[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        byte_ids = np.zeros(256, dtype=np.int64)
        for letter, b in letters.items():
            byte_ids[b] = vocab[letter]
        return cls(tokens, special, byte_ids, pairs[order], order.astype(np.int64),
                   np.array([vocab[a + b] for a, b in merges], dtype=np.int64))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, NONE where the pair does not merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NONE)


def merge_all(vocab: Vocabulary, text: np.ndarray, lengths: np.ndarray,
              first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge each row of ``text`` (bytes) to the end; returns the symbols and which of them are left.

    ``first`` marks the symbols that open a pre-token; nothing merges across
    them.  The row width must be a power of two."""
    n, width = text.shape
    place = np.arange(width)
    leaves = np.full((n, width), NONE)
    has = (place[1:] < lengths[:, None]) & ~first[:, 1:]
    rank = vocab.byte_ranks[text[:, :-1][has], text[:, 1:][has]]
    leaves[:, :-1][has] = np.where(rank == NONE, NONE, rank * width + np.broadcast_to(place[:-1], has.shape)[has])
    tree = np.full((n, 2 * width), NONE)
    tree[:, width:] = leaves
    level = width
    while level > 1:
        tree[:, level // 2:level] = tree[:, level:2 * level].reshape(n, -1, 2).min(axis=2)
        level //= 2
    tree, sym, first = tree.reshape(-1), vocab.byte_ids[text].reshape(-1), first.reshape(-1)
    left = np.broadcast_to(place < lengths[:, None], (n, width)).copy().reshape(-1)
    after = np.tile(place + 1, n)    # the next symbol's place; the row's length at the end
    before = np.tile(place - 1, n)
    rows = np.arange(n)
    while True:
        root = tree[rows * 2 * width + 1]
        rows, root = rows[root != NONE], root[root != NONE]
        if not len(rows):
            return sym.reshape(n, width), left.reshape(n, width)
        rank, at = np.divmod(root, width)
        row, leaf = rows * width, rows * 2 * width
        gone = after[row + at]
        new = vocab.merged[rank]
        sym[row + at] = new
        left[row + gone] = False
        following = after[row + gone]
        after[row + at] = following
        inner = following < lengths[rows]
        before[(row + following)[inner]] = at[inner]
        inner[inner] = ~first[(row + following)[inner]]
        value = np.full(len(rows), NONE)
        rank = vocab.rank(new[inner], sym[(row + following)[inner]])
        value[inner] = np.where(rank == NONE, NONE, rank * width + at[inner])
        tree[leaf + width + gone] = NONE
        tree[leaf + width + at] = value
        previous = before[row + at]
        inner = (previous >= 0) & ~first[row + at]
        rank = vocab.rank(sym[(row + previous)[inner]], new[inner])
        tree[(leaf + width + previous)[inner]] = np.where(rank == NONE, NONE, rank * width + previous[inner])
        node = np.concatenate([width + at, width + gone, (width + previous)[inner]])
        base = np.concatenate([leaf, leaf, leaf[inner]])
        while node[0] > 1:
            node >>= 1
            tree[base + node] = np.minimum(tree[base + 2 * node], tree[base + 2 * node + 1])


class Encoder:
    """Encodes texts, remembering the ids of stretches met before.

    A text is cut at every single space between two words.  Pre-tokens never
    reach over such a cut, so equal stretches always have equal ids."""

    def __init__(self, vocab: Vocabulary):
        self.vocab, self.split = vocab, regex.compile(SPLIT).findall
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(vocab.special, key=len, reverse=True))) + ")")
        self.wide, self.cut = re.compile(r"\s\s").search, re.compile(r"(?<=\S) (?=\S)").split
        self.forget()

    def forget(self) -> None:
        self.number = {t: i for i, t in enumerate(self.vocab.special)}
        self.ids = np.array([*self.vocab.special.values()], dtype=np.int32)
        self.counts = np.ones(len(self.ids), dtype=np.int64)

    def stretches(self, text: str) -> list[str]:
        if any(s in text for s in self.vocab.special):
            return [t for i, part in enumerate(self.special.split(text)) for t in ([part] if i % 2 else self.cuts(part))]
        return self.cuts(text)

    def cuts(self, text: str) -> list[str]:
        head, *rest = self.cut(text) if self.wide(text) else text.split(" ")
        found = [head, *[" " + t for t in rest]]
        if len(max(found, key=len)) <= STRETCH:
            return found
        return [s for t in found for s in ([t] if len(t) <= STRETCH else self.split(t))]

    def learn(self, fresh: list[str]) -> None:
        """Encode stretches not met before."""
        stored = pa.array(fresh, pa.string())
        bounds = np.asarray(pa.Array.from_buffers(pa.int32(), len(fresh) + 1, [None, stored.buffers()[1]]), dtype=np.int64)
        flat = np.frombuffer(stored.buffers()[2] or b"", np.uint8)[:bounds[-1]]
        opens = np.zeros(len(flat) + 1, bool)
        opens[bounds] = True
        inner = []
        for t, at in zip(fresh, bounds.tolist(), strict=False):
            if not t.removeprefix(" ").isalpha():
                for part in self.split(t):
                    inner.append(at)
                    at += len(part) if part.isascii() else len(part.encode())
        opens[inner] = True
        start, size = bounds[:-1], np.diff(bounds)
        width = 1 << np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64)
        counts, found, order = np.empty(len(fresh), np.int64), [], []
        for w in np.unique(width):
            same = np.flatnonzero(width == w)
            for some in np.array_split(same, -(-len(same) * int(w) // TREE_CELLS)):
                cells = np.minimum(start[some, None] + np.arange(w), max(0, len(flat) - 1))
                symbols, left = merge_all(self.vocab, flat[cells] if len(flat) else np.zeros(cells.shape, np.uint8),
                                          size[some], opens[cells])
                found.append(symbols[left].astype(np.int32))
                counts[some] = left.sum(axis=1)
                order.append(some)
        order = np.concatenate(order)
        self.number.update(zip([fresh[i] for i in order], range(len(self.counts), len(self.counts) + len(order)),
                               strict=True))
        self.ids = np.concatenate([self.ids, *found])
        self.counts = np.concatenate([self.counts, counts[order]])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and each text's offsets in them."""
        if len(self.number) > MEMO:
            self.forget()
        cut = [self.stretches(t) for t in texts]
        if fresh := [*set().union(*cut).difference(self.number)]:
            self.learn(fresh)
        ends = np.cumsum([0, *map(len, cut)])
        number = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut)), np.int64, ends[-1])
        counts = self.counts[number]
        total = np.concatenate([[0], np.cumsum(counts)])
        start = (np.cumsum(self.counts) - self.counts)[number]
        ids = self.ids[np.repeat(start - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[ends]


def encode_documents(docs: DataFrame, tokenizer_path: str, keep: list[str] | None = None,
                     text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text.

    A null or empty text has no ids.  Special tokens written out in a text
    become their own ids.  The vocabulary is read once on the driver and sent
    to the tasks; its size is fixed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(tokenizer_path))
    return annotate(docs, partial(_encoding, shared), "token_ids array<int>", keep, text, piece_bytes=2 << 20)


def _encoding(shared):
    encoder = Encoder(shared.value)

    def encode(texts: pa.Array) -> list:
        ids, offsets = encoder.encode([t or "" for t in texts.to_pylist()])
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))]

    return encode


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with its ``token_ids`` turned back into ``decoded`` text.

    Null ids decode to an empty text; bytes that are not UTF-8 become
    replacement characters."""
    names = [c for c in encoded.columns if c.lower() != "decoded"]
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.read(tokenizer_path).tokens)
    schema = encoded.select(*[f"`{c}`" for c in names]).schema.add("decoded", "string")

    def run(batches):
        token = np.array(shared.value, dtype=object)
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            ids = batch.column("token_ids")
            flat, ends = np.asarray(ids.values), np.asarray(ids.offsets)
            texts = [b"".join(token[flat[a:b]].tolist()).decode("utf-8", "replace")
                     for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + [pa.array(texts, pa.string())],
                                             [*names, "decoded"])

    return encoded.mapInArrow(run, schema)


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document the number of its tokens, a digest of the ids and one of the text decoded from them.

    Equal digests across two builds mean equal token streams."""
    both = decode_documents(encode_documents(docs, tokenizer_path, keep=["doc_id"]), tokenizer_path)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
