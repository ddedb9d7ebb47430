"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned over all vectors in whole numbers, so a result does not
depend on the order of rows or on partitioning.  The nearest entry is found by slicing
and intersecting bit masks: in every dimension the entries are sorted, and a mask for each
place in that order holds the entries before it.  The distance to one entry nearby
is a radius that the nearest entry cannot exceed; it selects a range of entries in each
dimension as the difference of two masks.  The entries in all ranges are the
candidates, and only their distances are computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcraft.session import materialize, ship_package

SCALE = 4096
MAX_ENTRIES = 64  # one bit each in a mask


class SlicedEntries:
    """The entries of one codebook, ready for nearest-entry search."""

    def __init__(self, entries: np.ndarray):
        if len(entries) > MAX_ENTRIES:
            raise ValueError(f"a codebook holds at most {MAX_ENTRIES} entries")
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable").T             # dimension, place
        self.sorted = np.take_along_axis(entries, self.order.T, axis=0).T
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.before = np.concatenate([np.zeros((len(bits), 1), np.uint64),
                                      np.bitwise_or.accumulate(bits, axis=1)], axis=1)

    def distance(self, parts: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        apart = parts - self.entries[entry]
        return np.einsum("ij,ij->i", apart, apart)

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        """A mask for each row that holds its nearest entry and all entries as near."""
        place = np.searchsorted(self.sorted[0], parts[:, 0]).clip(max=len(self.entries) - 1)
        reach = np.ceil(np.sqrt(self.distance(parts, self.order[0][place]))).astype(np.int64) + 1
        mask = np.full(len(parts), ~np.uint64(0))
        for values, before, x in zip(self.sorted, self.before, parts.T, strict=True):
            mask &= (before[np.searchsorted(values, x + reach, "right")]
                     ^ before[np.searchsorted(values, x - reach, "left")])
        return mask

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest entry; the lower number wins a tie."""
        mask = self.candidates(parts)
        best, least = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(mask >> np.uint64(entry) & np.uint64(1))
            found = self.distance(parts[rows], entry)
            nearer = found < least[rows]
            best[rows[nearer]], least[rows[nearer]] = entry, found[nearer]
        return best, least


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is not null and holds finite numbers only."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & finite)


def _whole(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors as whole numbers: row, part, position."""
    flat = np.floor(np.asarray(column.flatten(), np.float64) * SCALE).astype(np.int64)
    return flat.reshape(len(column), parts, -1) if len(column) else flat.reshape(0, parts, 0)


def _assign(batches: Iterator[pa.RecordBatch], books: np.ndarray, column: str) -> Iterator[tuple]:
    """Each batch with its vectors, and the number and distance of every part's nearest entry."""
    sliced = [SlicedEntries(b) for b in books]
    for batch in batches:
        if batch.num_rows:
            whole = _whole(batch.column(column), len(books))
            found = [s.nearest(whole[:, p]) for p, s in enumerate(sliced)]
            yield batch, whole, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _sums(books: np.ndarray, column: str) -> Callable:
    """Per task: how many parts each entry has and their sum."""
    parts, entries, width = books.shape

    def run(batches):
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for _, whole, nearest, _ in _assign(batches, books, column):
            slot = (nearest + np.arange(parts) * entries).ravel()
            count += np.bincount(slot, minlength=len(count))
            np.add.at(total, slot, whole.reshape(-1, width))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                                         ["slot", "n", "total"])

    return run


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, key: str = "vec_id",
                    column: str = "embedding") -> np.ndarray:
    """Codebooks (part, entry, position) of usable vectors, which must share one length, a multiple of ``parts``.

    They start as the vectors with the smallest keys; fewer vectors than ``entries`` make
    smaller codebooks.  Each round moves every entry to the mean of its parts,
    rounded down; an entry without parts stays.  All vectors count in every round,
    and only the sums of each entry come to the driver.
    """
    ship_package(vectors.sparkSession)
    first = vectors.select(key, column).orderBy(F.col(key).asc_nulls_last(), column).limit(entries).collect()
    books = _whole(pa.array([r[column] for r in first], pa.list_(pa.float64())), parts).transpose(1, 0, 2).copy()
    if not first:
        return books
    width = books.shape[2]
    for _ in range(rounds):
        sums = vectors.select(column).mapInArrow(_sums(books, column), "slot bigint, n bigint, total array<bigint>")
        for r in sums.groupBy("slot").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)]).collect():
            books[divmod(r[0], books.shape[1])] = np.array(r[2:]) // r[1]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, keep: list[str], column: str = "embedding") -> DataFrame:
    """The ``keep`` columns with ``entries``, the entry number of each part, and ``error``, the squared distance to them."""
    ship_package(vectors.sparkSession)
    kept = vectors.select(*keep).schema
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "entries array<int>", "error bigint"])

    def run(batches):
        for batch, _, nearest, distance in _assign(batches, books, column):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(nearest.tolist(), pa.list_(pa.int32())), pa.array(distance.sum(axis=1))],
                [*keep, "entries", "error"])

    return vectors.select(*dict.fromkeys([*keep, column])).mapInArrow(run, fields)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' numbers by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_vectors(vectors: DataFrame) -> DataFrame:
    """Code and error of every usable vector, the error of all vectors with its label, and a digest of the codebooks.

    Null labels count as one label.  Unusable vectors have no row; repeated rows each have one."""
    usable = usable_vectors(vectors.select("vec_id", "embedding", "label"))
    books = learn_codebooks(usable)
    coded = materialize(encode_vectors(usable, books, ["vec_id", "label"]))
    of_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    hexed = F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0")))
    return (coded.join(of_label, F.col("label").eqNullSafe(F.col("same_label")))
            .select("vec_id", F.array_join(hexed, "").alias("code"), "error", "label_error",
                    F.lit(digest(books)).alias("codebooks_sha256")))
