"""Pack documents into shards of near-equal size, equal texts together.

Groups of equal texts are indivisible.  Groups of one size are interchangeable, so
best-fit-decreasing packing needs only the number of groups of each size; Spark
then deals the groups of a size to the shards that take them.  The smallest shard
capacity that suffices is found by bisection.
"""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.session import materialize

STRETCHES = 1024  # rows numbered together are spread over so many windows


class Bins:
    """Bins in a balanced search tree (a treap) ordered by remaining capacity."""

    def __init__(self, seed: int = 1):
        self.root, self.draw = None, random.Random(seed).random

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b

    def _split(self, node, key):
        """Nodes below ``key`` and the rest."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        below, node[2] = self._split(node[2], key)
        return below, node

    def add(self, remaining: int, number: int) -> None:
        below, rest = self._split(self.root, (remaining, number))
        self.root = self._merge(self._merge(below, [(remaining, number), self.draw(), None, None]), rest)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least remaining capacity of at least ``size``."""
        below, rest = self._split(self.root, (size, -1))
        node = rest
        while node is not None and node[2] is not None:
            node = node[2]
        if node is not None:
            _, rest = self._split(rest, (node[0][0], node[0][1] + 1))
        self.root = self._merge(below, rest)
        return node and node[0]


def best_fit_decreasing(counts: dict[int, int], capacity: int, most: int | None = None) -> dict[int, list[tuple[int, int]]] | None:
    """The bins that take the items of each size, and how many each; ``counts`` has the number of items by size.

    A new bin opens only when no open one can take an item; None if more than
    ``most`` would open.  The tightest bin stays the tightest for further items
    of the same size, so it takes as many as fit at once."""
    bins, placed, opened = Bins(), {}, 0
    for size in sorted(counts, reverse=True):
        left, placed[size] = counts[size], []
        while left:
            remaining, number = bins.take_tightest(size) or (capacity, opened)
            opened += number == opened
            if most is not None and opened > most:
                return None
            taken = min(left, remaining // size)
            placed[size].append((number, taken))
            bins.add(remaining - taken * size, number)
            left -= taken
    return placed


def pack(counts: dict[int, int], shards: int) -> dict[int, list[tuple[int, int]]]:
    """Best-fit-decreasing packing at the smallest capacity found for which ``shards`` bins are enough.

    An item above the mean of the shards still free gets one to itself, so that
    the others stay even."""
    left, alone, total = dict(counts), [], sum(size * n for size, n in counts.items())
    while left and shards > 1 and (largest := max(left)) * shards > total:
        shards, total = shards - 1, total - largest
        alone.append((largest, (shards, 1)))
        left[largest] -= 1
        if not left[largest]:
            del left[largest]
    low, reach = max(-(-total // shards), 1), 0
    while (placed := best_fit_decreasing(left, low + reach, shards)) is None:
        reach = 2 * reach + 1
    enough, short = low + reach, low + reach // 2
    while enough - short > 1:
        middle = (enough + short) // 2
        trial = best_fit_decreasing(left, middle, shards)
        placed, enough, short = (placed, enough, middle) if trial is None else (trial, middle, short)
    for size, taken in alone:
        placed.setdefault(size, []).append(taken)
    return placed


def numbered(rows: DataFrame, key: str, order: list[str], number: str, plan: DataFrame | None = None) -> DataFrame:
    """``rows`` with a gapless ``number`` from 0 within each ``key``; a frequent key is numbered in many windows side by side.

    ``plan`` may hold further columns for every key."""
    rows = rows.withColumn("stretch", F.pmod(F.xxhash64(*order), F.lit(STRETCHES)))
    before = Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy(key, "stretch").count()
             .select(key, "stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy(key, "stretch").orderBy(*order)
    return (rows.withColumn("turn", F.row_number().over(within) - 1)
            .join(first if plan is None else first.join(plan, key), [key, "stretch"])
            .withColumn(number, (F.col("first") + F.col("turn")).cast("bigint")).drop("stretch", "first", "turn"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every row's ``doc_id``, ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``shard`` and ``slot`` within the shard.

    Equal texts go to one shard, and so do all null ones.  The driver gets one
    row for each distinct group size; n of them need at least n * n / 2 bytes of
    text, so they are few in any corpus.  Slots are gapless from 0, in no
    particular order.
    """
    rows = materialize(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), F.coalesce(F.md5("text"), F.lit("")).alias("group")))
    groups = materialize(rows.groupBy("group").agg(F.sum("size").alias("bytes")))
    placed = pack({r.bytes: r.n for r in groups.groupBy("bytes").agg(F.count("*").alias("n")).collect()}, shards)
    plan = docs.sparkSession.createDataFrame(
        [(size, [b for b, _ in taken], [*accumulate(n for _, n in taken)]) for size, taken in placed.items()],
        "bytes bigint, bins array<int>, ends array<bigint>")
    homes = numbered(groups, "bytes", ["group"], "place", plan).select(
        "group", F.get("bins", F.size(F.filter("ends", lambda end: end <= F.col("place")))).alias("shard"))
    return numbered(rows.join(homes, "group").drop("group"), "shard", ["doc_id", "text_crc32"], "slot")


def balanced_shards(docs: DataFrame) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return shard_documents(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
