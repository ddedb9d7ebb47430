"""SimHash near-duplicates: fingerprints, their links within a few bits, and groups.

With one segment more than the allowed number of differing bits, two close
fingerprints agree in two segments, or agree in one and differ in a single
bit in each of the others.  So every fingerprint is indexed under all pairs
of segments, and under a covering set of pairs with each bit in turn left out;
close fingerprints always share an entry.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelcraft.session import materialize

from .annotate import annotate
from .components import connected_components

SEED = 42


def fingerprint(text: bytes, words: int) -> int:
    """SimHash over all ``words``-word shingles, repeats included: a bit is 1 if set in over half their hashes."""
    found = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    last = ends[words - 1:] if len(found) >= words else ends[-1:]
    first = np.concatenate([[0], ends[:len(last) - 1] + 1])
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)),
                         np.dtype(">u8"), len(last))
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for part in np.array_split(hashes, len(hashes) // 8192 + 1))
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, words: int = 4, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the BIGINT ``fingerprint`` of each whole text; 0 for a null text or one without words."""
    def make():
        return lambda texts: [pa.array([fingerprint((t or "").encode(), words) for t in texts.to_pylist()], pa.int64())]

    return annotate(docs, make, "fingerprint bigint", keep)


def variant_masks(max_bits: int) -> list[int]:
    """The bits that each index entry of a fingerprint holds, as signed 64-bit masks."""
    n = max_bits + 1
    if n == 1:
        return [-1]
    edges = [64 * i // n for i in range(n + 1)]
    segment = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    cover = [(i, i + 1) for i in range(0, n - 1, 2)] + ([(0, n - 1)] if n % 2 else [])
    whole = [segment[i] | segment[j] for i, j in combinations(range(n), 2) if (i, j) not in cover]
    wild = [(segment[i] | segment[j]) & ~(1 << bit) for i, j in cover for bit in range(64)
            if (segment[i] | segment[j]) >> bit & 1]
    return [m - (1 << 64) if m >> 63 else m for m in whole + wild]


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """Distinct fingerprints with ``component``, the smallest ``node`` reachable over links of at most ``max_bits`` bits.

    ``prints`` has one row per ``fingerprint`` and its ``node``.  Within an
    index entry all members are first compared with two of them.  What that
    leaves unconnected is then compared pair by pair, across different
    components only, so a dense group costs one link per member instead of
    all its pairs and no link is lost.
    """
    masks = F.array(*[F.lit(m) for m in variant_masks(max_bits)])
    entry = Window.partitionBy("entry")
    shared = materialize(
        prints.select("fingerprint", "node", F.posexplode(masks).alias("variant", "mask"))
        .select("fingerprint", "node", F.xxhash64("variant", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("entry"))
        .withColumns({"low": F.min(F.struct("fingerprint", "node")).over(entry),
                      "high": F.max(F.struct("fingerprint", "node")).over(entry)})
        .where("low.fingerprint != high.fingerprint"))
    ends = shared.select("fingerprint", "node", F.explode(F.array("low", "high")).alias("end"))
    near = (ends.where("node != end.node").where(_apart("fingerprint", "end.fingerprint") <= max_bits)
            .select(F.col("node").alias("a"), F.col("end.node").alias("b")).distinct())
    near = materialize(near)
    first = connected_components(near)
    placed = (shared.select("entry", "fingerprint", "node").join(first, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    split = placed.groupBy("entry").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    placed = materialize(placed.join(split.select("entry"), "entry"))
    other = placed.select("entry", F.col("fingerprint").alias("fingerprint2"), F.col("component").alias("component2"))
    across = (placed.join(other, (placed.entry == other.entry) & (F.col("component") < F.col("component2"))
                          & (_apart("fingerprint", "fingerprint2") <= max_bits))
              .select(F.col("component").alias("a"), F.col("component2").alias("b")).distinct())
    found = connected_components(near.union(across))
    return (prints.join(found, "node", "left")
            .select("fingerprint", F.coalesce("component", "node").alias("component")))


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint`` and ``component_id``, the smallest doc_id reachable over close fingerprints.

    Equal fingerprints are linked whatever their texts; texts without words
    share fingerprint 0.  A row with a null doc_id joins the group of its
    fingerprint.  Only fingerprints and ids are shuffled, each fingerprint
    once."""
    marked = materialize(with_fingerprints(docs.drop("component_id"), words, keep))
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = link_groups(materialize(prints.where("node IS NOT NULL")), max_bits)
    return (marked.join(groups, "fingerprint", "left")
            .withColumnRenamed("component", "component_id").select(*marked.columns, "component_id"))


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Each document's four-word fingerprint in hex and its near-duplicate group within four bits."""
    return near_duplicates(docs, words=4, max_bits=4, keep=["doc_id"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
