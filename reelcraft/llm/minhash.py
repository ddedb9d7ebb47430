"""Near-duplicate groups by word shingles, with an LSH forest over MinHash signatures.

Every distinct shingle set has several labels, each a row of MinHash values, and every
label sorts the sets in an order of its own, where similar sets tend to share a long
prefix.  Two orders are cut into runs of neighbours: a region of sets with a
common prefix stays whole while it is small, and is divided at deeper prefixes where it is dense.
That joins most similar sets.  What the other orders still hold apart within a region, of
any size, is then compared block by block.  Links are always confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from reelcraft.session import materialize, ship_package

from .annotate import annotate, pieces
from .components import connected_components

FIRST_ORDERS, ORDERS = 2, 12
DEPTH, PREFIX = 8, 3        # MinHash values in a label, and in the common prefix of a region
BLOCK = 256                 # sets compared with each other at once; a long text counts for more
LONG = 2000                 # shingles that count as one more set
_CHANCE = np.random.default_rng(11).integers(0, 1 << 63, (2, ORDERS * DEPTH, 1), dtype=np.uint64)
_SALTS, _FACTORS = _CHANCE[0], _CHANCE[1] * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes: runs of ``words`` words, A-Z in lower case.

    Fewer words form one shingle; a null text or one without words has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    offsets = np.asarray(lists.offsets, np.int64)
    coded = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    code = np.asarray(coded.indices, np.int64)
    distinct = coded.dictionary.to_pylist()
    filled = np.array([w != "" for w in distinct], bool)[code] if distinct else np.zeros(0, bool)
    ends = np.concatenate([[0], np.cumsum(filled)])[offsets - offsets[0]]
    hashes = np.array([xxh64_intdigest(w) for w in distinct], np.uint64)[code[filled]]
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        joined = _mixed(joined * np.uint64(3) + hashes[i:i + len(joined)])
    out = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if b - a >= words:
            out.append(np.unique(joined[a:b - words + 1]))
        else:
            out.append(np.array([xxh64_intdigest(hashes[a:b].tobytes())], np.uint64)[:b - a])
    return out


def signature(shingles: np.ndarray) -> bytes:
    """Two bytes of each MinHash value, label after label."""
    least = np.full(len(_SALTS), ~np.uint64(0))
    for some in np.array_split(shingles, len(shingles) // 2048 + 1):
        least = np.minimum(least, ((some ^ _SALTS) * _FACTORS).min(axis=1))
    return (least >> np.uint64(8)).astype(">u2").tobytes()


def _sketcher(words: int):
    def run(texts: pa.Array) -> list:
        sets = shingle_sets(texts, words)
        return [pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([signature(s) if len(s) else None for s in sets], pa.binary())]

    return run


def _forest(sets: list[np.ndarray], group: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Links among the sets at least ``percent`` similar, just enough to connect what they connect.

    Sets of one ``group`` are connected already."""
    root = {g: g for g in group}

    def top(g: int) -> int:
        while root[g] != g:
            root[g] = g = root[root[g]]
        return g

    if len(root) < 2:
        return
    sizes = np.array([len(s) for s in sets])
    values, code = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    member = np.zeros(len(values), bool)
    for i in range(len(sets) - 1):
        tops = np.array([top(g) for g in group[i + 1:]])
        fits = 100 * np.minimum(sizes[i], sizes[i + 1:]) >= percent * np.maximum(sizes[i], sizes[i + 1:])
        if not (fits & (tops != top(group[i]))).any():
            continue
        own = code[begins[i]:begins[i + 1]]
        member[own] = True
        common = np.add.reduceat(member[code[begins[i + 1]:]], begins[i + 1:-1] - begins[i + 1], dtype=np.int64)
        member[own] = False
        for j in np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1:] - common)):
            x, y = top(group[i]), top(group[i + 1 + j])
            if x != y:
                root[x] = y
                yield i, i + 1 + int(j)


def _link_runs(batches: Iterator[pa.RecordBatch], words: int, percent: int, cut: bool) -> Iterator[pa.RecordBatch]:
    """Links within runs of rows with equal ``place``; with ``cut``, longer runs are divided into blocks."""
    place, load, nodes, groups, sets = None, 0.0, [], [], []

    def links() -> pa.RecordBatch:
        number = {g: i for i, g in enumerate(dict.fromkeys(groups))}
        found = list(_forest(sets, [number[g] for g in groups], percent)) if len(number) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([nodes[i] for i, _ in found], kind), pa.array([nodes[j] for _, j in found], kind)], ["a", "b"])

    kind = pa.int64()
    for batch in batches:
        kind = batch.column("node").type
        for piece in pieces(batch, "text"):
            rows = zip(piece.column("place").to_pylist(), piece.column("node").to_pylist(), piece.column("component").to_pylist(),
                       shingle_sets(piece.column("text"), words), strict=True)
            for new, node, component, shingles in rows:
                if new != place or cut and load >= BLOCK:
                    if len(nodes) > 1:
                        yield links()
                    place, load, nodes, groups, sets = new, 0.0, [], [], []
                load += 1 + len(shingles) / LONG
                nodes.append(node)
                groups.append(component)
                sets.append(shingles)
    if len(nodes) > 1:
        yield links()


def _links(members: DataFrame, texts: DataFrame, words: int, percent: int, cut: bool) -> DataFrame:
    """Links among ``members`` (node, component, place) that share a place.

    With ``cut``, ``place`` and ``label`` give one sorted order over all tasks, which is divided into runs of bounded size."""
    rows = members.join(texts, "node")
    rows = (rows.repartitionByRange("place", "label", "node").sortWithinPartitions("place", "label", "node") if cut
            else rows.repartition("place").sortWithinPartitions("place"))
    kind = dict(members.dtypes)["node"]
    return rows.select("place", "node", "component", "text").mapInArrow(
        partial(_link_runs, words=words, percent=percent, cut=cut), f"a {kind}, b {kind}")


def _labels(sketches: DataFrame, orders: range) -> DataFrame:
    """Every set's label in each order, with ``region``: the order and the prefix."""
    order = F.explode(F.array(*[F.lit(i) for i in orders])).alias("order")
    label = F.substring("signature", F.col("order") * (2 * DEPTH) + 1, F.lit(2 * DEPTH))
    return (sketches.select("node", "component", "load", "signature", order).withColumn("label", label).drop("signature")
            .withColumn("region", F.concat(F.lpad(F.hex("order"), 2, "0"), F.hex(F.substring("label", 1, 2 * PREFIX)))))


def _open(labels: DataFrame) -> DataFrame:
    """Regions that hold more than one component."""
    return labels.groupBy("region").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi").select("region")


def _blocks(labels: DataFrame) -> DataFrame:
    """The members of open regions by ``place``: a whole region, or two blocks of a large one.

    Sets of the region's largest component meet all others, but not each other."""
    parts = labels.groupBy("region", "component").agg(F.sum("load").alias("load"))
    regions = parts.groupBy("region").agg(F.sum("load").alias("all"), F.max(F.struct("load", "component")).alias("main"), F.count("*").alias("n")).where("n > 1")
    blocks = lambda load: F.ceil(load / BLOCK).cast("int")
    sized = labels.join(regions, "region").select(
        "node", "component", "region", (F.col("component") == F.col("main.component")).alias("is_main"),
        F.when(F.col("all") > BLOCK, blocks(F.col("all") - F.col("main.load"))).otherwise(1).alias("others"),
        F.when(F.col("all") > BLOCK, blocks(F.col("main.load"))).otherwise(0).alias("mains"))
    own = F.when(F.col("is_main") & (F.col("mains") > 0), F.col("others") + F.pmod(F.xxhash64("node"), "mains")).otherwise(F.pmod(F.xxhash64("node"), "others"))
    partners = F.sequence(F.lit(0), F.when(F.col("is_main") & (F.col("mains") > 0), F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1)
    return (sized.withColumn("own", own).withColumn("other", F.explode(partners))
            .select("node", "component", F.concat_ws(":", "region", F.least("own", "other"), F.greatest("own", "other")).alias("place")))


def _with_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links).withColumnRenamed("component", "reached")
    return (sets.drop("component").join(found, sets.node == found.node, "left").drop(found.node)
            .withColumn("component", F.coalesce("reached", "node")).drop("reached"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without ``text``, with ``n_shingles`` and ``component_id``: the smallest doc_id reachable over links.

    Documents are linked if their sets of ``words``-word shingles have at least ``percent`` of their union in common.
    Texts with equal sets are one node.  A text without words is linked with nothing.  A row with a null
    doc_id belongs to the group of its text; rows that share a doc_id are taken as linked.
    """
    ship_package(docs.sparkSession)
    source = docs.select("*", F.xxhash64("text").alias("__text_hash"))
    keep = [c for c in source.columns if c not in ("text", "n_shingles", "component_id")]
    marked = materialize(annotate(source, partial(_sketcher, words), "n_shingles bigint, __set binary, __signature binary", keep))
    sets = materialize(marked.where("__set IS NOT NULL AND doc_id IS NOT NULL").groupBy("__set").agg(
        F.min(F.struct("doc_id", "__text_hash")).alias("first"), F.first("__signature").alias("signature"),
        F.first("n_shingles").alias("n")).select(
            F.col("first.doc_id").alias("node"), F.col("first.__text_hash").alias("text_hash"), "__set", "signature",
            (1 + F.col("n") / LONG).alias("load"), F.col("first.doc_id").alias("component")))
    labels = _labels(sets, range(ORDERS))
    shared = sets.join(labels.join(_open(labels), "region").select("node").distinct(), "node", "left_semi")
    texts = materialize(docs.select(F.col("doc_id").alias("node"), "text", F.xxhash64("text").alias("text_hash"))
                        .join(shared.select("node", "text_hash"), ["node", "text_hash"])
                        .groupBy("node", "text_hash").agg(F.first("text").alias("text")).select("node", "text"))

    labels = _labels(sets, range(FIRST_ORDERS))
    near = labels.join(_open(labels), "region").select("node", "component", F.col("region").alias("place"), "label")
    links = materialize(_links(near, texts, words, percent, cut=True))
    apart = _blocks(_labels(_with_components(sets, links), range(FIRST_ORDERS, ORDERS)))
    links = materialize(links.union(_links(apart, texts, words, percent, cut=False)))
    groups = _with_components(sets, links).select("__set", F.col("component").alias("component_id"))
    return (marked.join(groups, "__set", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .drop("__set", "__signature", "__text_hash"))


def shingle_groups(docs: DataFrame) -> DataFrame:
    """Each document's number of distinct three-word shingles, its group at 85% similarity, and whether it is the one kept of the group."""
    grouped = near_duplicates(docs.select("doc_id", "text"), words=3, percent=85)
    return grouped.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
