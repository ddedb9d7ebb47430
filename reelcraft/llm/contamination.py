"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item is far shorter than most documents, so comparing it with a whole
document would hide it.  Items are partitioned by size.  For each size the
documents are read in overlapping windows little longer than the items, which
keeps the overlap high enough that an item and the window around it share a
minimum hash almost surely.  Items shorter than a shingle are looked up as they
are.  Matches are then verified exactly.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelcraft.session import materialize

from .annotate import annotate, words_of

WORDS = 5               # words in a shingle
HASHES = 40             # an item wholly inside a document is missed with a chance below 1 in 10 million
FILTER_BITS = 27        # the filter over item hashes takes 16 MB, however many items there are
MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, HASHES + WORDS, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words in order, and each text's offsets in them."""
    words, index, offsets = words_of(texts)
    return np.fromiter(map(xxh64_intdigest, words.to_pylist()), np.uint64, len(words))[index], offsets


def shingle_hashes(hashed: np.ndarray, offsets: np.ndarray, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles of ``width`` words in order, and each text's offsets in them."""
    counts = np.maximum(0, np.diff(offsets) - width + 1)
    ends = np.cumsum([0, *counts])
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)
    return _mix(sum((hashed[at + j] * MULTIPLIERS[j] for j in range(width)), np.zeros(len(at), np.uint64))), ends


def _entries(least: np.ndarray, hash_no: int, size: int) -> np.ndarray:
    return _mix(least + MULTIPLIERS[hash_no:hash_no + 1] * np.uint64(size))


def size_of(words: int) -> int:
    """The largest power of two within an item's number of shingles; minus the words of an item shorter than a shingle."""
    return 1 << (words - WORDS + 1).bit_length() - 1 if words >= WORDS else -words


def _item_entries(texts: pa.Array) -> list:
    hashed, offsets = word_hashes(texts)
    sizes, found = [size_of(n) for n in np.diff(offsets).tolist()], []
    for size, a, b in zip(sizes, offsets[:-1], offsets[1:], strict=True):
        hashes, _ = shingle_hashes(hashed[a:b], np.array([0, b - a]), min(WORDS, int(b - a)))
        entries = hashes if size < 0 else np.concatenate([
            _entries((hashes * MULTIPLIERS[WORDS + k]).min()[None], k, size) for k in range(HASHES)])
        found.append(entries.view(np.int64))
    return [pa.array(sizes, pa.int32()), pa.array(found, pa.list_(pa.int64()))]


def _document_entries(shared):
    bits, sizes = shared.value

    def known(entries: np.ndarray) -> np.ndarray:
        hit = np.ones(len(entries), bool)
        for place in (entries >> np.uint64(64 - FILTER_BITS), entries & np.uint64((1 << FILTER_BITS) - 1)):
            at = np.flatnonzero(hit)
            p = place[at]
            hit[at] = bits[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8) & 1
        return hit

    def search(texts: pa.Array) -> list:
        words = word_hashes(texts)
        hashes, ends = shingle_hashes(*words)
        counts = np.diff(ends)
        hit_text, hit_entry = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        blocks = {}
        for size in sizes:
            if size < 0:
                entries, bounds = shingle_hashes(*words, -size)
                hit = known(entries)
                hit_text.append(np.repeat(np.arange(len(counts)), np.diff(bounds))[hit])
                hit_entry.append(entries[hit])
                continue
            number = -(-counts // size)
            text = np.repeat(np.arange(len(counts)), number)
            turn = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
            blocks[size] = text, ends[text] + turn * size
        for k in range(HASHES if len(hashes) else 0):
            values = hashes * MULTIPLIERS[WORDS + k]
            for size, (text, starts) in blocks.items():
                window = np.minimum.reduceat(values, starts)
                for _ in range(2):  # an item touches three blocks at most
                    window[:-1] = np.where(text[:-1] == text[1:], np.minimum(window[:-1], window[1:]), window[:-1])
                entries = _entries(window, k, size)
                hit = known(entries)
                hit_text.append(text[hit])
                hit_entry.append(entries[hit])
        order = np.argsort(text := np.concatenate(hit_text), kind="stable")
        bounds = np.searchsorted(text[order], np.arange(len(counts) + 1))
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                         pa.array(np.concatenate(hit_entry)[order].view(np.int64)))]

    return search


def _normal(text: Column) -> Column:
    """The words of a text, runs of letters and digits, in lower case between single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def find_contamination(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` with the ``containment`` of the item's five-word shingles in the document.

    ``items`` has ``item_id`` and ``text``.  Words are runs of letters and
    digits, so quotation marks and other punctuation around an item don't hide
    it.  An item of fewer than five words is one shingle; ``item_words`` tells
    how long it is, as one or two words may stand in any text by chance.  Texts
    without a word match nothing, as do null texts and ids.
    """
    spark = docs.sparkSession
    items = items.select("item_id", _normal(F.col("text")).alias("text")).where("item_id IS NOT NULL AND text != ''")
    index = materialize(annotate(items, lambda: _item_entries, "size int, entries array<bigint>", keep=["item_id"]))
    entries = index.select("item_id", F.explode("entries").alias("entry"))
    places = entries.select(F.explode(F.array(F.shiftrightunsigned("entry", 64 - FILTER_BITS),
                                              F.col("entry").bitwiseAND((1 << FILTER_BITS) - 1))).alias("p"))
    set_bits = places.groupBy(F.shiftright("p", 3).alias("byte")).agg(F.bit_or(F.expr("1 << int(p & 7)")).alias("bits"))
    set_bits = set_bits.toPandas()  # at most 2 ** (FILTER_BITS - 3) rows
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    bits[set_bits["byte"].to_numpy(np.int64)] = set_bits["bits"].to_numpy(np.uint8)
    sizes = sorted(r.size for r in index.select("size").distinct().collect())  # 35 at most
    shared = spark.sparkContext.broadcast((bits, sizes))
    suspects = materialize(
        annotate(docs.where("doc_id IS NOT NULL").select("doc_id", _normal(F.col("text")).alias("text")),
                 partial(_document_entries, shared), "entries array<bigint>").where("size(entries) > 0"))
    pairs = suspects.select("doc_id", F.explode(F.array_distinct("entries")).alias("entry")).join(entries, "entry")
    words = F.split("text", " ")
    shingles = items.select("item_id", F.size(words).alias("item_words"), F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - (WORDS - 1))),
        lambda i: F.concat(F.lit(" "), F.array_join(F.slice(words, i, WORDS), " "), F.lit(" ")))).alias("shingles"))
    found = (pairs.select("doc_id", "item_id").distinct()
             .join(shingles, "item_id").join(suspects.select("doc_id", F.concat(F.lit(" "), "text", F.lit(" ")).alias("text")), "doc_id")
             .select("doc_id", "item_id", "item_words", (F.size(F.filter("shingles", lambda s: F.contains(F.col("text"), s)))
                                                         / F.size("shingles")).alias("containment")))
    return (found.where(F.col("containment") >= containment).groupBy("doc_id", "item_id")
            .agg(F.max("containment").alias("containment"), F.max("item_words").alias("item_words")))
