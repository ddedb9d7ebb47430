"""Token counts of the sections of a document, from one encoding of the whole document.

Encoding sections apart would count tokens that the whole document never has.
So each document is encoded once, every token is mapped to its characters, and the
token spans are joined with the section spans.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .annotate import annotate
from .bpe import Encoder, Vocabulary

SECTION = "array<struct<start:int,end:int,n_tokens:int>>"


def _counter(shared):
    encoder = Encoder(shared.value)
    raw = shared.value.tokens
    begins = lambda b: b & 0xC0 != 0x80  # a byte that starts a character
    letters = np.array([sum(map(begins, t)) for t in raw])
    inside = np.array([bool(t) and not begins(t[0]) for t in raw])

    def count(texts: pa.Array) -> list:
        rows = [t or "" for t in texts.to_pylist()]
        ids, _ = encoder.encode(rows)
        starts = np.cumsum(letters[ids]) - letters[ids] - inside[ids]
        points = np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([0, *map(len, rows)])
        bounds = np.unique(np.concatenate([np.flatnonzero(points == 10) + 1, ends]))
        tokens = np.diff(np.searchsorted(starts, bounds))
        first = np.searchsorted(bounds, ends)
        begin = np.repeat(ends[:-1], np.diff(first))
        spans = pa.StructArray.from_arrays([pa.array(a, pa.int32()) for a in (bounds[:-1] - begin, bounds[1:] - begin, tokens)],
                                           ["start", "end", "n_tokens"])
        return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans)]

    return count


def count_section_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each document's sections with their character spans and ``n_tokens``.

    A section is a line with its line break.  A token that crosses a border
    counts for the section that holds its first character.  A section's counts
    add up to the document's; null and empty texts have no section.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(tokenizer_path))
    found = annotate(docs, partial(_counter, shared), f"sections {SECTION}", keep=["doc_id"], piece_bytes=2 << 20)
    return found.select("doc_id", F.posexplode("sections").alias("section", "s")).select("doc_id", "section", "s.*")
