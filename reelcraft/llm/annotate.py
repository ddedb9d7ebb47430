"""Run a per-text function over a document table in bounded Arrow pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcraft.session import ship_package

PIECE_BYTES = 8 << 20
WORD_PIECE_BYTES = 24 << 20  # for functions that do their work once per distinct word of a piece


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes.

    A single text longer than the limit forms a piece of its own."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def annotate(docs: DataFrame, make: Callable[[], Callable[[pa.Array], list]], fields: str,
             keep: list[str] | None = None, text: str = "text",
             piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``docs`` with the columns named in ``fields`` (a DDL list) computed from ``text``.

    ``make`` is called once per task and returns a function from an Arrow
    array of texts to one array per field.  ``keep`` names the input columns
    to return (all by default); an input column named like a new field is
    replaced by it.
    """
    ship_package(docs.sparkSession)
    added = docs.sparkSession.createDataFrame([], fields).schema
    new = {f.name.lower() for f in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("__text"))
    if text in kept:  # carry the text once
        source = source.drop("__text")
    read = text if text in kept else "__text"
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.select(*[f"`{c}`" for c in kept]).schema]
                       + [f"`{f.name}` {f.dataType.simpleString()}" for f in added])
    names = [*kept, *added.names]

    def run(batches):
        score = make()
        for batch in batches:
            for piece in pieces(batch, read, piece_bytes):
                columns = [piece.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(a) if not isinstance(a, pa.Array) else a
                                                            for a in score(piece.column(read))], names)

    return source.mapInArrow(run, schema)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words of the texts, every word's number among them, and each text's word offsets."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    coded = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    return coded.dictionary, np.asarray(coded.indices, dtype=np.int64), offsets - offsets[0]


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Row sums of ``values`` over each text's range of rows."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
