"""Bounded, repeatable samples of rows for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_key(rows: DataFrame, n: int, key: str = "doc_id") -> DataFrame:
    """The rows of the ``n`` keys that come first in hash order.

    The choice depends on the keys alone, not on partitioning, and reads only
    the key column; at most ``n`` keys are broadcast."""
    chosen = rows.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(n)
    return rows.join(F.broadcast(chosen), key)


def fold(key: str, n: int):
    """Stable fold number of a key: CRC-32 of its decimal text modulo ``n``."""
    return F.crc32(F.col(key).cast("string")) % n
