"""The rating scale: half stars from 0.5 to 5.0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0


def on_scale(rating: Column | str) -> Column:
    """True for 0.5, 1.0, ..., 5.0; NULL for a NULL rating."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return (r >= MIN_RATING) & (r <= MAX_RATING) & (r * 2 == F.floor(r * 2))
