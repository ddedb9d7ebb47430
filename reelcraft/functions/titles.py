"""Release years from movie titles such as ``Toy Story (1995)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A title ends with a four-digit year in round brackets.
YEAR_AT_END = r"\((\d{4})\)$"


def strip_outer_space(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def title_year(title: Column | str) -> Column:
    """The year of a final ``(YYYY)`` after outer white space is removed, else NULL."""
    t = strip_outer_space(F.col(title) if isinstance(title, str) else title)
    return F.when(t.rlike(YEAR_AT_END),
                  F.regexp_extract(t, YEAR_AT_END, 1).cast("int"))
