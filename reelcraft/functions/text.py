"""Free-text tag cleaning.

A tag is brought to Unicode NFC form, lower-cased, every run of white space
becomes one space and outer spaces go.  Spark SQL has no Unicode normalisation
function, so the NFC step is an Arrow-batched pandas UDF; the rest is built-in.
``with_tag_norm`` sends only tags with non-ASCII characters through it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcraft.session import ship_package


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; NULL stays NULL."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def _collapse(t: Column) -> Column:
    collapsed = F.regexp_replace(F.lower(t), r"\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def is_ascii(text: Column | str) -> Column:
    """True for ASCII-only (or NULL) text, whose NFC form is itself."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(t.rlike(r"^[\x00-\x7F]*$"), F.lit(True))


def with_tag_norm(df, tag_col: str = "tag", out: str = "tag_norm"):
    """``df`` with the cleaned tag in ``out``.

    ASCII-only tags (the great majority) are their own NFC form; the NFC helper
    gets NULL in their place, so their text is never sent to Python.
    """
    ship_package(df.sparkSession)
    composed = nfc(F.when(~is_ascii(tag_col), F.col(tag_col)))
    return df.withColumn(out, _collapse(F.coalesce(composed, F.col(tag_col))))


def normalize_tag(tag: Column | str) -> Column:
    """Cleaned tag text (see the module notes); the session must be active."""
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    t = F.col(tag) if isinstance(tag, str) else tag
    return _collapse(nfc(t))
