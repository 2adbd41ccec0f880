"""Strict parsing of integer text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text counts as an integer only if it is an optional sign followed by
# digits, with nothing around it, and fits in 64 bits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def int64_or_null(text: Column) -> Column:
    """The 64-bit value of strictly formatted integer text, else null.

    ``try_cast`` alone accepts surrounding blanks, so the shape is checked
    first; the cast then rejects values beyond 64 bits.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def is_int64_text(text: Column) -> Column:
    """True when ``text`` is strictly formatted integer text within 64 bits."""
    return F.coalesce(int64_or_null(text).isNotNull(), F.lit(False))
