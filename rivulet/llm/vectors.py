"""Integer vectors from embedding columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there, has entries, and all of them are numbers."""
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, entry) & (F.size(vector) > 0), F.lit(False))


def scaled(vector: Column, factor: int, shift: int = 0) -> Column:
    """Every entry ``c`` as the whole number ``floor(factor * c) + shift``."""
    return F.transform(vector, lambda c: F.floor(factor * c.cast("double")) + F.lit(shift).cast("long"))
