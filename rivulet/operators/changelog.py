"""Retract changelogs for running aggregates.

An updated aggregate is emitted as a retraction of the old value followed by
the new one: ``(is_add=false, old)`` then ``(is_add=true, new)``. Summing
``+value`` for adds and ``-value`` for retractions per key gives the current
value, which is what an upsert sink with delete support consumes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def retract_changelog(running: DataFrame, total_col: str, first: Column) -> DataFrame:
    """Turn one row per update (with the new running ``total_col``) into changelog rows.

    ``first`` is true for a key's first update, which only adds. Other updates
    emit ``change_no`` 1, retracting the previous total (column ``_prev_total``),
    and ``change_no`` 2, adding the new one.
    """
    changes = F.when(
        first,
        F.array(F.struct(F.lit(1).alias("change_no"), F.lit(True).alias("is_add"),
                         F.col(total_col).alias("total"))),
    ).otherwise(
        F.array(F.struct(F.lit(1).alias("change_no"), F.lit(False).alias("is_add"),
                         F.col("_prev_total").alias("total")),
                F.struct(F.lit(2).alias("change_no"), F.lit(True).alias("is_add"),
                         F.col(total_col).alias("total"))))
    return running.withColumn("_c", F.explode(changes)).select(
        "*", "_c.change_no", "_c.is_add", "_c.total").drop("_c", "_prev_total", total_col)
