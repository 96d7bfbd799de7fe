"""Event-time windows that stay distributed when one key holds most rows.

All windows here work on an integer event time (epoch milliseconds or seconds)
so that alignment is exact and independent of the session time zone.

* Tumbling windows are a plain grouped aggregate; partial aggregation before
  the shuffle absorbs hot keys.
* Sliding windows are computed from panes: rows are first aggregated per key and
  pane (the greatest common divisor of size and slide), and only the small pane
  table is expanded into the overlapping windows, so the data is never copied
  ``size / slide`` times.
* Gap sessions are merged from per-key buckets one gap wide. Rows inside a bucket
  always share a session, so the per-row data is reduced to one summary row per
  key and bucket before any ordered pass; the ordered pass runs over that
  summary, whose size depends on the time span and not on the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Agg:
    """A decomposable aggregate: a per-row expression and how partials merge.

    ``merge`` is one of ``sum``, ``min`` or ``max``; counting is ``Agg(name,
    F.lit(1) or a 0/1 expression, "sum")``.
    """

    name: str
    expr: Column
    merge: str = "sum"


_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


def floor_to(col: Column, width: int) -> Column:
    """Start of the epoch-aligned bucket of ``width`` containing ``col``."""
    return col - F.pmod(col, F.lit(width))


def _partials(df: DataFrame, group: Sequence[Column | str], aggs: Sequence[Agg]) -> DataFrame:
    return df.groupBy(*group).agg(*[_MERGE[a.merge](a.expr).alias(a.name) for a in aggs])


def tumbling_aggregate(df: DataFrame, keys: Sequence[str], time_col: str, size: int,
                       aggs: Sequence[Agg]) -> DataFrame:
    """Aggregate per key and epoch-aligned window ``[start, start + size)``.

    Returns ``keys``, ``win_start`` (same unit as ``time_col``) and the aggregates.
    """
    return _partials(
        df.where(F.col(time_col).isNotNull())
          .withColumn("win_start", floor_to(F.col(time_col), size)),
        [*keys, "win_start"], aggs)


def sliding_aggregate(df: DataFrame, keys: Sequence[str], time_col: str, size: int,
                      slide: int, aggs: Sequence[Agg]) -> DataFrame:
    """Aggregate per key over windows of ``size`` starting every ``slide``.

    A row belongs to every window containing it. Rows are aggregated per pane
    first; each non-empty pane is then added to the ``size / pane`` windows that
    cover it. Returns ``keys``, ``win_start`` and the aggregates.
    """
    pane = math.gcd(size, slide)
    panes = _partials(
        df.where(F.col(time_col).isNotNull())
          .withColumn("_pane", floor_to(F.col(time_col), pane)),
        [*keys, "_pane"], aggs)
    # Window starts s (multiples of slide) with s <= pane_start < s + size.
    last = floor_to(F.col("_pane"), slide)
    first = floor_to(F.col("_pane") - F.lit(size) + F.lit(slide), slide)
    step = F.lit(slide).cast(panes.schema["_pane"].dataType)
    # With size < slide a pane may fall between windows: no start qualifies.
    starts = F.when(first <= last, F.sequence(first, last, step))
    expanded = panes.withColumn("win_start", F.explode(starts))
    expanded = expanded.where(F.col("win_start") + F.lit(size) > F.col("_pane"))
    return expanded.groupBy(*keys, "win_start").agg(
        *[_MERGE[a.merge](a.name).alias(a.name) for a in aggs])


def gap_sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap: int,
                 aggs: Sequence[Agg]) -> DataFrame:
    """Gap sessions per key: each row opens ``[t, t + gap)``; overlapping or
    touching windows merge, so rows at most ``gap`` apart share a session.

    Returns ``keys``, ``session_start`` (first t), ``session_end`` (last t + gap)
    and the aggregates.
    """
    buckets = _partials(
        df.where(F.col(time_col).isNotNull())
          .withColumn("_bucket", floor_to(F.col(time_col), gap)),
        [*keys, "_bucket"],
        [Agg("_lo", F.col(time_col), "min"), Agg("_hi", F.col(time_col), "max"), *aggs])
    order = Window.partitionBy(*[F.col(k) for k in keys]).orderBy("_bucket")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = buckets.withColumn(
        "_new", F.when(F.lag("_hi").over(order).isNull(), 1)
                 .when(F.col("_lo") - F.lag("_hi").over(order) > F.lit(gap), 1)
                 .otherwise(0))
    flagged = flagged.withColumn("_sid", F.sum("_new").over(running))
    return flagged.groupBy(*keys, "_sid").agg(
        F.min("_lo").alias("session_start"),
        (F.max("_hi") + F.lit(gap)).alias("session_end"),
        *[_MERGE[a.merge](a.name).alias(a.name) for a in aggs]).drop("_sid")


def count_in_window(col: str | Column) -> Agg:
    """Count of non-null values of ``col`` as a decomposable aggregate."""
    c = F.col(col) if isinstance(col, str) else col
    return Agg("count", F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long"), "sum")
