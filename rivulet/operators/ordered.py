"""Per-key ordered computations that do not put a hot key into one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to a
single task. When one key holds a third of the data that task is the job. The
operators here cut each key's ordered sequence into *blocks* (ranges of an
order column, such as a time bucket or a range of line ids) and work in two
levels:

* ``keyed_prefix``: running aggregates. Each (key, block) is scanned locally;
  the per-block totals, one row per key and block, are prefix-merged in a
  second, tiny ordered pass and joined back as a carry.
* ``keyed_rows_frame``: aggregates over the current row and the ``n`` rows
  before it. Rows are numbered with ``keyed_prefix``, regrouped into blocks of
  consecutive numbers, and the last ``n`` rows of each block are copied into the
  next one as a halo.
* ``keyed_range_frame``: aggregates over an event-time range ``[t - r, t]``.
  Blocks are time buckets at least ``r`` wide and the last ``r`` of each bucket
  is copied into the next one.

Keys may be null; a null key is its own group. The key columns are replaced by
null-free surrogates before partitioning so that the windows and the carry join
share one hash partitioning and the large side is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.windows import Agg

_LOCAL = {"sum": F.sum, "min": F.min, "max": F.max}


def _default_for(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.NumericType,)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(F.lit(0))
    raise TypeError(f"unsupported key type {dtype}")


def with_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add null-free surrogate columns for ``keys``; returns (df, surrogate names)."""
    names: list[str] = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        df = df.withColumn(f"_kv{i}", F.coalesce(F.col(k), _default_for(dtype)))
        df = df.withColumn(f"_kn{i}", F.col(k).isNull())
        names += [f"_kv{i}", f"_kn{i}"]
    return df, names


def _combine(carry: Column, local: Column, how: str) -> Column:
    if how == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if how == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def keyed_prefix(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
                 aggs: Sequence[Agg], frame: str = "rows",
                 exclusive: Sequence[Agg] = ()) -> DataFrame:
    """Add running aggregates per key in ``order`` (inclusive of the current row).

    ``exclusive`` aggregates cover only the rows strictly before the current
    one (null for a key's first row), e.g. the previous row's time as a running
    max. ``block`` must be non-null and must not decrease along ``order``
    within a key (derive it from an order column that is never null). With
    ``frame="range"`` rows that tie on ``order`` share one result, and ``block``
    must be a function of the order value so ties never straddle blocks.
    """
    base, sk = with_safe_keys(df.withColumn("_blk", block), keys)
    ordered_w = Window.partitionBy(*sk, "_blk").orderBy(*order)
    before_w = ordered_w.rowsBetween(Window.unboundedPreceding, -1)
    local_w = (ordered_w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if frame == "range"
               else ordered_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = base
    for a in aggs:
        local = local.withColumn(f"_l_{a.name}", _LOCAL[a.merge](a.expr).over(local_w))
    for a in exclusive:
        local = local.withColumn(f"_l_{a.name}", _LOCAL[a.merge](a.expr).over(before_w))
    aggs = [*aggs, *exclusive]
    # Block totals come from the input, not from the windows: they are summed up before
    # their exchange, so only the rows themselves are shuffled, and only once.
    totals = base.groupBy(*sk, "_blk").agg(*[_LOCAL[a.merge](a.expr).alias(f"_t_{a.name}") for a in aggs])
    before = Window.partitionBy(*sk).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*sk, "_blk", *[
        _LOCAL[a.merge](f"_t_{a.name}").over(before).alias(f"_c_{a.name}") for a in aggs])

    joined = local.join(carry, on=[*sk, "_blk"], how="inner")
    for a in aggs:
        joined = joined.withColumn(a.name, _combine(F.col(f"_c_{a.name}"), F.col(f"_l_{a.name}"), a.merge))
    return joined.drop(*sk, "_blk", *[f"_l_{a.name}" for a in aggs], *[f"_c_{a.name}" for a in aggs])


def keyed_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
                     name: str = "n") -> DataFrame:
    """Number rows 1, 2, ... per key in ``order`` (two-level, see ``keyed_prefix``)."""
    return keyed_prefix(df, keys, order, block, [Agg(name, F.lit(1).cast("long"), "sum")])


def keyed_rows_frame(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
                     preceding: int, aggs: Sequence[Agg], rows_per_block: int = 1 << 16,
                     number_col: str = "_n") -> DataFrame:
    """Aggregate over the current row and up to ``preceding`` rows before it, per key.

    Adds the aggregates and keeps the per-key row number in ``number_col``.
    ``rows_per_block`` must be at least ``preceding`` so that a frame never
    reaches back further than the previous block.
    """
    if rows_per_block < preceding:
        raise ValueError("rows_per_block must be at least the number of preceding rows")
    numbered = keyed_row_number(df, keys, order, block, number_col)
    numbered = numbered.withColumn("_rb", F.floor((F.col(number_col) - 1) / rows_per_block))
    halo = (numbered.where(F.pmod(F.col(number_col) - 1, F.lit(rows_per_block))
                           >= rows_per_block - preceding)
                    .withColumn("_rb", F.col("_rb") + 1)
                    .withColumn("_halo", F.lit(True)))
    both = numbered.withColumn("_halo", F.lit(False)).unionByName(halo)
    both, sk = with_safe_keys(both, keys)
    w = (Window.partitionBy(*sk, "_rb").orderBy(number_col)
         .rowsBetween(-preceding, Window.currentRow))
    for a in aggs:
        both = both.withColumn(a.name, _LOCAL[a.merge](a.expr).over(w))
    return both.where(~F.col("_halo")).drop(*sk, "_rb", "_halo")


def keyed_range_frame(df: DataFrame, keys: Sequence[str], time_col: str, lower: int,
                      aggs: Sequence[Agg], bucket: int | None = None) -> DataFrame:
    """Aggregate over rows of the same key with time in ``[t - lower, t]``.

    ``bucket`` (default ``max(lower, 1) * 6``) is the width of the time blocks;
    it must be at least ``lower``.
    """
    width = bucket or max(lower, 1) * 6
    if width < lower:
        raise ValueError("bucket must be at least the range width")
    t = F.col(time_col)
    based = df.withColumn("_tb", t - F.pmod(t, F.lit(width)))
    halo = (based.where(t >= F.col("_tb") + F.lit(width - lower))
                 .withColumn("_tb", F.col("_tb") + F.lit(width))
                 .withColumn("_halo", F.lit(True)))
    both = based.withColumn("_halo", F.lit(False)).unionByName(halo)
    both, sk = with_safe_keys(both, keys)
    w = Window.partitionBy(*sk, "_tb").orderBy(t).rangeBetween(-lower, Window.currentRow)
    for a in aggs:
        both = both.withColumn(a.name, _LOCAL[a.merge](a.expr).over(w))
    return both.where(~F.col("_halo")).drop(*sk, "_tb", "_halo")
