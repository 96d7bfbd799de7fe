"""Top-N per group.

``row_number() <= n`` over a window is planned by Spark as a WindowGroupLimit:
each map task keeps only its best ``n`` rows per group before the shuffle, so
the exchange carries at most ``n`` rows per group and task however many rows a
group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order``; ``rank_col`` is 1..n.

    ``order`` must be a total order inside a group (add a key as tie-break) for
    the result to be deterministic.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``n``: a ``TakeOrderedAndProject``-style limit, then numbered.

    Only ``n`` rows per task reach the single final task.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
