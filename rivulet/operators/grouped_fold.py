"""Ordered folds over many small groups without one Python call per group.

``groupBy(...).applyInPandas`` pays a fixed cost for every group. When a job
has millions of short groups (per-key segments, sessions) that cost dominates.
``fold_sorted_groups`` instead hash-partitions rows by the group columns, sorts
each partition by group and order, and streams the partition through
``mapInPandas`` in Arrow batches. A group split across two batches is carried
over to the next one, so memory holds one batch plus at most one group, and
``fold`` sees only whole groups, many at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rivulet.session import ship_library


def fold_sorted_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                       fold: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                       num_partitions: int | None = None) -> DataFrame:
    """Apply ``fold`` to whole groups, rows of each group in ``order_cols`` order.

    ``fold`` receives a pandas DataFrame holding one or more complete groups,
    sorted by ``group_cols`` then ``order_cols``, and returns rows of ``schema``.
    """
    ship_library(df.sparkSession)
    parts = df.repartition(num_partitions, *group_cols) if num_partitions else df.repartition(*group_cols)
    ordered = parts.sortWithinPartitions(*group_cols, *order_cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: list[pd.DataFrame] = []  # of the last group, which may go on in the next batch
        for pdf in batches:
            if not len(pdf):
                continue
            with_last = pd.concat([pieces[-1].iloc[-1:], pdf]) if pieces else pdf
            starts = np.flatnonzero(group_starts(with_last, group_cols)[len(with_last) - len(pdf):])
            if pieces and not len(starts):
                pieces.append(pdf)
                continue
            done = pd.concat([*pieces, pdf.iloc[:starts[-1]]], ignore_index=True)
            if len(done):
                yield fold(done)
            pieces = [pdf.iloc[starts[-1]:]]
        if pieces:
            yield fold(pd.concat(pieces, ignore_index=True))

    return ordered.mapInPandas(run, schema)


def running_fold(df: DataFrame, key: str, order_cols: Sequence[str], value: str,
                 step: Callable[[int, int], int], result: str = "folded") -> DataFrame:
    """Add the running result of ``step(accumulator, value)`` over each key's rows in order.

    The first row of a key has its own value. ``step`` may be any function, so the rows
    of a key pass through one task one after the other; only the accumulator is kept
    from one Arrow batch to the next, however many rows the key has. A null key is a
    key of its own.
    """
    ship_library(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        started, last, total = False, None, 0
        for pdf in batches:
            totals = []
            for k, v in zip(pdf[key].tolist(), pdf[value].tolist()):
                total = step(total, v) if started and k == last else v
                started, last = True, k
                totals.append(total)
            yield pdf.assign(**{result: pd.Series(totals, index=pdf.index, dtype="int64")})

    schema = T.StructType([*df.schema.fields, T.StructField(result, T.LongType())])
    return df.repartition(key).sortWithinPartitions(key, *order_cols).mapInPandas(run, schema)


def group_starts(pdf: pd.DataFrame, group_cols: Sequence[str]) -> np.ndarray:
    """Boolean array: row starts a new group (rows sorted by group)."""
    starts = np.zeros(len(pdf), dtype=bool)
    if len(pdf):
        starts[0] = True
    for c in group_cols:
        col = pdf[c]
        prev = col.shift(1)
        differ = ~((col == prev) | (col.isna() & prev.isna()))
        starts |= differ.to_numpy(dtype=bool)
    return starts
