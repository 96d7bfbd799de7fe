"""Enrichment by concurrent calls to an external lookup service.

Each Spark task sends the keys of its Arrow batches to ``lookup`` on a small
thread pool, with at most ``capacity`` calls in flight and a ``timeout`` per
call. ``ordered=True`` emits rows in input order (within the task);
``ordered=False`` emits them as calls complete. A call that times out or fails
keeps its row, with a null result and ``lookup_status`` set to ``timeout`` or
``error``, so no input row is lost.
"""

from __future__ import annotations

import concurrent.futures as cf
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rivulet.session import ship_library


def _run_batch(pdf: pd.DataFrame, key_col: str, lookup: Callable, capacity: int, timeout: float,
               ordered: bool, pool: cf.ThreadPoolExecutor) -> pd.DataFrame:
    keys = pdf[key_col].tolist()
    results: list = [None] * len(keys)
    status: list = ["ok"] * len(keys)
    completion: list[int] = []
    pending: dict[cf.Future, tuple[int, float]] = {}

    def settle(fut: cf.Future, idx: int) -> None:
        try:
            results[idx] = fut.result()
        except Exception:
            status[idx] = "error"
        completion.append(idx)

    def drain(block: bool) -> None:
        now = time.monotonic()
        wait_for = max(0.0, min(dl for _, dl in pending.values()) - now) if block else 0.0
        done, _ = cf.wait(list(pending), timeout=wait_for, return_when=cf.FIRST_COMPLETED)
        for fut in done:
            idx, _ = pending.pop(fut)
            settle(fut, idx)
        now = time.monotonic()
        for fut, (idx, deadline) in list(pending.items()):
            if deadline <= now:
                fut.cancel()
                pending.pop(fut)
                status[idx] = "timeout"
                completion.append(idx)

    for idx, key in enumerate(keys):
        while len(pending) >= capacity:
            drain(block=True)
        pending[pool.submit(lookup, key)] = (idx, time.monotonic() + timeout)
    while pending:
        drain(block=True)
    order = list(range(len(keys))) if ordered else completion
    out = pdf.iloc[order].reset_index(drop=True)
    out["lookup_value"] = [results[i] for i in order]
    out["lookup_status"] = [status[i] for i in order]
    return out


def async_lookup(df: DataFrame, key_col: str, lookup: Callable[[object], object],
                 result_type: T.DataType = T.StringType(), capacity: int = 15, timeout: float = 2.0,
                 workers: int = 10, ordered: bool = True) -> DataFrame:
    """Add ``lookup_value`` (``result_type``) and ``lookup_status`` to every row of ``df``."""
    schema = T.StructType([*df.schema.fields, T.StructField("lookup_value", result_type, True),
                           T.StructField("lookup_status", T.StringType(), False)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with cf.ThreadPoolExecutor(max_workers=workers) as pool:
            for pdf in batches:
                yield _run_batch(pdf, key_col, lookup, capacity, timeout, ordered, pool)

    ship_library(df.sparkSession)
    return df.mapInPandas(run, schema)
