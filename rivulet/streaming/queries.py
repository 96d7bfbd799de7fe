"""Streaming jobs run to completion over a folder of tables.

Each function starts its streaming query on the table files of ``sf_dir``,
processes everything available, stops, and returns what the sink holds. Output
and checkpoints go to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.streaming import count_windows, hot_items, jobs, region_windows, trade_averages
from rivulet.streaming.sources import table_stream


def hot_items_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top three items of every 60/5-minute window, from clicks that stream in."""
    root = jobs.scratch_folder(spark, "hot-items")
    items = hot_items.HotItems(spark, f"{root}/out")
    hot_items.start_complete_hot_items(table_stream(spark, sf_dir, "user_behavior"), items, f"{root}/ck").awaitTermination()
    return items.result()


def region_windows_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accesses per region in tumbling, sliding, session and processing-day windows."""
    root = jobs.scratch_folder(spark, "region-windows")
    windows = region_windows.RegionWindows(spark, f"{root}/out")
    region_windows.start_region_windows(table_stream(spark, sf_dir, "access_arrivals"), windows, f"{root}/ck").awaitTermination()
    return windows.result()


def trade_moving_average_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every trade with the sum and weighted average over it and the two before it."""
    root = jobs.scratch_folder(spark, "trade-averages")
    averages = trade_averages.MovingAverages(spark, f"{root}/out")
    trade_averages.start_moving_averages(table_stream(spark, sf_dir, "trades"), averages, f"{root}/ck").awaitTermination()
    return averages.result()


def count_window_sums_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of every three consecutive values of a key, from lines that stream in."""
    root = jobs.scratch_folder(spark, "count-windows")
    windows = count_windows.CountWindows(spark, f"{root}/out")
    count_windows.start_count_windows(table_stream(spark, sf_dir, "keyed_lines"), windows, f"{root}/ck").awaitTermination()
    return windows.result()


def running_count_state_lookup(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """Run the per-key running count over the lines, then read its saved state."""
    root = jobs.scratch_folder(spark, "running-count")
    store = jobs.KeyedUpsertStore(f"{root}/store", ["key"])
    q = jobs.start_resumable_running_count(table_stream(spark, sf_dir, "keyed_lines"), store, f"{root}/ck")
    q.awaitTermination()
    return jobs.state_lookup(spark, f"{root}/ck", key)


def trace_dependency_stream_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tracing-message relink job as a stream; returns the current daily links."""
    root = jobs.scratch_folder(spark, "trace-links")
    relinker = jobs.TraceRelinker(spark, f"{root}/state")
    q = jobs.start_trace_relink(table_stream(spark, sf_dir, "span_messages"), relinker, f"{root}/ck")
    q.awaitTermination()
    return relinker.result()
