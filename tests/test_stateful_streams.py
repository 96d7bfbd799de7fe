import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from rivulet.plans import patterns
from rivulet.sources.tables import read_table
from rivulet.streaming.sources import table_stream
from rivulet.streaming.stateful import late_sessions_stream, matches_of_parts, open_sessions, pattern_parts_stream
from tests.support import sf_dir, spark_rows


def _write_parts(df, folder, name, order_col, parts):
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        lo = bounds[0] + i * step
        part = df.where((F.col(order_col) >= lo) & (F.col(order_col) < lo + step))
        staging = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
        part.coalesce(1).write.mode("overwrite").parquet(f"{staging}/d")
        (single,) = glob.glob(f"{staging}/d/part-*.parquet")
        shutil.copy(single, f"{folder}/{name}-{i}.parquet")


def _run_to_memory(df, name, checkpoint):
    q = (df.writeStream.format("memory").queryName(name).outputMode("append")
           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    assert q.awaitTermination(600)


def test_pattern_stream_equals_batch(spark):
    folder = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="pattern-", dir="/tmp")
    events = read_table(spark, folder, "pattern_events")
    _write_parts(events, f"{work}/src", "pattern_events", "event_seq", 3)
    stream = pattern_parts_stream(table_stream(spark, f"{work}/src", "pattern_events", 1))
    parts = (stream.writeStream.format("parquet").option("path", f"{work}/parts")
             .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start())
    assert parts.awaitTermination(600)
    got = spark_rows(matches_of_parts(spark.read.parquet(f"{work}/parts")))
    assert got == spark_rows(patterns.pattern_matches_of(events))


def test_pattern_state_does_not_grow_while_an_end_is_awaited(spark):
    work = tempfile.mkdtemp(prefix="pattern-", dir="/tmp")
    # A start and a middle in turn, and never an end.
    n = F.col("id")
    events = spark.range(2000).select(
        n.alias("event_seq"), F.lit(1).cast("long").alias("stream_id"), F.when(n % 2 == 0, 5).otherwise(1).alias("id"),
        F.lit("x").alias("name"), (n % 2 == 1).alias("is_sub"), F.lit(20.0).alias("volume"),
        F.timestamp_seconds(n).alias("event_time"))
    _write_parts(events, f"{work}/src", "pattern_events", "event_seq", 2)
    _run_to_memory(pattern_parts_stream(table_stream(spark, f"{work}/src", "pattern_events", 1)), "waiting", f"{work}/ck")
    assert spark.table("waiting").count() == 1000
    state = spark.read.format("statestore").load(f"{work}/ck").select("value.groupState.state").first()[0]
    assert len(state) < 200


def test_late_session_stream_one_row_per_batch(spark):
    # A known order of arrivals, one row per micro-batch, then a sentinel far in the future.
    base = 1_000_000_000_000
    rows = [("a", "1", 50000), ("a", "2", 54000), ("a", "3", 79900), ("a", "4", 115000),
            ("b", "5", 100000), ("b", "6", 108000), ("c", "7", 1000), ("z", None, 10_000_000)]
    work = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    os.makedirs(f"{work}/src")
    for i, (k, v, t) in enumerate(rows, start=1):
        df = spark.createDataFrame([(i, k, v, base + t)], "arrival_seq bigint, key string, value string, ts bigint")
        staging = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
        df.coalesce(1).write.parquet(f"{staging}/d")
        (single,) = glob.glob(f"{staging}/d/part-*.parquet")
        shutil.copy(single, f"{work}/src/session_events-{i:03d}.parquet")
    out = late_sessions_stream(table_stream(spark, f"{work}/src", "session_events", 1), 10_000, 5_000, 1_000)
    _run_to_memory(out, "late_stream_out", f"{work}/ck")
    res = spark.table("late_stream_out")
    emitted = {(r.key, r.joined) for r in res.where("kind = 'session'").collect()}
    still_open = {(r.key, r.joined) for r in open_sessions(spark, f"{work}/ck").collect()}
    assert emitted | still_open == {("a", "1-2"), ("a", "3"), ("b", "5-6"), ("a", "4"), ("z", "")}
    assert [r.tagged for r in res.where("kind = 'rejected'").collect()] == ["rejected_7"]


def test_changelog_stream_equals_batch(spark):
    from rivulet.plans import logs
    from rivulet.streaming.stateful import name_changelog_stream
    folder = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="changelog-", dir="/tmp")
    messages = read_table(spark, folder, "log_messages")
    _write_parts(messages, f"{work}/src", "log_messages", "kafka_offset", 3)
    accepted, _ = logs.strict_split_of(table_stream(spark, f"{work}/src", "log_messages", 1))
    _run_to_memory(name_changelog_stream(accepted), "changelog_out", f"{work}/ck")
    got = spark_rows(spark.table("changelog_out"))
    assert got == spark_rows(logs.log_name_count_changelog(spark, folder))


def test_ttl_state_stream_equals_batch(spark):
    from rivulet.plans import keyed
    folder = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="ttl-", dir="/tmp")
    lines = read_table(spark, folder, "keyed_lines")
    _write_parts(lines, f"{work}/src", "keyed_lines", "line_id", 3)
    from rivulet.streaming.stateful import ttl_state_stream
    pairs = keyed.pairs_of(table_stream(spark, f"{work}/src", "keyed_lines", 1))
    _run_to_memory(ttl_state_stream(pairs), "ttl_out", f"{work}/ck")
    out = spark.table("ttl_out")
    assert spark_rows(out.select("line_id", "pos", "key", "value", "running_min")) == spark_rows(
        keyed.keyed_running_min_ttl(spark, folder))
    assert spark_rows(out.select("line_id", "pos", "key", "count")) == spark_rows(
        keyed.keyed_running_count_ttl(spark, folder))
    assert spark_rows(out.select("line_id", "pos", "key", "running_sum")) == spark_rows(
        keyed.keyed_map_sum_ttl(spark, folder))
