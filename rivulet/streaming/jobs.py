"""Structured Streaming jobs.

Each job takes a streaming DataFrame, writes through a sink that tolerates
replay (file sinks with their commit log, or ``foreachBatch`` into a store keyed
by batch id) and keeps its progress in a checkpoint folder, so it can be
stopped and restarted without losing or doubling input. ``trigger`` defaults to
``availableNow`` (process what is there, then stop); pass
``{"processingTime": "5 seconds"}`` for a continuously running job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.json import string_field, variant_of
from rivulet.functions.text import keyed_pairs
from rivulet.functions.time import utc_date
from rivulet.operators.ranking import top_n_per_group
from rivulet.operators.sinks import KeyedUpsertStore, stream_to_delimited, write_delimited
from rivulet.operators.traces import materialize, trace_link_counts
from rivulet.plans.shop import SLIDE_MS, TOP_N, WINDOW_MS, views
from rivulet.plans.traces import decode_span_messages, distinct_spans_of, to_span_frame
from rivulet.session import checkpoint_dir


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output and checkpoint under the shared checkpoint root."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


# -- hot items ------------------------------------------------------------------------

def hot_items_counts_stream(clicks: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Per-item view counts of 60/5-minute windows, emitted once per window.

    The watermark trails event time by ``delay``; a window is emitted (append
    mode) when the watermark passes its end, which is the per-window timer.
    Views are first counted per item and 5-minute pane; the sliding windows
    then add up pane counts, so state holds one entry per item, pane and
    window instead of one per view and window. A pane's time is its last
    instant (``window_time``), which carries the watermark to the second stage
    and falls in exactly the windows that cover the pane.
    """
    slide = f"{SLIDE_MS // 60000} minutes"
    v = views(clicks).select("item_id", F.timestamp_seconds("ts").alias("event_time"))
    panes = (v.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", slide), "item_id")
              .agg(F.count(F.lit(1)).alias("pane_count"))
              .select("item_id", F.window_time("window").alias("pane_time"), "pane_count"))
    return (panes.groupBy(F.window("pane_time", f"{WINDOW_MS // 60000} minutes", slide), "item_id")
                 .agg(F.sum("pane_count").alias("view_count")))


def start_hot_items(clicks: DataFrame, sink_path: str, checkpoint: str,
                    trigger: dict | None = None, n: int = TOP_N) -> StreamingQuery:
    """Rank finished windows in each micro-batch and write the top ``n`` per window.

    A window's counts arrive complete in one micro-batch (append mode), so
    ranking inside the batch is final. Each batch overwrites its own folder,
    which makes a replayed batch harmless.
    """
    counts = hot_items_counts_stream(clicks)

    def rank(batch: DataFrame, batch_id: int) -> None:
        ended = batch.select((F.unix_millis("window.end")).alias("window_end_ms"), "item_id", "view_count")
        ranked = top_n_per_group(ended, ["window_end_ms"],
                                 [F.col("view_count").desc(), F.col("item_id").asc()], n)
        (ranked.select("window_end_ms", F.col("rank").cast("int"), "item_id", "view_count")
               .write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id:020d}"))

    writer = (counts.writeStream.outputMode("append").foreachBatch(rank)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def read_hot_items(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).drop("batch")


# -- running counts with an upsert sink ------------------------------------------------

def key_totals_stream(lines: DataFrame) -> DataFrame:
    pairs = keyed_pairs(lines, keep=("line_id",))
    return pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n_pairs"),
                                    F.sum(F.col("value").cast("long")).alias("value_sum"))


def start_upsert(aggregated: DataFrame, store: KeyedUpsertStore, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Stream an updating aggregate into ``store`` (update mode, one write per batch).

    Spark keeps the running state in the checkpoint, so a restart resumes the
    counts; a batch re-run after a failure rewrites the same write id.
    """
    writer = (aggregated.writeStream.outputMode("update").foreachBatch(store.foreach_batch())
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def start_resumable_running_count(lines: DataFrame, store: KeyedUpsertStore, checkpoint: str,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Per-key pair count and value sum, state saved with each micro-batch.

    With ``trigger={"processingTime": "5 seconds"}`` the state is committed every
    five seconds.
    """
    return start_upsert(key_totals_stream(lines), store, checkpoint, trigger)


def name_counts_stream(logs: DataFrame) -> DataFrame:
    v = variant_of(F.col("value"))
    named = logs.select(string_field(v, "name").alias("name")).where(F.col("name").isNotNull())
    return named.groupBy("name").agg(F.count(F.lit(1)).alias("count"))


def state_lookup(spark: SparkSession, checkpoint: str, key: str | None = None) -> DataFrame:
    """Current per-key state of a running count job, read from its checkpoint.

    Reads the committed state store of the aggregation without touching the
    running query; with ``key`` only that key's row is returned.
    """
    state = spark.read.format("statestore").load(checkpoint)
    # The aggregation buffer holds the count and the sum, in that order, under
    # Spark's internal field names.
    out = state.select(F.col("key.key").alias("key"), "value.*").toDF("key", "n_pairs", "value_sum")
    return out.where(F.col("key") == key) if key is not None else out


# -- file copy -------------------------------------------------------------------------

def start_csv_copy(source: DataFrame, sink_path: str, checkpoint: str, sep: str = "|",
                   trigger: dict | None = None) -> StreamingQuery:
    """Append every source row to a delimited file sink exactly once per occurrence."""
    return stream_to_delimited(source, sink_path, checkpoint, sep, trigger)


# -- traces to daily dependency links ---------------------------------------------------

class TraceRelinker:
    """``foreachBatch`` state for the tracing-message pipeline.

    Per micro-batch: decode messages (undecodable ones go to quarantine), add
    the spans to a span store, relink every trace the batch touched from all of
    its spans, replace those traces' links in a per-trace store, and rebuild the
    daily totals of the affected days. All stores are folders of Parquet written
    per batch id, so replaying a batch changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 10, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self.buckets = buckets
        self.trace_links = KeyedUpsertStore(f"{self.root}/trace_links", ["trace_id"])
        self.daily = KeyedUpsertStore(f"{self.root}/daily_links", ["id"], ["day"], deletes_col="live")

    def _spans(self) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.root}/spans").parquet(f"{self.root}/spans")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spans, quarantined = decode_span_messages(batch)
        quarantined.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id:020d}")
        # The span store is laid out by trace bucket, so a batch that touches few
        # traces reads only their buckets. Large buckets are written by several tasks.
        (spans.withColumn("bucket", F.pmod(F.xxhash64("trace_id"), F.lit(self.buckets)).cast("int"))
              .hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket")
              .parquet(f"{self.root}/spans/batch={batch_id:020d}"))
        if not self._has_buckets(f"{self.root}/spans/batch={batch_id:020d}"):
            return  # nothing decodable in this batch
        # Later steps read the decoded batch back instead of decoding it again.
        written = self.spark.read.parquet(f"{self.root}/spans/batch={batch_id:020d}")
        touched = written.select("trace_id").distinct()
        # At most ``buckets`` small integers reach the driver.
        hit = [r.bucket for r in written.select("bucket").distinct().collect()]
        all_spans = (self._spans().where((F.col("batch") <= batch_id) & F.col("bucket").isin(hit))
                         .drop("batch", "bucket"))
        mine = all_spans.join(touched, "trace_id", "left_semi")
        days = mine.groupBy("trace_id").agg(utc_date(F.min("received_at")).alias("day"))
        links = trace_link_counts(to_span_frame(distinct_spans_of(mine)))
        per_trace = (touched.join(days, "trace_id", "left")
                            .join(links, "trace_id", "left")
                            .groupBy("trace_id", "day")
                            .agg(F.filter(F.collect_list(F.struct("parent", "child", "call_count",
                                                                  "error_count")),
                                          lambda x: x["parent"].isNotNull()).alias("links")))
        # A trace can move to another day; the day it leaves is summed again as well.
        left = (materialize(self.trace_links.read(self.spark).join(touched, "trace_id", "left_semi")
                            .select("day").distinct()) if self._has_daily() else None)
        self.trace_links.upsert(per_trace, batch_id)
        per_trace = self.trace_links.written(self.spark, batch_id)
        current = self.trace_links.read(self.spark)
        edges = current.select("day", F.explode("links").alias("l"))
        daily = (edges.groupBy("day", F.col("l.parent").alias("parent"), F.col("l.child").alias("child"))
                      .agg(F.sum("l.call_count").alias("call_count"),
                           F.sum("l.error_count").alias("error_count")))
        affected = per_trace.select("day").distinct()
        if left is not None:
            affected = affected.union(left).distinct()
        fresh = daily.join(affected, "day", "left_semi").select(
            "day", F.concat_ws("|", "parent", "child").alias("id"), "parent", "child",
            "call_count", "error_count", F.lit(True).alias("live"))
        if self._has_daily():
            # Edges of an affected day that no longer occur are written as deletions.
            before = (self.daily.read(self.spark, deletes_col="live")
                          .join(affected, "day", "left_semi")
                          .join(fresh.select("day", "id"), ["day", "id"], "left_anti"))
            fresh = fresh.unionByName(before.withColumn("live", F.lit(False)))
        self.daily.upsert(fresh, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            # Bounded reads for later batches: snapshot both stores.
            self.trace_links.compact(self.spark, batch_id)
            self.daily.compact(self.spark, batch_id)

    def _has_buckets(self, folder: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(conf)
        return fs.exists(path) and any(st.getPath().getName().startswith("bucket=")
                                       for st in fs.listStatus(path))

    def _has_daily(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.daily.path)
        return path.getFileSystem(conf).exists(path)

    def result(self) -> DataFrame:
        """Current daily links: per (day, id), the latest live document."""
        return self.daily.read(self.spark, deletes_col="live").select(
            "day", "id", "parent", "child", "call_count", "error_count")


def start_trace_relink(messages: DataFrame, relinker: TraceRelinker, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    writer = (messages.writeStream.foreachBatch(relinker.process)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


# -- stream-stream join -----------------------------------------------------------------------

def same_second_view_buy_stream(clicks: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Views and purchases of one user in the same second, joined as two streams.

    Both sides carry a watermark and the join condition bounds event time on
    both sides (equal seconds), so Spark drops join state once the watermark
    passes it; rows later than the watermark are not joined.
    """
    ev = (clicks.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
                .withColumn("event_time", F.timestamp_seconds("ts")))
    v = (ev.where(F.col("behavior") == "pv")
           .select(F.col("user_id").alias("v_user"), F.col("ts").alias("v_ts"),
                   F.col("item_id").alias("view_item_id"), F.col("event_time").alias("v_time"))
           .withWatermark("v_time", delay))
    b = (ev.where(F.col("behavior") == "buy")
           .select(F.col("user_id").alias("b_user"), F.col("ts").alias("b_ts"),
                   F.col("item_id").alias("buy_item_id"), F.col("event_time").alias("b_time"))
           .withWatermark("b_time", delay))
    cond = ((F.col("v_user") == F.col("b_user")) & (F.col("v_ts") == F.col("b_ts"))
            & (F.col("b_time") >= F.col("v_time")) & (F.col("b_time") <= F.col("v_time")))
    return v.join(b, cond, "inner").select(F.col("v_user").alias("user_id"), F.col("v_ts").alias("ts"),
                                           "view_item_id", "buy_item_id")


# -- global extrema with retraction -------------------------------------------------------------

class ExtremaTracker:
    """``foreachBatch`` state for the rows holding both the largest count and the
    lowest price seen so far.

    Kept state is the two extrema and the rows that currently hold both; a row
    that stops qualifying can never qualify again (the maximum only grows and
    the minimum only falls), so the state stays as small as the answer. Each
    batch writes the complete current answer under its batch id; ``result``
    reads the latest, so earlier answers are retracted by replacement.
    """

    COLUMNS = ["trade_id", "catg", "cnt", "ts", "price", "qty"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _previous(self, batch_id: int) -> DataFrame | None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/answers")
        if not path.getFileSystem(conf).exists(path):
            return None
        answers = self.spark.read.parquet(f"{self.root}/answers").where(F.col("batch") < batch_id)
        last = answers.agg(F.max("batch")).first()[0]
        return None if last is None else answers.where(F.col("batch") == last).drop("batch")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*self.COLUMNS)
        prev = self._previous(batch_id)
        b = rows.agg(F.max("cnt").alias("mx"), F.min("price").alias("mn"))
        if prev is not None:
            p = prev.agg(F.max("_max_cnt").alias("pmx"), F.min("_min_price").alias("pmn"))
            ext = b.crossJoin(p).select(F.greatest("mx", "pmx").alias("_max_cnt"),
                                        F.least("mn", "pmn").alias("_min_price"))
            kept = prev.select(*self.COLUMNS).where(F.col("trade_id").isNotNull())
            candidates = kept.unionByName(rows)
        else:
            ext = b.select(F.col("mx").alias("_max_cnt"), F.col("mn").alias("_min_price"))
            candidates = rows
        answer = (candidates.crossJoin(F.broadcast(ext))
                            .where((F.col("cnt") == F.col("_max_cnt")) & (F.col("price") == F.col("_min_price"))))
        # A marker row keeps the extrema when no row holds both.
        marker = ext.select(*[F.lit(None).cast(t).alias(c) for c, t in
                              [("trade_id", "bigint"), ("catg", "string"), ("cnt", "int"), ("ts", "bigint"),
                               ("price", "double"), ("qty", "int")]], "_max_cnt", "_min_price")
        (answer.unionByName(marker).write.mode("overwrite")
               .parquet(f"{self.root}/answers/batch={batch_id:020d}"))

    def result(self) -> DataFrame:
        answers = self.spark.read.parquet(f"{self.root}/answers")
        last = answers.agg(F.max("batch")).first()[0]
        return (answers.where((F.col("batch") == last) & F.col("trade_id").isNotNull())
                       .select(*self.COLUMNS))


def start_extrema_rows(trades: DataFrame, tracker: ExtremaTracker, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    writer = trades.writeStream.foreachBatch(tracker.process).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


# -- region windows and parsed topics into delimited files -------------------------------------------

def region_tumble_counts_stream(log: DataFrame, size: str = "2 minutes",
                                delay: str = "10 minutes") -> DataFrame:
    """Accesses per region in tumbling event-time windows, closed by a watermark
    that trails the latest access time by ``delay`` (bounded disorder).

    Each window is emitted once, when the watermark passes its end; accesses
    later than the watermark are not counted.
    """
    ev = log.withColumn("event_time", F.timestamp_millis("access_time"))
    counts = (ev.withWatermark("event_time", delay)
                .groupBy(F.window("event_time", size), "region")
                .agg(F.count("region").alias("pv")))
    return counts.select("region", F.col("window.start").alias("win_start"),
                         F.col("window.end").alias("win_end"), "pv")


def start_delimited(stream: DataFrame, sink_path: str, checkpoint: str, sep: str = "|",
                    trigger: dict | None = None) -> StreamingQuery:
    """Append a stream's rows to a delimited file sink (replay-safe through its log)."""
    return stream_to_delimited(stream, sink_path, checkpoint, sep, trigger)


def start_parse_to_delimited(messages: DataFrame, parse, sink_path: str, quarantine_path: str,
                             checkpoint: str, sep: str = "|", trigger: dict | None = None) -> StreamingQuery:
    """Parse topic messages per micro-batch: good rows to a delimited sink, bad
    messages (offset and raw value) to a quarantine folder.

    ``parse(batch) -> (rows, quarantined)``. Each batch writes under its id, so a
    replayed batch replaces its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows, bad = parse(batch)
        write_delimited(rows, f"{sink_path}/batch={batch_id:020d}", sep=sep)
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id:020d}")

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
