"""Page accesses per region in four kinds of window, kept up to date by one stream.

Every kind has its own sink of ``|``-delimited text with one document for each region
and window. A micro-batch is counted first and then added to the documents it
touches, so late rows count too, in any order. Sessions are merged instead: a late
row can join two of them, and the documents that are no longer true are deleted. A
repeated batch starts from what was there before it and writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.sinks import KeyedUpsertStore
from rivulet.operators.traces import materialize
from rivulet.operators.windows import count_in_window, gap_sessions, sliding_aggregate, tumbling_aggregate

TUMBLE_MS = SLIDE_MS = GAP_MS = 2 * 60 * 1000
HOP_MS = 5 * 60 * 1000
DAY_MS = 24 * 60 * 60 * 1000
DOCUMENT = "region string, start bigint, end bigint, count bigint, live boolean"


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Join sessions ``region, start, end, count`` of a region that overlap or touch."""
    order = Window.partitionBy("region").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reached, 0).otherwise(1)
    return (sessions.withColumn("_opens", opens).withColumn("_n", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("region", "_n").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("count").alias("count"))
            .drop("_n"))


class RegionWindows:
    """The four sinks below ``root`` and how a micro-batch changes them."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 10):
        self.spark = spark
        self.compact_every = compact_every
        self.sinks = {kind: KeyedUpsertStore(f"{root.rstrip('/')}/{kind}", ["region", "start"], deletes_col="live",
                                             delimited=DOCUMENT)
                      for kind in ("tumble", "hop", "session", "day")}

    def update(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("region", "access_time", F.unix_millis("read_at").alias("read_ms"))
        count = [count_in_window("region")]
        counted = {
            "tumble": (tumbling_aggregate(rows, ["region"], "access_time", TUMBLE_MS, count), TUMBLE_MS),
            "hop": (sliding_aggregate(rows, ["region"], "access_time", HOP_MS, SLIDE_MS, count), HOP_MS),
            "day": (tumbling_aggregate(rows, ["region"], "read_ms", DAY_MS, count), DAY_MS),
        }
        for kind, (found, size) in counted.items():
            self.sinks[kind].add(found.select("region", F.col("win_start").alias("start"), (F.col("win_start") + size).alias("end"),
                                              "count", F.lit(True).alias("live")), ["count"], batch_id)
        self._update_sessions(gap_sessions(rows, ["region"], "access_time", GAP_MS, count), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            for sink in self.sinks.values():
                sink.compact(self.spark, batch_id)

    def _update_sessions(self, found: DataFrame, batch_id: int) -> None:
        sink = self.sinks["session"]
        new = materialize(found.select("region", F.col("session_start").alias("start"), F.col("session_end").alias("end"), "count"))
        if not sink.exists(self.spark, batch_id):
            sink.upsert(new.withColumn("live", F.lit(True)), batch_id)
            return
        reach = new.groupBy(F.col("region").alias("_region")).agg(F.min("start").alias("_low"), F.max("end").alias("_high"))
        touched = materialize(
            sink.read(self.spark, before=batch_id)
            .join(reach, F.col("region").eqNullSafe(F.col("_region")) & (F.col("start") <= F.col("_high")) & (F.col("end") >= F.col("_low")))
            .select("region", "start", "end", "count"))
        merged = materialize(merge_sessions(new.union(touched)))
        kept = merged.select(F.col("region").alias("_region"), F.col("start").alias("_start"))
        gone = touched.join(kept, F.col("region").eqNullSafe(F.col("_region")) & (F.col("start") == F.col("_start")), "left_anti")
        sink.upsert(merged.withColumn("live", F.lit(True)).union(gone.withColumn("live", F.lit(False))), batch_id)

    def result(self) -> DataFrame:
        """All current windows: ``kind, region, win_start, win_end, pv``."""
        parts = [sink.read(self.spark).select(
            F.lit(kind).alias("kind"), "region", F.timestamp_millis("start").alias("win_start"),
            F.timestamp_millis(F.col("end") - int(kind == "session")).alias("win_end"), F.col("count").alias("pv"))
            for kind, sink in self.sinks.items()]
        return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def start_region_windows(arrivals: DataFrame, windows: RegionWindows, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep ``windows`` up to date with a stream of ``region, access_time, read_at``."""
    return (arrivals.writeStream.foreachBatch(windows.update).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


REGION_WINDOWS_SQL = """
WITH a AS (SELECT region, access_time AS t, epoch_ms(read_at) AS r FROM access_arrivals),
w AS (
  SELECT 'tumble' AS kind, region, t // 120000 * 120000 AS s, t // 120000 * 120000 + 120000 AS e FROM a
  UNION ALL SELECT 'day', region, r // 86400000 * 86400000, r // 86400000 * 86400000 + 86400000 FROM a
  UNION ALL SELECT 'hop', region, s, s + 300000 FROM (
    SELECT region, t, unnest([t // 120000 * 120000 - 240000, t // 120000 * 120000 - 120000, t // 120000 * 120000]) AS s FROM a)
    WHERE t < s + 300000),
o AS (SELECT region, t, CASE WHEN t - lag(t) OVER (PARTITION BY region ORDER BY t) <= 120000 THEN 0 ELSE 1 END AS o FROM a),
n AS (SELECT region, t, sum(o) OVER (PARTITION BY region ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM o),
c AS (SELECT kind, region, s, e, count(region) AS pv FROM w GROUP BY ALL
  UNION ALL SELECT 'session', region, min(t), max(t) + 119999, count(region) FROM n GROUP BY region, n)
SELECT kind, region, make_timestamp(s * 1000) AS win_start, make_timestamp(e * 1000) AS win_end, pv FROM c
"""
