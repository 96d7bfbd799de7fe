"""Count windows over lines that stream in.

Between batches a key is one stored row: how many values it had, the sum of its open
window, and where its last value stood. In the next batch that row stands before the
key's new values and counts as all the earlier ones, so numbering goes on and a window
can begin in one batch, or before a restart, and end in another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.ordered import keyed_prefix
from rivulet.operators.sinks import KeyedUpsertStore
from rivulet.operators.traces import materialize
from rivulet.operators.windows import Agg
from rivulet.plans.keyed import BLOCK_LINES, pair_order, pairs_of


class CountWindows:
    """Sums of every ``size`` consecutive values of a key; a short tail gives none.

    The lines of later batches must have larger line ids. Repeating a batch changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, size: int = 3, compact_every: int = 10):
        self.spark = spark
        self.size = size
        self.compact_every = compact_every
        self.full = KeyedUpsertStore(f"{path}/windows", ["key", "window_no"])
        self.open = KeyedUpsertStore(f"{path}/open", ["key"])

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Continue the windows of every key with the lines of a batch."""
        one = F.lit(1).cast("long")
        rows = pairs_of(batch).select("line_id", "pos", "key", F.col("value").cast("long").alias("total"),
                                      one.alias("values"), one.alias("in_window"))
        if self.open.exists(self.spark, batch_id):
            earlier = self.open.read(self.spark, before=batch_id).join(rows.select("key").distinct(), "key", "left_semi")
            rows = rows.unionByName(earlier.withColumn("in_window", F.pmod("values", F.lit(self.size))))
        numbered = keyed_prefix(rows, ["key"], pair_order(), F.floor(F.col("line_id") / BLOCK_LINES),
                                [Agg("n", F.col("values"), "sum")])
        windows = materialize(numbered.groupBy("key", (F.floor((F.col("n") - 1) / self.size) + 1).alias("window_no")).agg(
            F.sum("total").alias("total"), F.sum("in_window").alias("in_window"), F.max("n").alias("values"),
            F.max(F.struct("line_id", "pos")).alias("last")))
        is_full = F.col("in_window") == self.size
        self.full.upsert(windows.where(is_full).select("key", "window_no", "total"), batch_id)
        latest = windows.groupBy("key").agg(F.max(F.struct(
            "values", F.when(is_full, 0).otherwise(F.col("total")).alias("total"), "last")).alias("w"))
        self.open.upsert(latest.select("w.last.line_id", "w.last.pos", "key", "w.total", "w.values"), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.open.compact(self.spark, batch_id)

    def result(self) -> DataFrame:
        """Every full window so far."""
        return self.full.read(self.spark).select("key", "window_no", "total")


def start_count_windows(lines: DataFrame, windows: CountWindows, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep ``windows`` up to date with a stream of lines."""
    return (lines.writeStream.foreachBatch(windows.update).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
