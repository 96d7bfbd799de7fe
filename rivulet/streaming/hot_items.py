"""Hot items over a stream of clicks, complete for every window and any arrival order.

Views are kept as counts per item and 5-minute pane. A micro-batch adds its own
counts, and the windows over the panes that changed are ranked again. So windows are
right while the stream runs, the last ones included, and late views still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.ranking import top_n_per_group
from rivulet.operators.sinks import KeyedUpsertStore
from rivulet.operators.traces import materialize
from rivulet.operators.windows import Agg, sliding_aggregate, tumbling_aggregate
from rivulet.plans.shop import SLIDE_MS, TOP_N, WINDOW_MS, views


class HotItems:
    """Pane counts and the current ranking of every window, stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str, n: int = TOP_N, compact_every: int = 10):
        self.spark = spark
        self.n = n
        self.compact_every = compact_every
        self.panes = KeyedUpsertStore(f"{root.rstrip('/')}/panes", ["item_id", "pane"])
        self.ranking = KeyedUpsertStore(f"{root.rstrip('/')}/ranking", ["window_end_ms", "rank"])

    def update(self, batch: DataFrame, batch_id: int) -> None:
        seen = views(batch).select("item_id", (F.col("ts") * 1000).alias("ms"))
        counted = tumbling_aggregate(seen, ["item_id"], "ms", SLIDE_MS, [Agg("views", F.lit(1).cast("long"))])
        self.panes.add(counted.withColumnRenamed("win_start", "pane"), ["views"], batch_id)

        changed = materialize(self.panes.written(self.spark, batch_id).select("pane").distinct())
        starts = sliding_aggregate(changed, [], "pane", WINDOW_MS, SLIDE_MS, [Agg("n", F.lit(1))]).select("win_start")
        low, high = changed.agg(F.min("pane"), F.max("pane")).first()
        if low is None:
            low = high = 0
        near = self.panes.read(self.spark, before=batch_id + 1).where(F.col("pane").between(low - WINDOW_MS, high + WINDOW_MS))
        counts = (sliding_aggregate(near, ["item_id"], "pane", WINDOW_MS, SLIDE_MS, [Agg("view_count", F.col("views"))])
                  .join(starts, "win_start", "left_semi")
                  .select((F.col("win_start") + WINDOW_MS).alias("window_end_ms"), "item_id", "view_count"))
        ranked = top_n_per_group(counts, ["window_end_ms"], [F.col("view_count").desc(), F.col("item_id")], self.n)
        # Items of a window only become more, so every earlier place is written again.
        self.ranking.upsert(ranked.select("window_end_ms", F.col("rank").cast("int"), "item_id", "view_count"), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.panes.compact(self.spark, batch_id)
            self.ranking.compact(self.spark, batch_id)

    def result(self) -> DataFrame:
        """The top items of all windows: ``window_end_ms, rank, item_id, view_count``."""
        return self.ranking.read(self.spark).select("window_end_ms", "rank", "item_id", "view_count")


def start_complete_hot_items(clicks: DataFrame, items: HotItems, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep ``items`` up to date with a stream of clicks."""
    return (clicks.writeStream.foreachBatch(items.update).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
