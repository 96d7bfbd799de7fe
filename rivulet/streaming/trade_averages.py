"""Moving sums and averages of trades that late trades correct.

The store holds every trade once, with the results of its frame: the trade and the
few before it in its category. A trade that arrives late lies in the frames of the
trades after it, so from there on the category's results are computed again and
replace the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.ordered import keyed_rows_frame
from rivulet.operators.ranking import top_n_per_group
from rivulet.operators.sinks import KeyedUpsertStore
from rivulet.operators.traces import materialize
from rivulet.operators.windows import Agg, floor_to

BLOCK_MS = 60 * 60 * 1000
TRADE = ["trade_id", "catg", "ts", "cnt", "qty"]


def moving_results(trades: DataFrame, preceding: int) -> DataFrame:
    """Add ``sum_cnt`` and ``weighted_avg`` over each trade and those before it.

    The average weights counts by quantity, rounds toward zero, and is 0 without
    weights.
    """
    qty = F.col("qty").cast("long")
    framed = keyed_rows_frame(trades, ["catg"], [F.col("ts"), F.col("trade_id")], floor_to(F.col("ts"), BLOCK_MS), preceding, [
        Agg("sum_cnt", F.col("cnt").cast("long")), Agg("_weighted", F.col("cnt").cast("long") * qty), Agg("_weights", qty)])
    average = F.when(F.coalesce("_weights", F.lit(0)) == 0, F.lit(0).cast("long")).otherwise(F.expr("_weighted div _weights"))
    return framed.select(*trades.columns, "sum_cnt", average.alias("weighted_avg"))


class MovingAverages:
    """The store of trades with their current results."""

    def __init__(self, spark: SparkSession, path: str, preceding: int = 2, compact_every: int = 10):
        self.spark = spark
        self.preceding = preceding
        self.compact_every = compact_every
        self.store = KeyedUpsertStore(path, ["trade_id"])

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Add the trades of a batch; those known already are replays."""
        new = batch.select(*TRADE).dropDuplicates(["trade_id"])
        if not self.store.exists(self.spark, batch_id):
            self.store.upsert(moving_results(new, self.preceding), batch_id)
            return
        known = self.store.read(self.spark, before=batch_id).select(*TRADE)
        new = materialize(new.join(known.select("trade_id"), "trade_id", "left_anti").select(*TRADE))
        place = F.struct("ts", "trade_id")
        first = new.groupBy(F.col("catg").alias("_catg")).agg(F.min(place).alias("_first"))
        placed = known.join(first, F.col("catg").eqNullSafe(F.col("_catg"))).drop("_catg")
        # The frame of the first new trade reaches back to the last few before it.
        before = top_n_per_group(placed.where(place < F.col("_first")), ["catg"],
                                 [F.col("ts").desc(), F.col("trade_id").desc()], self.preceding)
        after = placed.where(place > F.col("_first"))
        rows = (new.withColumn("_old", F.lit(False))
                .union(after.select(*TRADE, F.lit(False))).union(before.select(*TRADE, F.lit(True))))
        self.store.upsert(moving_results(rows, self.preceding).where("not _old").drop("_old"), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.store.compact(self.spark, batch_id)

    def result(self) -> DataFrame:
        """Every trade with its current results."""
        return self.store.read(self.spark).select("trade_id", "catg", "ts", "sum_cnt", "weighted_avg")


def start_moving_averages(trades: DataFrame, averages: MovingAverages, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep ``averages`` up to date with a stream of trades."""
    return (trades.writeStream.foreachBatch(averages.update).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


TRADE_MOVING_AVERAGE_SQL = """
WITH t AS (SELECT DISTINCT trade_id, catg, ts, cnt::BIGINT AS cnt, qty::BIGINT AS qty FROM trades),
f AS (SELECT trade_id, catg, ts, sum(cnt) OVER w AS s, sum(cnt * qty) OVER w AS n, sum(qty) OVER w AS d FROM t
      WINDOW w AS (PARTITION BY catg ORDER BY ts, trade_id ROWS 2 PRECEDING))
SELECT trade_id, catg, ts, s::BIGINT AS sum_cnt,
       CASE WHEN coalesce(d, 0) = 0 THEN 0 ELSE (abs(n) // abs(d) * sign(n) * sign(d))::BIGINT END AS weighted_avg FROM f
"""
