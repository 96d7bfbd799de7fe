"""Trade tick analytics over ``trades`` (trade_id, catg, cnt, ts ms, price, qty).

There are only a handful of categories and one of them dominates, so any job
that orders rows within a category is written with the block-wise operators of
``rivulet.operators.ordered``: a plain per-category window would run on as many
tasks as there are categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordered import keyed_prefix, keyed_range_frame, keyed_rows_frame
from rivulet.operators.windows import Agg, gap_sessions, sliding_aggregate, tumbling_aggregate
from rivulet.sources.tables import read_table

# Order blocks for per-category scans: one minute of event time.
BLOCK_MS = 60_000
TRADE_COLUMNS = ["trade_id", "catg", "cnt", "ts", "price", "qty"]


def _trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "trades")


def _cnt_sum(name: str = "sum_cnt") -> Agg:
    return Agg(name, F.col("cnt").cast("long"), "sum")


def trade_category_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total trade count and number of trades per category (as written)."""
    t = _trades(spark, sf_dir).where(F.col("catg").isNotNull())
    return t.groupBy("catg").agg(F.sum(F.col("cnt").cast("long")).alias("total_cnt"),
                                 F.count(F.lit(1)).alias("n_rows"))


def trade_global_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole-table fold: sum of counts, lowest price, largest count, row count."""
    return _trades(spark, sf_dir).agg(
        F.sum(F.col("cnt").cast("long")).alias("sum_cnt"), F.min("price").alias("min_price"),
        F.max("cnt").alias("max_cnt"), F.count(F.lit(1)).alias("n_rows"))


def trade_extrema_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows holding both the table's largest count and its lowest price.

    The extrema are one row, so joining them by broadcast is bounded by
    construction; the trade table is scanned twice and never shuffled.
    """
    t = _trades(spark, sf_dir)
    extrema = t.agg(F.max("cnt").alias("_max_cnt"), F.min("price").alias("_min_price"))
    return (t.join(F.broadcast(extrema),
                   (t["cnt"] == extrema["_max_cnt"]) & (t["price"] == extrema["_min_price"]),
                   "inner")
             .select(*TRADE_COLUMNS))


def trades_with_category_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every trade with the number of distinct categories appended (a one-row side set)."""
    t = _trades(spark, sf_dir)
    side = t.where(F.col("catg").isNotNull()).select("catg").distinct().agg(
        F.count(F.lit(1)).alias("n_categories"))
    return t.crossJoin(F.broadcast(side)).select(*TRADE_COLUMNS, "n_categories")


def trade_weighted_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Integer weighted average of cnt by qty per category; 0 when the weights sum to 0."""
    t = _trades(spark, sf_dir).where(F.col("catg").isNotNull() & F.col("qty").isNotNull())
    g = t.groupBy("catg").agg(
        F.sum(F.col("cnt").cast("long") * F.col("qty").cast("long")).alias("_num"),
        F.sum(F.col("qty").cast("long")).alias("_den"))
    return g.select("catg", F.when(F.col("_den") == 0, F.lit(0).cast("long"))
                    .otherwise(F.expr("_num div _den")).alias("weighted_avg"))


def trade_tumble_avg_cnt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Integer average count per category in 1-second tumbling windows."""
    w = tumbling_aggregate(_trades(spark, sf_dir), ["catg"], "ts", 1000,
                           [_cnt_sum("_s"), Agg("_c", F.col("cnt").isNotNull().cast("long"), "sum")])
    return w.select("catg", F.timestamp_millis(F.col("win_start") + 1000).alias("win_end"),
                    F.expr("_s div _c").cast("int").alias("avg_cnt"))


def trade_slide_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of counts per category in 2-second windows sliding by 1 second."""
    w = sliding_aggregate(_trades(spark, sf_dir), ["catg"], "ts", 2000, 1000, [_cnt_sum("total_cnt")])
    return w.select("catg", F.timestamp_millis(F.col("win_start") + 2000).alias("win_end"),
                    "total_cnt")


def trade_session_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of counts per category in sessions closed by 2 seconds without trades."""
    s = gap_sessions(_trades(spark, sf_dir), ["catg"], "ts", 2000, [_cnt_sum("total_cnt")])
    return s.select("catg", F.timestamp_millis("session_end").alias("win_end"), "total_cnt")


def _block():
    return F.col("ts") - F.pmod(F.col("ts"), F.lit(BLOCK_MS))


def trade_running_sum_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running sum of counts per category in (ts, trade_id) order, one per row."""
    t = _trades(spark, sf_dir).select("trade_id", "catg", "ts", "cnt")
    r = keyed_prefix(t, ["catg"], [F.col("ts"), F.col("trade_id")], _block(), [_cnt_sum()])
    return r.select("trade_id", "catg", "ts", "cnt", "sum_cnt")


def trade_running_sum_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of counts per category up to each timestamp; equal timestamps share it."""
    t = _trades(spark, sf_dir).select("trade_id", "catg", "ts", "cnt")
    r = keyed_prefix(t, ["catg"], [F.col("ts")], _block(), [_cnt_sum()], frame="range")
    return r.select("trade_id", "catg", "ts", "cnt", "sum_cnt")


def trade_sum_last3(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of counts over each trade and the two before it in its category."""
    t = _trades(spark, sf_dir).select("trade_id", "catg", "ts", "cnt")
    r = keyed_rows_frame(t, ["catg"], [F.col("ts"), F.col("trade_id")], _block(), 2, [_cnt_sum()])
    return r.select("trade_id", "catg", "ts", "cnt", "sum_cnt")


def trade_sum_10s_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of counts per category over the 10 seconds up to each trade, inclusive."""
    t = _trades(spark, sf_dir).select("trade_id", "catg", "ts", "cnt")
    r = keyed_range_frame(t, ["catg"], "ts", 10_000, [_cnt_sum()], bucket=BLOCK_MS)
    return r.select("trade_id", "catg", "ts", "cnt", "sum_cnt")


# Reference SQL (DuckDB) for the jobs above.
TRADE_CATEGORY_TOTALS_SQL = """
SELECT catg, sum(cnt)::BIGINT AS total_cnt, count(*)::BIGINT AS n_rows FROM trades
WHERE catg IS NOT NULL GROUP BY catg
"""
TRADE_GLOBAL_AGGREGATES_SQL = """
SELECT sum(cnt)::BIGINT AS sum_cnt, min(price) AS min_price, max(cnt) AS max_cnt, count(*)::BIGINT AS n_rows
FROM trades
"""
TRADE_EXTREMA_ROWS_SQL = """
SELECT trade_id, catg, cnt, ts, price, qty FROM trades
WHERE cnt = (SELECT max(cnt) FROM trades) AND price = (SELECT min(price) FROM trades)
"""
TRADES_WITH_CATEGORY_COUNT_SQL = """
SELECT trade_id, catg, cnt, ts, price, qty,
       (SELECT count(DISTINCT catg) FROM trades)::BIGINT AS n_categories FROM trades
"""
TRADE_WEIGHTED_AVG_SQL = """
SELECT catg, CASE WHEN sum(qty::BIGINT) = 0 THEN 0
                  ELSE trunc(sum(cnt::BIGINT * qty) / sum(qty::BIGINT)) END::BIGINT AS weighted_avg
FROM trades WHERE catg IS NOT NULL AND qty IS NOT NULL GROUP BY catg
"""
TRADE_TUMBLE_AVG_CNT_SQL = """
SELECT catg, make_timestamp((ts - ts % 1000 + 1000) * 1000) AS win_end,
       trunc(sum(cnt) / count(cnt))::INTEGER AS avg_cnt
FROM trades GROUP BY catg, ts - ts % 1000
"""
TRADE_SLIDE_SUM_SQL = """
SELECT catg, make_timestamp((ts - ts % 1000 + 1000 + i * 1000) * 1000) AS win_end, sum(cnt)::BIGINT AS total_cnt
FROM trades, range(0, 2) r(i) GROUP BY 1, 2
"""
TRADE_SESSION_SUM_SQL = """
WITH g AS (SELECT catg, ts, cnt, CASE WHEN ts - lag(ts) OVER (PARTITION BY catg ORDER BY ts) <= 2000
                                    THEN 0 ELSE 1 END AS nw FROM trades),
s AS (SELECT *, sum(nw) OVER (PARTITION BY catg ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT catg, make_timestamp((max(ts) + 2000) * 1000) AS win_end, sum(cnt)::BIGINT AS total_cnt
FROM s GROUP BY catg, sid
"""
TRADE_RUNNING_SUM_ROWS_SQL = """
SELECT trade_id, catg, ts, cnt,
       sum(cnt) OVER (PARTITION BY catg ORDER BY ts, trade_id ROWS UNBOUNDED PRECEDING)::BIGINT AS sum_cnt
FROM trades
"""
TRADE_RUNNING_SUM_RANGE_SQL = """
SELECT trade_id, catg, ts, cnt,
       sum(cnt) OVER (PARTITION BY catg ORDER BY ts RANGE UNBOUNDED PRECEDING)::BIGINT AS sum_cnt
FROM trades
"""
TRADE_SUM_LAST3_SQL = """
SELECT trade_id, catg, ts, cnt,
       sum(cnt) OVER (PARTITION BY catg ORDER BY ts, trade_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::BIGINT
         AS sum_cnt
FROM trades
"""
TRADE_SUM_10S_RANGE_SQL = """
SELECT trade_id, catg, ts, cnt,
       sum(cnt) OVER (PARTITION BY catg ORDER BY ts RANGE BETWEEN 10000 PRECEDING AND CURRENT ROW)::BIGINT
         AS sum_cnt
FROM trades
"""
