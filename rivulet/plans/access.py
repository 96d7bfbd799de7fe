"""Page accesses per region over ``access_log`` (region, user_id, access_time ms).

Regions are few and skewed, so windows are computed as partial aggregates per
(region, pane or bucket) before any shuffle; sessions are merged from buckets
one gap wide (see ``rivulet.operators.windows``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.windows import Agg, gap_sessions, sliding_aggregate, tumbling_aggregate
from rivulet.sources.tables import read_table

TUMBLE_MS = 2 * 60_000
HOP_SIZE_MS = 5 * 60_000
HOP_SLIDE_MS = 2 * 60_000
SESSION_GAP_MS = 2 * 60_000


def _pv() -> Agg:
    """Accesses with a region; the null-region group therefore shows 0."""
    return Agg("pv", F.col("region").isNotNull().cast("long"), "sum")


def region_tumble_counts_of(log: DataFrame, size_ms: int = TUMBLE_MS) -> DataFrame:
    w = tumbling_aggregate(log, ["region"], "access_time", size_ms, [_pv()])
    return w.select("region", F.timestamp_millis("win_start").alias("win_start"),
                    F.timestamp_millis(F.col("win_start") + size_ms).alias("win_end"), "pv")


def region_hop_counts_of(log: DataFrame, size_ms: int = HOP_SIZE_MS,
                         slide_ms: int = HOP_SLIDE_MS) -> DataFrame:
    w = sliding_aggregate(log, ["region"], "access_time", size_ms, slide_ms, [_pv()])
    return w.select("region", F.timestamp_millis("win_start").alias("win_start"),
                    F.timestamp_millis(F.col("win_start") + size_ms).alias("win_end"), "pv")


def region_session_counts_of(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per region; ``win_end`` is the session end minus one millisecond."""
    s = gap_sessions(log, ["region"], "access_time", gap_ms, [_pv()])
    return s.select("region", F.timestamp_millis("session_start").alias("win_start"),
                    F.timestamp_millis(F.col("session_end") - 1).alias("win_end"), "pv")


def region_tumble_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accesses per region in 2-minute tumbling windows."""
    return region_tumble_counts_of(read_table(spark, sf_dir, "access_log"))


def region_hop_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accesses per region in 5-minute windows sliding every 2 minutes."""
    return region_hop_counts_of(read_table(spark, sf_dir, "access_log"))


def region_session_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accesses per region in sessions closed by 2 minutes without access."""
    return region_session_counts_of(read_table(spark, sf_dir, "access_log"))


def region_daily_counts_of(log: DataFrame, clock: Column | None = None) -> DataFrame:
    """Accesses per region per processing-time day.

    ``clock`` is the processing time of each row; by default the time the rows
    are read (``current_timestamp()``, one value per query or micro-batch). A
    recorded arrival column can be passed to replay a run exactly.
    """
    proc = clock if clock is not None else F.current_timestamp()
    day = F.date_from_unix_date(F.floor(F.unix_micros(proc) / F.lit(86_400_000_000)).cast("int"))
    return (log.withColumn("day", day)
               .groupBy("region", "day")
               .agg(F.count_if(F.col("region").isNotNull()).alias("pv")))


def region_proctime_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accesses per region per processing-time day, stamped as rows are read."""
    return region_daily_counts_of(read_table(spark, sf_dir, "access_log"))


REGION_TUMBLE_COUNTS_SQL = """
SELECT region, make_timestamp((access_time - access_time % 120000) * 1000) AS win_start,
       make_timestamp((access_time - access_time % 120000 + 120000) * 1000) AS win_end,
       count(region)::BIGINT AS pv
FROM access_log GROUP BY region, access_time - access_time % 120000
"""
REGION_HOP_COUNTS_SQL = """
WITH w AS (SELECT region, (access_time - access_time % 120000) - i * 120000 AS ws, access_time
           FROM access_log, range(0, 3) r(i))
SELECT region, make_timestamp(ws * 1000) AS win_start, make_timestamp((ws + 300000) * 1000) AS win_end,
       count(region)::BIGINT AS pv
FROM w WHERE access_time < ws + 300000 GROUP BY region, ws
"""
REGION_SESSION_COUNTS_SQL = """
WITH g AS (SELECT region, access_time AS t,
                  CASE WHEN access_time - lag(access_time) OVER (PARTITION BY region ORDER BY access_time) <= 120000
                       THEN 0 ELSE 1 END AS nw FROM access_log),
s AS (SELECT *, sum(nw) OVER (PARTITION BY region ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT region, make_timestamp(min(t) * 1000) AS win_start, make_timestamp((max(t) + 120000 - 1) * 1000) AS win_end,
       count(region)::BIGINT AS pv
FROM s GROUP BY region, sid
"""
