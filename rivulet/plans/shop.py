"""Shop click analytics over ``user_behavior`` (user, item, category, behavior, ts).

The flagship job ranks the most viewed items of every 60-minute window sliding
by 5 minutes. Views are counted per item and 5-minute pane first, so the hot
item (about a tenth of all clicks) is reduced by partial aggregation before any
shuffle, and only the pane table is expanded into the twelve windows covering
each pane.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordered import keyed_row_number
from rivulet.operators.ranking import top_n_per_group
from rivulet.operators.windows import Agg, gap_sessions, sliding_aggregate
from rivulet.sources.tables import read_csv_table, read_table

WINDOW_MS = 60 * 60 * 1000
SLIDE_MS = 5 * 60 * 1000
TOP_N = 3


def views(clicks: DataFrame) -> DataFrame:
    """Page views with a known event time; behavior must be exactly ``pv``."""
    return clicks.where((F.col("behavior") == "pv") & F.col("ts").isNotNull())


def item_window_view_counts_of(clicks: DataFrame, size_ms: int = WINDOW_MS,
                               slide_ms: int = SLIDE_MS) -> DataFrame:
    """View count per item and sliding window, labelled with the window end in ms."""
    v = views(clicks).select("item_id", (F.col("ts") * 1000).alias("ts_ms"))
    counts = sliding_aggregate(v, ["item_id"], "ts_ms", size_ms, slide_ms,
                               [Agg("view_count", F.lit(1).cast("long"), "sum")])
    return counts.select("item_id", (F.col("win_start") + F.lit(size_ms)).alias("window_end_ms"),
                         "view_count")


def hot_items_of(clicks: DataFrame, n: int = TOP_N, size_ms: int = WINDOW_MS,
                 slide_ms: int = SLIDE_MS) -> DataFrame:
    """Top ``n`` items per window by views (ties: smaller item id)."""
    counts = item_window_view_counts_of(clicks, size_ms, slide_ms)
    ranked = top_n_per_group(counts, ["window_end_ms"],
                             [F.col("view_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end_ms", F.col("rank").cast("int").alias("rank"),
                         "item_id", "view_count")


def ranking_report_of(ranked: DataFrame) -> DataFrame:
    """One text per window: ``No<i>: item_id=<id> view_count=<n>`` lines, labels from No0."""
    grouped = ranked.groupBy("window_end_ms").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item_id", "view_count"))).alias("items"))
    lines = F.transform(
        "items",
        lambda r: F.format_string("No%d: item_id=%d view_count=%d",
                                  r["rank"] - 1, r["item_id"], r["view_count"]))
    return grouped.select("window_end_ms", F.array_join(lines, "\n").alias("report"))


def hot_items_top3(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three most viewed items of every 60-minute window sliding by 5 minutes."""
    return hot_items_of(read_table(spark, sf_dir, "user_behavior"))


def hot_items_top3_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """The same ranking read from the headerless click CSV (userId, itemId,
    categoryId, behavior, timestamp)."""
    return hot_items_of(read_csv_table(spark, csv_path, "user_behavior"))


def hot_items_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Printable ranking text per window."""
    return ranking_report_of(hot_items_top3(spark, sf_dir))


def item_window_view_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """View count of every item in every 60/5-minute sliding window, by window end."""
    return item_window_view_counts_of(read_table(spark, sf_dir, "user_behavior"))


def item_pv_buy_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items both viewed and bought, with both counts.

    This is the inner join of the per-item view counts and purchase counts; both
    sides are keyed by item, so it is computed as one grouped aggregate with
    conditional counts (one shuffle, map-side combined) and a filter.
    """
    clicks = read_table(spark, sf_dir, "user_behavior")
    counts = clicks.groupBy("item_id").agg(
        F.count_if(F.col("behavior") == "pv").alias("pv_count"),
        F.count_if(F.col("behavior") == "buy").alias("buy_count"))
    return counts.where((F.col("pv_count") > 0) & (F.col("buy_count") > 0))


def _hour_block(ts: str = "ts"):
    return F.floor(F.col(ts) / 3600)


def user_view_buy_zip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user, the i-th view paired with the i-th purchase in time order.

    Each side is numbered per user with a two-level scan (hour blocks), then the
    sides are joined on (user, number): min(views, purchases) rows per user.
    """
    clicks = read_table(spark, sf_dir, "user_behavior").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    order = [F.col("ts"), F.col("item_id")]

    def numbered(behavior: str, prefix: str) -> DataFrame:
        side = clicks.where(F.col("behavior") == behavior).select("user_id", "item_id", "ts")
        side = keyed_row_number(side, ["user_id"], order, _hour_block(), "pair_no")
        return side.select("user_id", "pair_no", F.col("item_id").alias(f"{prefix}_item_id"),
                           F.col("ts").alias(f"{prefix}_ts"))

    return numbered("pv", "view").join(numbered("buy", "buy"), ["user_id", "pair_no"], "inner")


def same_second_view_buy_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Views and purchases of one user in the same second (event-time equi-join)."""
    clicks = read_table(spark, sf_dir, "user_behavior").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    v = clicks.where(F.col("behavior") == "pv").select(
        "user_id", "ts", F.col("item_id").alias("view_item_id"))
    b = clicks.where(F.col("behavior") == "buy").select(
        "user_id", "ts", F.col("item_id").alias("buy_item_id"))
    return v.join(b, ["user_id", "ts"], "inner").select(
        "user_id", "ts", "view_item_id", "buy_item_id")


def distinct_user_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (user, item) pairs among clicks with a known user."""
    clicks = read_table(spark, sf_dir, "user_behavior")
    return clicks.where(F.col("user_id").isNotNull()).select("user_id", "item_id").distinct()


SESSION_GAP_S = 1800


def user_click_sessions_of(clicks: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    rows = clicks.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    sessions = gap_sessions(rows, ["user_id"], "ts", gap_s, [
        Agg("events", F.lit(1).cast("long"), "sum"),
        Agg("views", (F.col("behavior") == "pv").cast("long"), "sum"),
        Agg("buys", (F.col("behavior") == "buy").cast("long"), "sum"),
    ])
    return sessions.select("user_id", "session_start", "session_end",
                           F.coalesce("events", F.lit(0)).alias("events"),
                           F.coalesce("views", F.lit(0)).alias("views"),
                           F.coalesce("buys", F.lit(0)).alias("buys"))


def user_click_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-user sessions with a 30-minute inactivity gap, with event, view and buy counts."""
    return user_click_sessions_of(read_table(spark, sf_dir, "user_behavior"))


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
HOT_ITEMS_TOP3_SQL = """
WITH v AS (SELECT item_id, ts * 1000 AS ms FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL),
w AS (SELECT item_id, (ms - (ms % 300000)) - i * 300000 + 3600000 AS window_end_ms
      FROM v, range(0, 12) r(i)),
c AS (SELECT item_id, window_end_ms, count(*)::BIGINT AS view_count FROM w GROUP BY 1, 2)
SELECT window_end_ms, rank::INTEGER AS rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rank FROM c)
WHERE rank <= 3
"""

ITEM_WINDOW_VIEW_COUNTS_SQL = """
WITH v AS (SELECT item_id, ts * 1000 AS ms FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL),
w AS (SELECT item_id, (ms - (ms % 300000)) - i * 300000 + 3600000 AS window_end_ms
      FROM v, range(0, 12) r(i))
SELECT item_id, window_end_ms, count(*)::BIGINT AS view_count FROM w GROUP BY 1, 2
"""

HOT_ITEMS_REPORT_SQL = """
WITH t AS (""" + HOT_ITEMS_TOP3_SQL + """)
SELECT window_end_ms,
       string_agg('No' || (rank - 1) || ': item_id=' || item_id || ' view_count=' || view_count,
                  chr(10) ORDER BY rank) AS report
FROM t GROUP BY window_end_ms
"""

ITEM_PV_BUY_JOIN_SQL = """
SELECT p.item_id, p.pv_count, b.buy_count FROM
 (SELECT item_id, count(*)::BIGINT AS pv_count FROM user_behavior WHERE behavior = 'pv' GROUP BY 1) p
 JOIN (SELECT item_id, count(*)::BIGINT AS buy_count FROM user_behavior WHERE behavior = 'buy' GROUP BY 1) b
 ON p.item_id = b.item_id
"""

USER_VIEW_BUY_ZIP_SQL = """
WITH base AS (SELECT * FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, item_id, ts, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id) AS n
      FROM base WHERE behavior = 'pv'),
b AS (SELECT user_id, item_id, ts, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id) AS n
      FROM base WHERE behavior = 'buy')
SELECT v.user_id, v.n::BIGINT AS pair_no, v.item_id AS view_item_id, v.ts AS view_ts,
       b.item_id AS buy_item_id, b.ts AS buy_ts
FROM v JOIN b ON v.user_id = b.user_id AND v.n = b.n
"""

SAME_SECOND_VIEW_BUY_JOIN_SQL = """
SELECT v.user_id, v.ts, v.item_id AS view_item_id, b.item_id AS buy_item_id
FROM user_behavior v JOIN user_behavior b ON v.user_id = b.user_id AND v.ts = b.ts
WHERE v.behavior = 'pv' AND b.behavior = 'buy'
"""

DISTINCT_USER_ITEMS_SQL = """
SELECT DISTINCT user_id, item_id FROM user_behavior WHERE user_id IS NOT NULL
"""

USER_CLICK_SESSIONS_SQL = """
WITH base AS (SELECT user_id, ts, behavior FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS nw
      FROM base),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) + 1800 AS session_end, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS views,
       count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS buys
FROM s GROUP BY user_id, sid
"""
