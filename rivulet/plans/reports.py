"""Daily and per-category reports over shop clicks and archived traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.sql_functions import register_report_functions
from rivulet.functions.time import utc_date
from rivulet.operators.ordered import keyed_prefix
from rivulet.operators.windows import Agg
from rivulet.sources.tables import read_table

# -- services -------------------------------------------------------------------


def service_latency_of(spans: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Requests, errors and exact latency percentiles of each service and UTC day.

    A percentile is the smallest duration that at least so many percent of the group
    do not exceed. Requests are counted per duration first and the counts added up in
    blocks of durations, so a busy service is never gathered in one task.
    """
    served = spans.where("kind = 'SERVER' and local_service is not null and duration_us is not null")
    # Maps cannot be compared, their sorted entries can.
    distinct = served.withColumn("tags", F.array_sort(F.map_entries("tags"))).distinct()
    failed = F.coalesce(F.exists("tags", lambda t: t["key"] == "error"), F.lit(False))
    counts = distinct.groupBy(utc_date(F.col("start_time")).alias("day"), F.col("local_service").alias("service"), "duration_us").agg(
        F.count("*").alias("n"), F.sum(failed.cast("long")).alias("failed"))
    # Eight blocks for each doubling of the duration.
    block = F.floor(8 * F.log2(F.greatest("duration_us", F.lit(0)) + 1))
    ranked = keyed_prefix(counts, ["day", "service"], [F.col("duration_us")], block, [Agg("upto", F.col("n"))])
    totals = counts.groupBy("day", "service").agg(
        F.sum("n").alias("requests"), F.sum("failed").alias("errors"), F.max("duration_us").alias("max_us"))
    reached = [F.min(F.when(100 * F.col("upto") >= p * F.col("requests"), F.col("duration_us"))).alias(f"p{p}_us") for p in percents]
    return (ranked.select("day", "service", "duration_us", "upto").join(totals, ["day", "service"])
            .groupBy("day", "service", "requests", "errors", "max_us").agg(*reached)
            .select("day", "service", "requests", "errors", *[f"p{p}_us" for p in percents], "max_us"))


def service_latency_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily health of every service in the archived traces."""
    return service_latency_of(read_table(spark, sf_dir, "archived_spans"))


# -- shop -----------------------------------------------------------------------

def purchase_funnel_of(clicks: DataFrame) -> DataFrame:
    """Shopper and item pairs per category that were viewed, then put in the cart, then bought.

    Each step must come at or after the earliest time of the step before it.
    """
    pair = ["user_id", "item_id"]
    known = clicks.where("user_id is not null and ts is not null").select(*pair, "behavior", "ts")

    def after(reached: DataFrame | None, behavior: str) -> DataFrame:
        """Earliest time of a behavior for each pair that reached the step before."""
        rows = known.where(F.col("behavior") == behavior).select(*pair, "ts")
        if reached is not None:
            rows = rows.join(reached, pair).where("ts >= reached")
        return rows.groupBy(*pair).agg(F.min("ts").alias("reached"))

    viewed = after(None, "pv")
    carted = after(viewed, "cart")
    bought = after(carted, "buy")
    steps = [df.select("item_id", *[F.lit(int(i == k)).cast("long").alias(name) for k, name in enumerate(names)])
             for names in [("viewed", "carted", "bought")] for i, df in enumerate((viewed, carted, bought))]
    per_item = steps[0].union(steps[1]).union(steps[2]).groupBy("item_id").agg(*[F.sum(c).alias(c) for c in ("viewed", "carted", "bought")])
    category = clicks.groupBy("item_id").agg(F.min("category_id").alias("category_id"))
    return per_item.join(category, "item_id").groupBy("category_id").agg(
        *[F.sum(c).alias(c) for c in ("viewed", "carted", "bought")])


def category_purchase_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The purchase funnel of every category."""
    return purchase_funnel_of(read_table(spark, sf_dir, "user_behavior"))


CLICK_VIEW = "shop_clicks"
DAILY_REPORT = f"""
WITH daily AS (
  SELECT local_day(ts, :zone) AS day,
         count_if(behavior = 'pv') AS views, count_if(behavior = 'cart') AS carts,
         count_if(behavior = 'fav') AS favs, count_if(behavior = 'buy') AS buys,
         count(DISTINCT CASE WHEN behavior = 'pv' THEN user_id END) AS visitors,
         count(DISTINCT CASE WHEN behavior = 'buy' THEN user_id END) AS buyers
  FROM {CLICK_VIEW} WHERE ts IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
  GROUP BY 1)
SELECT day, views, carts, favs, buys, add_counts(add_counts(views, carts), add_counts(favs, buys)) AS actions, visitors, buyers
FROM daily
"""


def shop_daily_report(spark: SparkSession, sf_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Views, carts, favourites, purchases and people of every local day, in one SQL statement."""
    register_report_functions(spark)
    read_table(spark, sf_dir, "user_behavior").createOrReplaceTempView(CLICK_VIEW)
    return spark.sql(DAILY_REPORT, args={"zone": zone})


# Reference SQL (DuckDB) for the reports above.
SERVICE_LATENCY_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (list_sort(map_entries(tags)) AS tags) FROM archived_spans
           WHERE kind = 'SERVER' AND local_service IS NOT NULL AND duration_us IS NOT NULL),
r AS (SELECT CAST(start_time AS DATE) AS day, local_service AS service, duration_us AS us,
             coalesce(len(list_filter(tags, lambda t: t.key = 'error')), 0) > 0 AS bad,
             row_number() OVER w AS i, count(*) OVER (PARTITION BY CAST(start_time AS DATE), local_service) AS n
      FROM d WINDOW w AS (PARTITION BY CAST(start_time AS DATE), local_service ORDER BY duration_us))
SELECT day, service, count(*) AS requests, count_if(bad)::BIGINT AS errors, min(us) FILTER (100 * i >= 50 * n) AS p50_us,
       min(us) FILTER (100 * i >= 95 * n) AS p95_us, min(us) FILTER (100 * i >= 99 * n) AS p99_us, max(us) AS max_us
FROM r GROUP BY day, service
"""
CATEGORY_PURCHASE_FUNNEL_SQL = """
WITH b AS (SELECT * FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, item_id, min(ts) AS t FROM b WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT user_id, item_id, min(ts) AS t FROM b JOIN v USING (user_id, item_id) WHERE behavior = 'cart' AND ts >= v.t GROUP BY ALL),
p AS (SELECT DISTINCT user_id, item_id FROM b JOIN c USING (user_id, item_id) WHERE behavior = 'buy' AND ts >= c.t),
i AS (SELECT item_id, min(category_id) AS category_id FROM user_behavior GROUP BY ALL)
SELECT category_id, count(*) AS viewed, count(c.t) AS carted, count(p.item_id) AS bought
FROM v JOIN i USING (item_id) LEFT JOIN c USING (user_id, item_id) LEFT JOIN p USING (user_id, item_id) GROUP BY category_id
"""
SHOP_DAILY_REPORT_SQL = """
SELECT CAST(TIMESTAMP '1970-01-01' + to_seconds(ts + 28800) AS DATE) AS day, count_if(behavior = 'pv')::BIGINT AS views,
       count_if(behavior = 'cart')::BIGINT AS carts, count_if(behavior = 'fav')::BIGINT AS favs,
       count_if(behavior = 'buy')::BIGINT AS buys, count(*) AS actions,
       count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors, count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
FROM user_behavior WHERE ts IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1
"""
