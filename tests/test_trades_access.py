import pytest

from rivulet.plans import access, trades
from tests.support import assert_same

CASES = [
    (trades.trade_category_totals, trades.TRADE_CATEGORY_TOTALS_SQL),
    (trades.trade_global_aggregates, trades.TRADE_GLOBAL_AGGREGATES_SQL),
    (trades.trade_extrema_rows, trades.TRADE_EXTREMA_ROWS_SQL),
    (trades.trades_with_category_count, trades.TRADES_WITH_CATEGORY_COUNT_SQL),
    (trades.trade_weighted_avg, trades.TRADE_WEIGHTED_AVG_SQL),
    (trades.trade_tumble_avg_cnt, trades.TRADE_TUMBLE_AVG_CNT_SQL),
    (trades.trade_slide_sum, trades.TRADE_SLIDE_SUM_SQL),
    (trades.trade_session_sum, trades.TRADE_SESSION_SUM_SQL),
    (trades.trade_running_sum_rows, trades.TRADE_RUNNING_SUM_ROWS_SQL),
    (trades.trade_running_sum_range, trades.TRADE_RUNNING_SUM_RANGE_SQL),
    (trades.trade_sum_last3, trades.TRADE_SUM_LAST3_SQL),
    (trades.trade_sum_10s_range, trades.TRADE_SUM_10S_RANGE_SQL),
    (access.region_tumble_counts, access.REGION_TUMBLE_COUNTS_SQL),
    (access.region_hop_counts, access.REGION_HOP_COUNTS_SQL),
    (access.region_session_counts, access.REGION_SESSION_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_proctime_daily_counts_with_replayed_clock(spark):
    from pyspark.sql import functions as F
    rows = [("a", "u1", 1), ("a", "u2", 2), (None, "u3", 3), ("b", "u4", 4)]
    log = spark.createDataFrame(rows, "region string, user_id string, access_time bigint")
    out = access.region_daily_counts_of(log, F.timestamp_millis(F.col("access_time") + 86_400_000 * 3))
    got = {(r.region, r.day.isoformat(), r.pv) for r in out.collect()}
    assert got == {("a", "1970-01-04", 2), (None, "1970-01-04", 0), ("b", "1970-01-04", 1)}
