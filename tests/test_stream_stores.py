"""Streams over keyed stores: any order, split and repeated batch gives the batch result."""

import pytest

from pyspark.sql import functions as F

from rivulet.plans import keyed, shop
from rivulet.sources.tables import read_table
from rivulet.streaming import count_windows, hot_items, region_windows, trade_averages
from tests.support import assert_same, sf_dir

CASES = {
    "user_behavior": (hot_items.HotItems, shop.HOT_ITEMS_TOP3_SQL),
    "access_arrivals": (region_windows.RegionWindows, region_windows.REGION_WINDOWS_SQL),
    "trades": (trade_averages.MovingAverages, trade_averages.TRADE_MOVING_AVERAGE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("table", CASES)
def test_shuffled_and_repeated_batches_equal_batch(spark, tmp_path, table, scale):
    make, sql = CASES[table]
    rows = read_table(spark, sf_dir(scale), table).withColumn("part", F.pmod(F.xxhash64(*read_table(spark, sf_dir(scale), table).columns), F.lit(4)))
    for batch in range(4):
        state = make(spark, str(tmp_path), compact_every=2)  # as after a restart
        state.update(rows.where(F.col("part") == batch).drop("part"), batch)
        if batch in (0, 2):
            state.update(rows.where(F.col("part") == batch).drop("part"), batch)
    assert_same(state.result(), sql, sf_dir(scale))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_count_windows_go_on_after_restarts_and_repeated_batches(spark, tmp_path, scale):
    lines = read_table(spark, sf_dir(scale), "keyed_lines")
    last = lines.agg(F.max("line_id")).first()[0]
    for batch in range(5):
        windows = count_windows.CountWindows(spark, str(tmp_path), compact_every=2)  # as after a restart
        part = lines.where(F.floor(F.col("line_id") * 5 / (last + 1)) == batch)
        windows.update(part, batch)
        if batch in (0, 3):
            windows.update(part, batch)
    assert_same(windows.result(), keyed.KEYED_COUNT_WINDOW_SUMS_SQL, sf_dir(scale))


def test_a_late_row_joins_two_sessions(spark, tmp_path):
    minute = 60_000
    state = region_windows.RegionWindows(spark, str(tmp_path))
    schema = "region string, access_time long, read_at timestamp"
    for i, times in enumerate([[0, 4 * minute], [20 * minute], [2 * minute]]):
        state.update(spark.createDataFrame([("a", t, None) for t in times], schema), i)
        found = sorted((int(r.win_start.timestamp()) // 60, r.pv) for r in state.result().where("kind = 'session'").collect())
        assert found == [[(0, 1), (4, 1)], [(0, 1), (4, 1), (20, 1)], [(0, 3), (20, 1)]][i]


def test_any_step_function_folds_across_batches(spark):
    rows = [(i, 1, f"k{i % 3}" if i % 7 else None, i - 50) for i in range(500)]
    pairs = spark.createDataFrame(rows, "line_id long, pos int, key string, value int")
    step = lambda total, value: 3 * value - total
    before, expected = {}, {}
    for i, _, key, value in rows:
        before[key] = expected[i] = step(before[key], value) if key in before else value
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = {r.line_id: r.folded for r in keyed.running_fold_of(pairs, step).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == expected
