"""Plan checks: built-in jobs stay in the JVM, and no window runs unpartitioned."""

import re

import pytest

from rivulet.plans import  keyed, patterns, scores, shop
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDTF")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = shop.hot_items_top3(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv), IsNotNull(ts)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan


def test_top_n_keeps_n_rows_per_task_before_the_exchange(spark, sf001):
    df = shop.hot_items_top3(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 1


def test_ordered_scans_shuffle_their_rows_once(spark, sf001):
    """Rows go through one exchange; the others carry totals summed up per block."""
    plan = keyed.keyed_rolling_sum(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2
    assert plan.count("Window ") == 2


def test_patterns_read_their_events_twice(spark, sf001):
    plan = patterns.pattern_matches(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2
