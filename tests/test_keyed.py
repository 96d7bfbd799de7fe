import pytest
from pyspark.sql import functions as F

from rivulet.plans import keyed
from rivulet.sources.tables import read_table
from tests.support import assert_same

CASES = [
    (keyed.keyed_pairs_exploded, keyed.KEYED_PAIRS_EXPLODED_SQL),
    (keyed.keyed_rolling_sum, keyed.KEYED_ROLLING_SUM_SQL),
    (keyed.keyed_rolling_max, keyed.KEYED_ROLLING_MAX_SQL),
    (keyed.keyed_rolling_max_by, keyed.KEYED_ROLLING_MAX_BY_SQL),
    (keyed.keyed_count_window_sums, keyed.KEYED_COUNT_WINDOW_SUMS_SQL),
    (keyed.keyed_pair_window_avg, keyed.KEYED_PAIR_WINDOW_AVG_SQL),
    (keyed.keyed_pair_window_stats, keyed.KEYED_PAIR_WINDOW_STATS_SQL),
    (keyed.keyed_sliding_count_sums, keyed.KEYED_SLIDING_COUNT_SUMS_SQL),
    (keyed.keyed_running_count_ttl, keyed.KEYED_RUNNING_COUNT_TTL_SQL),
    (keyed.keyed_map_sum_ttl, keyed.KEYED_MAP_SUM_TTL_SQL),
    (keyed.keyed_running_min_ttl, keyed.KEYED_RUNNING_MIN_TTL_SQL),
    (keyed.keyed_proctime_tumble_sums, keyed.KEYED_PROCTIME_TUMBLE_SUMS_SQL),
    (keyed.keyed_proctime_slide_sums, keyed.KEYED_PROCTIME_SLIDE_SUMS_SQL),
    (keyed.keyed_proctime_session_sums, keyed.KEYED_PROCTIME_SESSION_SUMS_SQL),
    (keyed.line_tokens_lateral, keyed.LINE_TOKENS_LATERAL_SQL),
    (keyed.line_tokens_lateral_left, keyed.LINE_TOKENS_LATERAL_LEFT_SQL),
    (keyed.resumable_running_count, keyed.RESUMABLE_RUNNING_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.fixture(scope="module")
def small_block_pairs(spark, sf001):
    return keyed.pairs_of(read_table(spark, sf001, "keyed_lines"))


@pytest.mark.parametrize("fn,sql", [
    (keyed.rolling_sum_of, keyed.KEYED_ROLLING_SUM_SQL),
    (keyed.rolling_max_by_of, keyed.KEYED_ROLLING_MAX_BY_SQL),
])
def test_many_blocks_give_the_same_answer(spark, sf001, small_block_pairs, fn, sql):
    assert_same(fn(small_block_pairs, block_lines=5), sql, sf001)


def test_sliding_sums_across_row_blocks(spark, sf001, small_block_pairs):
    from rivulet.operators.ordered import keyed_rows_frame
    from rivulet.operators.windows import Agg
    r = keyed_rows_frame(small_block_pairs, ["key"], keyed.pair_order(), keyed._block(3), 9,
                         [Agg("total", F.col("value").cast("long"), "sum")],
                         rows_per_block=11, number_col="n").select("key", "n", "total")
    assert_same(r, keyed.KEYED_SLIDING_COUNT_SUMS_SQL, sf001)


def test_small_cases(spark):
    # Values 1..9 of one key: count windows of 3 give 6, 15, 24; sliding 10 sums are prefix sums.
    lines = spark.createDataFrame(
        [(i, None, f"a-{i}") for i in range(1, 10)] + [(10, None, None), (11, None, "b-x,,B -3,")],
        "line_id bigint, arrival_time timestamp, line string")
    lines = lines.withColumn("arrival_time", F.timestamp_seconds(F.col("line_id")))
    pairs = keyed.pairs_of(lines)
    assert {(r.key, r.value) for r in pairs.collect()} >= {("B ", 3)}
    assert ("b", None) not in {(r.key, r.value) for r in pairs.collect()}
    sums = keyed.count_windows_of(pairs, 3).where("key = 'a'").orderBy("window_no")
    assert [r.sum_v for r in sums.collect()] == [6, 15, 24]
    sliding = keyed.sliding_count_sums_of(pairs).where("key = 'a'").orderBy("n")
    assert [r.total for r in sliding.collect()] == [1, 3, 6, 10, 15, 21, 28, 36, 45]


def _expiring_minimum(rows, ttl):
    """The rule row by row: {line_id: minimum}."""
    state, out = {}, {}
    for line, key, value, clock in rows:
        least, written = state.get(key, (None, None))
        if least is None or clock - written >= ttl or value < least:
            state[key] = least, written = value, clock
        out[line] = least
    return out


@pytest.mark.parametrize("values", [3, 50], ids=["returning minima", "few repeats"])
@pytest.mark.parametrize("back", [0, 4], ids=["clock in order", "clock steps back"])
def test_expiring_minimum_matches_the_rule_row_by_row(spark, values, back):
    import random
    rng = random.Random(7)
    rows, clock = [], 1_000
    for line in range(1500):
        clock += rng.choice([0, 0, 1, 1, 2, 9])
        rows.append((line, rng.choice("aaab"), rng.randrange(values), clock - rng.randint(0, back)))
    pairs = spark.createDataFrame([(n, 1, k, v, c) for n, k, v, c in rows],
                                  "line_id bigint, pos int, key string, value int, clock bigint")
    got = {r.line_id: r.running_min for r in keyed.running_min_ttl_of(pairs, ttl=6).collect()}
    assert got == _expiring_minimum(rows, 6)


def test_busy_key_is_cut_into_many_segments(spark):
    from rivulet.operators.state_folds import certain_write_segments
    # One key with a value every second, never quiet for the ten seconds of its state.
    rows = spark.range(5000).select(F.col("id").alias("line_id"), F.lit("a").alias("key"),
                                    F.pmod(F.hash("id"), F.lit(1000)).alias("value"), F.col("id").alias("clock"))
    cut = certain_write_segments(rows, ["line_id"], 10)
    assert cut.groupBy("segment").count().agg(F.max("count")).first()[0] < 100


def test_fold_carries_groups_across_arrow_batches(spark, sf001, small_block_pairs):
    # Tiny Arrow batches make most groups span several batches inside a task.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert_same(keyed.running_min_ttl_of(small_block_pairs), keyed.KEYED_RUNNING_MIN_TTL_SQL, sf001)
        from rivulet.plans import sessions
        from tests.test_sessions import _model
        got = {(r.key, r.session_start, r.session_end, r.joined)
               for r in sessions.late_session_concat(spark, sf001).collect()}
        want, _ = _model(read_table(spark, sf001, "session_events").toPandas())
        assert got == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
