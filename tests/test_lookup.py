import time


from rivulet.operators.lookup import async_lookup
from rivulet.plans import lookups


def slow_square(n):
    # Larger keys answer sooner, so completion order differs from input order.
    time.sleep(0.01 * (10 - n % 10))
    if n == 7:
        time.sleep(1.0)
    return str(n * n)


def test_ordered_lookup_keeps_rows_and_order(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 21)], "n int").coalesce(1)
    out = async_lookup(df, "n", slow_square, capacity=3, timeout=0.5, workers=3).collect()
    assert [r.n for r in out] == list(range(1, 21))
    by_n = {r.n: (r.lookup_value, r.lookup_status) for r in out}
    assert by_n[7] == (None, "timeout")
    assert by_n[3] == ("9", "ok")


def test_unordered_lookup_gives_the_same_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 21)], "n int").coalesce(1)
    out = async_lookup(df, "n", slow_square, capacity=5, timeout=2.0, workers=5, ordered=False).collect()
    assert sorted(r.n for r in out) == list(range(1, 21))
    assert [r.n for r in out] != list(range(1, 21))
    assert all(r.lookup_status == "ok" for r in out)


def test_key_lookup_job(spark):
    lines = spark.createDataFrame([(1, None, "alpha-1,beta-2,alpha-3"), (2, None, None)],
                                  "line_id bigint, arrival_time timestamp, line string")
    directory = spark.createDataFrame([("alpha", "A", None, 1), ("ALPHA", "B", "x", 2), ("gamma", "C", "y", 3)],
                                      "key string, title string, owner string, priority int")
    out = sorted((r.pos, r.key, r.title, r.priority, r.found) for r in lookups.key_lookup_of(lines, directory).collect())
    assert out == [(1, "alpha", "A", 1, True), (2, "beta", None, None, False), (3, "alpha", "A", 1, True)]
