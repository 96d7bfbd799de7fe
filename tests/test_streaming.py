import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from rivulet.operators.sinks import KeyedUpsertStore, read_delimited, write_delimited
from rivulet.plans import keyed, shop
from rivulet.sources.tables import read_table
from rivulet.streaming import jobs
from rivulet.streaming.sources import csv_stream, table_stream
from tests.support import sf_dir, spark_rows


def _split(df, folder, name, order_col, parts):
    """Write ``df`` as ``parts`` single files ``<folder>/<name>-<i>.parquet``, in ``order_col`` ranges."""
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        part = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        staging = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
        part.coalesce(1).write.mode("overwrite").parquet(f"{staging}/data")
        (single,) = glob.glob(f"{staging}/data/part-*.parquet")
        shutil.copy(single, f"{folder}/{name}-{i}.parquet")


def test_running_count_restarts_without_loss_or_double_counts(spark):
    folder = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="resume-", dir="/tmp")
    lines = read_table(spark, folder, "keyed_lines")
    _split(lines, f"{work}/all", "keyed_lines", "line_id", 3)
    store = KeyedUpsertStore(f"{work}/store", ["key"])
    os.makedirs(f"{work}/src")
    shutil.copy(f"{work}/all/keyed_lines-0.parquet", f"{work}/src/keyed_lines-0.parquet")
    q = jobs.start_resumable_running_count(table_stream(spark, f"{work}/src", "keyed_lines", 1), store,
                                           f"{work}/ck")
    assert q.awaitTermination(600)
    for i in (1, 2):
        shutil.copy(f"{work}/all/keyed_lines-{i}.parquet", f"{work}/src/keyed_lines-{i}.parquet")
    q = jobs.start_resumable_running_count(table_stream(spark, f"{work}/src", "keyed_lines", 1), store,
                                           f"{work}/ck")
    assert q.awaitTermination(600)
    # A replayed batch id rewrites the same folder and changes nothing.
    want = spark_rows(keyed.key_totals_of(keyed.pairs_of(lines)))
    assert spark_rows(store.read(spark)) == want
    state = jobs.state_lookup(spark, f"{work}/ck")
    assert spark_rows(state) == want


def test_hot_items_stream_matches_batch_on_ordered_clicks(spark):
    work = tempfile.mkdtemp(prefix="hot-", dir="/tmp")
    base = 1_777_852_800
    rows = [(u, item, 1, "pv", base + 60 * i) for i in range(240) for u, item in
            [(1, 10 + i % 4), (2, 20 + i % 3), (3, 10)]]
    rows.append((9, 99, 1, "pv", base + 100 * 3600))  # moves the watermark past every window
    clicks = spark.createDataFrame(rows, "user_id bigint, item_id bigint, category_id int, behavior string, "
                                         "ts bigint")
    _split(clicks, f"{work}/src", "user_behavior", "ts", 1)
    q = jobs.start_hot_items(table_stream(spark, f"{work}/src", "user_behavior"), f"{work}/out",
                             f"{work}/ck")
    assert q.awaitTermination(600)
    got = spark_rows(jobs.read_hot_items(spark, f"{work}/out"))
    batch = shop.hot_items_of(clicks).where(F.col("window_end_ms") <= (base + 100 * 3600) * 1000)
    assert got == spark_rows(batch)
    assert sum(got.values()) > 0


def test_csv_copy_is_exactly_once_across_restarts(spark):
    folder = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="copy-", dir="/tmp")
    log = read_table(spark, folder, "access_log")
    write_delimited(log.coalesce(1), f"{work}/src/a", sep=",")
    for _ in range(2):
        q = jobs.start_csv_copy(csv_stream(spark, f"{work}/src/a", "access_log"), f"{work}/sink",
                                f"{work}/ck")
        assert q.awaitTermination(600)
    out = read_delimited(spark, f"{work}/sink", "region string, user_id string, access_time bigint")
    assert spark_rows(out) == spark_rows(log)


def test_extrema_stream_retracts_rows_that_stop_qualifying(spark):
    folder = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="extrema-", dir="/tmp")
    t = read_table(spark, folder, "trades")
    _split(t, f"{work}/src", "trades", "trade_id", 3)
    tracker = jobs.ExtremaTracker(spark, f"{work}/state")
    q = jobs.start_extrema_rows(table_stream(spark, f"{work}/src", "trades", 1), tracker, f"{work}/ck")
    assert q.awaitTermination(600)
    from rivulet.plans import trades
    assert spark_rows(tracker.result()) == spark_rows(trades.trade_extrema_rows(spark, folder))


def test_extrema_stream_small_case(spark):
    # (catg, cnt, price) one row per batch: A 12 3.0, B 2 4.1, B 1 4.5, C 2 4.0, A 2 5.0, C 12 2.5.
    work = tempfile.mkdtemp(prefix="extrema-small-", dir="/tmp")
    rows = [("A", 12, 3.0), ("B", 2, 4.1), ("B", 1, 4.5), ("C", 2, 4.0), ("A", 2, 5.0), ("C", 12, 2.5)]
    df = spark.createDataFrame([(i, c, n, i, p, 1) for i, (c, n, p) in enumerate(rows, start=1)],
                               "trade_id bigint, catg string, cnt int, ts bigint, price double, qty int")
    _split(df, f"{work}/src", "trades", "trade_id", 6)
    tracker = jobs.ExtremaTracker(spark, f"{work}/state")
    q = jobs.start_extrema_rows(table_stream(spark, f"{work}/src", "trades", 1), tracker, f"{work}/ck")
    assert q.awaitTermination(600)
    assert [(r.catg, r.cnt, r.price) for r in tracker.result().collect()] == [("C", 12, 2.5)]


def test_view_buy_stream_join_equals_batch_on_ordered_clicks(spark):
    work = tempfile.mkdtemp(prefix="join-", dir="/tmp")
    base = 1_777_852_800
    rows = []
    for i in range(200):
        rows.append((i % 7, 100 + i % 5, 1, "pv", base + i))
        if i % 3 == 0:
            rows.append((i % 7, 200 + i % 4, 1, "buy", base + i))
    clicks = spark.createDataFrame(rows, "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint")
    _split(clicks, f"{work}/src", "user_behavior", "ts", 4)
    joined = jobs.same_second_view_buy_stream(table_stream(spark, f"{work}/src", "user_behavior", 1))
    q = (joined.writeStream.format("memory").queryName("view_buy_out").outputMode("append")
               .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start())
    assert q.awaitTermination(600)
    from rivulet.plans.shop import views
    v = views(clicks).select("user_id", "ts", F.col("item_id").alias("view_item_id"))
    b = clicks.where("behavior = 'buy'").select("user_id", "ts", F.col("item_id").alias("buy_item_id"))
    assert spark_rows(spark.table("view_buy_out")) == spark_rows(v.join(b, ["user_id", "ts"]))


def test_region_tumble_stream_to_csv_equals_batch_for_closed_windows(spark):
    from rivulet.plans import access
    folder = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="region-", dir="/tmp")
    log = read_table(spark, folder, "access_log")
    # Late rows are at most 10 minutes late, so a 10-minute watermark drops none.
    _split(log, f"{work}/src", "access_log", "access_time", 1)
    stream = jobs.region_tumble_counts_stream(table_stream(spark, f"{work}/src", "access_log"))
    q = jobs.start_delimited(stream, f"{work}/sink", f"{work}/ck")
    assert q.awaitTermination(600)
    got = read_delimited(spark, f"{work}/sink", "region string, win_start timestamp, win_end timestamp, pv bigint")
    last = log.agg(F.max("access_time")).first()[0]
    closed = access.region_tumble_counts(spark, folder).where(
        F.col("win_end") <= F.timestamp_millis(F.lit(last - 10 * 60_000)))
    assert spark_rows(got) == spark_rows(closed)


def test_search_extract_stream_writes_rows_and_quarantine(spark):
    from rivulet.plans import search
    folder = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="search-", dir="/tmp")
    responses = read_table(spark, folder, "search_responses")
    _split(responses, f"{work}/src", "search_responses", "kafka_offset", 2)

    def parse(batch):
        parsed, bad = search.parse_responses_of(batch)
        return search.extract_of(parsed), bad

    q = jobs.start_parse_to_delimited(table_stream(spark, f"{work}/src", "search_responses", 1), parse,
                                      f"{work}/sink", f"{work}/quarantine", f"{work}/ck")
    assert q.awaitTermination(600)
    got = read_delimited(spark, f"{work}/sink", "kafka_offset bigint, search_time bigint, code int, "
                                                "result_id int, item_1_name string, item_2_id int").drop("batch")
    assert spark_rows(got) == spark_rows(search.search_response_extract(spark, folder))
    bad = spark.read.parquet(f"{work}/quarantine").drop("batch")
    assert spark_rows(bad) == spark_rows(search.search_response_quarantine(spark, folder))


def test_name_count_upsert_stream_survives_restart(spark):
    from rivulet.plans import logs
    folder = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="names-", dir="/tmp")
    messages = read_table(spark, folder, "log_messages")
    _split(messages, f"{work}/all", "log_messages", "kafka_offset", 2)
    os.makedirs(f"{work}/src")
    store = KeyedUpsertStore(f"{work}/store", ["name"])
    for i in range(2):
        shutil.copy(f"{work}/all/log_messages-{i}.parquet", f"{work}/src/log_messages-{i}.parquet")
        q = jobs.start_upsert(jobs.name_counts_stream(table_stream(spark, f"{work}/src", "log_messages", 1)),
                              store, f"{work}/ck")
        assert q.awaitTermination(600)
    assert spark_rows(store.read(spark)) == spark_rows(logs.name_count_upsert(spark, folder))


def test_word_counts_file_is_in_position_order(spark, tmp_path):
    from rivulet.operators.sinks import write_delimited as write
    from rivulet.plans import logs
    folder = sf_dir("sf0.001")
    words = logs.word_counts_ordered(spark, folder)
    write(words, str(tmp_path / "words"), order=["position"])
    lines = []
    for part in sorted(glob.glob(str(tmp_path / "words" / "part-*"))):
        lines += open(part, encoding="utf-8").read().splitlines()
    positions = [int(line.split("|")[0]) for line in lines]
    assert positions == sorted(positions) == list(range(1, len(positions) + 1))


def test_upsert_store_compaction_keeps_current_documents(spark, tmp_path):
    store = KeyedUpsertStore(str(tmp_path / "docs"), ["k"], deletes_col="live")
    schema = "k string, v bigint, live boolean"
    store.upsert(spark.createDataFrame([("a", 1, True), ("b", 1, True)], schema), 0)
    store.upsert(spark.createDataFrame([("a", 2, True), ("c", 1, True)], schema), 1)
    store.compact(spark, 1)
    store.upsert(spark.createDataFrame([("b", 0, False), ("c", 5, True)], schema), 2)
    got = sorted((r.k, r.v) for r in store.read(spark).collect())
    assert got == [("a", 2), ("c", 5)]
    store.upsert(spark.createDataFrame([("b", 0, False), ("c", 5, True)], schema), 2)
    store.compact(spark, 2)
    assert sorted((r.k, r.v) for r in store.read(spark).collect()) == got


def test_large_span_buckets_are_written_by_several_tasks(spark):
    work = tempfile.mkdtemp(prefix="relink-large-", dir="/tmp")
    # Made-up spans, one trace each, with names that do not compress.
    value = F.format_string('[{"traceId":"t%s","id":"1","name":"%s"}]', F.col("id"), F.sha2(F.col("id").cast("string"), 512))
    messages = spark.range(0, 4000, 1, 16).select(
        F.col("id").alias("kafka_offset"), F.timestamp_seconds("id").alias("received_at"), value.alias("value"))
    relinker = jobs.TraceRelinker(spark, f"{work}/state", buckets=1)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        relinker.process(messages, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(glob.glob(f"{work}/state/spans/batch=*/bucket=0/*.parquet")) > 1
    assert relinker._spans().select("trace_id").distinct().count() == 4000


def test_relink_batch_without_valid_messages(spark):
    work = tempfile.mkdtemp(prefix="relink-empty-", dir="/tmp")
    # Made-up topic messages that are not span arrays.
    bad = spark.createDataFrame([(1, 0, None, "not json"), (2, 0, None, "{}")],
                                "kafka_offset bigint, kafka_partition int, received_at timestamp, value string")
    relinker = jobs.TraceRelinker(spark, f"{work}/state")
    relinker.process(bad, 0)
    assert spark.read.parquet(f"{work}/state/quarantine").count() == 2
