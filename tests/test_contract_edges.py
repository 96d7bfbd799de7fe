"""Hand-written rows at the edges of what the parsers accept."""

from pyspark.sql import functions as F

from rivulet.functions.json import is_json_object, variant_of
from rivulet.functions.text import keyed_pairs, parse_int32, split_keep_inner
from rivulet.plans.search import extract_of, items_of, parse_responses_of
from rivulet.streaming.sources import table_stream


def test_line_ends_are_not_part_of_a_number(spark):
    df = spark.createDataFrame([("5",), ("5\n",), ("5\r",), ("-5",)], "t string")
    assert [r[0] for r in df.select(parse_int32(F.col("t"))).collect()] == [5, None, None, -5]
    lines = spark.createDataFrame([("a-5\n,b-6",)], "line string")
    assert [(r.key, r.value) for r in keyed_pairs(lines, keep=()).collect()] == [("b", 6)]


def test_separators_before_a_line_end_are_kept(spark):
    df = spark.createDataFrame([("a-1,b,\n",), ("a,b,,",)], "t string")
    assert [r[0] for r in df.select(split_keep_inner(F.col("t"))).collect()] == [["a-1", "b", "\n"], ["a", "b"]]


def test_the_whole_value_must_be_one_document(spark):
    # Damaged messages made up for the test.
    rows = ['{"a":1}', ' {"a":1} ', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "", "null", "[1]", None]
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    got = df.select(is_json_object(F.col("v")).alias("o"), variant_of(F.col("v")).isNotNull().alias("d")).collect()
    assert [r.o for r in got] == [True, True] + [False] * 7
    assert [r.d for r in got] == [True, True, False, False, False, False, True, True, False]


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    rows = spark.createDataFrame([("r", "u", 1), ("r", "v", 2)], "region string, user_id string, access_time long")
    rows.repartition(2).write.parquet(f"{tmp_path}/tables/access_log.parquet")
    query = (table_stream(spark, f"{tmp_path}/tables", "access_log").writeStream.format("parquet")
             .option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/ck")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_search_items_keep_their_place_and_wrong_types_are_null(spark):
    # Search responses made up for the test.
    rows = ['{"code":"7","results":{"id":1,"items":[{"id":1,"name":5,"url":{"a":1},"score":2},"x",null,'
            '{"id":"4","name":"n","title":"t","score":0.5,"publish_time":9}]}}',
            '{"code":1,"code":2,"results":{"items":{"id":1}}}', '{"results":3}', "[]"]
    messages = spark.createDataFrame(list(enumerate(rows)), "kafka_offset long, value string")
    parsed, rejected = parse_responses_of(messages)
    assert [tuple(r) for r in items_of(parsed).orderBy("item_pos").collect()] == [
        (0, 1, 1, None, None, None, None, 2.0), (0, 2, *[None] * 6), (0, 3, *[None] * 6),
        (0, 4, None, "n", "t", None, 9, 0.5)]
    assert [tuple(r) for r in extract_of(parsed).orderBy("kafka_offset").collect()] == [
        (0, None, None, 1, None, None), (1, None, 2, None, None, None), (2, *[None] * 5)]
    assert [r.kafka_offset for r in rejected.collect()] == [3]
