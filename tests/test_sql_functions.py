from rivulet.functions.sql_functions import register_sql_functions


def test_registered_functions(spark):
    register_sql_functions(spark)
    spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "a int, b int").createOrReplaceTempView("pairs")
    assert [r[0] for r in spark.sql("SELECT add_ints(a, b) FROM pairs ORDER BY a").collect()] == [2, 4, 6]
    assert spark.sql("SELECT sum_avg(a, b) FROM pairs").first()[0] == 2  # 14 div 6
    assert [r[0] for r in spark.sql("SELECT add_with_offset(a, b) FROM pairs ORDER BY a").collect()] == [2, 4, 6]
    words = spark.sql(
        "SELECT t.word, t.length FROM VALUES ('wa#ha'), ('wa#ha12'), ('wa#ha3455'), ('#') AS s(line), "
        "LATERAL split_words(s.line) t").collect()
    assert sorted((r.word, r.length) for r in words) == sorted(
        [("wa", 2)] * 3 + [("ha", 2), ("ha12", 4), ("ha3455", 6)])


def test_weighted_average_edge_cases(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([("z", 5, 0), ("z", 7, 0), ("n", 7, -2), ("n", 1, 1)], "g string, v int, w int")
    df.createOrReplaceTempView("weights")
    got = dict(spark.sql("SELECT g, sum_avg(v, w) FROM weights GROUP BY g").collect())
    assert got == {"z": 0, "n": 13}  # (-14 + 1) div (-1) = 13
