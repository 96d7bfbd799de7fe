import pytest

from rivulet.plans import reports, scores
from tests.support import assert_same, sf_dir, spark_rows

CASES = [
    (reports.service_latency_daily, reports.SERVICE_LATENCY_DAILY_SQL),
    (reports.category_purchase_funnel, reports.CATEGORY_PURCHASE_FUNNEL_SQL),
    (reports.shop_daily_report, reports.SHOP_DAILY_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_same(job(spark, sf_dir(scale)), sql, sf_dir(scale))


def test_percentiles_are_nearest_ranks(spark):
    rows = [(f"s{i}", "SERVER", "web", i, {"error": ""} if i == 7 else {}) for i in range(1, 101)] * 2
    rows += [("z", "SERVER", "one", 5, None), ("c", "CLIENT", "web", 9, {}), ("n", "SERVER", None, 9, {})]
    spans = spark.createDataFrame(rows, "span_id string, kind string, local_service string, duration_us long, tags map<string,string>")
    found = reports.service_latency_of(spans.selectExpr("*", "timestamp_seconds(0) AS start_time"))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [("one", 1, 0, 5, 5, 5, 5), ("web", 100, 1, 50, 95, 99, 100)]


def test_funnel_steps_must_follow_each_other(spark):
    rows = [(1, 1, 7, "pv", 5), (1, 1, 7, "cart", 5), (1, 1, 7, "buy", 5),  # equal times count as in order
            (2, 1, None, "pv", 5), (2, 1, 9, "cart", 4), (2, 1, 7, "buy", 9),  # the cart came before the view
            (3, 1, 7, "cart", 1), (3, 1, 7, "pv", 2), (3, 1, 7, "buy", 3), (3, 1, 7, "cart", 4),
            (4, 2, None, "pv", 1), (5, 3, 8, "buy", 1)]
    clicks = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts long")
    assert sorted(map(tuple, reports.purchase_funnel_of(clicks).collect()), key=str) == [(7, 3, 2, 1), (None, 1, 0, 0)]


def test_days_follow_the_zone_not_the_session(spark, tmp_path):
    rows = [(1, 1, 1, "pv", 86399), (1, 1, 1, "pv", 57600), (1, 1, 1, "buy", 57599), (None, 1, 1, "pv", 57599)]
    spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts long") \
        .write.parquet(f"{tmp_path}/user_behavior.parquet")
    found = sorted(tuple(map(str, r)) for r in reports.shop_daily_report(spark, str(tmp_path)).collect())
    assert found == [("1970-01-01", "1", "0", "0", "1", "2", "0", "1"), ("1970-01-02", "2", "0", "0", "0", "2", "1", "0")]


def test_careers_do_not_depend_on_files(spark, tmp_path):
    lines = ["2011-12,Ann,3,1,10,1,1,1,20.5", "2010-11, Ann ,3,1,10,1,1,1,20.5", "2012-13,Ann,3,1,10,1,1,1,7", "2011-12,Ann,3,1,10,1,1,1,20.5", "", "x"]
    for i, split in enumerate(([lines], [lines[:2], lines[2:], lines[:1]])):
        (tmp_path / str(i)).mkdir()
        for k, part in enumerate(split):
            (tmp_path / str(i) / f"{k}.txt").write_text("\n".join(part) + "\n")
        records, quarantined = scores.read_score_files(spark, str(tmp_path / str(i)))
        assert spark_rows(scores.career_report_of(records)) == {("Ann", 3, 3, 16.0, 20.5, "2010-11"): 1}
        assert sorted(r.line for r in quarantined.collect()) == ["", "x"]
