import pytest

from rivulet.plans import shop
from tests.support import assert_same

CASES = [
    (shop.hot_items_top3, shop.HOT_ITEMS_TOP3_SQL),
    (shop.hot_items_report, shop.HOT_ITEMS_REPORT_SQL),
    (shop.item_window_view_counts, shop.ITEM_WINDOW_VIEW_COUNTS_SQL),
    (shop.item_pv_buy_join, shop.ITEM_PV_BUY_JOIN_SQL),
    (shop.user_view_buy_zip, shop.USER_VIEW_BUY_ZIP_SQL),
    (shop.same_second_view_buy_join, shop.SAME_SECOND_VIEW_BUY_JOIN_SQL),
    (shop.distinct_user_items, shop.DISTINCT_USER_ITEMS_SQL),
    (shop.user_click_sessions, shop.USER_CLICK_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_hot_items_from_headerless_csv(spark, sf001, tmp_path):
    from rivulet.operators.sinks import write_delimited
    from rivulet.sources.tables import read_table
    from tests.support import spark_rows
    write_delimited(read_table(spark, sf001, "user_behavior"), str(tmp_path / "clicks"), sep=",")
    got = shop.hot_items_top3_from_csv(spark, str(tmp_path / "clicks"))
    assert spark_rows(got) == spark_rows(shop.hot_items_top3(spark, sf001))
