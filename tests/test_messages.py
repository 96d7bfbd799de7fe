import pytest

from rivulet.plans import accounts, logs, scores, search
from tests.support import assert_same

CASES = [
    (logs.name_count_upsert, logs.NAME_COUNT_UPSERT_SQL),
    (logs.log_name_count_changelog, logs.LOG_NAME_COUNT_CHANGELOG_SQL),
    (logs.log_json_positional_row, logs.LOG_JSON_POSITIONAL_ROW_SQL),
    (logs.schema_map_ingest, logs.SCHEMA_MAP_INGEST_SQL),
    (logs.message_word_counts, logs.MESSAGE_WORD_COUNTS_SQL),
    (logs.word_counts_ordered, logs.WORD_COUNTS_ORDERED_SQL),
    (search.search_response_extract, search.SEARCH_RESPONSE_EXTRACT_SQL),
    (search.search_items_flat, search.SEARCH_ITEMS_FLAT_SQL),
    (scores.score_lines_parse, scores.SCORE_LINES_PARSE_SQL),
    (scores.player_top3, scores.PLAYER_TOP3_SQL),
    (accounts.capital_account_snapshot, accounts.CAPITAL_ACCOUNT_SNAPSHOT_SQL),
    (accounts.capital_accounts_jdbc_read, accounts.CAPITAL_ACCOUNTS_JDBC_READ_SQL),
    (accounts.capital_balance_rolling, accounts.CAPITAL_BALANCE_ROLLING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_positional_values_keep_spelling_order_and_odd_keys(spark):
    from pyspark.sql import functions as F

    from rivulet.functions.json import positional_values
    cases = {
        '{"a": 1.50, "b": 1e3, "c": "1.50"}': ("1.50", "1e3", "1.50"),
        '{"": "x", "it\'s": -0.0, "n": null}': ("x", "-0.0", None),
        '{"a": 1, "a": "2", "a": true, "b": 4}': ("1", "2", "true"),
        '{"a": "5 \\"6\\" \\\\", "b": 7E+2}': ('5 "6" \\', "7E+2", None),
        "{}": (None, None, None),
    }
    rows = spark.createDataFrame([(text,) for text in cases], "value string")
    got = rows.select("value", *positional_values(F.col("value"), 3)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == cases
