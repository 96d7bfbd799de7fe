"""Readers for the raw tables the jobs consume.

Each table is stored as one Parquet file per name inside a folder. Reading through
``spark.read.parquet`` keeps column pruning and filter pushdown in the scan, so a
job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared row types of the raw inputs, as they arrive from files, topics and the
# account database. Jobs that read text sources apply these instead of inferring.
SCHEMAS = {
    "user_behavior": "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT",
    "access_log": "region STRING, user_id STRING, access_time BIGINT",
    "span_messages": "kafka_offset BIGINT, kafka_partition INT, received_at TIMESTAMP, value STRING",
    "archived_spans": (
        "trace_id STRING, span_id STRING, parent_id STRING, name STRING, kind STRING, "
        "local_service STRING, remote_service STRING, start_time TIMESTAMP, duration_us BIGINT, "
        "tags MAP<STRING, STRING>, shared BOOLEAN"),
    "search_responses": "kafka_offset BIGINT, received_at TIMESTAMP, value STRING",
    "log_messages": "kafka_offset BIGINT, received_at TIMESTAMP, msg_key STRING, value STRING",
    "capital_accounts": (
        "capital_account_id BIGINT, user_account_id STRING, balance DOUBLE, "
        "useable_amt DECIMAL(38,10), drawable_amt DECIMAL(38,10), force_freeze_amt DECIMAL(38,10), "
        "is_overdraw INT, digest STRING, created_time TIMESTAMP"),
    "score_lines": "line_no BIGINT, line STRING",
    "trades": "trade_id BIGINT, catg STRING, cnt INT, ts BIGINT, price DOUBLE, qty INT",
    "keyed_lines": "line_id BIGINT, arrival_time TIMESTAMP, line STRING",
    "pattern_events": (
        "event_seq BIGINT, stream_id BIGINT, id INT, name STRING, is_sub BOOLEAN, volume DOUBLE, "
        "event_time TIMESTAMP"),
    "session_events": "arrival_seq BIGINT, key STRING, value STRING, ts BIGINT",
    "access_arrivals": "read_seq BIGINT, read_at TIMESTAMP, region STRING, user_id STRING, access_time BIGINT",
    "key_directory": "key STRING, title STRING, owner STRING, priority INT",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_csv_table(spark: SparkSession, path: str, name: str, sep: str = ",") -> DataFrame:
    """Read a headerless CSV export of a raw table with its declared field order.

    Malformed lines become nulls in the offending fields (PERMISSIVE), so dirty
    exports never fail the job; callers filter what they cannot use.
    """
    return (spark.read.schema(SCHEMAS[name])
            .option("header", "false").option("sep", sep)
            .option("mode", "PERMISSIVE").option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
