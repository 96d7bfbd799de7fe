"""Late-tolerant keyed sessions over ``session_events`` (arrival_seq, key, value, ts ms).

Sessions close after 10 s without rows, the watermark trails the largest event
time by 5 s and sessions accept rows for 1 s past their end; later rows are
rejected to a side output (see ``rivulet.operators.lateness``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.lateness import late_sessions
from rivulet.sources.tables import read_table

GAP_MS = 10_000
DELAY_MS = 5_000
LATENESS_MS = 1_000


def _outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return late_sessions(read_table(spark, sf_dir, "session_events"), GAP_MS, DELAY_MS, LATENESS_MS)


def late_session_concat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Final sessions of accepted rows with their values joined by '-'."""
    o = _outcomes(spark, sf_dir)
    return o.where(F.col("kind") == "session").select("key", "session_start", "session_end", "joined")


def late_rejected_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows too late for any session, tagged ``rejected_<value>`` (the side output)."""
    o = _outcomes(spark, sf_dir)
    return o.where(F.col("kind") == "rejected").select("arrival_seq", "key", "ts", "tagged")


def late_session_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every firing: first when the watermark passes a session's end, again for each
    late row that joins it, and at end of input for sessions that never fired.
    ``emitted_before`` is the arrival number before which the firing happened."""
    o = _outcomes(spark, sf_dir)
    return o.where(F.col("kind") == "firing").select(
        "key", "session_start", "session_end", "joined", "revision", "emitted_before")
