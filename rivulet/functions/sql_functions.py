"""Functions registered for use in SQL queries.

* ``add_ints(a, b)``: a SQL function (its body is a Spark expression, so it runs
  in generated code like any built-in).
* ``local_day(seconds, zone)`` and ``add_counts(a, b)``: SQL functions for reports.
* ``split_words(text[, sep])``: a table function yielding ``(word, length)``
  rows. It is a Python UDTF, the slow path; jobs that split inside a plan use
  ``rivulet.functions.text.split_keep_inner`` with ``posexplode`` instead.
* ``sum_avg(v, w)``: weighted average ``sum(v * w) div sum(w)``, 0 when the
  weights sum to 0. The registered pandas version exists for SQL users and
  gathers each group; jobs use the built-in aggregate form
  (``rivulet.plans.trades.trade_weighted_avg``), which aggregates partially
  before the shuffle.
* ``add_with_offset(a, b)``: a vectorised function with set-up and tear-down
  around its batches, whose offset is a job parameter read once on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf, udtf

from rivulet.session import ship_library


def _split_keep_inner(text: str, sep: str) -> list[str]:
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


class SplitWords:
    """Rows ``(word, length)`` for the pieces of ``text`` split at ``sep``."""

    def eval(self, text: str | None, sep: str = "#"):
        if text is None:
            return
        for word in _split_keep_inner(text, sep):
            yield word, len(word)


def sum_avg(v: pd.Series, w: pd.Series) -> int:
    num = int((v.astype("int64") * w.astype("int64")).sum())
    den = int(w.astype("int64").sum())
    if den == 0:
        return 0
    q = abs(num) // abs(den)
    return q if (num >= 0) == (den > 0) else -q


def offset_adder(spark: SparkSession, conf_key: str = "rivulet.add.offset", default: int = 0):
    """``add_with_offset(a, b) = a + b + offset``; offset from the job's settings.

    The parameter is read once on the driver and captured by the function, and
    each task runs its set-up once before its first batch and its tear-down
    after the last.
    """
    offset = int(spark.conf.get(conf_key, str(default)))

    @pandas_udf("long")
    def add_with_offset(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        state = {"offset": offset, "batches": 0}
        try:
            for a, b in batches:
                state["batches"] += 1
                yield a.astype("int64") + b.astype("int64") + state["offset"]
        finally:
            state.clear()

    return add_with_offset


def register_sql_functions(spark: SparkSession) -> None:
    ship_library(spark)
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION add_ints(a INT, b INT) RETURNS INT RETURN a + b")
    spark.udtf.register("split_words", udtf(SplitWords, returnType="word: string, length: int"))
    spark.udf.register("sum_avg", pandas_udf(sum_avg, "long"))
    spark.udf.register("add_with_offset", offset_adder(spark))


def register_report_functions(spark: SparkSession) -> None:
    """SQL functions that become part of the plan of the statements calling them.

    ``local_day`` is the calendar date of epoch seconds in a time zone, whatever the
    zone of the session.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION add_counts(a BIGINT, b BIGINT) RETURNS BIGINT RETURN a + b")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION local_day(seconds BIGINT, zone STRING) RETURNS DATE
        RETURN CAST(convert_timezone('UTC', zone, TIMESTAMP_NTZ '1970-01-01 00:00:00'
                    + make_dt_interval(0, 0, 0, CAST(seconds AS DECIMAL(18, 6)))) AS DATE)""")
