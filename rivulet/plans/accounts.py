"""Capital accounts from a relational database (``capital_accounts``).

Reads go through JDBC on a cluster: ``read_accounts_jdbc`` splits the table
into id ranges read in parallel, and ``read_account_snapshot_jdbc`` pushes the
account filter into the database query. The same transformations apply to any
DataFrame with the table's columns, which is how the jobs run over the stored
Parquet copy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordered import keyed_prefix
from rivulet.operators.windows import Agg
from rivulet.sources.tables import read_table

ACCOUNT_COLUMNS = ["capital_account_id", "user_account_id", "balance", "useable_amt", "drawable_amt",
                   "force_freeze_amt", "is_overdraw", "digest", "created_time"]
SNAPSHOT_COLUMNS = ["capital_account_id", "user_account_id", "balance", "useable_amt", "drawable_amt",
                    "digest", "created_time"]


def read_accounts_jdbc(spark: SparkSession, url: str, table: str, options: dict[str, str],
                       num_partitions: int, lower: int, upper: int) -> DataFrame:
    """Parallel JDBC read split into ``num_partitions`` ranges of capital_account_id.

    ``lower``/``upper`` only set the stride; rows outside them land in the first
    and last range, so every row is read exactly once. Connection settings
    (user, password, driver, fetchsize) are the caller's ``options``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in options.items():
        reader = reader.option(key, value)
    return (reader.option("partitionColumn", "capital_account_id")
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions))
                  .option("customSchema", "useable_amt DECIMAL(38,10), drawable_amt DECIMAL(38,10), "
                                          "force_freeze_amt DECIMAL(38,10)")
                  .load())


def read_account_snapshot_jdbc(spark: SparkSession, url: str, table: str, options: dict[str, str],
                               account_ids: Iterable[int] | None = None) -> DataFrame:
    """One-shot snapshot read; the id filter is part of the query the database runs."""
    where = ""
    if account_ids is not None:
        ids = ",".join(str(int(i)) for i in account_ids) or "NULL"
        where = f" WHERE capital_account_id IN ({ids})"
    query = f"(SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM {table}{where}) snapshot"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    for key, value in options.items():
        reader = reader.option(key, value)
    return snapshot_of(reader.load(), None)


def snapshot_of(accounts: DataFrame, account_ids: Iterable[int] | None = None) -> DataFrame:
    """Seven columns of the selected accounts; identifiers lose surrounding spaces only."""
    if account_ids is not None:
        accounts = accounts.where(F.col("capital_account_id").isin([int(i) for i in account_ids]))
    return accounts.select(
        "capital_account_id", F.trim(F.col("user_account_id")).alias("user_account_id"), "balance",
        F.col("useable_amt").cast("decimal(38,10)").alias("useable_amt"),
        F.col("drawable_amt").cast("decimal(38,10)").alias("drawable_amt"),
        F.trim(F.col("digest")).alias("digest"), "created_time")


def capital_account_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seven columns of every account, identifiers trimmed of spaces."""
    return snapshot_of(read_table(spark, sf_dir, "capital_accounts"))


def capital_accounts_jdbc_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored account with all columns unchanged (the stored copy of the table)."""
    return read_table(spark, sf_dir, "capital_accounts").select(*ACCOUNT_COLUMNS)


def balance_rolling_of(accounts: DataFrame) -> DataFrame:
    """Adjusted balances passing the divisibility check, each with the previous one.

    ``adjusted = balance + 2``; a row is kept when its value truncated to an
    integer divides by 2 and 3. Rows are grouped by the space-trimmed user
    account and ordered by (created_time, capital_account_id); the previous kept
    row comes from a two-level scan over monthly blocks, so a user account with
    very many capital accounts is not one task.
    """
    kept = (accounts.where(F.col("balance").isNotNull())
                    .select("capital_account_id", F.trim("user_account_id").alias("user_account_id"),
                            "created_time", (F.col("balance") + 2).alias("adjusted_balance"))
                    .where(F.col("adjusted_balance").cast("long") % 6 == 0))
    prev = F.struct(F.col("created_time").alias("t"), F.col("capital_account_id").alias("i"),
                    F.col("adjusted_balance").alias("b"))
    block = F.floor(F.unix_micros("created_time") / F.lit(30 * 86_400 * 1_000_000))
    r = keyed_prefix(kept, ["user_account_id"], [F.col("created_time"), F.col("capital_account_id")],
                     block, [], exclusive=[Agg("_prev", prev, "max")])
    return r.select("capital_account_id", "user_account_id", "adjusted_balance",
                    F.col("_prev.b").alias("previous_balance"))


def capital_balance_rolling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Adjusted balances passing the divisibility check with the previous one."""
    return balance_rolling_of(read_table(spark, sf_dir, "capital_accounts"))


CAPITAL_ACCOUNT_SNAPSHOT_SQL = """
SELECT capital_account_id, trim(user_account_id, ' ') AS user_account_id, balance, useable_amt, drawable_amt,
       trim(digest, ' ') AS digest, created_time FROM capital_accounts
"""
CAPITAL_ACCOUNTS_JDBC_READ_SQL = """
SELECT capital_account_id, user_account_id, balance, useable_amt, drawable_amt, force_freeze_amt,
       is_overdraw, digest, created_time FROM capital_accounts
"""
CAPITAL_BALANCE_ROLLING_SQL = """
WITH k AS (SELECT capital_account_id, trim(user_account_id, ' ') AS user_account_id, created_time,
                  balance + 2 AS adjusted_balance FROM capital_accounts
           WHERE balance IS NOT NULL AND trunc(balance + 2)::BIGINT % 6 = 0)
SELECT capital_account_id, user_account_id, adjusted_balance,
       lag(adjusted_balance) OVER (PARTITION BY user_account_id ORDER BY created_time, capital_account_id)
         AS previous_balance
FROM k
"""
