"""Pairs enriched from a directory of keys.

The directory is a table of its own, as an external service would hold it. Every
distinct key is looked up once, by a join, so a key that many lines repeat costs no
more than a rare one. Keys without an entry keep their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.keyed import pairs_of
from rivulet.sources.tables import read_table


def key_lookup_of(lines: DataFrame, directory: DataFrame) -> DataFrame:
    """Every pair of the lines with ``title, owner, priority`` of its key, and ``found``.

    Keys match exactly. Should a key have several entries, the first in column order
    is taken.
    """
    pairs = pairs_of(lines).select("line_id", "pos", "key", "value")
    entries = directory.groupBy("key").agg(F.min(F.struct("title", "owner", "priority")).alias("entry"))
    known = pairs.select("key").distinct().join(entries, "key")
    return pairs.join(known, "key", "left").select(
        "line_id", "pos", "key", "value", "entry.title", "entry.owner", "entry.priority", F.col("entry").isNotNull().alias("found"))


def async_key_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair with its directory entry, in input order."""
    return async_key_lookup_unordered(spark, sf_dir).orderBy("line_id", "pos")


def async_key_lookup_unordered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair with its directory entry, in no particular order."""
    return key_lookup_of(read_table(spark, sf_dir, "keyed_lines"), read_table(spark, sf_dir, "key_directory"))
