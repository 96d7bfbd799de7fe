"""Small column helpers shared by the text operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import checkpoint_dir, ship_library
from rivulet.sources.tables import read_table

# Everything that is not a digit, an ASCII letter or a non-ASCII character.
NON_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ASCII_SPACE = r"[\x20\x09-\x0D]+"


def prepare(spark: SparkSession) -> None:
    """Give Python workers the library and small batches.

    Texts can be long, so the usual 10,000 rows a batch would take hundreds of
    megabytes in each worker.
    """
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table of a folder, on a session prepared for text operators."""
    prepare(spark)
    return read_table(spark, base, "documents")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case.

    ``lower`` gives the same on pure ASCII texts and is much faster there.
    """
    pure_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(pure_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column, separators: str) -> Column:
    """Lower-cased words of a text between runs of separators; null gives no words."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), separators), "")


def gram_hash(tokens: Column, start: Column, length: int) -> Column:
    """64-bit hash of ``length`` consecutive array elements from a 0-based start."""
    return F.xxhash64(*[F.get(tokens, start + k) for k in range(length)])


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], block: int = 64) -> Column:
    """Running totals of an array of numbers.

    Appending to an array copies it, so totals are built in blocks and then carried
    from block to block. This keeps the cost close to the length of the array.
    """
    def totals(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, x: F.concat(
            done, F.array(F.coalesce(combine(F.get(done, F.size(done) - 1), x), x))))

    def carried(blocks: Column) -> Column:
        ends = totals(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        return bound(ends, lambda carry: F.flatten(F.transform(blocks, lambda b, i: bound(
            F.get(carry, i - 1), lambda c: F.transform(b, lambda x: F.coalesce(combine(c, x), x))))))

    return bound(values, lambda all_: bound(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(all_) - 1, F.lit(0)), F.lit(block)),
                    lambda i: totals(F.slice(all_, i + 1, F.lit(block)))), carried))


def saved(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and continue from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Write a DataFrame as Parquet below the shared checkpoint folder and read it again.

    Takes less room than ``saved`` for long arrays, and later steps read only the
    columns that they need.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def hash_set(hashes: DataFrame, bits: int = 1 << 21):
    """A fixed-size bit set of the 64-bit hashes in the only column of ``hashes``.

    Returns a test ``Column -> Column`` for use in filters: true for every hash of
    the set and for a small share of others, so a join must follow. The set takes
    ``bits / 8`` bytes however many hashes there are, which is what makes it safe
    to send to every task.
    """
    h = F.col(hashes.columns[0])
    rows = (hashes.select(F.shiftright(h.bitwiseAND(F.lit(bits - 1)), 6).cast("int").alias("slot"),
                          F.expr(f"shiftleft(1L, cast(`{hashes.columns[0]}` & 63 as int))").alias("bit"))
            .groupBy("slot").agg(F.bit_or("bit").alias("bits")).collect())
    slots = ["0"] * (bits // 64)
    for row in rows:
        slots[row.slot] = str(row.bits)
    table = F.split(F.lit(",".join(slots)), ",").cast("array<bigint>")

    def contains(value: Column) -> Column:
        slot = F.shiftright(value.bitwiseAND(F.lit(bits - 1)), 6).cast("int")
        return F.getbit(F.get(table, slot), value.bitwiseAND(F.lit(63)).cast("int")) == 1

    return contains


def possibly_listed(rows: DataFrame, listed: DataFrame, column: str, bits: int = 1 << 21) -> DataFrame:
    """Rows whose value of ``column`` occurs in ``listed``, and a small share of others.

    Like a filter by ``hash_set``, but the bits are a small broadcast table. Spark
    repeats a filter by constants in all later joins on the column, and with it the
    whole set; a join stays where it is.
    """
    def slot(h: Column) -> Column:
        return F.shiftright(h.bitwiseAND(F.lit(bits - 1)), 6)

    table = (listed.select(F.xxhash64(column).alias("hash"))
             .groupBy(slot(F.col("hash")).alias("slot"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))").alias("bits")))
    value = F.xxhash64(rows[column])
    return rows.join(F.broadcast(table), (slot(value) == table["slot"]) & (
        F.getbit(table["bits"], value.bitwiseAND(F.lit(63)).cast("int")) == 1), "left_semi")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
