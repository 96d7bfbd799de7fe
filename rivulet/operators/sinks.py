"""Sinks: delimited files and keyed upsert stores, for batch and streaming runs.

``KeyedUpsertStore`` is a file-backed document store with last-write-wins per
key. Every write lands in its own folder named by a write id (for streams, the
micro-batch id), replacing that folder if it exists; readers keep the latest
write per key. Re-running a write id therefore changes nothing, which makes the
store an idempotent ``foreachBatch`` target under Spark's at-least-once replay.
Store partitions (for example one per day) are Hive-style folders, so a reader
that filters on them prunes the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Values are written and read exactly: no whitespace trimming, null as an empty
# field, an empty string as "".
CSV_TEXT_OPTIONS = {"nullValue": "", "emptyValue": "\"\"", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false"}


def write_delimited(df: DataFrame, path: str, sep: str = "|", mode: str = "overwrite",
                    order: Sequence[str] | None = None) -> None:
    """Write ``df`` as headerless delimited text; nulls become empty fields.

    With ``order`` the rows are globally sorted first (a range-partitioned sort),
    so concatenating the part files in name order gives the sorted file.
    """
    out = df.orderBy(*order) if order else df
    (out.write.mode(mode).options(**CSV_TEXT_OPTIONS).option("sep", sep).option("header", "false")
        .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "|") -> DataFrame:
    return (spark.read.schema(schema).options(**CSV_TEXT_OPTIONS).option("sep", sep)
            .option("header", "false").csv(path))


def stream_to_delimited(stream: DataFrame, path: str, checkpoint: str, sep: str = "|",
                        trigger: dict | None = None):
    """Start an append-mode stream into a delimited file sink.

    The file sink records committed files in its own log, so a restart from the
    same checkpoint never duplicates output.
    """
    writer = (stream.writeStream.format("csv").outputMode("append").options(**CSV_TEXT_OPTIONS)
              .option("sep", sep).option("header", "false")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


class KeyedUpsertStore:
    """Last-write-wins documents keyed by ``key_cols``, optionally partitioned.

    ``compact(write_id)`` stores the current documents as a snapshot covering
    all writes up to ``write_id``; readers then combine the latest snapshot with
    the writes after it, so reading stays proportional to the live documents
    plus recent writes rather than to the whole history. With ``deletes_col``
    a latest document whose flag is false removes its key.

    With ``delimited``, the schema of a document, the store is kept as headerless
    text with ``|`` between the fields instead of Parquet.
    """

    def __init__(self, path: str, key_cols: Sequence[str], partition_cols: Sequence[str] = (),
                 deletes_col: str | None = None, delimited: str | None = None):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshots"
        self.key_cols = list(key_cols)
        self.partition_cols = list(partition_cols)
        self.deletes_col = deletes_col
        self.delimited = delimited

    def _target(self, write_id: int) -> str:
        return f"{self.path}/write_id={int(write_id):020d}"

    def written(self, spark: SparkSession, write_id: int) -> DataFrame:
        """The documents of one write, as stored."""
        return spark.read.parquet(self._target(write_id))

    def upsert(self, df: DataFrame, write_id: int) -> None:
        """Write the documents of one batch; repeating ``write_id`` replaces it."""
        self._write(df, self._target(write_id))

    def _write(self, df: DataFrame, target: str) -> None:
        writer = df.write.mode("overwrite")
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        if self.delimited:
            writer.options(**CSV_TEXT_OPTIONS).option("sep", "|").csv(target)
        else:
            writer.parquet(target)

    def _load(self, spark: SparkSession, path: str) -> DataFrame:
        if self.delimited:
            return spark.read.schema(self.delimited).options(**CSV_TEXT_OPTIONS).option("sep", "|").csv(path)
        return spark.read.parquet(path)

    def exists(self, spark: SparkSession, before: int | None = None) -> bool:
        """Whether a write, or one before ``before``, was finished."""
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path, "write_id=*/_SUCCESS")
        found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
        ids = [int(status.getPath().getParent().getName().split("=", 1)[1]) for status in found]
        return any(before is None or i < before for i in ids)

    def add(self, df: DataFrame, totals: Sequence[str], write_id: int) -> None:
        """Write documents whose ``totals`` are added to those of the same key so far.

        ``df`` has one row for each key. Repeating ``write_id`` gives the same totals.
        """
        spark = df.sparkSession
        if self.exists(spark, write_id):
            keys = [*self.partition_cols, *self.key_cols]
            old = self.read(spark, before=write_id).select(*[F.col(c).alias(f"_old_{c}") for c in [*keys, *totals]])
            same = F.lit(True)
            for k in keys:
                same = same & F.col(k).eqNullSafe(F.col(f"_old_{k}"))
            df = df.join(old, same, "left").select(*[
                (F.col(c) + F.coalesce(f"_old_{c}", F.lit(0))).alias(c) if c in totals else c for c in df.columns])
        self.upsert(df, write_id)

    def foreach_batch(self):
        """A ``foreachBatch`` function writing each micro-batch under its batch id."""

        def write(batch: DataFrame, batch_id: int) -> None:
            self.upsert(batch, batch_id)

        return write

    def _latest_snapshot(self, spark: SparkSession, before: int | None = None) -> int | None:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.snapshots)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return None
        ids = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(root)
               if st.getPath().getName().startswith("upto=")
               and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
        return max((i for i in ids if before is None or i < before), default=None)

    def read(self, spark: SparkSession, deletes_col: str | None = None, before: int | None = None) -> DataFrame:
        """Current documents: the latest write of every key.

        With ``before``, as they were before that write id: what a repeated batch has to
        start from.
        """
        deletes_col = deletes_col or self.deletes_col
        upto = self._latest_snapshot(spark, before)
        raw = self._load(spark, self.path)
        if before is not None:
            raw = raw.where(F.col("write_id") < before)
        if upto is not None:
            snap = self._load(spark, f"{self.snapshots}/upto={upto:020d}").drop(*[deletes_col] * bool(deletes_col)).withColumn(
                "write_id", F.lit(upto).cast(raw.schema["write_id"].dataType))
            if deletes_col:
                snap = snap.withColumn(deletes_col, F.lit(True))
            raw = raw.where(F.col("write_id") > upto).unionByName(snap)
        keys = [*self.partition_cols, *self.key_cols]
        latest = Window.partitionBy(*keys).orderBy(F.col("write_id").desc())
        current = (raw.withColumn("_rn", F.row_number().over(latest))
                      .where(F.col("_rn") == 1).drop("_rn", "write_id"))
        if deletes_col:
            current = current.where(F.col(deletes_col)).drop(deletes_col)
        return current

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Snapshot the current documents as of ``upto`` (all writes up to it)."""
        current = self.read(spark)
        if self.deletes_col and self.delimited:  # text has its fields by position
            current = current.withColumn(self.deletes_col, F.lit(True))
        self._write(current, f"{self.snapshots}/upto={int(upto):020d}")
