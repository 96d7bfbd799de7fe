"""Streaming sources: table folders read as append streams, and message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.sinks import CSV_TEXT_OPTIONS
from rivulet.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Files or folders named ``<name>*.parquet`` in ``folder`` as an append stream.

    A table may be one file or a folder of part files. New files dropped into the folder are picked up by later micro-batches; the
    schema is declared, never inferred.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def csv_stream(spark: SparkSession, folder: str, name: str, sep: str = ",",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Headerless CSV files in ``folder`` as an append stream with the table's schema."""
    reader = (spark.readStream.schema(SCHEMAS[name]).options(**CSV_TEXT_OPTIONS)
              .option("header", "false").option("sep", sep))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """A message topic as a stream with the columns of the stored topic tables.

    ``kafka_offset``, ``kafka_partition``, ``received_at`` (broker timestamp),
    ``msg_key`` and ``value`` as strings. A restarted query resumes from its
    checkpoint, not from consumer-group offsets.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().selectExpr(
        "offset AS kafka_offset", "partition AS kafka_partition", "timestamp AS received_at",
        "CAST(key AS STRING) AS msg_key", "CAST(value AS STRING) AS value")
