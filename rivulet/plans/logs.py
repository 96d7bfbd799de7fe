"""Application log messages from a topic (``log_messages``: offset, time, key, JSON value).

Values are ``{name, msg, requestId}`` documents, some malformed or missing
fields. Parsing uses Spark's JSON and VARIANT expressions, so nothing leaves
the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.json import (has_key, is_json_object, positional_values,
                                    schema_from_type_map, string_field, variant_of)
from rivulet.functions.text import word_tokens
from rivulet.operators.changelog import retract_changelog
from rivulet.operators.ordered import keyed_prefix
from rivulet.operators.windows import Agg
from rivulet.sources.tables import read_table

# Field map of the configured ingestion (name -> type), as the job is set up.
LOG_FIELD_TYPES = {"name": "string", "msg": "string", "requestId": "string", "level": "string"}
OFFSET_BLOCK = 1 << 16


def _logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "log_messages")


def named_messages_of(logs: DataFrame) -> DataFrame:
    """Messages that are JSON objects whose ``name`` is a JSON string."""
    v = variant_of(F.col("value"))
    return (logs.select("kafka_offset", "received_at", string_field(v, "name").alias("name"))
                .where(F.col("name").isNotNull()))


def name_counts_of(logs: DataFrame) -> DataFrame:
    return named_messages_of(logs).groupBy("name").agg(F.count(F.lit(1)).alias("count"))


def name_count_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Final documents of the per-name running count (id = name, last write wins)."""
    return name_counts_of(_logs(spark, sf_dir))


def strict_split_of(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into (accepted, quarantined) by the strict log schema.

    Accepted: a JSON object with keys name, msg and requestId all present (msg
    may be null) and name a JSON string. Quarantined rows keep offset and value.
    """
    v = variant_of(F.col("value"))
    checked = logs.select(
        "kafka_offset", "value", string_field(v, "name").alias("name"),
        (has_key(v, "name") & has_key(v, "msg") & has_key(v, "requestId")).alias("_complete"))
    ok = F.coalesce(F.col("_complete"), F.lit(False)) & F.col("name").isNotNull()
    accepted = checked.where(ok).select("kafka_offset", "name")
    quarantined = checked.where(~ok).select("kafka_offset", "value")
    return accepted, quarantined


def name_count_changelog_of(accepted: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per-name running count as a retract changelog, in offset order.

    The running count is a two-level scan over offset blocks, so a hot name is
    spread over many tasks.
    """
    running = keyed_prefix(accepted, ["name"], [F.col("kafka_offset")],
                           F.floor(F.col("kafka_offset") / block),
                           [Agg("_total", F.lit(1).cast("long"), "sum")])
    running = running.withColumn("_prev_total", F.col("_total") - 1)
    out = retract_changelog(running, "_total", F.col("_total") == 1)
    return out.select("kafka_offset", F.col("change_no").cast("int"), "is_add", "name", "total")


def log_name_count_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-name running count of strictly parsed messages as a retract changelog."""
    accepted, _ = strict_split_of(_logs(spark, sf_dir))
    return name_count_changelog_of(accepted)


def log_json_positional_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each JSON object's first three values in document order, as strings f0..f2."""
    logs = _logs(spark, sf_dir).where(is_json_object(F.col("value")))
    f = positional_values(F.col("value"), 3)
    return logs.select("kafka_offset", f[0].alias("f0"), f[1].alias("f1"), f[2].alias("f2"))


def ingest_by_type_map(logs: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Parse JSON objects into the row type built from ``fields``; others give no row."""
    schema = schema_from_type_map(fields)
    parsed = logs.where(is_json_object(F.col("value"))).select(
        "kafka_offset", F.from_json("value", schema).alias("_r"))
    return parsed.select("kafka_offset", *[F.col(f"_r.{n}").alias(n) for n in fields])


def schema_map_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log objects parsed into the row type built from the configured field map."""
    return ingest_by_type_map(_logs(spark, sf_dir), LOG_FIELD_TYPES)


def message_words_of(logs: DataFrame) -> DataFrame:
    """Word frequencies over the ``msg`` strings (runs of ASCII word characters)."""
    v = variant_of(F.col("value"))
    texts = logs.select(string_field(v, "msg").alias("msg")).where(F.col("msg").isNotNull())
    words = texts.select(F.explode(word_tokens(F.col("msg"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))


def message_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word frequencies over the message texts of all log objects."""
    return message_words_of(_logs(spark, sf_dir))


def ordered_word_counts_of(counts: DataFrame) -> DataFrame:
    """Number words 1, 2, ... by frequency descending, then word.

    Positions come from a two-level scan with frequency blocks, so the numbering
    is not a single-task window over the whole vocabulary.
    """
    order = [F.col("frequency").desc(), F.col("word").asc()]
    block = F.struct((-F.col("frequency")).alias("f"), F.substring("word", 1, 1).alias("c"))
    numbered = keyed_prefix(counts.withColumn("_all", F.lit(0)), ["_all"], order, block,
                            [Agg("position", F.lit(1).cast("long"), "sum")])
    return numbered.select(F.col("position").cast("int"), "word", "frequency")


def word_counts_ordered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word totals numbered by frequency descending, then word."""
    return ordered_word_counts_of(message_word_counts(spark, sf_dir))


_OBJ = "json_valid(value) AND json_type(value) = 'OBJECT'"
NAME_COUNT_UPSERT_SQL = f"""
SELECT json_extract_string(value, '$.name') AS name, count(*)::BIGINT AS count FROM log_messages
WHERE {_OBJ} AND json_type(value, '$.name') = 'VARCHAR' GROUP BY 1
"""
LOG_NAME_COUNT_CHANGELOG_SQL = f"""
WITH a AS (SELECT kafka_offset, json_extract_string(value, '$.name') AS name FROM log_messages
           WHERE {_OBJ} AND json_type(value, '$.name') = 'VARCHAR'
             AND json_exists(value, '$.msg') AND json_exists(value, '$.requestId')),
r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY kafka_offset) AS t FROM a)
SELECT kafka_offset, 1 AS change_no, t = 1 AS is_add, name, (CASE WHEN t = 1 THEN 1 ELSE t - 1 END)::BIGINT AS total
FROM r
UNION ALL
SELECT kafka_offset, 2, true, name, t::BIGINT FROM r WHERE t > 1
"""
LOG_JSON_POSITIONAL_ROW_SQL = f"""
WITH o AS (SELECT kafka_offset, value, json_keys(value) AS k FROM log_messages WHERE {_OBJ})
SELECT kafka_offset,
  json_extract_string(value, '$."' || k[1] || '"') AS f0,
  json_extract_string(value, '$."' || k[2] || '"') AS f1,
  json_extract_string(value, '$."' || k[3] || '"') AS f2
FROM o
"""
SCHEMA_MAP_INGEST_SQL = f"""
SELECT kafka_offset, json_extract_string(value, '$.name') AS name, json_extract_string(value, '$.msg') AS msg,
       json_extract_string(value, '$.requestId') AS requestId, json_extract_string(value, '$.level') AS level
FROM log_messages WHERE {_OBJ}
"""
MESSAGE_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT unnest(regexp_split_to_array(json_extract_string(value, '$.msg'), '[^A-Za-z0-9_]+')) AS word
           FROM log_messages WHERE {_OBJ} AND json_type(value, '$.msg') = 'VARCHAR')
SELECT word, count(*)::BIGINT AS frequency FROM t WHERE word <> '' GROUP BY word
"""
WORD_COUNTS_ORDERED_SQL = f"""
WITH c AS ({MESSAGE_WORD_COUNTS_SQL})
SELECT row_number() OVER (ORDER BY frequency DESC, word)::INTEGER AS position, word, frequency FROM c
"""


def log_strict_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages rejected by the strict log schema, with offset and raw value."""
    _, quarantined = strict_split_of(_logs(spark, sf_dir))
    return quarantined


LOG_STRICT_QUARANTINE_SQL = f"""
SELECT kafka_offset, value FROM log_messages
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                        AND json_type(value, '$.name') = 'VARCHAR' AND json_exists(value, '$.msg')
                        AND json_exists(value, '$.requestId') END, false)
"""
