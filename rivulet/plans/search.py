"""Search responses from a topic (``search_responses``: offset, time, JSON value).

A value is ``{search_time, code, results: {id, items: [{id, name, title, url,
publish_time, score}]}}``. Parsing is lenient: missing or wrongly typed fields
become null, and messages that are not JSON objects are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.json import is_json_object, typed_field, variant_of
from rivulet.sources.tables import read_table

ITEM_FIELDS = {"id": "int", "name": "string", "title": "string", "url": "string", "publish_time": "bigint",
               "score": "float"}


def parse_responses_of(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantined): parsed rows carry the document in ``doc``."""
    flagged = messages.withColumn("_ok", is_json_object(F.col("value")))
    parsed = flagged.where("_ok").select(
        "kafka_offset", variant_of(F.col("value")).alias("doc"))
    quarantined = flagged.where(~F.col("_ok")).select("kafka_offset", "value")
    return parsed, quarantined


def extract_of(parsed: DataFrame) -> DataFrame:
    """Search time, code, result id, the first item's name and the second item's id.

    Positions count from 1; ``try_element_at`` gives null past the end.
    """
    doc = F.col("doc")
    items = F.try_variant_get(doc, "$.results.items", "array<variant>")
    return parsed.select(
        "kafka_offset", typed_field(doc, "search_time", "bigint").alias("search_time"),
        typed_field(doc, "code", "int").alias("code"), typed_field(doc, "results.id", "int").alias("result_id"),
        typed_field(F.try_element_at(items, F.lit(1)), "name", "string").alias("item_1_name"),
        typed_field(F.try_element_at(items, F.lit(2)), "id", "int").alias("item_2_id"))


def search_response_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search time, code, result id, first item's name and second item's id."""
    parsed, _ = parse_responses_of(read_table(spark, sf_dir, "search_responses"))
    return extract_of(parsed)


def items_of(parsed: DataFrame) -> DataFrame:
    """One row per element of ``results.items``; an element that is no object has null fields."""
    items = parsed.select("kafka_offset", F.posexplode(
        F.try_variant_get("doc", "$.results.items", "array<variant>")).alias("_p", "item"))
    fields = {name: typed_field(F.col("item"), name, type_) for name, type_ in ITEM_FIELDS.items()}
    return items.select("kafka_offset", (F.col("_p") + 1).cast("int").alias("item_pos"),
                        *[c.alias("item_id" if name == "id" else name) for name, c in fields.items()])


def search_items_flat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per returned item of every search response, with its position."""
    parsed, _ = parse_responses_of(read_table(spark, sf_dir, "search_responses"))
    return items_of(parsed)


_OBJ = "json_valid(value) AND json_type(value) = 'OBJECT'"
SEARCH_RESPONSE_EXTRACT_SQL = f"""
SELECT kafka_offset,
  TRY_CAST(json_extract(value, '$.search_time') AS BIGINT) AS search_time,
  TRY_CAST(json_extract(value, '$.code') AS INTEGER) AS code,
  TRY_CAST(json_extract(value, '$.results.id') AS INTEGER) AS result_id,
  json_extract_string(value, '$.results.items[0].name') AS item_1_name,
  TRY_CAST(json_extract(value, '$.results.items[1].id') AS INTEGER) AS item_2_id
FROM search_responses WHERE {_OBJ}
"""
SEARCH_ITEMS_FLAT_SQL = f"""
WITH o AS (SELECT kafka_offset, json_extract(value, '$.results.items') AS items FROM search_responses
           WHERE {_OBJ} AND json_type(value, '$.results.items') = 'ARRAY'),
e AS (SELECT kafka_offset, unnest(range(0, json_array_length(items)::BIGINT)) AS i, items FROM o)
SELECT kafka_offset, (i + 1)::INTEGER AS item_pos,
  TRY_CAST(json_extract(items, '$[' || i || '].id') AS INTEGER) AS item_id,
  json_extract_string(items, '$[' || i || '].name') AS name,
  json_extract_string(items, '$[' || i || '].title') AS title,
  json_extract_string(items, '$[' || i || '].url') AS url,
  TRY_CAST(json_extract(items, '$[' || i || '].publish_time') AS BIGINT) AS publish_time,
  TRY_CAST(json_extract(items, '$[' || i || '].score') AS FLOAT) AS score
FROM e
"""


def search_response_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses that are not JSON objects, with offset and raw value."""
    _, quarantined = parse_responses_of(read_table(spark, sf_dir, "search_responses"))
    return quarantined


SEARCH_RESPONSE_QUARANTINE_SQL = f"""
SELECT kafka_offset, value FROM search_responses
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
"""
