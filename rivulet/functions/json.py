"""JSON column functions: object checks, typed and positional field access.

``json_object_keys`` validates a document while listing its top-level keys in
document order, so it doubles as a cheap "is this a JSON object" test. Typed
checks (is this field a JSON string?) go through the VARIANT type, which keeps
the JSON type of every value.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# The next number outside strings, with all that stands before it.
_NUMBER_AFTER_OTHERS = r'(?s)\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType()}


def is_one_document(value: Column) -> Column:
    """True when the whole of ``value`` is one JSON document.

    The parsers stop after the first document and would accept anything behind it,
    so the value is counted as an element of an array.
    """
    wrapped = F.concat(F.lit("["), value, F.lit(",0]"))
    return F.coalesce(F.json_array_length(wrapped) == 2, F.lit(False))


def is_json_object(value: Column) -> Column:
    """True when ``value`` parses as a JSON object (null values count as false)."""
    return is_one_document(value) & F.coalesce(F.json_object_keys(value).isNotNull(), F.lit(False))


def variant_of(value: Column) -> Column:
    """The parsed document as VARIANT; null when it is not valid JSON.

    The last value of a repeated key counts, as in the struct parser. This is a
    setting of the session, which would otherwise reject such documents.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.when(is_one_document(value), F.try_parse_json(value))


def has_key(v: Column, key: str) -> Column:
    """The object ``v`` has ``key``, whatever its value (JSON null included)."""
    return F.variant_get(v, f"$.{key}", "variant").isNotNull()


def typed_field(v: Column, path: str, type_: str) -> Column:
    """The value at ``path`` when its JSON type fits ``type_``; null otherwise.

    ``string`` takes JSON strings, ``int`` and ``bigint`` whole numbers in their
    range, and ``float`` all numbers.
    """
    kind = F.schema_of_variant(F.try_variant_get(v, f"$.{path}", "variant"))
    fits = {"string": kind == "STRING", "int": kind == "BIGINT", "bigint": kind == "BIGINT",
            "float": kind.rlike("^(BIGINT|DECIMAL|DOUBLE)")}[type_]
    return F.when(fits, F.try_variant_get(v, f"$.{path}", type_))


def string_field(v: Column, key: str) -> Column:
    """The value of ``key`` when it is a JSON string; null otherwise."""
    return typed_field(v, key, "string")


def positional_values(value: Column, n: int) -> list[Column]:
    """The first ``n`` top-level values of a JSON object in document order, as text.

    Strings are unquoted, numbers and booleans keep their JSON spelling, nested
    values are JSON text and JSON null is null. Keys do not matter: they may be empty,
    odd or repeated. Missing positions are null.
    """
    values = F.map_values(F.from_json(value, "map<string,string>"))
    # The parser writes numbers anew (1.50 becomes 1.5), but leaves strings as they are.
    spelled = F.map_values(F.from_json(F.regexp_replace(value, _NUMBER_AFTER_OTHERS, '$1"$2"'),
                                       "map<string,string>"))
    return [F.when(F.get(spelled, F.lit(i)).rlike(_NUMBER), F.get(spelled, F.lit(i)))
             .otherwise(F.get(values, F.lit(i))) for i in range(n)]


def schema_from_type_map(fields: dict[str, str]) -> T.StructType:
    """Row type from a configured ``name -> type`` map; types are string, int or long."""
    unknown = {t for t in fields.values() if t not in _TYPES}
    if unknown:
        raise ValueError(f"unsupported field types: {sorted(unknown)}")
    return T.StructType([T.StructField(name, _TYPES[t], True) for name, t in fields.items()])
