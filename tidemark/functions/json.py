"""JSON column expressions built on Spark's VARIANT type.

``try_parse_json`` stops after the first complete value.  A text is one value
exactly if it can stand both in an array and in an object, so it is parsed
inside those two frames, which rejects cut-off bodies, trailing junk and a
second value.  A key repeated in an object is allowed once the session has
``spark.sql.variant.allowDuplicateKeys`` (see ``allow_repeated_keys``).
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.dates import strip_ws

from tidemark.workers import ship_by_value

ship_by_value()

_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def variant_type(v: Column) -> Column:
    """Spark's type name of a variant value (``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``BIGINT``...)."""
    return F.schema_of_variant(v)


def _kind_by_text(t: Column) -> Column:
    """JSON type a trimmed text would have if it parses, read from its delimiters.

    Reading the first and last characters is far cheaper than asking the
    parsed value for its schema, which walks the whole document.  Requiring
    the closing delimiter at the end rejects trailing text after the value.
    """
    first = F.substring(t, 1, 1)
    return (
        F.when((first == "{") & t.endswith("}"), F.lit("object"))
        .when((first == "[") & t.endswith("]"), F.lit("array"))
        .when((first == '"') & t.endswith('"'), F.lit("string"))
        .when(t.isin("true", "false"), F.lit("boolean"))
        .when(t == "null", F.lit("null"))
        .when(t.rlike(_NUMBER), F.lit("number"))
    )


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects that repeat a key parse; the last value of the key counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _one_value(t: Column) -> Column:
    """The value of a trimmed text that is exactly one JSON value, else null."""
    framed = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))).isNotNull()
    return F.when(framed, F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}"))), "$.v", "variant"))


def json_object(text: Column | str) -> Column:
    """The JSON object the text holds, or null if it holds anything else."""
    t = strip_ws(_c(text))
    return F.when(F.substring(t, 1, 1) == "{", F.when(t.endswith("}"), _one_value(t)))


def json_shape(text: Column | str) -> Column:
    """``object``, ``array``, ``string``, ``number``, ``boolean``, ``null`` or ``invalid``."""
    t = strip_ws(_c(text))
    kind = _kind_by_text(t)
    return F.when(kind.isNotNull() & _one_value(t).isNotNull(), kind).otherwise(F.lit("invalid"))


def field(v: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``), null when absent."""
    return F.variant_get(v, path, "variant")


def typed_field(v: Column, path: str, json_type: str, spark_type: str) -> Column:
    """Field value when its JSON type is ``json_type`` (``integer``, ``number``, ``string``, ``boolean``), else null.

    A quoted number is not a number and a number with a fraction is not an
    integer; nothing is coerced.
    """
    f = field(v, path)
    kind = variant_type(f)
    if json_type == "integer":
        ok = kind == "BIGINT"
    elif json_type == "number":
        ok = (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT")
    elif json_type == "string":
        ok = kind == "STRING"
    elif json_type == "boolean":
        ok = kind == "BOOLEAN"
    else:
        raise ValueError(f"unknown JSON type {json_type!r}")
    return F.when(ok, F.try_variant_get(f, "$", spark_type))


def array_field(v: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``, null when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def string_elements(arr: Column) -> Column:
    """Keep string elements of a variant array as text; other elements become null."""
    return F.transform(arr, lambda x: F.when(variant_type(x) == "STRING", F.try_variant_get(x, "$", "string")))


def object_keys(text: Column | str) -> Column:
    """Distinct top-level keys of a JSON object text; null when it is not an object."""
    return F.when(json_object(text).isNotNull(), F.array_distinct(F.json_object_keys(strip_ws(_c(text)))))


@F.pandas_udf(StringType())
def _pretty(texts: pd.Series) -> pd.Series:
    def one(t):
        if t is None:
            return None
        try:
            return json.dumps(json.loads(t), indent=2, ensure_ascii=False)
        except ValueError:
            return None
    return texts.map(one)


def json_pretty(text: Column | str) -> Column:
    """Re-serialise JSON text indented by two spaces per level (Arrow-batched)."""
    return _pretty(_c(text))
