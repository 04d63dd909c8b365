"""Member JSON documents: decode with a declared schema, quarantine, encode, profile.

Payloads are parsed once into Spark's VARIANT type.  Each declared field is
taken only when its JSON type fits -- a quoted number is not an integer, a
number is not a string -- so nothing is silently coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.dates import strip_ws
from tidemark.operators.projection import computed_once
from tidemark.operators.upsert import keep_greatest

EXCERPT_CHARS = 1000
DECODED_COLUMNS = [
    "doc_id", "channel", "id", "name", "age", "is_student", "is_member",
    "courses", "hobbies", "city", "zip", "received_at",
]
PROFILE_COLUMNS = ["id", "doc_id", "name", "age", "city", "zip", "received_at"]


def decode(docs: DataFrame) -> DataFrame:
    """Decoded documents: payloads holding exactly one JSON object, as typed columns."""
    parsed = computed_once(docs, {"_doc": J.json_object("payload")}).where(F.col("_doc").isNotNull())
    d = F.col("_doc")
    return parsed.select(
        "doc_id", "channel",
        J.typed_field(d, "$.id", "integer", "bigint").alias("id"),
        J.typed_field(d, "$.name", "string", "string").alias("name"),
        J.typed_field(d, "$.age", "integer", "bigint").alias("age"),
        J.typed_field(d, "$.is_student", "boolean", "boolean").alias("is_student"),
        J.typed_field(d, "$.is_member", "boolean", "boolean").alias("is_member"),
        J.string_elements(J.array_field(d, "$.courses")).alias("courses"),
        J.string_elements(J.array_field(d, "$.hobbies")).alias("hobbies"),
        J.typed_field(d, "$.address.city", "string", "string").alias("city"),
        J.typed_field(d, "$.address.zip", "string", "string").alias("zip"),
        "received_at",
    )


def quarantine(docs: DataFrame) -> DataFrame:
    """Documents that do not decode, with the reason and an excerpt of the raw text."""
    p = F.col("payload")
    reason = (
        F.when(p.isNull(), F.lit("null"))
        .when(strip_ws(p) == "", F.lit("empty"))
        .otherwise(F.lit("invalid"))
    )
    bad = docs.where(J.json_object("payload").isNull())
    return bad.select("doc_id", "channel", reason.alias("reason"),
                      F.substring(p, 1, EXCERPT_CHARS).alias("excerpt"))


def encode(decoded: DataFrame) -> DataFrame:
    """Decoded records back to JSON text, nested address kept and null fields written as null."""
    record = F.struct(
        "id", "name", "age", "is_student", "is_member", "courses", "hobbies",
        F.struct("city", "zip").alias("address"),
    )
    return decoded.select("doc_id", F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))


def course_counts(decoded: DataFrame) -> DataFrame:
    """Documents and distinct members per course, names trimmed and lower-cased."""
    course = F.lower(strip_ws(F.col("_c")))
    listed = (
        decoded.select("doc_id", "id", F.explode("courses").alias("_c"))
        .where(F.col("_c").isNotNull())
        .select("doc_id", "id", course.alias("course"))
        .where(F.col("course") != "")
        .distinct()
    )
    return listed.groupBy("course").agg(
        F.count(F.lit(1)).alias("docs"), F.countDistinct("id").alias("members"))


def newest_profiles(profiles: DataFrame) -> DataFrame:
    """Per member id, the profile with the greatest (received_at, doc_id)."""
    return keep_greatest(profiles, ["id"], ["received_at", "doc_id"])


def latest_profiles(decoded: DataFrame) -> DataFrame:
    """Per member id, the fields of its newest document."""
    return newest_profiles(decoded.where(F.col("id").isNotNull()).select(*PROFILE_COLUMNS))
