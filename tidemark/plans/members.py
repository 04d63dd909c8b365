"""Jobs over raw member JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.json import allow_repeated_keys
from tidemark.operators import members as M
from tidemark.plans.catalog import merge_table
from tidemark.session import fresh_database, new_run_dir
from tidemark.sources.tables import read_table


def member_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    allow_repeated_keys(spark)
    return read_table(spark, data_dir, "member_docs")


def decode_with_quarantine(docs: DataFrame, out_dir: str) -> DataFrame:
    """Decode documents; undecodable ones are written to ``<out_dir>/quarantine`` (a new folder)."""
    M.quarantine(docs).write.parquet(f"{out_dir}/quarantine")
    return M.decode(docs)


def member_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded member documents as typed columns; undecodable ones go to a quarantine folder."""
    run = new_run_dir(spark, "member_decode")
    return decode_with_quarantine(member_docs(spark, data_dir), run)


def member_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable documents, written to their own table and read back."""
    run = new_run_dir(spark, "member_quarantine")
    M.quarantine(member_docs(spark, data_dir)).write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def member_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded member records serialised back to JSON text, null fields kept."""
    return M.encode(M.decode(member_docs(spark, data_dir)))


def member_course_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and distinct members per course name, ignoring case and white space."""
    return M.course_counts(M.decode(member_docs(spark, data_dir)))


def merge_profiles(decoded: DataFrame, table: str) -> DataFrame:
    """Upsert decoded documents into a profile table; merging them again changes nothing."""
    return merge_table(M.latest_profiles(decoded).select(*M.PROFILE_COLUMNS), table, M.newest_profiles)


def member_latest_profile(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Latest profile per member id, merged into a profile table (a new one unless named)."""
    return merge_profiles(M.decode(member_docs(spark, data_dir)), table or f"{fresh_database(spark, 'members')}.profiles")
