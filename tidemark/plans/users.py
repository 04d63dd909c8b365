"""Jobs over the application user table and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import keyed as K
from tidemark.operators import users as U
from tidemark.plans.catalog import merge_table, save_result
from tidemark.session import fresh_database
from tidemark.sources.tables import read_table


def merge_feed(users: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Merge the user table and a batch of changes into a table of user states; returns the new states.

    A state keeps the user's deciding change, so merging the same users and
    changes again changes nothing.
    """
    return merge_table(U.initial_state(users).unionByName(U.summarize_changes(changes)), table, U.fold_states)


def user_changes_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current users after merging the change feed into a table of user states (a new one unless named)."""
    users, changes = read_table(spark, data_dir, "app_users"), read_table(spark, data_dir, "app_user_changes")
    return U.current_users(merge_feed(users, changes, table or f"{fresh_database(spark, 'users')}.user_states"))


def user_history(spark: SparkSession, data_dir: str, table: str | None = None, provider: str = "parquet") -> DataFrame:
    """Every version of every user with the time it was valid, saved as a table; a rerun replaces it."""
    history = U.user_history(read_table(spark, data_dir, "app_users"), read_table(spark, data_dir, "app_user_changes"))
    return save_result(history, "user_history", table, provider)


def user_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses shared by several users, ignoring case and surrounding white space."""
    return U.duplicate_emails(read_table(spark, data_dir, "app_users"))


def flat_map_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token of each user name."""
    users = read_table(spark, data_dir, "app_users").where(F.col("name").isNotNull())
    return K.split_tokens(users, "name", ["user_id"], " ")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct users per non-empty name token."""
    return K.token_counts(flat_map_name_tokens(spark, data_dir), "user_id")
