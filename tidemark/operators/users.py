"""User table operators: change-feed merge, duplicate e-mails and name tokens.

The change feed is folded into a per-user *state*: the base row (if any),
the deciding change -- greatest ``(seq, change_id)`` among recognised
changes -- and the earliest non-delete change, which dates users created by
the feed.  Both are ``max``/``min`` aggregates over structs, so combining a
state with further changes is associative, commutative and idempotent:
duplicates, late arrivals and replayed micro-batches cannot change the
result.  ``current_users`` turns a state into the user table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import strip_ws

# Operations applied from the feed, after trimming and lower-casing.
UPSERT_OPS = ["insert", "update", "upsert"]
DELETE_OP = "delete"

STATE_DDL = (
    "user_id bigint, base_name string, base_email string, base_created_at timestamp, in_base boolean, "
    "win struct<seq: bigint, change_id: bigint, op: string, name: string, email: string>, "
    "first struct<seq: bigint, change_id: bigint, changed_at: timestamp>"
)


def initial_state(users: DataFrame) -> DataFrame:
    """State holding only the base user table."""
    return users.select(
        "user_id",
        F.col("name").alias("base_name"),
        F.col("email").alias("base_email"),
        F.col("created_at").alias("base_created_at"),
        F.lit(True).alias("in_base"),
        F.lit(None).cast("struct<seq: bigint, change_id: bigint, op: string, name: string, email: string>").alias("win"),
        F.lit(None).cast("struct<seq: bigint, change_id: bigint, changed_at: timestamp>").alias("first"),
    )


def summarize_changes(changes: DataFrame) -> DataFrame:
    """Per user: deciding change and earliest non-delete change, in state form."""
    op = F.lower(strip_ws("op"))
    recognised = changes.withColumn("_op", op).where(F.col("_op").isin(UPSERT_OPS + [DELETE_OP]))
    win = F.max(F.struct(
        F.col("seq"), F.col("change_id"), F.col("_op").alias("op"), F.col("name"), F.col("email")))
    first = F.min(F.when(F.col("_op") != DELETE_OP, F.struct(F.col("seq"), F.col("change_id"), F.col("changed_at"))))
    return recognised.groupBy("user_id").agg(win.alias("win"), first.alias("first")).select(
        "user_id",
        F.lit(None).cast("string").alias("base_name"),
        F.lit(None).cast("string").alias("base_email"),
        F.lit(None).cast("timestamp").alias("base_created_at"),
        F.lit(False).alias("in_base"),
        "win", "first",
    )


def combine_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two states per user (base fields from whichever side has them)."""
    return fold_states(a.unionByName(b))


def fold_states(states: DataFrame) -> DataFrame:
    """One state per user from any number of them."""
    base = F.when(F.col("in_base"), F.struct("base_name", "base_email", "base_created_at"))
    return states.groupBy("user_id").agg(
        F.max(base).alias("_base"),
        F.max("in_base").alias("in_base"),
        F.max("win").alias("win"),
        F.min("first").alias("first"),
    ).select(
        "user_id",
        F.col("_base.base_name").alias("base_name"),
        F.col("_base.base_email").alias("base_email"),
        F.col("_base.base_created_at").alias("base_created_at"),
        "in_base", "win", "first",
    )


def current_users(state: DataFrame) -> DataFrame:
    """The user table a state stands for."""
    win = F.col("win")
    decided = win.isNotNull()
    present = F.when(decided, win["op"] != DELETE_OP).otherwise(F.col("in_base"))
    created = F.when(F.col("in_base"), F.col("base_created_at")).otherwise(F.col("first.changed_at"))
    return state.where(present).select(
        "user_id",
        F.when(decided, win["name"]).otherwise(F.col("base_name")).alias("name"),
        F.when(decided, win["email"]).otherwise(F.col("base_email")).alias("email"),
        created.alias("created_at"),
    )


def apply_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Current users after applying the whole change feed to ``users``."""
    return current_users(combine_states(initial_state(users), summarize_changes(changes)))


# A user's changes are put in order in stretches of this many sequence numbers, so that one task never gets them all.
SEQ_STRETCH = 1_000_000


def user_history(users: DataFrame, changes: DataFrame, stretch: int = SEQ_STRETCH) -> DataFrame:
    """Every version of every user with the time it was valid.

    A user's entries are the base row, dated ``created_at``, and then the
    recognised changes in the order of ``seq`` and ``change_id``, dated
    ``changed_at``, each counted once.  An entry that is not a delete is a
    version; it is valid until the next entry, or still (``valid_to`` null).
    """
    op = F.lower(strip_ws("op"))
    base = users.select("user_id", F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("change_id"),
                        F.lit(False).alias("_gone"), "name", "email", F.col("created_at").alias("valid_from"))
    feed = changes.where(op.isin(UPSERT_OPS + [DELETE_OP])).dropDuplicates(["change_id"]).select(
        "user_id", "seq", "change_id", (op == DELETE_OP).alias("_gone"), "name", "email", F.col("changed_at").alias("valid_from"))
    entries = base.unionByName(feed).withColumn("_part", F.floor(F.col("seq") / stretch))

    # Each stretch needs two things from the others: how many versions came before it, and when the next one starts.
    key = ["user_id", "_part"]
    first = F.min(F.struct("seq", "change_id", "valid_from"))["valid_from"]
    parts = entries.groupBy(*key).agg(F.count_if(~F.col("_gone")).alias("_kept"), first.alias("_first"))
    in_order = Window.partitionBy("user_id").orderBy("_part")
    parts = parts.select("user_id", F.col("_part").alias("_p"), F.lead("_first").over(in_order).alias("_after"), F.coalesce(
        F.sum("_kept").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*key).orderBy("seq", "change_id")
    placed = entries.withColumns({
        "_next": F.lead("valid_from").over(within),
        "_nth": F.count_if(~F.col("_gone")).over(within.rowsBetween(Window.unboundedPreceding, 0)),
        "_last": F.lead(F.lit(True)).over(within).isNull()})
    joined = placed.alias("e").join(parts.alias("p"), (F.col("e.user_id") == F.col("p.user_id")) & F.col("_part").eqNullSafe(F.col("_p")))
    return joined.where(~F.col("_gone")).select(
        "e.user_id", (F.col("_before") + F.col("_nth")).cast("int").alias("version"), "name", "email", "valid_from",
        F.when(F.col("_last"), F.col("_after")).otherwise(F.col("_next")).alias("valid_to"))


def duplicate_emails(users: DataFrame) -> DataFrame:
    """E-mail addresses shared by several users, ignoring case and surrounding white space."""
    norm = F.lower(strip_ws("email"))
    return (
        users.where(F.col("email").isNotNull())
        .groupBy(norm.alias("email_norm"))
        .agg(F.count(F.lit(1)).alias("users"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("users") >= 2)
    )
