"""Incremental sessionization of each owner's edit stream.

Edits are bucketed into time slots one session gap long, so all of an owner's edits in a slot belong to one session.
Sessionization runs over slots rather than individual edits because the number of slots is bounded by the time range.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargetrace.keys import OWNER_KEY
from chargetrace.operators.edits import get_valid_edits
from chargetrace.operators.skew import latest_per_group, skew_join
from chargetrace.session import materialize
from chargetrace.streaming.feeds import Feeds
from chargetrace.streaming.logs import DayLog, collect_nearby_days

# A longer gap between an owner's edits starts a new session.
SESSION_GAP = "INTERVAL 300 SECONDS"

_SESSION_KEYS = [*OWNER_KEY, "started_at"]
_SLOT_KEYS = [*OWNER_KEY, "slot"]
_DAY_KEYS = [*OWNER_KEY, "day"]
_EDIT_LOG_SCHEMA = (
    "owner_id long, txn_id string, field_name string, new_value string, edited_at timestamp_ntz, edit_id long,"
    " slot long, day date"
)
_SESSION_LOG_SCHEMA = (
    "owner_id long, started_at timestamp_ntz, ended_at timestamp_ntz, edit_count long, txn_count long, approvals long,"
    " memo_edits long, last_day date, absorbed_by timestamp_ntz"
)


def track_review_sessions(feeds: Feeds, folder: str) -> None:
    """Maintain ``sessions`` from ``edit_log``. A late edit updates its session and tombstones any merged into it."""
    edit_log = DayLog(feeds.spark, f"{folder}/edit_log", "day", _EDIT_LOG_SCHEMA)
    session_log = _session_log(feeds.spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not (days := collect_nearby_days(batch, F.col("edited_at").cast("date"))):
            return
        is_prior_batch = F.col("batch_id") < batch_id
        new_edits = get_valid_edits(batch).select(
            "*", _time_slot("edited_at"), F.col("edited_at").cast("date").alias("day")
        )
        new_edits = edit_log.add(
            new_edits.join(
                edit_log.on_days(days).where(is_prior_batch), "edit_id", "left_anti"
            ),
            batch_id,
        )
        # A session's last_day never decreases, so if any of its versions is in this range, the latest one is too.
        stored_sessions = _get_current_sessions(
            session_log.since(min(days) - 1).where(is_prior_batch)
        )
        nearby_sessions = materialize(
            _find_nearby_sessions(
                stored_sessions, new_edits.select(*_DAY_KEYS).distinct()
            )
        )
        affected_days = (
            nearby_sessions.select(*OWNER_KEY, _explode_session_days())
            .union(new_edits.select(*_DAY_KEYS))
            .distinct()
        )
        edits = skew_join(
            edit_log.on_days(collect_nearby_days(affected_days, "day")),
            affected_days,
            _DAY_KEYS,
            "left_semi",
        )
        changed_slots = materialize(_find_changed_slots(edits, batch_id))
        updated_sessions = _summarize_sessions(
            skew_join(edits, changed_slots, _SLOT_KEYS)
        )
        session_log.add(
            updated_sessions.unionByName(
                _find_merged_sessions(nearby_sessions, changed_slots),
                allowMissingColumns=True,
            ),
            batch_id,
        )

    feeds.drain(
        folder,
        sessions=feeds.read("ledger_edits").writeStream.foreachBatch(process_batch),
    )


def read_review_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of each session, excluding those merged into another."""
    return _get_current_sessions(_session_log(spark, folder).read()).drop("last_day")


def _session_log(spark: SparkSession, folder: str) -> DayLog:
    return DayLog(spark, f"{folder}/sessions", "last_day", _SESSION_LOG_SCHEMA)


def _get_current_sessions(versions: DataFrame) -> DataFrame:
    return (
        latest_per_group(versions, _SESSION_KEYS, "batch_id")
        .where("absorbed_by IS NULL")
        .drop("absorbed_by", "batch_id")
    )


def _time_slot(timestamp_col: str) -> Column:
    return F.expr(
        f"({timestamp_col} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV {SESSION_GAP}"
    ).alias("slot")


def _explode_session_days(margin: str = "INTERVAL 0 SECONDS") -> Column:
    return F.expr(
        f"explode(sequence(DATE(started_at - {margin}), DATE(ended_at + {margin})))"
    ).alias("day")


def _find_nearby_sessions(
    stored_sessions: DataFrame, edited_days: DataFrame
) -> DataFrame:
    """Return the stored sessions that a new edit by the same owner could belong to.

    Only the days covered by these sessions or by the new edits are re-sessionized.
    """
    session_days = stored_sessions.select(
        *_SESSION_KEYS, "ended_at", "last_day", _explode_session_days(SESSION_GAP)
    )
    return (
        skew_join(session_days, edited_days, _DAY_KEYS, "left_semi")
        .drop("day")
        .distinct()
    )


def _find_changed_slots(edits: DataFrame, batch_id: int) -> DataFrame:
    """Return all slots of sessions containing an edit from this batch, each with its session's ``started_at``."""
    slots = edits.groupBy(*_SLOT_KEYS).agg(
        F.min("edited_at").alias("first"),
        F.max("edited_at").alias("last"),
        F.bool_or(F.col("batch_id") == batch_id).alias("changed"),
    )
    owner_window = Window.partitionBy(*OWNER_KEY).orderBy("slot")
    continues_session = F.col("first") <= F.lag("last").over(owner_window) + F.expr(
        SESSION_GAP
    )
    return (
        slots.withColumn(
            "started_at", F.when(continues_session, None).otherwise(F.col("first"))
        )
        .withColumn("started_at", F.max("started_at").over(owner_window))
        .withColumn(
            "changed", F.bool_or("changed").over(Window.partitionBy(*_SESSION_KEYS))
        )
        .where("changed")
        .select(*_SLOT_KEYS, "started_at")
    )


def _summarize_sessions(edits: DataFrame) -> DataFrame:
    return edits.groupBy(*_SESSION_KEYS).agg(
        F.max("edited_at").alias("ended_at"),
        F.count("*").alias("edit_count"),
        F.count_distinct("txn_id").alias("txn_count"),
        F.count_if(F.expr("field_name = 'approved' AND new_value = 'true'")).alias(
            "approvals"
        ),
        F.count_if(F.col("field_name") == "memo").alias("memo_edits"),
        F.max("day").alias("last_day"),
    )


def _find_merged_sessions(
    stored_sessions: DataFrame, changed_slots: DataFrame
) -> DataFrame:
    """Return the stored sessions whose first edit now falls within a session that starts earlier."""
    session_starts = changed_slots.withColumnRenamed("started_at", "absorbed_by")
    joined = stored_sessions.select("*", _time_slot("started_at")).join(
        session_starts, _SLOT_KEYS
    )
    return joined.where(F.col("started_at") != F.col("absorbed_by"))
