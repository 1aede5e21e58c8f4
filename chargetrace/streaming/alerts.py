"""Alerts for charges that are not matched to an order by their deadline.

The current event time is the maximum ``loaded_at`` seen on either stream, stored per batch in ``clock``. Three logs
persist state across batches: ``charges`` stores pending charges by transaction date, ``deadlines`` stores those not yet
overdue by due date, and ``arrivals`` stores shipment arrival times by amount and order date. A batch reads only earlier
batches' rows from these logs, because its own rows are already materialized.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.incremental.intake import moment
from chargetrace.keys import (
    CHARGE_KEY,
    DATED_CHARGE_KEY,
    ORDER_DAY_KEY,
    TRANSACTION_KEY,
)
from chargetrace.operators.matching import band_join
from chargetrace.rules import Rules
from chargetrace.session import materialize
from chargetrace.sources.store import BatchTable
from chargetrace.streaming.feeds import Feeds
from chargetrace.streaming.logs import DayLog, collect_nearby_days
from chargetrace.streaming.matching import union_charges_and_shipments, select_join_side

# Number of days a charge can remain unmatched before an alert is raised.
ALERT_AFTER_DAYS = 7

_CHARGE_SCHEMA = "owner_id long, txn_id string, txn_date date, amount long, due_at timestamp_ntz, due_day date"
_ARRIVAL_SCHEMA = "owner_id long, amount long, order_date date, loaded_at timestamp_ntz"
_BEFORE_ANY_LOAD = datetime(1900, 1, 1)
_EPOCH = datetime(1970, 1, 1)


def raise_unmatched_alerts(feeds: Feeds, folder: str, rules: Rules) -> None:
    """Write ``alerts`` for pending charges with no matching shipment by their deadline, and resolve them when one arrives.

    Each batch evaluates newly overdue charges, plus previously overdue charges that match one of its shipments.
    If the shipment stream lags behind the charge stream, alerts later found to have an on-time match are retracted.
    """
    charges = DayLog(feeds.spark, f"{folder}/charges", "txn_date", _CHARGE_SCHEMA)
    deadlines = DayLog(feeds.spark, f"{folder}/deadlines", "due_day", _CHARGE_SCHEMA)
    arrivals = DayLog(feeds.spark, f"{folder}/arrivals", "order_date", _ARRIVAL_SCHEMA)
    clock = BatchTable(feeds.spark, f"{folder}/clock")
    alerts = BatchTable(feeds.spark, f"{folder}/alerts")
    band_days = rules.band_days
    due_at = F.col("due_at")
    deadline = F.col("loaded_at") + F.expr(f"INTERVAL {ALERT_AFTER_DAYS} DAYS")
    deadline_columns = [
        deadline.alias("due_at"),
        deadline.cast("date").alias("due_day"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch to avoid re-reading and re-parsing its files for the clock and each join side.
        batch_df = materialize(batch_df)
        previous_end_time = _read_batch_end_time(clock, batch_id - 1)
        clock.add(
            batch_df.agg(
                F.greatest(F.max("loaded_at"), moment(previous_end_time)).alias("now")
            ),
            batch_id,
        )
        batch_start = moment(previous_end_time)
        batch_end = moment(_read_batch_end_time(clock, batch_id))
        new_charges = charges.add(
            select_join_side(batch_df, "charge").select(
                *DATED_CHARGE_KEY, *deadline_columns
            ),
            batch_id,
        )
        deadlines.add(new_charges.where(due_at >= batch_end), batch_id)
        new_arrivals = (
            select_join_side(batch_df, "shipment")
            .groupBy(*ORDER_DAY_KEY)
            .agg(F.min("loaded_at").alias("loaded_at"))
        )
        new_arrivals = arrivals.add(new_arrivals, batch_id).drop("batch_id")

        is_prior_batch = F.col("batch_id") < batch_id
        previously_overdue = charges.on_days(
            collect_nearby_days(new_arrivals, "order_date", band_days)
        ).where(is_prior_batch & (due_at < batch_start))
        matched_overdue = band_join(
            previously_overdue, new_arrivals, band_days, band_days, "left_semi"
        )
        open_deadlines = deadlines.since((previous_end_time - _EPOCH).days).where(
            is_prior_batch & (due_at >= batch_start)
        )
        overdue = materialize(
            new_charges.union(open_deadlines)
            .where(due_at < batch_end)
            .union(matched_overdue)
            .drop("batch_id")
        )
        prior_arrivals = (
            arrivals.on_days(collect_nearby_days(overdue, "txn_date", band_days))
            .where(is_prior_batch)
            .drop("batch_id")
        )
        joined = band_join(
            overdue, prior_arrivals.union(new_arrivals), band_days, band_days, "left"
        )
        alert_candidates = joined.groupBy(*CHARGE_KEY, "due_at").agg(
            F.min("loaded_at").alias("resolved_at")
        )
        # A charge that was matched in time needs a row only if an earlier batch may have raised an alert for it.
        alerts.add(
            alert_candidates.where(
                F.expr("(resolved_at <= due_at) IS NOT TRUE") | (due_at < batch_start)
            ),
            batch_id,
        )

    shipment_without_ids = F.col("shipment").dropFields("shipment_id", "order_id")
    events = union_charges_and_shipments(feeds, rules).withColumn(
        "shipment", shipment_without_ids
    )
    feeds.drain(folder, alerts=events.writeStream.foreachBatch(process_batch))


def read_current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read each alert's current state (``open`` or ``resolved``), excluding retracted alerts."""
    alerts = (
        BatchTable(spark, f"{folder}/alerts")
        .newest(TRANSACTION_KEY)
        .where("resolved_at IS NULL OR resolved_at > due_at")
    )
    state = (
        F.when(F.col("resolved_at").isNull(), "open")
        .otherwise("resolved")
        .alias("alert_state")
    )
    return alerts.select(*CHARGE_KEY, "due_at", state, "resolved_at")


def _read_batch_end_time(clock: BatchTable, batch_id: int) -> datetime:
    return (
        clock.read(batch_id, schema="now timestamp_ntz").first().now
        if batch_id >= 0
        else _BEFORE_ANY_LOAD
    )
