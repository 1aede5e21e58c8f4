"""Streaming matching of charges to orders and shipments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.functions.dates import lag_days
from chargetrace.functions.transactions import is_pending
from chargetrace.keys import (
    CHARGE_KEY,
    DATED_CHARGE_KEY,
    DATED_ORDER_KEY,
    ORDER_DAY_KEY,
    TRANSACTION_KEY,
)
from chargetrace.operators import filters, matching
from chargetrace.operators.memos import attach_summaries_left, list_memos
from chargetrace.operators.normalize import type_report
from chargetrace.operators.reconcile import get_memo_candidates, apply_memo_or_flag
from chargetrace.operators.updates import get_ambiguous_charges
from chargetrace.rules import Rules
from chargetrace.session import materialize
from chargetrace.sources.store import BatchTable
from chargetrace.streaming.feeds import Feeds
from chargetrace.streaming.logs import DayLog, collect_nearby_days

_UPDATE_SCHEMA = "owner_id long, txn_id string, amount long, order_id string, memo string, flag_color string"
_CHARGE_SCHEMA = (
    "owner_id long, txn_id string, txn_date date, amount long, loaded_at timestamp_ntz"
)
_SHIPMENT_SCHEMA = "owner_id long, amount long, order_date date, shipment_id long, order_id string, loaded_at timestamp_ntz"


def emit_memo_updates(
    feeds: Feeds, folder: str, lines: DataFrame, shipments: DataFrame, rules: Rules
) -> None:
    """Append each incoming charge's memo or flag to ``updates`` (JSON), routing ambiguous matches to ``review``."""
    candidates = materialize(get_memo_candidates(lines, shipments))
    since_dates = materialize(filters.since_dates(candidates, rules.margin_days))
    candidate_counts = materialize(
        matching.count_by_amount(candidates, "order_id", "order_date")
    )
    memos = materialize(
        list_memos(lines, rules.memo_units).selectExpr(
            *DATED_ORDER_KEY, "memo AS order_memo"
        )
    )
    updates_table = BatchTable(feeds.spark, f"{folder}/updates", "json")
    review_table = BatchTable(feeds.spark, f"{folder}/review")

    def process_batch(charges: DataFrame, batch_id: int) -> None:
        match_counts = materialize(
            matching.join_match_counts(
                filters.filter_ledger_since(charges, since_dates), candidate_counts
            )
        )
        updates = apply_memo_or_flag(
            attach_summaries_left(match_counts.where(F.col("match_count") <= 1), memos)
        )
        updates_table.add(
            updates.select(*CHARGE_KEY, "order_id", "memo", "flag_color"), batch_id
        )
        review_table.add(get_ambiguous_charges(match_counts), batch_id)

    pending = filters.pending_charges(
        feeds.read("ledger_txns"), rules.account_pattern
    ).select(*DATED_CHARGE_KEY)
    feeds.drain(folder, updates=pending.writeStream.foreachBatch(process_batch))


def read_memo_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read all memo and flag updates written so far."""
    return (
        BatchTable(spark, f"{folder}/updates", "json")
        .read(schema=_UPDATE_SCHEMA)
        .drop("batch_id")
    )


def emit_band_matches(feeds: Feeds, folder: str, rules: Rules) -> None:
    """Band-join pending charges to shipments, appending each pair to ``matches`` once both sides have arrived.

    New charges are joined to all logged ``shipments`` within the date band. New shipments are joined only to
    ``charges`` from earlier batches, so no pair is emitted twice.
    """
    charge_log = DayLog(feeds.spark, f"{folder}/charges", "txn_date", _CHARGE_SCHEMA)
    shipment_log = DayLog(
        feeds.spark, f"{folder}/shipments", "order_date", _SHIPMENT_SCHEMA
    )
    matches_table = BatchTable(feeds.spark, f"{folder}/matches")
    band_days = rules.band_days

    def join_within_band(charges: DataFrame, shipments: DataFrame) -> DataFrame:
        joined = matching.band_join(
            charges.selectExpr(*DATED_CHARGE_KEY, "loaded_at AS booked_at"),
            shipments,
            band_days,
            band_days,
        )
        timing_cols = [
            lag_days().alias("lag_days"),
            F.greatest("booked_at", "loaded_at").alias("matched_at"),
        ]
        return joined.select(
            *TRANSACTION_KEY, "shipment_id", "order_id", "amount", *timing_cols
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_charges = charge_log.add(select_join_side(batch, "charge"), batch_id)
        new_shipments = shipment_log.add(select_join_side(batch, "shipment"), batch_id)
        prior_charges = charge_log.on_days(
            collect_nearby_days(new_shipments, "order_date", band_days)
        ).where(F.col("batch_id") < batch_id)
        matches = join_within_band(
            new_charges,
            shipment_log.on_days(
                collect_nearby_days(new_charges, "txn_date", band_days)
            ),
        ).union(join_within_band(prior_charges, new_shipments))
        matches_table.add(matches, batch_id)

    feeds.drain(
        folder,
        matches=union_charges_and_shipments(feeds, rules).writeStream.foreachBatch(
            process_batch
        ),
    )


def read_band_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all band-join matches written so far."""
    return BatchTable(spark, f"{folder}/matches").read().drop("batch_id")


def union_charges_and_shipments(feeds: Feeds, rules: Rules) -> DataFrame:
    """Union both streams into rows of ``loaded_at`` and nullable ``charge`` (pending only) and ``shipment`` structs."""
    charge = F.when(
        is_pending(rules.account_pattern), F.struct(*DATED_CHARGE_KEY)
    ).alias("charge")
    shipments = matching.shipment_candidates(
        type_report(feeds.read("order_report")), "loaded_at"
    )
    shipments = shipments.select(
        "loaded_at",
        F.struct(*ORDER_DAY_KEY, "shipment_id", "order_id").alias("shipment"),
    )
    return (
        feeds.read("ledger_txns")
        .select("loaded_at", charge)
        .unionByName(shipments, allowMissingColumns=True)
    )


def select_join_side(batch: DataFrame, side: str) -> DataFrame:
    """Select and flatten the ``charge`` or ``shipment`` rows of a ``union_charges_and_shipments`` batch."""
    return batch.where(F.col(side).isNotNull()).select(f"{side}.*", "loaded_at")
