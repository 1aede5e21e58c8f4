"""JSON serialisation of updates for the ledger service. Nulls are written explicitly because a null clears a field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.keys import OWNER_KEY, TRANSACTION_KEY
from chargetrace.operators.skew import OrderedGroups
from chargetrace.session import materialize
from chargetrace.sources.schemas import SERVICE_FIELD_NAMES
from chargetrace.sources.store import Snapshot


def build_payloads(
    updates: DataFrame, batch_size: int = 1000, is_skewed: bool | None = None
) -> DataFrame:
    """Serialise the columns of ``updates`` to JSON and batch them with ``build_documents``, adding a ``split_count`` per batch."""
    update_json = F.to_json(
        F.struct(*_service_fields(updates)), {"ignoreNullFields": "false"}
    ).alias("update_json")
    serialised = updates.select(
        *TRANSACTION_KEY, update_json, F.size("subtransactions").alias("splits")
    )
    return build_documents(
        serialised, batch_size, is_skewed, F.sum("splits").alias("split_count")
    )


def build_documents(
    updates: DataFrame,
    batch_size: int,
    is_skewed: bool | None = None,
    *extra_aggs: Column,
) -> DataFrame:
    """Batch each owner's ``update_json`` values, ordered by ``txn_id``, into ``{"transactions":[...]}`` documents.

    ``is_skewed`` indicates whether an owner may have too many updates for one task. Pass it if known to avoid an extra scan.
    """
    numbered = (
        OrderedGroups.of(updates, OWNER_KEY, ["txn_id"], is_skewed)
        .number("_update_no")
        .rows
    )
    batch_no = F.expr(f"INT((_update_no - 1) DIV {batch_size} + 1)").alias("batch_no")
    transactions_json = F.array_join(
        F.sort_array(F.collect_list(F.struct("_update_no", "update_json")))[
            "update_json"
        ],
        ",",
    )
    return numbered.groupBy(*OWNER_KEY, batch_no).agg(
        F.count("*").alias("txn_count"),
        *extra_aggs,
        F.min("txn_id").alias("first_txn_id"),
        F.max("txn_id").alias("last_txn_id"),
        F.concat(F.lit('{"transactions":['), transactions_json, F.lit("]}")).alias(
            "payload"
        ),
    )


def write_updates(
    updates: DataFrame, output_dir: str, dry_run: bool = False
) -> DataFrame:
    """Replace ``<output_dir>/updates`` with JSON Lines using the service's field names, and return the rows.

    A dry run returns the rows without writing. Empty input is written only to supersede a previous run's snapshot.
    """
    if dry_run:
        return updates
    snapshot = Snapshot(updates.sparkSession, f"{output_dir}/updates", "json")
    updates = materialize(updates)
    if not snapshot.exists() and updates.isEmpty():
        return updates
    return snapshot.replace(updates.withColumnsRenamed(SERVICE_FIELD_NAMES)).toDF(
        *updates.columns
    )


def _service_fields(updates: DataFrame) -> list[Column]:
    return [
        F.col(name).alias(SERVICE_FIELD_NAMES.get(name, name))
        for name in updates.columns
        if name not in OWNER_KEY
    ]
