"""Backfill the memo job over a backlog of downloads, and rebase its updates on owners' later edits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.json_text import set_json_fields
from chargetrace.functions.transactions import is_pending
from chargetrace.keys import DATED_CHARGE_KEY, TRANSACTION_KEY
from chargetrace.operators.edits import patch_transactions, get_valid_edits
from chargetrace.operators.normalize import type_report
from chargetrace.operators.reconcile import memo_outcomes
from chargetrace.operators.skew import latest_per_group
from chargetrace.rules import Rules
from chargetrace.session import materialize
from chargetrace.sources.reports import ITEMS, ORDERS, merge_report_rows, filter_reports
from chargetrace.sources.responses import (
    RESPONSE_RECENCY_COLUMNS,
    get_transactions_with_json,
)
from chargetrace.sources.schemas import SERVICE_FIELD_NAMES

# The fields that the memo job sets.
_MERGE_FIELDS = ("memo", "flag_color")


def backfill_outcomes(
    files: DataFrame, responses: DataFrame, rules: Rules
) -> DataFrame:
    """Return one memo outcome per charge over all reports and responses, using the latest order and transaction versions.

    ``update_json`` is the fetched object with the new memo and flag. All three are null if a charge has multiple matches.
    """
    merged = (
        merge_report_rows(filter_reports(files, kind), kind, kind.required)
        for kind in (ITEMS, ORDERS)
    )
    # Any version of a transaction may be the latest, but only pending versions need their JSON payload shuffled.
    pending_json = F.when(
        is_pending(rules.account_pattern), F.col("fetched_json")
    ).alias("fetched_json")
    fetched = get_transactions_with_json(responses)
    fetched = fetched.select(
        *DATED_CHARGE_KEY,
        *RESPONSE_RECENCY_COLUMNS,
        "account_name",
        "approved",
        pending_json,
    )
    pending = materialize(
        latest_per_group(fetched, TRANSACTION_KEY, *RESPONSE_RECENCY_COLUMNS).where(
            "fetched_json IS NOT NULL"
        )
    )
    values = {name: F.col(name) for name in _MERGE_FIELDS}
    values["update_json"] = set_json_fields("fetched_json", **values)
    update_columns = [
        F.when(F.col("match_count") <= 1, value).alias(name)
        for name, value in values.items()
    ]
    outcomes = memo_outcomes(*map(type_report, merged), pending, rules)
    return outcomes.select(
        *TRANSACTION_KEY,
        "response_id",
        "txn_date",
        "amount",
        "match_count",
        "order_id",
        *update_columns,
    )


def rebase_on_edits(
    lines: DataFrame,
    shipments: DataFrame,
    ledger: DataFrame,
    edits: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Three-way merge each field that the memo job would set, using its base, job and current (edited) values.

    The ``resolution`` is ``up_to_date`` if the field already has the job's value, ``approved`` if the owner has
    since approved the charge, ``conflict`` if the owner has changed the field, and ``send`` otherwise.
    """

    def build_field_versions(name: str) -> Column:
        versions = [
            F.col(version)[name].alias(f"{version}_value")
            for version in ("base", "job")
        ]
        return F.struct(
            F.lit(name).alias("field_name"),
            *versions,
            F.col(name).alias("current_value"),
        )

    outcomes = memo_outcomes(
        lines, shipments, ledger.withColumn("base", F.struct(*_MERGE_FIELDS)), rules
    )
    pre_edit_columns = {
        "job": F.struct(*_MERGE_FIELDS),
        **{name: F.col("base")[name] for name in _MERGE_FIELDS},
    }
    edited = patch_transactions(
        outcomes.where("match_count <= 1").withColumns(pre_edit_columns),
        get_valid_edits(edits),
        "left",
    )
    current = F.col("current_value")
    resolution = (
        F.when(current.eqNullSafe(F.col("job_value")), "up_to_date")
        .when(F.col("approved"), "approved")
        .when(~current.eqNullSafe(F.col("base_value")), "conflict")
        .otherwise("send")
    )
    return (
        edited.select(
            *TRANSACTION_KEY,
            "approved",
            F.inline(F.array(*map(build_field_versions, _MERGE_FIELDS))),
        )
        .withColumn("resolution", resolution)
        .withColumn(
            "final_value",
            F.when(F.col("resolution") == "send", F.col("job_value")).otherwise(
                current
            ),
        )
        .drop("approved")
    )


def build_field_patches(rebased: DataFrame) -> DataFrame:
    """Build ``update_json`` for each charge with updates: its id and only the fields to send, with explicit nulls."""
    grouped_updates = rebased.where(F.col("resolution") == "send").groupBy(
        *TRANSACTION_KEY
    )
    fields = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("field_name", "final_value")))
    )
    patch = F.map_concat(
        F.create_map(F.lit(SERVICE_FIELD_NAMES["txn_id"]), F.col("txn_id")), fields
    )
    return grouped_updates.agg(F.to_json(patch).alias("update_json"))
