"""Field-level edits that owners make to their transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.keys import TRANSACTION_KEY
from chargetrace.operators.skew import OrderedGroups, has_hot_key, skew_join
from chargetrace.sources.schemas import TRANSACTION_FIELDS

EDITABLE_FIELDS = ("memo", "flag_color", "category_name", "approved")
# Sort key that orders edits chronologically, with edit_id as the tiebreaker.
EDIT_ORDER = ("edited_at", "edit_id")


def edit_rejection_reason() -> Column:
    """Return the reason an edit is rejected, or null if it is valid."""
    is_invalid_approval = (F.col("field_name") == "approved") & ~F.col(
        "new_value"
    ).isin("true", "false").eqNullSafe(True)
    return F.when(~F.col("field_name").isin(*EDITABLE_FIELDS), "unknown_field").when(
        is_invalid_approval, "bad_value"
    )


def get_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the valid edits, deduplicated."""
    return (
        edits.where(edit_rejection_reason().isNull())
        .select(*TRANSACTION_KEY, "field_name", "new_value", *EDIT_ORDER)
        .distinct()
    )


def get_rejected_edits(edits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return deduplicated edits that are invalid or reference an unknown transaction, with the ``reason``."""
    ledger_keys = ledger.select(*TRANSACTION_KEY, F.lit(True).alias("known"))
    reason = F.coalesce(
        edit_rejection_reason(), F.when(F.col("known").isNull(), "unknown_transaction")
    )
    checked_edits = skew_join(
        edits.distinct(), ledger_keys, TRANSACTION_KEY, "left"
    ).withColumn("reason", reason)
    return checked_edits.where(F.col("reason").isNotNull()).drop("known")


def patch_transactions(
    ledger: DataFrame, edits: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply the latest edit to each transaction field, adding ``edit_count`` and ``last_edited_at``.

    Expects ``edits`` from ``get_valid_edits``. With ``how="left"``, unedited transactions are also returned, unchanged.
    """
    edit_struct = F.struct(*EDIT_ORDER, "new_value")
    latest_edits = [
        F.max(F.when(F.col("field_name") == name, edit_struct)).alias(f"_{name}")
        for name in EDITABLE_FIELDS
    ]
    patches = edits.groupBy(*TRANSACTION_KEY).agg(
        *latest_edits,
        F.count("*").alias("edit_count"),
        F.max("edited_at").alias("last_edited_at"),
    )
    patched_columns = {
        name: F.when(F.col(f"_{name}").isNull(), F.col(name)).otherwise(
            F.col(f"_{name}.new_value").cast(TRANSACTION_FIELDS[name])
        )
        for name in EDITABLE_FIELDS
    }
    return (
        ledger.join(patches, TRANSACTION_KEY, how)
        .withColumns(patched_columns)
        .drop(*(f"_{name}" for name in EDITABLE_FIELDS))
    )


def build_field_history(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each edited field, with validity periods, starting from the stored value."""
    field_key = [*TRANSACTION_KEY, "field_name"]
    stored_value = F.coalesce(
        *(
            F.when(F.col("field_name") == name, F.col(name).cast("string"))
            for name in EDITABLE_FIELDS
        )
    )
    matched_edits = skew_join(
        get_valid_edits(edits),
        ledger.select(*TRANSACTION_KEY, *EDITABLE_FIELDS),
        TRANSACTION_KEY,
    )
    matched_edits = matched_edits.select(
        *field_key, *EDIT_ORDER, "new_value", stored_value.alias("stored_value")
    )

    # Keep a field's first edit even if it is a no-op, because it also produces the version for the stored value.
    is_first = F.col("before").isNull()
    previous_value = F.when(is_first, F.col("stored_value")).otherwise(
        F.col("before.new_value")
    )
    is_changed = ~F.col("new_value").eqNullSafe(previous_value)
    ordered_edits = (
        OrderedGroups.of(
            matched_edits, field_key, EDIT_ORDER, has_hot_key(edits, TRANSACTION_KEY)
        )
        .previous("before", F.struct("new_value"))
        .where(is_first | is_changed)
        .following("next_change", F.when(is_changed, F.col("edited_at")))
        .number("change_no", is_changed)
    )

    def build_version(
        version_no: Column, value_column: str, valid_from: Column, valid_to: Column
    ) -> Column:
        period = valid_from.alias("valid_from"), valid_to.alias("valid_to")
        return F.struct(
            version_no.cast("int").alias("version_no"),
            F.col(value_column).alias("field_value"),
            *period,
        )

    edited_at = F.col("edited_at")
    next_change = F.col("next_change")
    original = build_version(
        F.lit(0),
        "stored_value",
        F.lit(None),
        F.when(is_changed, edited_at).otherwise(next_change),
    )
    edited = build_version(F.col("change_no"), "new_value", edited_at, next_change)
    versions = ordered_edits.rows.select(
        *field_key,
        F.inline(F.array(F.when(is_first, original), F.when(is_changed, edited))),
    )
    return versions.where(F.col("version_no").isNotNull())
