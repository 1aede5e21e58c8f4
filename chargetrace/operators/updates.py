"""Build ledger transaction updates from matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.text import is_blank
from chargetrace.functions.transactions import subtransactions_or_empty
from chargetrace.keys import DATED_CHARGE_KEY, TRANSACTION_KEY
from chargetrace.sources.schemas import TRANSACTION_FIELDS

# Memo and flag set on a charge with no matching order.
NO_MATCH_MEMO = "No match found"
UNMATCHED_FLAG = "red"

# Payload fields for each update shape.
UPDATE_SHAPES = {
    "full": tuple(TRANSACTION_FIELDS),
    "patch": ("txn_id", "memo", "subtransactions", "flag_color"),
}


def annotate_matches(
    matches: DataFrame, unmatched_memo: str | None = None
) -> DataFrame:
    """Replace the ledger memo with ``order_memo``, falling back to ``unmatched_memo`` when it is null."""
    return matches.withColumn("memo", F.coalesce("order_memo", F.lit(unmatched_memo)))


def flag_unmatched(matches: DataFrame) -> DataFrame:
    """Set a red flag on rows without an ``order_memo`` and clear the flag on all others."""
    return matches.withColumn(
        "flag_color", F.when(F.col("order_memo").isNull(), UNMATCHED_FLAG)
    )


def reset_categories(matches: DataFrame) -> DataFrame:
    """Clear the category so that the owner can choose one based on the new memo."""
    return matches.withColumns(
        dict.fromkeys(("category_id", "category_name"), F.lit(None).cast("string"))
    )


def classify_match_outcome() -> Column:
    """Return a charge's memo job outcome: ``flagged`` (no match), ``memoed`` (one) or ``held`` (multiple)."""
    match_count = F.col("match_count")
    return (
        F.when(match_count == 0, "flagged")
        .when(match_count == 1, "memoed")
        .otherwise("held")
        .alias("outcome")
    )


def project_updates(matches: DataFrame, shape: str = "full") -> DataFrame:
    """Project updates to one of ``UPDATE_SHAPES``, excluding ambiguous matches (see ``get_ambiguous_charges``)."""
    if shape not in UPDATE_SHAPES:
        raise ValueError(
            f"shape must be one of {', '.join(UPDATE_SHAPES)}, not {shape!r}"
        )
    unambiguous = matches.where(F.col("match_count") <= 1).withColumn(
        "subtransactions", subtransactions_or_empty()
    )
    return unambiguous.select("owner_id", *UPDATE_SHAPES[shape])


def get_ambiguous_charges(matches: DataFrame) -> DataFrame:
    """Return the distinct charges that have multiple matches and need manual review."""
    return (
        matches.where(F.col("match_count") > 1)
        .select(*DATED_CHARGE_KEY, "match_count")
        .distinct()
    )


def find_overwritten_values(patches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Diff patches against stored transactions; ``loses_input`` marks those that overwrite manually entered data."""
    old = ledger.select(
        *TRANSACTION_KEY,
        F.col("memo").alias("old_memo"),
        F.col("flag_color").alias("old_flag"),
        subtransactions_or_empty().alias("old_splits"),
    )
    new = patches.withColumnsRenamed(
        {"memo": "new_memo", "flag_color": "new_flag", "subtransactions": "new_splits"}
    )
    memo_changed, flag_changed, splits_changed = (
        ~F.col(f"old_{field}").eqNullSafe(F.col(f"new_{field}"))
        for field in ("memo", "flag", "splits")
    )
    loses_input = (memo_changed & ~is_blank("old_memo")) | (
        splits_changed & (F.size("old_splits") > 0)
    )
    return (
        new.join(old, TRANSACTION_KEY)
        .where(memo_changed | flag_changed | splits_changed)
        .select(
            *TRANSACTION_KEY,
            "old_memo",
            "new_memo",
            "old_flag",
            "new_flag",
            F.size("old_splits").alias("old_split_count"),
            F.size("new_splits").alias("new_split_count"),
            loses_input.alias("loses_input"),
        )
    )
