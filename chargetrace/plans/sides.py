"""Join inputs shared by several query plans."""

from pyspark.sql import DataFrame

from chargetrace.operators.combinations import recent_charges
from chargetrace.operators.filters import pending_charges
from chargetrace.operators.matching import shipment_candidates
from chargetrace.operators.pools import recent_items
from chargetrace.rules import Rules
from chargetrace.sources.tables import Tables


def load_pending_charges_and_shipments(
    tables: Tables, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return all pending charges, and all shipments as match candidates."""
    return pending_charges(tables.ledger, rules.account_pattern), shipment_candidates(
        tables.shipments
    )


def load_recent_charges_and_items(
    tables: Tables, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return recent card charges, and recent line items as match candidates."""
    return recent_charges(tables.ledger, rules), recent_items(
        tables.lines, rules.pool_size
    )
