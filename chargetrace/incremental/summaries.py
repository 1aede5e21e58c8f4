"""Incrementally maintain monthly sketches of the item report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.incremental.intake import (
    find_changed_partitions,
    compute_partition_digests,
)
from chargetrace.keys import DATED_ORDER_KEY
from chargetrace.operators.sketches import monthly_sketches
from chargetrace.session import materialize
from chargetrace.sources.store import Snapshot

_LOAD_KEY = ["load_day"]


def refresh_monthly_sketches(state_dir: str, lines: DataFrame) -> DataFrame:
    """Refresh ``monthly_sketches`` from the complete item report and return the full table.

    Sketches are stored per month and load date. Only load dates whose lines have changed are recomputed.
    """
    table = Snapshot(lines.sparkSession, f"{state_dir}/monthly_sketches")
    lines = lines.selectExpr(
        *DATED_ORDER_KEY, "line_id", "title", "loaded_at", "DATE(loaded_at) AS load_day"
    )
    daily_digests = compute_partition_digests(_LOAD_KEY, lines)
    # Safe to broadcast: there is one row per calendar day, regardless of the number of lines.
    daily_digests = F.broadcast(
        materialize(
            find_changed_partitions(daily_digests, table.read(), _LOAD_KEY)
            if table.exists()
            else daily_digests
        )
    )
    sketches = monthly_sketches(
        lines.join(daily_digests, _LOAD_KEY), *_LOAD_KEY, "digest"
    )
    if table.exists():
        sketches = sketches.unionByName(
            table.read().join(daily_digests, _LOAD_KEY, "left_anti")
        )
    return table.replace(sketches)
