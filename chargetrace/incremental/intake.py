"""Detect which input partitions have changed since they were last processed.

Load timestamps are not enough: one table may lag behind another, a run may see a partial load, and a row may be updated
in place. Instead, each run stores a digest of the data it read per partition, and the next run reprocesses the
partitions whose digest differs.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bloom filter size in 64-bit words, independent of the number of partitions.
MARK_WORDS = 1 << 17


def moment(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal to compare with ``loaded_at``, independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def loaded_before(cutoff: datetime) -> Column:
    """Check whether a row was loaded before ``cutoff``."""
    return F.col("loaded_at") < moment(cutoff)


def compute_partition_digests(
    partition_cols: Sequence[str], *tables: DataFrame
) -> DataFrame:
    """Compute each partition's ``digest`` over all rows and columns of the tables, and its ``last_loaded_at``."""

    def hash_row(columns: list[str]) -> Column:
        # xxhash64 skips nulls, so include null flags to distinguish their positions.
        return F.xxhash64(
            F.lit(" ".join(columns)), *columns, *map(F.isnull, columns)
        ).alias("row_hash")

    hashed = (
        df.select(*partition_cols, "loaded_at", hash_row(df.columns)) for df in tables
    )
    digest = F.xxhash64(F.count("*"), F.bit_xor("row_hash")).alias("digest")
    return (
        reduce(DataFrame.union, hashed)
        .groupBy(*partition_cols)
        .agg(digest, F.max("loaded_at").alias("last_loaded_at"))
    )


def find_changed_partitions(
    current: DataFrame, stored: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Return the ``current`` digests that differ from the ``stored`` ones. Deleted partitions have a null digest."""
    previous = stored.select(
        *partition_cols, F.col("digest").alias("before")
    ).distinct()
    return (
        current.join(previous, list(partition_cols), "full")
        .where(~F.col("digest").eqNullSafe(F.col("before")))
        .drop("before")
    )


def build_bloom_filter(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Build a single-hash Bloom filter over the rows' partition keys, as a DataFrame of bounded size."""
    word, mask = _bloom_word_and_mask(partition_cols)
    return rows.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def apply_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Keep rows whose partition key passes the Bloom filter, without a shuffle. False positives are possible."""
    word, mask = _bloom_word_and_mask(partition_cols)
    might_contain = (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.dropna(subset=list(partition_cols)).join(
        F.broadcast(bloom_filter), might_contain, "left_semi"
    )


def _bloom_word_and_mask(partition_cols: Sequence[str]) -> tuple[Column, Column]:
    hash_sql = f"xxhash64({', '.join(partition_cols)})"
    return F.expr(f"pmod(shiftright({hash_sql}, 6), {MARK_WORDS})"), F.expr(
        f"shiftleft(1L, INT({hash_sql} & 63))"
    )
