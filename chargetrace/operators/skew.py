"""Skew-tolerant joins, rankings and window operations that stay distributed when the data has hot keys."""

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from chargetrace.session import materialize

GROUP_LIMIT_SETTING = "spark.chargetrace.maxGroupRows"
_DEFAULT_GROUP_LIMIT = 250_000


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds the group limit."""
    return (
        df.groupBy(*keys)
        .count()
        .where(F.col("count") > get_group_limit(df.sparkSession))
        .select(*keys)
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key exceeds the group limit. Triggers a Spark job that reads only the key columns."""
    return not find_hot_keys(df, keys).isEmpty()


def split_hot_groups(df: DataFrame, hot_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows matching a few ``hot_keys`` and the rest, broadcasting the keys to avoid a skewed shuffle."""
    return tuple(
        df.join(F.broadcast(hot_keys), hot_keys.columns, how)
        for how in ("left_semi", "left_anti")
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` (inner, left, semi or anti) so that adaptive query execution (AQE) can split a hot key.

    Spark splits a skewed partition only if both sides come straight from a shuffle and nothing downstream relies on
    the join's partitioning. An aggregate or another join on the same keys, before or after, would prevent that. Joining
    on a hash of the keys as well, seeded by both sides' column names, gives this join a distinct partitioning.
    """
    renamed_keys = [f"_right_{key}" for key in keys]
    seed = zlib.crc32(" ".join(left.columns + right.columns).encode())
    left_keys, right_keys = (
        [*cols, f"hash({seed}, {', '.join(cols)})"] for cols in (keys, renamed_keys)
    )
    condition = F.expr(
        " AND ".join(
            f"{left_key} = {right_key}"
            for left_key, right_key in zip(left_keys, right_keys)
        )
    )
    right = right.withColumnsRenamed(dict(zip(keys, renamed_keys)))
    return left.join(
        right, condition if where is None else condition & where, how
    ).drop(*renamed_keys)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep the whole cluster busy."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_compute(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data to a fixed partition count, so that AQE does not coalesce it by size."""
    return df.repartition(get_parallelism(df.sparkSession), *columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked. Spark also applies limits up to 1,000 before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def latest_per_group(
    df: DataFrame, keys: Sequence[str], *recency_cols: str
) -> DataFrame:
    """Return the latest row per group, ordered by ``recency_cols``."""
    return top_per_group(
        df, keys, [F.desc(name) for name in recency_cols], 1, "_place"
    ).drop("_place")


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant row numbers and lag/lead values within groups of any size.

    If every group fits in one task, each method uses a single window. Otherwise the rows are range-partitioned into
    blocks, the window runs within each block, and one summary row per block carries the result to subsequent blocks.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _blocked: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        is_skewed: bool | None = None,
    ) -> Self:
        """Group ``df`` by non-null ``keys`` and sort ascending by ``order_by``, which must be unique within a group.

        Pass ``is_skewed`` to skip the row count if it is already known whether a group may be too large for one task.
        """
        if not (has_hot_key(df, keys) if is_skewed is None else is_skewed):
            return cls(df, keys, order_by, False)
        # Range boundaries are sampled, so materialize the blocks to keep them consistent across reads.
        blocks = df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
        return cls(materialize(blocks), keys, order_by, True)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including the columns added so far."""
        return self._rows.drop("_block")

    def where(self, condition: Column) -> Self:
        """Filter the rows by ``condition``; subsequent operations see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def number(self, name: str, condition: Column | None = None) -> Self:
        """Add a 1-based row number within each group, or a running count of the rows matching ``condition`` if given."""
        count = F.count("*") if condition is None else F.count_if(condition)
        running_count = count.over(
            self._window(F.asc).rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        )
        if not self._blocked:
            return replace(self, _rows=self._rows.withColumn(name, running_count))
        df = self._with_carry(count, F.sum, F.asc)
        return replace(
            self,
            _rows=df.withColumn(name, running_count + F.zeroifnull("_carry")).drop(
                "_carry"
            ),
        )

    def previous(self, name: str, value: Column) -> Self:
        """Add the nearest non-null ``value`` from the preceding rows."""
        return self._nearest(name, value, F.asc, F.max_by)

    def following(self, name: str, value: Column) -> Self:
        """Add the nearest non-null ``value`` from the following rows."""
        return self._nearest(name, value, F.desc, F.min_by)

    def _nearest(
        self, name: str, value: Column, direction: Callable, last_by: Callable
    ) -> Self:
        nearest = _last_non_null(value).over(
            self._window(direction).rowsBetween(Window.unboundedPreceding, -1)
        )
        if not self._blocked:
            return replace(self, _rows=self._rows.withColumn(name, nearest))
        last_in_block = last_by(
            value, F.when(value.isNotNull(), F.struct(*self._order))
        )
        df = self._with_carry(last_in_block, _last_non_null, direction)
        return replace(
            self,
            _rows=df.withColumn(name, F.coalesce(nearest, "_carry")).drop("_carry"),
        )

    def _window(self, direction: Callable) -> WindowSpec:
        keys = [*self._keys, "_block"] if self._blocked else self._keys
        return Window.partitionBy(*keys).orderBy(*map(direction, self._order))

    def _with_carry(
        self, block_agg: Column, combine: Callable, direction: Callable
    ) -> DataFrame:
        """Add a ``_carry`` column that combines the aggregates of all preceding blocks in the same group."""
        block_keys = [*self._keys, "_block"]
        window = (
            Window.partitionBy(*self._keys)
            .orderBy(direction("_block"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        summaries = self._rows.groupBy(*block_keys).agg(block_agg.alias("_carry"))
        return self._rows.join(
            summaries.withColumn("_carry", combine("_carry").over(window)), block_keys
        )


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)
