"""Three-way join on ``total = part + rest`` that avoids shuffling non-matching pairs.

Each table's values are bucketed into fixed-width tiles. For a given tile of totals and tile of parts, the remainders
(``rest``) fall into at most two tiles, so the join runs at tile level. Tiles are then exploded within a task, where
each pair costs one array lookup and only matches are emitted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.evaluation import evaluate_once
from chargetrace.operators.skew import skew_join, repartition_for_compute

# Tile width in milliunits, which is also the maximum number of rows per tile.
TILE_WIDTH = 1 << 15
# Tiles with at most this many remainders use a linear search, which is faster than building an index.
_SMALL_TILE_SIZE = 32

# Dense lookup array over a tile's range of remainders: each value's 1-based position in the tile, or 0 if absent.
_INDEX_EXPR = """flatten(transform(_numbers, (number, place) -> array_append(
    array_repeat(0, INT(number - coalesce(get(_numbers, place - 1), number - 1) - 1)), place + 1)))"""


def sum_join(
    totals: DataFrame,
    parts: DataFrame,
    remainders: DataFrame,
    keys: Sequence[str],
    greater_part: bool = False,
) -> DataFrame:
    """Join three tables on ``keys`` where ``total`` = ``part`` + ``rest``, returning the columns of all three.

    Each table must be unique on the keys and its value column, and non-key column names must not overlap. With
    ``greater_part``, only matches where ``part`` >= ``rest`` are returned.
    """
    part_bound = F.expr("2 * _part_high >= _total_low") if greater_part else None
    pairs = skew_join(
        _build_tiles(totals, keys, "total"),
        _build_tiles(parts, keys, "part"),
        keys,
        where=part_bound,
    )
    min_remainder = F.expr("_total_low - _part_high")
    max_remainder = F.expr("_total_high - _part_low")
    pairs = pairs.withColumn(
        "_rest_no",
        F.explode(F.sequence(_tile_no(min_remainder), _tile_no(max_remainder))),
    )
    ranges_overlap = (F.col("_rest_high") >= min_remainder) & (
        F.col("_rest_low") <= max_remainder
    )
    triples = skew_join(
        pairs,
        _build_tiles(remainders, keys, "rest"),
        [*keys, "_rest_no"],
        where=ranges_overlap,
    )

    remainder = F.expr("_total.total - _part.part")
    is_small_tile = F.size("_numbers") <= _SMALL_TILE_SIZE
    index_lookup = F.get("_index", (remainder - F.col("_rest_low")).cast("int"))
    return (
        repartition_for_compute(triples, *keys, "_total_no", "_part_no", "_rest_no")
        .withColumn("_numbers", evaluate_once("_rests.rest"))
        .withColumn(
            "_index", evaluate_once(F.when(~is_small_tile, F.expr(_INDEX_EXPR)))
        )
        .withColumn("_total", F.explode("_totals"))
        .withColumn("_part", F.explode("_parts"))
        .withColumn(
            "_place",
            F.when(
                is_small_tile, F.array_position("_numbers", remainder).cast("int")
            ).otherwise(index_lookup),
        )
        .where(
            (F.col("_place") > 0)
            & (F.col("_part.part") >= remainder if greater_part else True)
        )
        .withColumn("_rest", F.get("_rests", F.col("_place") - 1))
        .select(*keys, "_total.*", "_part.*", "_rest.*")
    )


def _tile_no(value: Column) -> Column:
    return F.floor(value / TILE_WIDTH)


def _build_tiles(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    tile = F.sort_array(
        F.collect_list(F.struct(value_col, *df.drop(*keys, value_col).columns))
    ).alias(f"_{value_col}s")
    grouped = df.where(F.col(value_col).isNotNull()).groupBy(
        *keys, _tile_no(F.col(value_col)).alias(f"_{value_col}_no")
    )
    return grouped.agg(
        F.min(value_col).alias(f"_{value_col}_low"),
        F.max(value_col).alias(f"_{value_col}_high"),
        tile,
    )
