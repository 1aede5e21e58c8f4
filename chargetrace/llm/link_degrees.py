"""Compute each vector's exact degree within its near-duplicate component without materializing the edges.

Any two vectors within half the threshold angle of their component's centroid are linked, by the triangle inequality.
These *core* vectors are counted without pairwise comparison, so a tight component has linear cost. Only the remaining
*rim* vectors are compared with the whole component, in size-bounded tiles distributed across the cluster.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.llm.batches import Columns, map_partitions, materialize_to_storage
from chargetrace.llm.cosines import Vectors
from chargetrace.llm.lanes import salted_join
from chargetrace.operators.skew import repartition_for_compute

# Prevents rounding error from classifying a vector just outside the core as inside it.
_MARGIN = 1e-9
_COMPONENT_KEY = ["component"]


def count_links(members_df: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Return each ``node`` with ``reached``, the sum of ``copies`` over itself and its neighbours in its component.

    ``members_df`` needs ``node``, ``copies``, ``component``, ``vector`` and ``size`` (the component's row count). It is
    read more than once.
    """
    flagged_df = materialize_to_storage(
        _mark_cores(members_df, threshold, tile_size), "cores"
    )
    groups_df = flagged_df.groupBy(*_COMPONENT_KEY).agg(
        F.sum(F.when(F.col("in_core"), F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if(~F.col("in_core")) / tile_size).alias("rim_slices"),
        F.ceil(F.count_if("in_core") / tile_size).alias("core_slices"),
    )
    base_counts_df = _join_groups(flagged_df, groups_df).selectExpr(
        "node", "IF(in_core, core_copies, copies) AS reached"
    )

    # Rim slices are numbered first and paired with every slice. Core slices are paired only with rim slices.
    sliced_df = _join_groups(flagged_df, groups_df.where("rim_slices > 0")).selectExpr(
        *flagged_df.columns,
        "IF(in_core, rim_slices + pmod(xxhash64(node), core_slices), pmod(xxhash64(node), rim_slices)) AS own",
        "explode(sequence(0, rim_slices + IF(in_core, 0, core_slices) - 1)) AS other",
    )
    tile_key = [*_COMPONENT_KEY, "low", "high"]
    sliced_df = sliced_df.withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    )
    members_agg = F.collect_list(F.struct("node", "vector", "copies", "own")).alias(
        "members"
    )
    tiles_df = (
        repartition_for_compute(sliced_df, *tile_key)
        .groupBy(*tile_key)
        .agg(members_agg)
    )
    tile_counts_df = map_partitions(
        tiles_df,
        partial(_compare_tiles, threshold=threshold),
        "node binary, reached long",
    )
    return (
        base_counts_df.union(tile_counts_df)
        .groupBy("node")
        .agg(F.sum("reached").alias("reached"))
    )


def _join_groups(
    members_df: DataFrame, groups_df: DataFrame, how: str = "inner"
) -> DataFrame:
    return salted_join(members_df, groups_df, "component", "node", how)


def _mark_cores(members_df: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Add ``in_core``, using the mean direction of a sample as each centroid. Counts are exact for any centroid."""
    min_cosine = math.cos(math.acos(threshold) / 2) + _MARGIN

    def compute_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            vectors = Vectors.of(batch["vectors"].flatten())
            offsets = batch["vectors"].offsets.to_numpy()
            yield [
                batch["component"],
                list(np.add.reduceat(vectors.directions, offsets[:-1] - offsets[0])),
            ]

    def flag_core_members(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            vectors = Vectors.of(batch["vector"])
            centroids = Vectors.of(batch["centre"])
            num_dims = min(vectors.matrix.shape[1], centroids.matrix.shape[1])
            dot_products = np.einsum(
                "ij,ij->i", vectors.matrix[:, :num_dims], centroids.matrix[:, :num_dims]
            )
            yield [
                *batch.columns[:-1],
                dot_products > min_cosine * vectors.norms * centroids.norms,
            ]

    sample_df = members_df.where(
        F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / tile_size)) == 0
    )
    grouped_df = sample_df.groupBy(*_COMPONENT_KEY).agg(
        F.collect_list("vector").alias("vectors")
    )
    centroids_df = map_partitions(
        grouped_df, compute_centroids, "component binary, centre array<double>"
    )
    schema = f"{members_df.schema.toDDL()}, in_core boolean"
    return map_partitions(
        _join_groups(members_df, centroids_df, "left"), flag_core_members, schema
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[Columns]:
    for batch in batches:
        nodes, vectors, copies, slice_ids = batch["members"].flatten().flatten()
        vectors = Vectors.of(vectors)
        copies = copies.to_numpy()
        slice_ids = slice_ids.to_numpy()
        offsets = batch["members"].offsets.to_numpy()
        degrees = np.zeros(len(nodes), np.int64)
        tiles = np.split(np.arange(len(nodes)), offsets[1:-1] - offsets[0])
        for rows, low, high in zip(
            tiles, batch["low"].to_pylist(), batch["high"].to_pylist()
        ):
            left_rows = rows[slice_ids[rows] == low]
            right_rows = rows[slice_ids[rows] == high]
            left = vectors[left_rows]
            right = vectors[right_rows]
            for chunk in left.strips():
                adjacency = (left[chunk].cosines(right) >= threshold) & (
                    left_rows[chunk, None] != right_rows
                )
                degrees[left_rows[chunk]] += adjacency @ copies[right_rows]
                if low != high:
                    degrees[right_rows] += copies[left_rows[chunk]] @ adjacency
        yield [nodes, degrees]
