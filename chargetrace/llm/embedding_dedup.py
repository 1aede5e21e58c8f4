"""Near-duplicate detection for embeddings using multi-pass sorted random-projection LSH (after Charikar, 2002).

Exact duplicates are collapsed first. Each pass sorts the distinct vectors by a random-hyperplane signature, where
similar vectors tend to share a long prefix, and compares each vector with a sliding window of its successors. The
sorted rows are split into blocks by position, so a hot signature is spread over many tasks and causes no skew.
Candidate pairs are verified by cosine similarity, and the pairs from all passes are merged into connected components.

A window cannot cover all neighbours of a vector in a large cluster, so links are counted exactly within each component
afterwards. A link is missed only if the passes never connect its endpoints, even transitively.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.errors import InputError
from chargetrace.llm.batches import (
    Columns,
    map_partitions,
    materialize_to_storage,
    rebatch_by_key,
)
from chargetrace.llm.cosines import Vectors
from chargetrace.llm.forest import UnionFind
from chargetrace.llm.lanes import salted_join
from chargetrace.llm.link_degrees import count_links
from chargetrace.llm.ragged import run_offsets
from chargetrace.operators.components import label_components
from chargetrace.operators.skew import OrderedGroups, skew_join, repartition_for_compute

_HASH_BITS = 64
_WINDOWS_PER_BLOCK = 8


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search settings.

    Each pass compares a vector with the next ``window`` vectors and links pairs whose cosine similarity is at least
    ``threshold``. If ``passes`` is unset, it is chosen so that an isolated pair exactly at the threshold is found with
    probability ``recall``, assuming uniformly distributed vectors. More similar pairs have higher recall.
    ``tile_size`` never affects the result.
    """

    threshold: float = 0.95
    window: int = 512
    recall: float = 0.99
    passes: int | None = None
    seed: int = 0
    tile_size: int = 4096

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise InputError("threshold and recall must lie between 0 and 1")
        if (
            min(self.window, self.tile_size, 1 if self.passes is None else self.passes)
            < 1
        ):
            raise InputError("window, passes and tile_size must be at least 1")

    def passes_for(self, num_vectors: int) -> int:
        """Return the number of passes to run for ``num_vectors`` distinct vectors."""
        if self.passes or num_vectors <= self.window + 1:
            return self.passes or 1
        # Two vectors are compared if they share a prefix long enough that only half a window of vectors has it.
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** math.log2(
            2 * num_vectors / self.window
        )
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))


def deduplicate_embeddings(
    embeddings: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's ``vec_id``, its ``n_links`` to other rows, its ``component_id`` and a ``kept`` flag.

    ``component_id`` is the minimum id in the connected component, and the row with that id is kept. No link has a
    cosine similarity below the threshold, and the result is independent of the input partitioning.

    An ``embedding`` gets no links if it is null, empty or all zeros, or contains a null or non-finite value. Shorter
    vectors are zero-padded. Duplicate rows are preserved and link to each other. A null id is never kept, and is the
    ``component_id`` only if the component has no other id. Empty input gives empty output. Other columns are ignored.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long"), _embedding_key(), "embedding"
    ).toDF("vec_id", "node", "vector")
    agg_exprs = [
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("least"),
    ]
    nodes = materialize_to_storage(
        rows.where("node IS NOT NULL").groupBy("node").agg(*agg_exprs),
        "distinct-vectors",
    )

    edges = build_similarity_edges(nodes, search)
    linked_nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = materialize_to_storage(
        label_components(linked_nodes, "node", edges).join(
            nodes.select("node", "least"), "node"
        ),
        "components",
    )
    component_stats = labels.groupBy("component").agg(
        F.min("least").alias("name"), F.count("*").alias("size")
    )
    members = materialize_to_storage(
        salted_join(labels, component_stats, "component", "node")
        .drop("least")
        .join(nodes, "node"),
        "members",
    )
    link_counts = count_links(
        members.drop("name", "least"), search.threshold, search.tile_size
    )
    member_stats = materialize_to_storage(
        members.select("node", "name").join(link_counts, "node"), "link-counts"
    )

    node_stats = nodes.join(member_stats, "node", "left").selectExpr(
        "node",
        "coalesce(reached, copies) - 1 AS n_links",
        "coalesce(name, least) AS name",
    )
    labelled_rows = skew_join(rows, node_stats, ["node"], "left").selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(name, vec_id) AS component_id",
    )
    return labelled_rows.withColumn("kept", F.expr("(vec_id = component_id) IS TRUE"))


def build_similarity_edges(nodes: DataFrame, search: SearchConfig) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the verified pairs from all passes.

    ``nodes`` must have ``node`` and ``vector`` columns. Passes run sequentially so that the vectors are in only one
    shuffle at a time.
    """
    num_passes = search.passes_for(nodes.count())
    block_size = _WINDOWS_PER_BLOCK * search.window
    vectors = nodes.select("node", "vector")
    ranked_vectors = materialize_to_storage(
        vectors.join(_rank_by_pass(vectors, num_passes, search.seed), "node"),
        "placed-vectors",
    )
    # Each block overlaps the next by one window of vectors.
    block_expr = f"explode(sequence(greatest(place - {search.window}, 0) DIV {block_size}, place DIV {block_size})) AS block"
    edges_by_pass = []
    for pass_index in range(num_passes):
        blocks = ranked_vectors.selectExpr(
            "node", "vector", f"places[{pass_index}] - 1 AS place"
        ).selectExpr("*", block_expr)
        sorted_blocks = repartition_for_compute(blocks, "block").sortWithinPartitions(
            "block", "place"
        )
        edges = map_partitions(
            sorted_blocks, partial(_link_blocks, search=search), "a binary, b binary"
        )
        edges_by_pass.append(materialize_to_storage(edges, "pass-links"))
    return reduce(DataFrame.union, edges_by_pass)


def compute_lsh_sort_keys(vectors: Vectors, pass_index: int, seed: int) -> np.ndarray:
    """Return each vector's random-hyperplane signature for one pass. The first plane is the most significant bit."""
    planes = np.random.default_rng([seed, pass_index]).standard_normal(
        (vectors.matrix.shape[1], _HASH_BITS)
    )
    return (
        np.packbits(vectors.matrix @ planes > 0, axis=1)
        .view(">i8")
        .ravel()
        .astype(np.int64)
    )


def union_neighbours(vectors: Vectors, window: int, threshold: float) -> UnionFind:
    """Union each vector with any of the next ``window`` vectors whose cosine similarity is at least ``threshold``."""
    union_find = UnionFind(len(vectors))
    indices = np.arange(len(vectors))
    for batch_slice in vectors.strips():
        candidate_slice = slice(batch_slice.start + 1, batch_slice.stop + window)
        left, right = np.nonzero(
            vectors[batch_slice].cosines(vectors[candidate_slice]) >= threshold
        )
        in_window = (right >= left) & (right < left + window)
        union_find.unite(
            indices[batch_slice][left[in_window]],
            indices[candidate_slice][right[in_window]],
        )
    return union_find


def _embedding_key() -> Column:
    """Return a 128-bit hash of ``embedding``, or null unless it is a finite, non-zero vector."""
    is_finite = F.forall(
        "embedding",
        lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)),
    )
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "embedding")), 16, "0")
        for salt in range(2)
    )
    return F.when(
        is_finite & F.exists("embedding", lambda x: x != 0),
        F.unhex(F.concat(*hex_hashes)),
    )


def _rank_by_pass(vectors: DataFrame, num_passes: int, seed: int) -> DataFrame:
    """Return each ``node`` with ``places``, its 1-based rank in every pass. Only the keys are sorted."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            batch_vectors = Vectors.of(batch["vector"])
            for pass_index in range(num_passes):
                yield [
                    batch["node"],
                    np.full(len(batch), pass_index),
                    compute_lsh_sort_keys(batch_vectors, pass_index, seed),
                ]

    sort_keys = materialize_to_storage(
        map_partitions(vectors, hash_batches, "node binary, pass int, key long"),
        "sort-keys",
    )
    ranked_keys = (
        OrderedGroups.of(sort_keys, ["pass"], ["key", "node"]).number("place").rows
    )
    ranks_by_pass = F.sort_array(F.collect_list(F.struct("pass", "place")))
    return ranked_keys.groupBy("node").agg(ranks_by_pass["place"].alias("places"))


def _link_blocks(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "block"):
        offsets = run_offsets(batch["block"].to_numpy())
        for start, stop in zip(offsets[:-1], offsets[1:]):
            block = batch[start:stop]
            union_find = union_neighbours(
                Vectors.of(block["vector"]), search.window, search.threshold
            )
            yield [block["node"].take(endpoints) for endpoints in union_find.edges()]
