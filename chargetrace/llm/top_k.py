"""Exact top-k search by integer inner product.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. One task searches each block
against each shard's impact-ordered index and emits at most ``k`` rows per query and shard. Nothing is broadcast.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.errors import InputError
from chargetrace.llm.impact_index import ImpactIndex
from chargetrace.llm.ragged import Ragged
from chargetrace.operators.skew import (
    repartition_for_compute,
    get_parallelism,
    top_per_group,
)
from chargetrace.session import make_importable

SHARD_COMPONENTS = 1 << 20
BLOCK_QUERIES = 1 << 13
# Building an index costs as much as this many searches, so smaller blocks cannot amortise it.
_MIN_QUERIES = 32


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, computed element-wise as ``floor(embedding * scale)``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Other columns are ignored.
    """
    is_finite = F.forall(
        "embedding",
        lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)),
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_embeddings = embeddings.where(F.col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_components: int = SHARD_COMPONENTS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Ties are broken by ascending ``vec_id``, and a query
    never matches its own id. Shorter vectors are zero-padded. Vectors that share an id are separate candidates.
    Identical queries are deduplicated, and different queries with the same id are ranked together. The result is empty
    if either input is empty. The job fails with ``InputError`` if a vector's squared norm overflows 64 bits, since its
    scores would not be exact. ``shard_components`` and ``block_queries`` do not affect the result.
    """
    if min(k, shard_components, block_queries) < 1:
        raise InputError("k and the sizes of shards and blocks must be at least 1")
    spark = vectors.sparkSession
    make_importable(spark)
    n_vectors, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_shards = max(1, -(-n_vectors * max(1, max_dim or 1) // shard_components))
    n_queries = queries.count()
    n_blocks = max(
        1,
        -(-n_queries // block_queries),
        min(get_parallelism(spark) // n_shards, n_queries // _MIN_QUERIES),
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k)

    left = _partition_and_replicate(
        queries.select("vec_id", "vector").distinct(),
        ("block", n_blocks),
        ("shard", n_shards),
    )
    right = _partition_and_replicate(vectors, ("shard", n_shards), ("block", n_blocks))
    cogrouped = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
    candidates = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_k = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _partition_and_replicate(
    df: DataFrame, partition_by: tuple[str, int], replicate_by: tuple[str, int]
) -> DataFrame:
    """Hash each row into one ``partition_by`` bucket and replicate it across all ``replicate_by`` buckets."""
    replicated = df.select(
        F.col("vec_id").alias("vec_id"),
        F.col("vector").alias("vector"),
        F.pmod(F.xxhash64("vec_id", "vector"), F.lit(partition_by[1]))
        .cast("int")
        .alias(partition_by[0]),
        F.explode(F.sequence(F.lit(0), F.lit(replicate_by[1] - 1))).alias(
            replicate_by[0]
        ),
    )
    return repartition_for_compute(replicated, "shard", "block")


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if block.num_rows and shard.num_rows:
        arrays = [
            Ragged.of_lists(table["vector"].combine_chunks())
            for table in (block, shard)
        ]
        queries, vectors = (
            _to_matrix(array, max(array.lengths.max() for array in arrays))
            for array in arrays
        )
        index = ImpactIndex(vectors)
        vec_ids = shard["vec_id"].to_numpy()
        for query_id, query in zip(block["vec_id"].to_pylist(), queries):
            excluded_rows = slice(
                vec_ids.searchsorted(query_id), vec_ids.searchsorted(query_id, "right")
            )
            rows, scores = index.search(query, k, excluded_rows)
            results.append(
                np.stack([np.full(len(rows), query_id), vec_ids[rows], scores])
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrix(vectors: Ragged, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.lengths[:, None]] = vectors.values
    if np.square(matrix, dtype=float).sum(axis=1).max() >= 2.0**63:
        raise InputError(
            "A vector is so long that its scores may not fit 64 bits; quantise it with a smaller scale"
        )
    return matrix
