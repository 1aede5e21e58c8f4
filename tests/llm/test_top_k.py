"""Test impact-ordered top-k search against brute-force scoring."""

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from chargetrace.llm.impact_index import ImpactIndex
from chargetrace.llm.queries import search_embeddings
from chargetrace.llm.sql import TOP_K_INNER_PRODUCTS
from chargetrace.llm.top_k import quantize, search_top_k
from tests.llm.support import with_clashing_columns


def create_vectors_df(spark, rows):
    embeddings = with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    return with_clashing_columns(quantize(embeddings))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.integers(0, 9),
    st.sampled_from([1, 3, 500, 10**9]),
    st.integers(1, 12),
    st.integers(0),
)
def test_index_returns_top_k_and_breaks_ties_by_row_order(
    num_rows, num_dims, max_value, k, seed
):
    vectors = np.random.default_rng(seed).integers(
        -max_value, max_value + 1, (num_rows, num_dims)
    )
    expected = sorted(
        (-score, row)
        for row, score in enumerate((vectors @ vectors[0]).tolist())
        if row
    )[:k]
    rows, scores = ImpactIndex(vectors).search(vectors[0], k, slice(0, 1))
    assert list(zip((-scores).tolist(), rows.tolist())) == expected


def test_search_terminates_early_without_missing_top_k():
    vectors = np.random.default_rng(1).normal(0, 128, (8000, 64)).astype(np.int64)
    candidates, postings_read = ImpactIndex(vectors).possible_members(vectors[0], 10)
    assert set(np.argsort(-(vectors @ vectors[0]))[:10]) <= set(candidates)
    assert len(candidates) < 500 and postings_read < 0.7 * vectors.size


def test_shards_and_blocks_do_not_change_the_result(spark):
    matrix = np.random.default_rng(2).integers(-3, 4, (240, 6))
    matrix[::3] = matrix[0]
    vectors = create_vectors_df(spark, list(enumerate((matrix / 1024).tolist())))
    actual = search_top_k(
        vectors.where("vec_id % 10 = 0"),
        vectors,
        10,
        shard_components=200,
        block_queries=5,
    )
    expected = []
    for query in range(0, 240, 10):
        ranked = sorted(
            (-score, row)
            for row, score in enumerate((matrix @ matrix[query]).tolist())
            if row != query
        )
        expected += [
            (query, rank, row, -score)
            for rank, (score, row) in enumerate(ranked[:10], 1)
        ]
    assert sorted(map(tuple, actual.collect())) == expected


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [float("nan")]),
        (4, [float("-inf")]),
        (None, [1.0]),
    ]
    valid_rows = [(0, [1.0, 1.0])] * 2 + [
        (5, []),
        (6, [-0.0001]),
        (7, [0.5] * 50_000),
        (8, [0.25]),
        (8, [0.25]),
    ]
    vectors = create_vectors_df(spark, invalid_rows + valid_rows)
    actual = search_top_k(vectors.where("vec_id < 5"), vectors).collect()
    assert sorted(actual) == [
        (0, 1, 7, 2**20),
        (0, 2, 8, 2**18),
        (0, 3, 8, 2**18),
        (0, 4, 5, 0),
        (0, 5, 6, -1024),
    ]


def test_returns_no_rows_without_candidates(spark):
    single_df = create_vectors_df(spark, [(0, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert all(
        search_top_k(*inputs).isEmpty()
        for inputs in [
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, empty_df),
        ]
    )


def test_score_overflow_raises_error(spark):
    vectors = create_vectors_df(spark, [(0, [1e12]), (1, [1e12])])
    with pytest.raises(PythonException, match="64 bits"):
        search_top_k(vectors, vectors).collect()


def test_search_embeddings_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(str(data_dir / "sf0.1/embeddings.parquet")).create_view(
        "embeddings"
    )
    actual = search_embeddings(spark, str(data_dir / "sf0.1")).collect()
    assert sorted(map(tuple, actual)) == sorted(
        connection.sql(TOP_K_INNER_PRODUCTS).fetchall()
    )
