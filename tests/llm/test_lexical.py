"""Test norm-bucket pruning against brute-force inner products, and BM25 ranking against exhaustive scoring."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargetrace.errors import InputError
from chargetrace.llm import queries, sql
from chargetrace.llm.lexical import Bm25, rank_documents
from chargetrace.llm.norm_buckets import TopKScores, SparseVectors, iter_norm_buckets
from chargetrace.llm.ragged import Ragged, lengths_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
    with_clashing_columns,
)


def to_sparse_vectors(matrix):
    rows, columns = matrix.nonzero()
    return SparseVectors(
        Ragged(columns, lengths_to_offsets((matrix > 0).sum(axis=1))),
        matrix[rows, columns],
    )


def search(query_vectors, doc_vectors, k):
    """Check a top-k search against brute force, and return its results and the number of buckets visited."""
    top_k = TopKScores(to_sparse_vectors(query_vectors), k)
    buckets_visited = 0
    for bucket in iter_norm_buckets(
        to_sparse_vectors(doc_vectors), np.arange(len(doc_vectors))
    ):
        if not top_k.visit(bucket):
            break
        buckets_visited += 1
    expected = [
        (query, row, scores[row])
        for query, scores in enumerate(query_vectors @ doc_vectors.T)
        for row in np.argsort(-scores, kind="stable")[:k]
        if scores[row]
    ]
    assert list(zip(top_k.queries, top_k.ids, top_k.scores)) == expected
    return top_k, buckets_visited


def reference_bm25_ranks(items, docs, k=10, k1=8, b=75):
    def count_terms(text):
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    doc_term_counts = [
        (doc_id, count_terms(text)) for doc_id, text in docs if count_terms(text)
    ]
    n_docs = len(doc_term_counts)
    total_length = sum(doc_tf.total() for _, doc_tf in doc_term_counts)
    doc_freq = Counter(term for _, doc_tf in doc_term_counts for term in doc_tf)

    def score(query_tf, doc_tf):
        length_norm = 100 - b + b * doc_tf.total() * n_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * doc_tf[term] // (1000 * doc_tf[term] + k1 * length_norm))
            * query_tf[term]
            for term in query_tf.keys() & doc_tf.keys()
        )

    for item_id, text in set(items):
        query_tf = count_terms(text)
        scores = sorted(
            (-score(query_tf, doc_tf), doc_id)
            for doc_id, doc_tf in doc_term_counts
            if doc_id is not None
        )
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scores[:k], 1)
            if neg_score
        )


def make_items_df(spark, rows):
    return make_documents_with_ids(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.integers(0, 1500),
    st.sampled_from([2, 50, 10**6]),
    st.sampled_from([1, 10, 200]),
)
def test_pruning_preserves_top_k_results_and_ties(seed, n_docs, upper_bound, k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(1, upper_bound, (9 + n_docs, 12)) * (
        rng.random((9 + n_docs, 12)) < rng.random((9 + n_docs, 1))
    )
    search(vectors[:9], vectors[9:], k)


def test_ranking_is_exact_beyond_double_precision():
    doc_vectors = np.column_stack([np.full(500, 10**9), np.arange(500) % 7])
    search(np.array([[10**9, 1]]), doc_vectors, 10)


def test_prunes_low_norm_buckets_and_rescores_few_vectors():
    rng = np.random.default_rng(1)
    doc_vectors = (
        rng.integers(1, 100, (20_000, 30))
        * np.where(np.arange(20_000) % 10, 1, 100)[:, None]
    )
    top_k, buckets_visited = search(rng.integers(1, 30, (20, 30)) ** 3, doc_vectors, 10)
    assert (
        buckets_visited
        < len(
            list(iter_norm_buckets(to_sparse_vectors(doc_vectors), np.arange(20_000)))
        )
        / 3
    )
    assert top_k.rescored < 20 * 2000 / 2


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 12_000, "shard_bytes": 5000}])
def test_handles_edge_case_long_and_duplicate_rows_across_block_and_shard_sizes(
    spark, sizes
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "CAFÉ Café cafe_x9",
        generate_text(0, 50_000),
        *[generate_text(1, 30)] * 40,
    ]
    docs = [
        *enumerate(
            texts + [generate_text(seed, rng.randint(1, 200)) for seed in range(300)]
        )
    ]
    docs += [(None, "one"), (4, "one"), (-5, "ONE one")]
    items = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "cafÉ X9",
                "unheard",
                generate_text(0, 3000),
                *(generate_text(seed, 8) for seed in range(270)),
            ]
        )
    ]
    items += [(None, "one"), (4, "one"), (4, "one one ba")]
    tables = with_clashing_columns(make_items_df(spark, items)), with_clashing_columns(
        make_documents_with_ids(spark, docs)
    )
    assert Counter(map(tuple, rank_documents(*tables, **sizes).collect())) == Counter(
        reference_bm25_ranks(items, docs)
    )


def test_score_matches_hand_computed_value(spark):
    # Two documents have terms, four in total. The IDF of "a" is floor(1000 ln 2) = 693, and the length norm is 25 + 75 * 3 * 2 div 4 = 137.
    actual = rank_documents(
        make_items_df(spark, [(1, "A, a!")]),
        make_documents(spark, ["a b a", "b", "..."]),
    ).collect()
    assert list(map(tuple, actual)) == [
        (1, 1, 0, 2 * 693 * (2 * 10**9 // (2000 + 8 * 137)))
    ]


def test_custom_bm25_parameters(spark):
    docs = [(seed, generate_text(seed, 5 + seed)) for seed in range(50)]
    items = [(1, generate_text(3, 9))]
    actual = rank_documents(
        make_items_df(spark, items),
        make_documents_with_ids(spark, docs),
        3,
        Bm25(k1=12, b=100),
    ).collect()
    assert sorted(map(tuple, actual)) == list(
        reference_bm25_ranks(items, docs, 3, 12, 100)
    )
    with pytest.raises(InputError):
        Bm25(b=101)


@pytest.mark.parametrize(
    "items, docs", [([], ["a"]), ([(1, "a")], []), ([(1, None)], [None, "a"])]
)
def test_empty_input_and_null_text_return_no_matches(spark, items, docs):
    assert (
        rank_documents(
            make_items_df(spark, items), make_documents(spark, docs)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    result_df = queries.search_documents(spark, str(sf_dir))
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(sf_dir / f"{table}.parquet")).create_view(table)
        expected = connection.sql(sql.TOP_K_TERM_MATCHES).fetchall()
    assert expected and sorted(map(tuple, result_df.collect())) == sorted(expected)
