"""Test embedding deduplication against brute-force pairwise cosine similarity, using random vectors."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chargetrace.errors import InputError
from chargetrace.llm import queries
from chargetrace.llm.cosines import Vectors
from chargetrace.llm.embedding_dedup import (
    SearchConfig,
    deduplicate_embeddings,
    union_neighbours,
)
from chargetrace.llm.lanes import salted_join
from chargetrace.operators.skew import GROUP_LIMIT_SETTING
from chargetrace.session import settings
from tests.llm.support import read_table_rows, with_clashing_columns

# (centre index, size, cosine to the centre) for a tight cluster, a loose cluster, and outliers around the tight one.
GROUPS = [(0, 400, 0.997), (1, 150, 0.975), (0, 30, 0.955)]


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, sample a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(matrix):
    adjacency, labels = l2_normalize(matrix) @ l2_normalize(
        matrix
    ).T >= 0.95, np.arange(len(matrix))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(matrix)).min(axis=1), labels
    ):
        labels = min_labels
    return [
        (row, adjacency[row].sum() - 1, label, row == label)
        for row, label in enumerate(labels)
    ]


def run_grouping(spark, matrix, search=SearchConfig()):
    return sorted(
        map(
            tuple,
            deduplicate_embeddings(
                table(spark, enumerate(matrix.tolist())), search
            ).collect(),
        )
    )


def test_links_only_neighbours_within_window():
    vectors = np.eye(300)
    vectors[[127 + 5, 200 + 6]] = vectors[[127, 200]]
    forest = union_neighbours(Vectors.of(pa.array(vectors.tolist())), 5, 0.95)
    assert [endpoints.tolist() for endpoints in forest.edges()] == [[132], [127]]


def test_finds_all_links_in_clusters_larger_than_window_or_tile(spark):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.standard_normal((300, 32)))
    tight, loose, outliers = (
        sample_vectors_at_cosine(centres[[idx] * n], cosine, rng)
        for idx, n, cosine in GROUPS
    )
    angles = np.radians(15) * np.arange(10)[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    above_threshold = sample_vectors_at_cosine(centres[10:40], 0.9501, rng)
    below_threshold = sample_vectors_at_cosine(centres[40:70], 0.9499, rng)
    duplicates = np.vstack([tight[:9], loose[[0] * 50]])
    matrix = rng.permutation(
        np.vstack(
            [
                centres,
                tight,
                loose,
                outliers,
                chain,
                above_threshold,
                below_threshold,
                duplicates,
            ]
        )
    )
    assert run_grouping(
        spark, matrix, SearchConfig(window=64, recall=0.9999, tile_size=40)
    ) == brute_force_groups(matrix)


@pytest.mark.parametrize("common_direction", [0, 1])
def test_recall_of_isolated_pairs_at_threshold(spark, common_direction):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(
        rng.standard_normal((3000, 64)) + common_direction * rng.standard_normal(64)
    )
    matrix = np.vstack(
        [base_vectors, sample_vectors_at_cosine(base_vectors[:1000], 0.9501, rng)]
    )
    actual = run_grouping(spark, matrix, SearchConfig(window=64))
    expected = brute_force_groups(matrix)
    assert all(
        row == expected_row or row == (expected_row[0], 0, expected_row[0], True)
        for row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= (0.95 if common_direction else 0.98) * 2000


def test_result_is_independent_of_partitioning_at_low_recall(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((500, 16)))
    embeddings_df = table(
        spark,
        enumerate(
            np.vstack(
                [base_vectors, sample_vectors_at_cosine(base_vectors, 0.96, rng)]
            ).tolist()
        ),
    )
    search = SearchConfig(window=3, passes=1)
    baseline = sorted(
        deduplicate_embeddings(embeddings_df.coalesce(1), search).collect()
    )
    with settings(
        spark, {GROUP_LIMIT_SETTING: "50", "spark.sql.shuffle.partitions": "13"}
    ):
        assert (
            sorted(
                deduplicate_embeddings(embeddings_df.repartition(7), search).collect()
            )
            == baseline
        )
    assert 0 < sum(row.n_links for row in baseline) < 1000


def test_salted_join_spreads_hot_key_across_tasks_without_aqe(spark):
    members_df = spark.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    groups_df = spark.range(8000).selectExpr("id AS key", "-id AS label")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = salted_join(members_df, groups_df, "key", "id", "left")
        rows = joined_df.selectExpr(
            "id", "key", "label", "spark_partition_id() AS task"
        ).collect()
    expected = (
        members_df.join(groups_df, "key", "left").select("id", "key", "label").collect()
    )
    assert sorted(row[:3] for row in rows) == sorted(map(tuple, expected))
    assert max(Counter(row.task for row in rows).values()) < 900


def test_handles_edge_case_vectors_null_ids_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [*enumerate(invalid_vectors * 2, 100)]
    # The last of these has a cosine similarity of exactly 19 / 20 with the others.
    rows += [
        (1, [1.0]),
        (2, [1e300, 0.0]),
        (3, [1e-300, 0.0, 0.0]),
        (None, [2.0]),
        (4, [19.0, 6.0, 1.0, 1.0, 1.0]),
    ]
    rows += [(7, [0.0, 1.0]), (7, [0.0, 1.0]), (7, [-1.0]), (None, [0.0, 0.0, 1.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(100, 114)]
    expected += [(vec_id, 4, 1, vec_id == 1) for vec_id in (1, 2, 3, None, 4)]
    expected += [
        (7, 1, 7, True),
        (7, 1, 7, True),
        (7, 0, 7, True),
        (None, 0, None, False),
    ]
    actual = deduplicate_embeddings(with_clashing_columns(table(spark, rows))).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_embeddings(table(spark, [])).collect() == []


def test_pass_count_grows_with_vector_count():
    assert [
        SearchConfig().passes_for(count) for count in (0, 513, 10**4, 10**6, 10**9)
    ] == [1, 1, 6, 14, 46]
    with pytest.raises(InputError):
        SearchConfig(passes=0)


def test_query_matches_brute_force_on_sample_embeddings(spark, data_dir):
    rows = sorted(
        read_table_rows(data_dir / "sf0.1", "embeddings", "vec_id", "embedding")
    )
    result_df = queries.group_similar_embeddings(spark, str(data_dir / "sf0.1"))
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    expected = brute_force_groups(np.array([vector for _, vector in rows]))
    assert sorted(map(tuple, result_df.collect())) == [
        (rows[x][0], n, rows[y][0], kept) for x, n, y, kept in expected
    ]
