"""Test SimHash grouping against brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from chargetrace.llm.bit_slices import find_hamming_pairs
from chargetrace.llm.ragged import Ragged
from chargetrace.llm.simhash import (
    drop_near_duplicates,
    assign_buckets,
    compute_fingerprints,
    group_near_duplicates,
    build_key_masks,
    build_fingerprint_edges,
    build_stripe_masks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
    with_clashing_columns,
)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def random_walk(seed, count):
    """Generate distinct fingerprints, each by flipping a few bits of an earlier one."""
    rng, fingerprints = random.Random(seed), [0, -1]
    while len(set(fingerprints)) < count:
        fingerprints.append(
            to_signed_int64(
                rng.choice(fingerprints)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
        )
    return sorted(set(fingerprints))


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            node: low if label == high else label
            for node, label in component_ids.items()
        }
    return component_ids


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAzZÉé \n\x0b\xa0", max_size=30) | st.sampled_from(EDGE_CASE_TEXTS),
        min_size=1,
        max_size=6,
    )
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(texts):
    assert compute_fingerprints(pa.array(texts, pa.string())).tolist() == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_hamming_pairs_match_brute_force(radius):
    values = random_walk(radius, 330)
    rows = Ragged(np.array(values), np.array([0, 0, 1, 65, 130, 330]))
    actual = [
        pair
        for left, right in find_hamming_pairs(rows, rows, radius)
        for pair in zip(left.tolist(), right.tolist())
    ]
    pairs = (
        pair
        for start, stop in pairwise(rows.offsets)
        for pair in product(range(start, stop), repeat=2)
    )
    assert sorted(actual) == [
        (a, b) for a, b in pairs if hamming_distance(values[a], values[b]) <= radius
    ]


@given(
    st.sets(st.integers(0, 63), max_size=4),
    st.sampled_from([0, 10**6, 10**8, 10**11, 10**14]),
)
def test_fingerprints_within_radius_share_a_key_at_any_corpus_size(
    flipped_bits, corpus_size
):
    assert any(
        not any(mask >> bit & 1 for bit in flipped_bits)
        for mask in build_key_masks(corpus_size, 4, 2048)
    )


@given(st.sets(st.integers(0, 63), max_size=16), st.integers(0, 20))
def test_fingerprints_within_radius_share_a_stripe_at_any_level(flipped_bits, level):
    assert any(
        not any(mask >> bit & 1 for bit in flipped_bits)
        for mask in build_stripe_masks(len(flipped_bits), level)
    )


def test_splits_oversized_buckets_when_cheaper_without_losing_edges(spark):
    rng = random.Random(2)
    sparse = [rng.getrandbits(52) for _ in range(300)]
    sparse += [
        value ^ sum(1 << bit for bit in rng.sample(range(52), 4)) for value in sparse
    ]
    sparse, dense = [to_signed_int64(value << 12) for value in sparse], [
        value << 12 | 1 for value in range(64)
    ]
    members = spark.createDataFrame(
        [(value, 0xFFF) for value in sparse + dense], "fingerprint long, mask long"
    )
    buckets = defaultdict(set)
    for row in assign_buckets(members, 4, 50).collect():
        buckets[row.mask, row.key, row["count"]].add(row.fingerprint)
    assert buckets.pop((0xFFF, 1, 64)) == set(dense)
    assert all(len(bucket) == count <= 50 for (_, _, count), bucket in buckets.items())
    candidate_pairs = {
        pair for bucket in buckets.values() for pair in combinations(sorted(bucket), 2)
    }
    assert candidate_pairs >= {
        pair for pair in combinations(sorted(sparse), 2) if hamming_distance(*pair) <= 4
    }


@pytest.mark.parametrize("tile_size", [7, 2048])
def test_tiling_preserves_connected_components(spark, tile_size):
    values = random_walk(1, 400)
    nodes = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    expected = reference_connected_components(
        values,
        [pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 4],
    )
    assert (
        reference_connected_components(
            values, build_fingerprint_edges(nodes, 4, tile_size).collect()
        )
        == expected
    )
    assert 1 < len(set(expected.values())) < 300


def test_groups_transitive_near_duplicates_under_min_doc_id(spark):
    words = generate_text(1, 1000).split()
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 70_000),
        *[generate_text(3, 80)] * 40,
        *(generate_text(seed, 60) for seed in range(4, 40)),
    ]
    texts += [" ".join(words[start : start + 600]) for start in range(0, 400, 5)]
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[min_id]) > 4
        for doc_id, min_id in component_ids.items()
    )
    rows = group_near_duplicates(make_documents(spark, texts)).collect()
    assert sorted(map(tuple, rows)) == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id in range(len(texts))
    ]


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    a, b, c = (generate_text(seed, 60) for seed in range(3))
    rows = [
        (None, a),
        (3, a.upper()),
        (4, a),
        (None, b),
        (None, b),
        (7, c),
        (7, c),
        (8, None),
        (9, " "),
    ]
    docs = with_clashing_columns(make_documents_with_ids(spark, rows))
    component_sizes = Counter(
        row.component_id for row in group_near_duplicates(docs).collect()
    )
    assert component_sizes == {3: 3, None: 2, 7: 2, 8: 2}
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(3, a.upper()), (None, b), (7, c), (8, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []
