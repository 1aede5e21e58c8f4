"""Test that sequence packing includes every token exactly once and uses a near-optimal number of sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargetrace.errors import InputError
from chargetrace.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from chargetrace.llm.packing_plan import plan_bins, price_configurations, round_solution
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    library_ids,
    generate_text,
    make_documents_with_ids,
    tokenizer_path,
    with_clashing_columns,
)


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def validate_and_group_pieces(pieces, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_satisfies_demand_exactly(counts):
    planned_counts = Counter()
    for configuration, n_bins in plan_bins(np.array([0, *counts])).items():
        assert n_bins > 0 and 0 < sum(
            length * count for length, count in configuration
        ) <= len(counts)
        planned_counts.update(
            {length: count * n_bins for length, count in configuration}
        )
    assert [planned_counts[length] for length in range(1, len(counts) + 1)] == counts


def brute_force_min_bins(lengths, capacity, bins=()):
    """Return the minimum number of bins by trying every piece in every bin."""
    if not lengths:
        return len(bins)
    candidates = {
        tuple(sorted((*bins[:i], sum(bins[i : i + 1]) + lengths[0], *bins[i + 1 :])))
        for i in range(9)
    }
    return min(
        brute_force_min_bins(lengths[1:], capacity, loads)
        for loads in candidates
        if loads[-1] <= capacity
    )


def test_small_plans_are_usually_optimal_and_use_at_most_one_extra_bin():
    samples = np.random.default_rng(1).integers(2, 13, (150, 9))
    extra_bins = [
        plan_bins(np.bincount(x, minlength=21)).total()
        - brute_force_min_bins(sorted(x)[::-1], 20)
        for x in samples
    ]
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 5


def test_pricing_finds_highest_value_configuration():
    best_values, _ = price_configurations(np.array([3, 5]), np.array([4.0, 7.0]), 11)
    assert best_values.tolist() == [0, 0, 0, 4, 4, 7, 8, 8, 11, 12, 14, 15]


def test_plan_outperforms_greedy_packing_on_its_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = [6000, 6000, 6000, 12000]
    assert round_solution({}, demand, 1.0).total() == 11000
    assert plan_bins(demand).total() <= 9000 * 1.02


def test_packs_long_tailed_lengths_near_optimally():
    lengths = (
        np.random.default_rng(1).lognormal(6.5, 1.1, 30_000).astype(int) % 2048 + 1
    )
    assert (
        plan_bins(np.bincount(lengths, minlength=2049)).total()
        <= lengths.sum() / 2048 + 3
    )


def test_splits_only_oversized_documents_and_preserves_all_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        generate_text(0, 9000),
        *(generate_text(seed, seed % 30) for seed in range(200)),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(make_documents(spark, texts), tokenizer_path(), 64), 64
    )
    pieces = sorted(packed_df.collect(), key=lambda piece: (piece.doc_id, piece.piece))
    for doc_id, text in enumerate(texts):
        group, ids = [piece for piece in pieces if piece.doc_id == doc_id], library_ids(
            text
        )
        assert [piece.length for piece in group] == [(len(ids) - 1) % 64 + 1] + [64] * (
            (len(ids) - 1) // 64
        )
        assert [piece.piece for piece in group] == list(range(len(group)))
        assert all(
            decode_token_ids(piece) == ids[piece.start : piece.start + piece.length]
            for piece in group
        )
    sequences = validate_and_group_pieces(pieces, 64)
    for row in assemble_sequences(packed_df).collect():
        group = sequences.pop(row.sequence_id)
        assert decode_token_ids(row) == [
            token_id for piece in group for token_id in decode_token_ids(piece)
        ]
        assert list(zip(row.doc_ids, row.lengths)) == [
            (piece.doc_id, piece.length) for piece in group
        ]
    assert not sequences


def test_handles_null_ids_duplicate_rows_and_clashing_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_with_ids(spark, [(None, "a b c")] * 3 + [(1, "a b c")] * 3)
    )
    pieces = pack_pieces(
        with_clashing_columns(tokenize_and_split(docs_df, tokenizer_path(), 8)), 8
    ).collect()
    assert len(validate_and_group_pieces(pieces, 8)) == 3
    assert Counter((piece.doc_id, piece["count"]) for piece in pieces) == {
        (None, "mine"): 3,
        (1, "mine"): 3,
    }


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_and_split(make_documents(spark, []), tokenizer_path())
        ).collect()
        == []
    )


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(InputError, match="1 pieces"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
