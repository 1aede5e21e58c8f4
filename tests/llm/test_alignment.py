"""Test token alignment and link counts against a reference built on tokenizers, SentencePiece and ``Counter``."""

import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chargetrace.errors import InputError
from chargetrace.llm import queries
from chargetrace.llm.alignment import align_documents
from chargetrace.llm.link_counts import count_pairs, score_links
from chargetrace.llm.pair_runs import (
    ID_BITS,
    GlobalPairCounts,
    merge_pair_counts,
    build_sorted_runs,
)
from chargetrace.llm.ragged import Ragged
from chargetrace.llm.tokenizer import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    library_ids,
    generate_text,
    make_documents_with_ids,
    read_table_rows,
    tokenizer_path,
    with_clashing_columns,
)

METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@cache
def libraries():
    sp_model = SentencePieceProcessor(
        model_file=vocabulary_path(queries.PIECE_MODEL_FILE)
    )
    return Tokenizer.from_file(tokenizer_path()), sp_model


def reference_alignment(text):
    """Return a text's alignment groups (token ids from both tokenizers) and its links (overlapping token pairs)."""
    tokenizer, sp_model = libraries()
    a_ids = library_ids(" " + (text or ""))[:-1]
    b_ids = sp_model.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(sp_model.id_to_piece, b_ids)
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], []
    # A byte-level token has one character per byte.
    token_lengths = [len(tokenizer.id_to_token(id_)) for id_ in a_ids], list(
        map(len, b_bytes)
    )
    byte_to_a, byte_to_b = (
        [token_idx for token_idx, length in enumerate(side) for _ in range(length)]
        for side in token_lengths
    )
    boundaries = sorted(
        set(accumulate(token_lengths[0])) & set(accumulate(token_lengths[1]))
    )
    groups = [
        (
            a_ids[byte_to_a[start] : byte_to_a[end - 1] + 1],
            b_ids[byte_to_b[start] : byte_to_b[end - 1] + 1],
        )
        for start, end in zip([0, *boundaries], boundaries)
    ]
    return groups, [
        (a_ids[a_idx], b_ids[b_idx]) for a_idx, b_idx in set(zip(byte_to_a, byte_to_b))
    ]


def reference_alignment_rows(rows):
    alignments = [reference_alignment(text) for _, text in rows]
    counts = Counter(link for _, links in alignments for link in links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    for (doc_id, _), (groups, links) in zip(rows, alignments):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        scores = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        serialized_groups = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield doc_id, *token_counts, len(groups), len(links), *scores, serialized_groups


def run_alignment(docs):
    return align_documents(
        docs, tokenizer_path(), vocabulary_path(queries.PIECE_MODEL_FILE)
    )


SPILLS = st.lists(
    st.lists(
        st.dictionaries(
            st.tuples(st.integers(0, 5), st.integers(0, 3)), st.integers(1, 3)
        ),
        max_size=4,
    ),
    max_size=4,
)


@settings(deadline=None, max_examples=150)
@given(SPILLS, st.integers(0, 3))
def test_merged_run_counts_match_reference(spills, radix_bits):
    counts = sum((Counter(links) for spill in spills for links in spill), Counter())
    runs_by_radix = defaultdict(list)
    for spill_idx, spill in enumerate(spills):
        pairs = pa.array(
            [[b << ID_BITS | a for b, a in links] for links in spill],
            pa.list_(pa.int64()),
        )
        frequencies = np.array(
            [count for links in spill for count in links.values()], np.int32
        )
        for run in build_sorted_runs(Ragged.of_lists(pairs), frequencies, radix_bits):
            runs_by_radix[run.radix].append((spill_idx, run))
    actual = np.zeros((len(spills), 2, 4), np.int64)
    for runs in runs_by_radix.values():
        totals = GlobalPairCounts(merge_pair_counts(run.tally for _, run in runs))
        for spill_idx, run in runs:
            contributions = totals.contributions(run.tally, run.postings)
            actual[spill_idx, :, : contributions.shape[1]] += contributions

    best_pairs = {
        pair
        for pair in counts
        if all(counts[pair] >= counts[pair[0], a] for a in range(4))
    }
    for spill_idx, spill in enumerate(spills):
        for row_idx, links in enumerate(spill):
            expected = [
                sum(links[pair] for pair in best_pairs & links.keys()),
                sum(links[x] * counts[x] for x in links),
            ]
            assert actual[spill_idx, :, row_idx].tolist() == expected


def test_merges_pair_counts_spanning_multiple_reads():
    pairs = Ragged(np.arange(5000), np.array([0, 5000]))
    (run,) = build_sorted_runs(pairs, np.arange(1, 5001), 0)
    n_best, count_sum = (
        GlobalPairCounts(merge_pair_counts([run.tally] * 3))
        .contributions(run.tally, run.postings)
        .ravel()
    )
    assert (n_best, count_sum) == (5000, sum(3 * n * n for n in range(1, 5001)))


@pytest.mark.parametrize(
    "sizes", [{}, {"spill_bytes": 3000, "radix_bits": 2, "fan_in": 3}]
)
def test_scores_edge_case_long_and_duplicate_rows_across_spill_and_merge_sizes(
    spark, sizes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <unk> <0x41>",
        "a ▁ that B reads as a space",
        "  two  spaces ",
        generate_text(0, 40_000),
    ]
    rows = [
        *enumerate(texts + [generate_text(seed, 60) for seed in range(40)]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    docs = with_clashing_columns(make_documents_with_ids(spark, rows)).selectExpr(
        "*", "1 AS n_best", "2 AS pairs", "3 AS `a.b`"
    )
    scored = score_links(
        run_alignment(docs.selectExpr("*", "4 AS spill", "5 AS row")), **sizes
    )
    actual = (
        scored.where("place = 'mine' AND `a.b` + spill + row = 12")
        .select("doc_id", *METRIC_COLUMNS, "groups")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(reference_alignment_rows(rows))
    assert sum(row.n_a == 0 for row in actual) == 3


def test_count_pairs_matches_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        *(generate_text(seed, 60) for seed in range(20)),
    ]
    counts = Counter(link for text in texts for link in reference_alignment(text)[1])
    counts_by_b = defaultdict(list)
    for (_, b), count in counts.items():
        counts_by_b[b].append(count)
    expected = [
        (a, b, count, count / sum(counts_by_b[b]), count == max(counts_by_b[b]))
        for (a, b), count in counts.items()
    ]
    actual = count_pairs(
        run_alignment(make_documents(spark, texts)),
        spill_bytes=3000,
        radix_bits=2,
        fan_in=3,
    )
    assert sorted(map(tuple, actual.collect())) == sorted(expected)
    assert count_pairs(run_alignment(make_documents(spark, [None, ""]))).collect() == []


def test_handles_empty_table_and_documents_without_tokens(spark):
    assert score_links(run_alignment(make_documents(spark, []))).collect() == []
    rows = (
        score_links(run_alignment(make_documents(spark, [None, ""])))
        .select(*METRIC_COLUMNS, "groups")
        .collect()
    )
    assert list(map(tuple, rows)) == [(0, 0, 0, 0, 0, 0, "")] * 2


def test_rejects_fan_in_of_one(spark):
    with pytest.raises(InputError):
        score_links(run_alignment(make_documents(spark, ["a"])), fan_in=1)


def test_align_tokenizers_matches_reference_on_sample_corpus(spark, data_dir):
    rows = reference_alignment_rows(
        read_table_rows(data_dir / "sf0.001", "documents", "doc_id", "text")
    )
    expected = [
        (*fields, groups and sha256(groups.encode()).hexdigest())
        for *fields, groups in rows
    ]
    result = queries.align_tokenizers(spark, str(data_dir / "sf0.001"))
    assert result.dtypes == [
        *((name, "bigint") for name in ["doc_id", *METRIC_COLUMNS]),
        ("groups_sha256", "string"),
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)
