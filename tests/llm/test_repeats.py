"""Test suffix arrays against a naive sort, and substring deduplication against brute-force window counts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargetrace.llm.anchors import split_into_segments
from chargetrace.llm.ragged import Ragged
from chargetrace.llm.repeats import annotate_repeats, strip_repeats
from chargetrace.llm.suffix_array import build_suffix_arrays
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
    with_clashing_columns,
)

BYTE_TEXTS = st.lists(
    st.lists(st.sampled_from(b"\0aab\xff"), max_size=70).map(bytes) | st.binary(),
    max_size=5,
)


def reference_remove_repeats(texts, window_size):
    """Yield the removed spans and the remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                removed_mask[i : i + window_size] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield list(map(tuple, spans.tolist())), np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def reference_repeated_passages(texts, window_size):
    """Yield the word-aligned byte spans covered by repeated word n-grams in each text."""
    doc_matches = [list(re.finditer(rb"\S+", (text or "").encode())) for text in texts]
    doc_words = [[match[0] for match in matches] for matches in doc_matches]
    doc_ngrams = [
        [
            b" ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for matches, ngrams in zip(doc_matches, doc_ngrams):
        spans = []
        for i in (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1):
            start = (
                spans.pop()[0]
                if spans and spans[-1][1] > matches[i].start()
                else matches[i].start()
            )
            spans.append((start, matches[i + window_size - 1].end()))
        yield spans


def assert_passages_match_reference(spark, texts, window_size, **options):
    annotated_df = annotate_repeats(
        make_documents(spark, texts),
        min_words=window_size,
        cut_passages=False,
        **options,
    )
    rows = sorted(annotated_df.collect(), key=lambda row: row.doc_id)
    assert [list(map(tuple, row.passages)) for row in rows] == list(
        reference_repeated_passages(texts, window_size)
    )
    assert [(list(map(tuple, row.removed)), row.kept) for row in rows] == list(
        reference_remove_repeats(texts, 400)
    )
    return rows


def assert_repeats_match_reference(spark, texts, window_size, **options):
    rows = annotate_repeats(
        make_documents(spark, texts), window_size, **options
    ).collect()
    actual = [
        (list(map(tuple, row.removed)), row.kept)
        for row in sorted(rows, key=lambda row: row.doc_id)
    ]
    assert actual == list(reference_remove_repeats(texts, window_size))


@settings(deadline=None, max_examples=300)
@given(BYTE_TEXTS)
def test_suffix_arrays_sort_byte_suffixes(texts):
    data = Ragged.of_bytes(pa.array(texts, pa.binary()))
    suffixes = [
        (row, text[i:], data.offsets[row] + i)
        for row, text in enumerate(texts)
        for i in range(len(text))
    ]
    assert build_suffix_arrays(data).tolist() == [
        position for *_, position in sorted(suffixes)
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 511, 512, 2_000_000]), max_size=40), max_size=4
    )
)
def test_suffix_arrays_sort_word_id_suffixes(texts):
    data = Ragged.of_lists(pa.array(texts, pa.list_(pa.int32())))
    suffixes = [
        (row, text[i:], data.offsets[row] + i)
        for row, text in enumerate(texts)
        for i in range(len(text))
    ]
    assert build_suffix_arrays(data).tolist() == [
        position for *_, position in sorted(suffixes)
    ]


@settings(deadline=None, max_examples=300)
@given(BYTE_TEXTS, st.integers(1, 10), st.integers(0, 5))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_bytes, extra_bytes
):
    data = Ragged.of_bytes(pa.array(texts, pa.binary()))
    window_size = anchor_bytes + extra_bytes
    anchors, covered = {}, []
    for row, start, length, anchor, periodic in zip(
        *split_into_segments(data, window_size, anchor_bytes)
    ):
        positions = range(
            start - data.offsets[row],
            start - data.offsets[row] + length - window_size + 1,
        )
        windows = [texts[row][i : i + window_size] for i in positions]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert periodic or len(set(windows)) == len(windows)
        covered += [(row, i) for i in positions]
    assert covered == [
        (row, i)
        for row, text in enumerate(texts)
        for i in range(len(text) - window_size + 1)
    ]


def test_removes_exact_byte_spans_of_duplicates_quotations_and_periodic_text(spark):
    quote = generate_text(1, 150)
    below_threshold = generate_text(2, 99)[:399]
    at_threshold = generate_text(3, 99)[:400]
    document = generate_text(4, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        document,
        document,
        document[:900] + "é" + document[900:],
        "b" * 400,
        "c" * 401,
        "xyz" * 3000,
    ]
    texts += [
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"<{at_threshold}>",
        f"[{at_threshold}]",
    ]
    texts += [
        generate_text(5, 99)[:250],
        generate_text(5, 99)[250:],
        generate_text(5, 99),
        generate_text(6, 90) * 2,
        generate_text(7, 60_000) + quote,
    ]
    texts += [
        f"{generate_text(seed, seed)} {quote} {generate_text(-seed - 999, 70)}"
        for seed in range(10, 130)
    ]
    assert_repeats_match_reference(spark, texts, 400)


@pytest.mark.parametrize("window, shard_size", [(1, 1000), (12, 1 << 20), (40, 60)])
def test_result_is_independent_of_shard_size(spark, window, shard_size):
    rng = random.Random(window)
    phrases = ["a", "b", "ab" * 9, "é", generate_text(1, 5), generate_text(2, 9)]
    texts = ["".join(rng.choices(phrases, k=rng.randint(0, 25))) for _ in range(60)] + [
        "QRS"
    ]
    assert_repeats_match_reference(spark, texts, window, shard_size=shard_size)


def test_detects_passages_by_word_count_regardless_of_byte_length(spark):
    at_threshold = generate_text(1, 51)
    below_threshold = generate_text(2, 50)
    quote = generate_text(3, 60)
    long_passage = " ".join(["x" * 30_000, *"ab" * 25])
    texts = [
        f"a {at_threshold} b",
        "c\t" + at_threshold.replace(" ", " \n"),
        f"d {below_threshold} e",
        f"f {below_threshold} g",
        at_threshold + "h",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 51,
        "lo " * 52,
        "li lu " * 900,
        f"1 {long_passage}",
        f"{long_passage} 2",
        f"{generate_text(4, 55)} " * 2,
    ]
    texts += [
        f"{generate_text(seed, seed)} {quote} {generate_text(-seed - 999, 70)}"
        for seed in range(10, 60)
    ]
    rows = assert_passages_match_reference(spark, texts, 51, shard_size=1000)
    assert len(at_threshold) < 300 and [len(row.passages) for row in rows[:5]] == [
        1,
        1,
        0,
        0,
        0,
    ]


def test_detects_overlapping_passages_with_small_vocabulary(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["a ", "b\n", "ab  ", "é"], k=rng.randint(0, 60)))
        for _ in range(60)
    ]
    assert_passages_match_reference(spark, texts, 6)


def test_handles_null_ids_duplicate_rows_column_collisions_and_utf8_boundaries(spark):
    shared_passage = generate_text(1, 100)
    duplicate_text = generate_text(2, 100)
    # The characters before the shared passage end in the same byte, and those after it begin with the same byte.
    rows = [
        (None, f"1é{shared_passage}é2"),
        (None, f"3©{shared_passage}è4"),
        (5, duplicate_text),
        (5, duplicate_text),
        (5, "other"),
        (6, None),
    ]
    docs = with_clashing_columns(make_documents_with_ids(spark, rows))
    stripped_df = strip_repeats(docs)
    assert stripped_df.columns == docs.columns
    expected = [(None, "12"), (None, "34"), (5, ""), (5, ""), (5, "other"), (6, None)]
    assert Counter(
        (row.doc_id, row.text) for row in stripped_df.where("kept = 'mine'").collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        annotate_repeats(with_clashing_columns(make_documents(spark, []))).collect()
        == []
    )
