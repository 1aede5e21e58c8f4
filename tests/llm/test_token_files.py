"""Test that token files round-trip losslessly and in order."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargetrace.errors import InputError
from chargetrace.llm.pfor import decode_blocks, encode_blocks
from chargetrace.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    library_ids,
    generate_text,
    make_documents_with_ids,
    tokenizer_path,
    with_clashing_columns,
)


def round_trip(docs, folder, **options):
    write_token_files(docs, str(folder), tokenizer_path(), **options)
    rows = sorted(
        read_token_files(docs.sparkSession, str(folder)).collect(),
        key=lambda row: row.start,
    )
    assert [row.start for row in rows] == np.cumsum(
        [0] + [row.n_tokens for row in rows]
    )[:-1].tolist()
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0),
)
def test_block_encoding_round_trips(count, bits, outlier_bits, percentile, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(
        0, 2 ** np.where(rng.random(count) < 0.08, outlier_bits, bits)
    ).astype(np.uint32)
    for original in (values, ~values):
        assert (
            decode_blocks(encode_blocks(original, percentile))[:count].tolist()
            == original.tolist()
        )


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = (1_000_000 + np.arange(128) % 8).astype(np.uint32)
    values[77] += 1 << 18
    header_bytes = 7
    packed_bytes = 128 * 3 // 8
    exception_bytes = 3
    assert encode_blocks(values, 90).lengths.tolist() == [
        header_bytes + packed_bytes + exception_bytes
    ]
    assert encode_blocks(values, 100).lengths.tolist() == [header_bytes + 128 * 19 // 8]


def test_documents_are_ordered_by_id_across_files(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 300_000),
        *(generate_text(seed, seed) for seed in range(150)),
    ]
    rows = [(50 - 3 * i, text) for i, text in enumerate(texts)]
    actual = round_trip(
        make_documents_with_ids(spark, rows), tmp_path / "two words", file_tokens=1000
    )
    assert actual == [(doc_id, library_ids(text)) for doc_id, text in reversed(rows)]
    assert len(list(tmp_path.glob("two words/*.tokens"))) > 16


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark, tmp_path):
    rows = [(None, "first"), (0, None), (1, "a"), (1, "a"), (1, "b")]
    actual = round_trip(
        with_clashing_columns(make_documents_with_ids(spark, reversed(rows))), tmp_path
    )
    assert actual == [(doc_id, library_ids(text)) for doc_id, text in rows]


def test_rows_with_same_id_are_split_across_tasks_and_ordered_by_text(spark, tmp_path):
    texts = [generate_text(seed, 60) for seed in range(100)]
    actual = round_trip(
        make_documents_with_ids(spark, [(None, text) for text in texts]), tmp_path
    )
    assert actual == [(None, library_ids(text)) for text in sorted(texts)]
    assert len(list(tmp_path.glob("*.tokens"))) > 4


def test_empty_input_round_trips(spark, tmp_path):
    assert round_trip(make_documents(spark, []), tmp_path) == []


def test_supports_random_access_and_ignores_files_not_in_manifest(spark, tmp_path):
    docs = make_documents(spark, [generate_text(1, 500)])
    ((_, ids),) = round_trip(docs, tmp_path)
    content = next(tmp_path.glob("*.tokens")).read_bytes()
    for start, stop in [(0, 0), (127, 129), (256, 384), (300, len(ids))]:
        assert TokenFile.parse(content).tokens(start, stop).tolist() == ids[start:stop]

    # Simulate a partially written file left by a failed task.
    (tmp_path / "000000-00000-lost.tokens").write_bytes(content[:-5])
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(InputError, match="cut off"):
        TokenFile.parse(content[:-5])
    with pytest.raises(InputError, match="already holds"):
        write_token_files(docs, str(tmp_path), tokenizer_path())
