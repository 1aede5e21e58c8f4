"""Test that chunked byte-pair encoding matches tiktoken on the full text and round-trips through decoding."""

import base64
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from chargetrace.llm.bpe import (
    SPLIT_PATTERN,
    ChunkingConfig,
    decode_documents,
    encode_documents,
    merge_pairs,
)
from chargetrace.llm.queries import RANK_FILE
from chargetrace.llm.tokenizer import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
    with_clashing_columns,
)


@cache
def ranks_of(name):
    lines = Path(vocabulary_path(name)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@cache
def library(name=RANK_FILE):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks_of(name), special_tokens={}
    )


@settings(deadline=None, max_examples=1000)
@given(st.text("a'lrev1. \né", max_size=60), st.integers(1, 12), st.integers(0, 9))
def test_stitched_chunks_match_full_text_pre_tokenization(text, chunk_size, overlap):
    chunking = ChunkingConfig(chunk_size, overlap)
    chunks = chunking.chunks(text)
    lengths = [
        np.array(
            [len(pre_token) for pre_token in regex.findall(SPLIT_PATTERN, chunk)], int
        )
        for chunk in chunks
    ]
    assert list(chunking.stitch(chunks, lengths)) == regex.findall(SPLIT_PATTERN, text)


@settings(deadline=None, max_examples=300)
@given(st.text("aeinst=-0 é漢🙂", max_size=80))
def test_pairs_merge_by_rank(text):
    pre_tokens = regex.findall(SPLIT_PATTERN, text)
    ids = [
        token_id
        for pre_token in pre_tokens
        for token_id in merge_pairs(pre_token.encode(), ranks_of(RANK_FILE))
    ]
    assert ids == library().encode_ordinary(text)


@pytest.mark.parametrize(
    "name, chunking",
    [
        (RANK_FILE, ChunkingConfig()),
        ("byte_bpe_multi_50k.tiktoken", ChunkingConfig(40, 8)),
    ],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, chunking):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40_000),
        "x" * 70_000 + " end",
        " " * 500 + "we'll" * 99,
    ]
    encoded = encode_documents(
        make_documents(spark, texts), vocabulary_path(name), chunking
    )
    assert dict(encoded.collect()) == {
        doc_id: library(name).encode_ordinary(text or "")
        for doc_id, text in enumerate(texts)
    }
    decoded = dict(decode_documents(encoded, vocabulary_path(name)).collect())
    assert decoded == {
        doc_id: (text or "").encode() for doc_id, text in enumerate(texts)
    }


def test_round_trips_with_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, generate_text(1, 50)),
        (None, "short"),
        (1, generate_text(2, 50)),
        (1, generate_text(2, 50)),
        (1, generate_text(3, 50)),
    ]
    encoded = encode_documents(
        with_clashing_columns(make_documents_with_ids(spark, rows)),
        vocabulary_path(RANK_FILE),
        ChunkingConfig(30, 9),
    )
    decoded = decode_documents(
        with_clashing_columns(encoded), vocabulary_path(RANK_FILE)
    ).collect()
    assert Counter((row.doc_id, row.decoded.decode()) for row in decoded) == Counter(
        rows
    )


def test_empty_input_returns_empty_output(spark):
    path = vocabulary_path(RANK_FILE)
    assert (
        decode_documents(
            encode_documents(make_documents(spark, []), path), path
        ).collect()
        == []
    )


def test_decoding_concatenates_raw_bytes_and_rejects_unknown_ids(spark):
    def decode(*id_lists):
        df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
        return [
            row.decoded
            for row in decode_documents(df, vocabulary_path(RANK_FILE)).collect()
        ]

    assert decode([ranks_of(RANK_FILE)[b"\xc3"], None], None) == [b"\xc3", b""]
    with pytest.raises(PythonException):
        decode([99_999])
