"""Test that per-word encoding produces the same token IDs as full-text encoding with the tokenizers library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chargetrace.errors import InputError
from chargetrace.llm import tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    library_ids,
    generate_text,
    tokenizer_path,
)


def encode(texts):
    encoder = tokenizer.get_document_encoder(
        Path(tokenizer_path()).read_text(encoding="utf-8")
    )
    return encoder.encode(pa.array(texts, pa.string()), 0).to_lists().to_pylist()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text("aZs'tl1.é漢 \n\t\x1c\x85\xa0\u1680\u2003\u2028\u3000—", max_size=20)
        | st.text(),
        max_size=5,
    )
)
def test_encoding_matches_library_for_arbitrary_text(texts):
    assert encode(texts) == list(map(library_ids, texts))


def test_encodes_edge_case_and_very_long_texts():
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    assert encode(texts) == list(map(library_ids, texts))


def test_encoding_is_correct_after_full_cache_resets():
    encoder = tokenizer.DocumentEncoder(
        Tokenizer.from_file(tokenizer_path()), cache_words=50
    )
    for text in (generate_text(seed, 20 * seed) for seed in range(8)):
        assert encoder.encode(pa.array([text]), 0).values.tolist() == library_ids(text)


def test_normalizing_tokenizer_falls_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    encoder = tokenizer.DocumentEncoder(
        Tokenizer.from_file(tokenizer.vocabulary_path(name))
    )
    assert encoder.encode(pa.array(EDGE_CASE_TEXTS), 0).to_lists().to_pylist() == [
        library_ids(x, name) for x in EDGE_CASE_TEXTS
    ]


def test_unset_tokenizer_dir_raises_input_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(InputError, match="TOKENIZER_DIR"):
        tokenizer.vocabulary_path("any.json")
