"""Byte-level alignment of two tokenizations of the same text, for cross-tokenizer distillation.

Tokenizer A is a byte-level tokenizer from the ``tokenizers`` library, and B is a SentencePiece model. B prepends a
space to every text, so one is added for A too. Token boundaries shared by both split a text into *groups*, and each
pair of tokens with overlapping byte ranges is a *link*. ``link_counts`` measures how frequent each document's links are
in the corpus.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from chargetrace.errors import InputError
from chargetrace.llm.batches import Columns, text_or_empty, with_derived_columns
from chargetrace.llm.pair_runs import ID_BITS
from chargetrace.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from chargetrace.llm.tokenizer import load_encoder
from chargetrace.llm.workers import get_or_build_cached

_ALIGNMENT_SCHEMA = "groups string, n_a long, n_b long, n_groups long, n_links long, pairs array<long>, pair_links array<int>"
# Separator after an id in ``groups``: within a side, after side A, after side B, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")
_AFTER_A, _AFTER_B, _AT_END = 1, 2, 3
_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


def align_documents(
    docs: DataFrame, tokenizer_path: str, sentencepiece_path: str
) -> DataFrame:
    """Add token alignment columns without a shuffle. Each ``text`` is aligned whole, regardless of length.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are counts.
    ``pairs`` holds the sorted distinct linked id pairs, packed as ``b << ID_BITS | a``, and ``pair_links`` holds the
    link count of each pair.

    Special token strings are treated as plain text. A text has no tokens if it is null or empty, or if either
    tokenization does not round-trip to its bytes. Rows with a null or duplicate id are aligned normally, and empty
    input gives empty output. Other columns are preserved unless an output column of the same name replaces them.
    """
    files = (
        Path(tokenizer_path).read_text(encoding="utf-8"),
        Path(sentencepiece_path).read_bytes(),
    )
    files_bc = docs.sparkSession.sparkContext.broadcast(files)
    return with_derived_columns(
        docs,
        lambda texts: get_or_build_cached(Aligner, files_bc.value).align(texts),
        _ALIGNMENT_SCHEMA,
        text_or_empty(),
    )


class Aligner:
    """Aligns the output of two tokenizers, loaded from A's JSON definition and B's serialised model."""

    def __init__(self, files: tuple[str, bytes]) -> None:
        self._a = load_encoder(files[0])
        self._b = SentencePieceProcessor(model_proto=files[1])
        self._a_bytes = pa.array(self._a.token_bytes(), pa.large_binary())
        self._b_bytes = pa.array(
            map(self._piece_bytes, range(self._b.vocab_size())), pa.large_binary()
        )
        vocab_size = max(len(self._a_bytes), len(self._b_bytes))
        if vocab_size > 1 << ID_BITS:
            raise InputError(f"A vocabulary may have at most {1 << ID_BITS} ids")
        self._written = pa.array(
            (f"{id_}{sep}" for id_ in range(vocab_size) for sep in _SEPARATORS),
            pa.large_string(),
        )

    def align(self, texts: pa.Array) -> Columns:
        """Compute the ``align_documents`` output columns for non-null texts."""
        a, b = self._tokens(texts)
        a_ends = _token_end_offsets(self._a_bytes, a)
        b_ends = _token_end_offsets(self._b_bytes, b)
        # Each offset where a token ends, on either side, is the end of exactly one link.
        end_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        end_flags[a_ends] = 1
        end_flags[b_ends] += 2
        end_flags = end_flags[end_flags > 0]
        a_indices = lengths_to_offsets(end_flags & 1)
        b_indices = lengths_to_offsets(end_flags >> 1)
        packed_pairs = (
            b.values[b_indices[:-1]].astype(np.int64) << ID_BITS
            | a.values[a_indices[:-1]]
        )
        links = Ragged(packed_pairs, a_indices.searchsorted(a.offsets))

        group_offsets = np.append(0, np.flatnonzero(end_flags == 3) + 1)
        groups = self._write_groups(
            a, b, a_indices[group_offsets], b_indices[group_offsets]
        )
        n_groups = np.diff(group_offsets.searchsorted(links.offsets))
        return [
            groups,
            a.lengths,
            b.lengths,
            n_groups,
            links.lengths,
            *_count_pairs(links),
        ]

    def _tokens(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        a = self._a.ids(prefixed)
        b = Ragged.of_lists(
            pa.array(
                self._b.encode(texts.to_pylist(), num_threads=1), pa.list_(pa.uint32())
            )
        )
        valid = pc.binary_length(texts).to_numpy() > 0
        for vocab, ids in ((self._a_bytes, a), (self._b_bytes, b)):
            valid &= pc.equal(
                _concat_tokens(vocab, ids), prefixed.cast(pa.binary())
            ).to_numpy(zero_copy_only=False)
        return (
            (a, b)
            if valid.all()
            else (a.where(valid.repeat(a.lengths)), b.where(valid.repeat(b.lengths)))
        )

    def _write_groups(
        self, a: Ragged, b: Ragged, a_bounds: np.ndarray, b_bounds: np.ndarray
    ) -> pa.Array:
        """Build the ``groups`` strings from each side's group boundaries, given as token indices."""
        side_lengths = np.stack([np.diff(a_bounds), np.diff(b_bounds)], axis=1).ravel()
        is_side_a = (np.arange(len(side_lengths)) % 2 == 0).repeat(side_lengths)
        entries = np.empty(len(is_side_a), np.int32)
        entries[is_side_a], entries[~is_side_a] = a.values, b.values
        entries *= len(_SEPARATORS)
        entries[a_bounds[1:] + b_bounds[:-1] - 1] += _AFTER_A
        entries[a_bounds[1:] + b_bounds[1:] - 1] += _AFTER_B
        offsets = a.offsets + b.offsets
        entries[offsets[1:][a.lengths > 0] - 1] += _AT_END - _AFTER_B
        return _concat_tokens(self._written, Ragged(entries, offsets))

    def _piece_bytes(self, id_: int) -> bytes:
        piece = self._b.id_to_piece(id_)
        return (
            bytes.fromhex(piece[3:-1])
            if self._b.is_byte(id_)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )


def _concat_tokens(vocab: pa.Array, ids: Ragged) -> pa.Array:
    """Look up each row's ids in ``vocab`` and concatenate their bytes."""
    token_bytes = Ragged.of_bytes(vocab.take(ids.values))
    return Ragged(token_bytes.values, token_bytes.offsets[ids.offsets]).to_binary()


def _token_end_offsets(vocab: pa.Array, ids: Ragged) -> np.ndarray:
    return pc.binary_length(vocab).to_numpy().take(ids.values).cumsum()


def _count_pairs(links: Ragged) -> tuple[pa.Array, pa.Array]:
    """Return each row's distinct pairs in ascending order, and their counts."""
    keys = np.sort(links.row_numbers() << 2 * ID_BITS | links.values)
    runs = run_offsets(keys)
    pairs = keys[runs[:-1]] & (1 << 2 * ID_BITS) - 1
    offsets = runs.searchsorted(links.offsets)
    return Ragged(pairs, offsets).to_lists(), Ragged(np.diff(runs), offsets).to_lists()
