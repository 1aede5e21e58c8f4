"""Split batches of texts into words, defined as maximal runs of bytes other than ASCII whitespace."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from chargetrace.llm.ragged import Ragged, lengths_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return data & 0xC0 != 0x80


def factorize(keys: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode keys, returning zero-based codes in order of first appearance and the distinct keys."""
    encoded = (
        keys if isinstance(keys, pa.Array) else pa.array(keys)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def mix_hash(keys: np.ndarray) -> np.ndarray:
    """Mix 64-bit keys so that the high bits of the result depend on every input bit."""
    mixed = keys.view(np.uint64) * _HASH_MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= _HASH_MULTIPLIER
    return mixed


def hash_rows(rows: Ragged) -> np.ndarray:
    """Return a 64-bit hash of each row of bytes."""
    return mix_hash(rows.sums(mix_hash(rows.room() << 8 | rows.values).view(np.int64)))


@dataclass(frozen=True)
class Words:
    """Texts split into words. ``spellings`` holds each word's bytes; ``starts`` holds their batch offsets, per text."""

    spellings: Ragged
    starts: Ragged

    @classmethod
    def of(cls, texts: Ragged, word_mask: np.ndarray | None = None) -> Self:
        """Split UTF-8 texts on whitespace or, if ``word_mask`` is given, on every byte where it is false."""
        word_mask = ~is_space(texts.values) if word_mask is None else word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:])
        word_bytes = Ragged(
            texts.values[word_mask], lengths_to_offsets(ends + 1 - starts)
        )
        return cls(word_bytes, Ragged(starts, starts.searchsorted(texts.offsets)))

    @property
    def numbers(self) -> Ragged:
        """The word ids of each text, as indices into ``vocabulary``."""
        return Ragged(self._numbered[0], self.starts.offsets)

    @property
    def vocabulary(self) -> Ragged:
        """The distinct words in the batch."""
        return Ragged.of_bytes(self._numbered[1])

    @cached_property
    def _numbered(self) -> tuple[np.ndarray, pa.Array]:
        return factorize(self.spellings.to_binary())
