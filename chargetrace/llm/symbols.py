"""Byte-level and word-level symbol sequences for a batch of texts, used by ``repeats`` to find duplicate windows.

Symbol positions are relative to the whole batch, and ``offsets`` gives the start position of each text.
"""

import numpy as np

from chargetrace.llm.ragged import Ragged
from chargetrace.llm.words import Words, hash_rows

Ranges = tuple[np.ndarray, np.ndarray]


class ByteSymbols:
    """Byte-level tokenization: one symbol per byte."""

    def __init__(self, texts: Ragged) -> None:
        self._texts, self.offsets = texts, texts.offsets

    @staticmethod
    def anchor_sizes(window: int) -> list[int]:
        """Return increasing anchor sizes for this window length. The first is long enough to avoid chance matches."""
        return sorted({max(1, min(64, window // 2)), max(1, window - 15), window})

    def hashes(self) -> Ragged:
        """Return a hash of each symbol that is stable across batches."""
        return self._texts

    def numbers(self) -> Ragged:
        """Return a small integer id for each symbol. Within this batch, only equal symbols share an id."""
        return self._texts

    def spelt(self, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, Ranges]:
        """Return a normalized byte buffer and ranges into it whose contents match exactly when the symbols do."""
        return self._texts.values, (start, stop)

    def placed(self, start: np.ndarray, stop: np.ndarray) -> Ranges:
        """Map symbol ranges to byte ranges in the original texts."""
        return start, stop


class WordSymbols(ByteSymbols):
    """Word-level tokenization: one symbol per word. Whitespace is ignored, so rewrapped passages still match."""

    def __init__(self, texts: Ragged) -> None:
        self._words = Words.of(texts)
        self.offsets = self._words.starts.offsets

    @staticmethod
    def anchor_sizes(window: int) -> list[int]:
        return sorted({max(1, min(8, window // 2)), max(1, window - 7), window})

    def hashes(self) -> Ragged:
        return Ragged(hash_rows(self._words.spellings), self.offsets)

    def numbers(self) -> Ragged:
        return Ragged(self._words.numbers.values.astype(np.int32), self.offsets)

    def spelt(self, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, Ranges]:
        word_bytes = self._words.spellings.values
        offsets = self._words.spellings.offsets
        return np.insert(word_bytes, offsets[1:], ord(" ")), (
            offsets[start] + start,
            offsets[stop] + stop,
        )

    def placed(self, start: np.ndarray, stop: np.ndarray) -> Ranges:
        word_starts = self._words.starts.values
        return (
            word_starts[start],
            word_starts[stop - 1] + self._words.spellings.lengths[stop - 1],
        )
