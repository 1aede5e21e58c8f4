"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chargetrace.errors import InputError
from chargetrace.llm.ragged import Ragged, lengths_to_offsets
from chargetrace.llm.words import hash_rows, is_space, factorize
from chargetrace.llm.workers import get_or_build_cached

ID_TYPE = "<u4"
# Larger than other slice sizes because each distinct word is looked up only once per slice.
TOKENIZER_SLICE_BYTES = 2 << 20
_CACHE_WORDS = 1_500_000
_BYTES_PER_CACHED_WORD = 12
_SLOT_BITS = 23
_WORDS_PER_CALL = 500


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def get_document_encoder(definition: str) -> "DocumentEncoder":
    """Return the encoder for a JSON tokenizer definition, cached in this process across tasks."""
    return get_or_build_cached(load_encoder, definition)


def load_encoder(definition: str) -> "DocumentEncoder":
    """Create an encoder from a JSON tokenizer definition."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return DocumentEncoder(Tokenizer.from_str(definition))


class DocumentEncoder:
    """Encodes whole documents, treating any special token strings in them as ordinary text.

    A plain byte-level tokenizer never merges across word boundaries, so each distinct word is encoded once and
    cached. Any other tokenizer receives the full texts unchanged.
    """

    def __init__(self, tokenizer: Tokenizer, cache_words: int = _CACHE_WORDS) -> None:
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splitter = tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        all_added_are_special = all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._by_word = (
            is_plain_byte_level
            and all_added_are_special
            and tokenizer.normalizer is None
        )
        self._tokenizer = tokenizer
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )
        self._cache_words = cache_words
        self._known = _WordCache(0, 0)

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return each text's token ids followed by ``end_id``. Null text is treated as empty."""
        ids = self.ids(texts)
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    def ids(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids without adding special tokens."""
        return (
            self._encode_by_word(Ragged.of_bytes(texts))
            if self._by_word
            else self._encode_whole(texts)
        )

    def token_bytes(self) -> list[bytes]:
        """Return the raw bytes for each token id in a byte-level vocabulary."""
        # The vocabulary maps visible bytes to their own code points, and the rest to consecutive ones from U+0100.
        alphabet = {ord(character) for character in ByteLevel.alphabet()}
        byte_decoder = dict(
            enumerate((byte for byte in range(256) if byte not in alphabet), 0x100)
        )
        tokens = (
            self._tokenizer.id_to_token(id_) or ""
            for id_ in range(self._tokenizer.get_vocab_size())
        )
        return [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        ids = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return Ragged.of_lists(pa.array(ids, pa.list_(pa.uint32())))

    def _encode_by_word(self, texts: Ragged) -> Ragged:
        boundaries = _find_pretoken_boundaries(texts)
        word_ids, unique_words = factorize(Ragged(texts.values, boundaries).to_binary())
        ids = self._look_up(Ragged.of_bytes(unique_words)).take(word_ids)
        return Ragged(ids.values, ids.offsets[boundaries.searchsorted(texts.offsets)])

    def _look_up(self, words: Ragged) -> Ragged:
        if not self._known.has_room(words):
            max_bytes = max(
                _BYTES_PER_CACHED_WORD * self._cache_words, len(words.values)
            )
            self._known = _WordCache(max_bytes, max(self._cache_words, len(words)))
        slots = (hash_rows(words) >> 64 - _SLOT_BITS).view(np.int64)
        entries = self._known.find(slots, words)
        cache_misses = np.flatnonzero(entries < 0)
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            rows = cache_misses[start : start + _WORDS_PER_CALL]
            new_words = words.take(rows)
            entries[rows] = self._known.add(
                slots[rows], new_words, self._encode_words(new_words)
            )
        return self._known.ids.take(entries)

    def _encode_words(self, words: Ragged) -> Ragged:
        word_strings = words.to_binary().cast(pa.string()).to_pylist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [word_strings], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        return Ragged(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(words.offsets)
        )


class _WordCache:
    """A fixed-capacity cache from words to token ids. On a hash collision, the slot points to the latest word added."""

    def __init__(self, max_bytes: int, max_words: int) -> None:
        # Unused slots point to entry 0, the empty word. A word never has more tokens than bytes.
        self._count = 1
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = Ragged(
            np.empty(max_bytes, np.uint8), np.zeros(max_words + 2, np.int64)
        )
        self.ids = Ragged(
            np.empty(max_bytes, ID_TYPE), np.zeros(max_words + 2, np.int64)
        )

    def has_room(self, words: Ragged) -> bool:
        offset = self._words.offsets[self._count]
        return self._count + len(words) <= len(self._words) and offset + len(
            words.values
        ) <= len(self._words.values)

    def find(self, slots: np.ndarray, words: Ragged) -> np.ndarray:
        """Return each word's entry index, or -1 on a cache miss."""
        entries = self._slots[slots]
        is_hit = pc.equal(self._words.take(entries).to_binary(), words.to_binary())
        return np.where(is_hit.to_numpy(zero_copy_only=False), entries, -1)

    def add(self, slots: np.ndarray, words: Ragged, ids: Ragged) -> np.ndarray:
        """Cache words with their token ids and return their entry indices."""
        self._slots[slots] = entries = self._count + np.arange(len(words))
        for buffer, new_rows in ((self._words, words), (self.ids, ids)):
            offset = buffer.offsets[self._count]
            buffer.values[offset : offset + len(new_rows.values)] = new_rows.values
            buffer.offsets[entries + 1] = offset + new_rows.offsets[1:]
        self._count += len(words)
        return entries


def _find_pretoken_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets of guaranteed pre-token boundaries, including each text's start and end.

    Boundaries fall between an ASCII letter and a following ASCII non-letter, and at the start of a whitespace run.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), texts.values])
    curr = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    is_letter = (padded | 0x20) - np.uint8(ord("a")) < 26
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    may_follow_space = (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 - np.uint8(0xE1) < 3)
    is_boundary = np.append(
        is_space(curr) & ~may_follow_space
        | is_letter[2:-1] & ~is_letter[3:] & (curr < 0x80),
        True,
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
