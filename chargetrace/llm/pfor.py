"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski, Héman, Nes and Boncz, 2006).

Values are encoded in independently decodable blocks of 128. All fields are little-endian.

    minimum       4 bytes       reference value subtracted from every value in the block
    width         1 byte        bit width of each packed delta
    count         1 byte        number of exceptions (deltas that exceed the bit width)
    high size     1 byte        bytes used for the high bits of each exception
    low bits      16 * width    the 128 deltas, truncated to the bit width and packed LSB first
    exceptions    count times   position in the block (1 byte), followed by the high bits (high size bytes)
"""

import numpy as np

from chargetrace.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
_BLOCK_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("count", "u1"), ("high_size", "u1")]
)
_WORD_BITS = 32


def encode_blocks(values: np.ndarray, percentile: float) -> Ragged:
    """Encode values as one row of bytes per block. The row offsets serve as the block index.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values. The last block is padded.
    """
    blocks = (
        np.append(values, values[-1:].repeat(-len(values) % BLOCK_SIZE))
        .astype(np.uint32)
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    blocks -= minimum[:, None]
    width = _bit_length(
        sorted_blocks[:, max(0, int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1)]
        - minimum
    )
    high_size = (_bit_length(sorted_blocks[:, -1] - minimum) - width + 7) // 8
    low_mask = ((1 << width) - 1).astype(np.uint32)[:, None]
    block_idx, positions = np.divmod(np.flatnonzero(blocks > low_mask), BLOCK_SIZE)
    n_exceptions = np.bincount(block_idx, minlength=len(blocks))

    starts = lengths_to_offsets(
        _BLOCK_HEADER_DTYPE.itemsize
        + BLOCK_SIZE // 8 * width
        + n_exceptions * (1 + high_size)
    )
    data = np.empty(starts[-1], np.uint8)
    _record_view(data, _BLOCK_HEADER_DTYPE)[starts[:-1]] = np.rec.fromarrays(
        [minimum, width, n_exceptions, high_size], dtype=_BLOCK_HEADER_DTYPE
    )
    exception_offsets = _exception_offsets(starts, width, n_exceptions, high_size)
    high_bits = blocks[block_idx, positions] >> width[block_idx]
    data[exception_offsets] = positions
    for byte_idx in range(high_size.max(initial=0)):
        has_byte = high_size[block_idx] > byte_idx
        data[exception_offsets[has_byte] + 1 + byte_idx] = (
            high_bits[has_byte] >> 8 * byte_idx
        ) & 0xFF
    blocks &= low_mask
    for n_bits in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == n_bits)
        low_bits = _record_view(data, np.dtype(f"V{BLOCK_SIZE // 8 * n_bits}"))
        low_bits[starts[rows] + _BLOCK_HEADER_DTYPE.itemsize] = _pack_bits(
            blocks[rows], n_bits
        ).view(low_bits.dtype)
    return Ragged(data, starts)


def decode_blocks(encoded: Ragged) -> np.ndarray:
    """Decode consecutive blocks into a flat array, including any padding in the last block."""
    data, starts = encoded.values, encoded.offsets
    headers = _record_view(data, _BLOCK_HEADER_DTYPE)[starts[:-1]]
    width, n_exceptions, high_size = (
        headers[name].astype(np.int64) for name in ("width", "count", "high_size")
    )
    blocks = np.zeros((len(encoded), BLOCK_SIZE), np.uint32)
    for n_bits in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == n_bits)
        low_bits = _record_view(data, np.dtype(f"V{BLOCK_SIZE // 8 * n_bits}"))[
            starts[rows] + _BLOCK_HEADER_DTYPE.itemsize
        ]
        blocks[rows] = _unpack_bits(low_bits.view("<u4"), n_bits)
    exception_offsets = _exception_offsets(starts, width, n_exceptions, high_size)
    block_idx = np.arange(len(encoded)).repeat(n_exceptions)
    high_bits = np.zeros(len(exception_offsets), np.uint32)
    for byte_idx in range(high_size.max(initial=0)):
        has_byte = high_size[block_idx] > byte_idx
        high_bits[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte_idx].astype(np.uint32)
            << 8 * byte_idx
        )
    blocks[block_idx, data[exception_offsets]] |= high_bits << width[block_idx].astype(
        np.uint32
    )
    blocks += headers["minimum"][:, None]
    return blocks.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _record_view(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a strided view whose element ``i`` is the record starting at byte ``i``."""
    return np.ndarray(max(0, len(data) - dtype.itemsize + 1), dtype, data, strides=(1,))


def _exception_offsets(
    starts: np.ndarray,
    width: np.ndarray,
    n_exceptions: np.ndarray,
    high_size: np.ndarray,
) -> np.ndarray:
    list_starts = starts[:-1] + _BLOCK_HEADER_DTYPE.itemsize + BLOCK_SIZE // 8 * width
    return list_starts.repeat(n_exceptions) + concat_ranges(
        np.zeros_like(n_exceptions), n_exceptions
    ) * (1 + high_size).repeat(n_exceptions)


def _pack_bits(blocks: np.ndarray, n_bits: int) -> np.ndarray:
    """Bit-pack every 32 values into ``n_bits`` words, vectorizing each of the 32 lanes across all blocks."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, _WORD_BITS).T)
    words = np.zeros((n_bits, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * n_bits, _WORD_BITS)
        words[word] |= values << shift
        if shift + n_bits > _WORD_BITS:
            words[word + 1] |= values >> (_WORD_BITS - shift)
    return words.T.ravel()


def _unpack_bits(packed: np.ndarray, n_bits: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, n_bits).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for lane in range(_WORD_BITS):
        word, shift = divmod(lane * n_bits, _WORD_BITS)
        lanes[lane] = words[word] >> shift
        if shift + n_bits > _WORD_BITS:
            lanes[lane] |= words[word + 1] << (_WORD_BITS - shift)
    lanes &= (1 << n_bits) - 1
    return lanes.T.reshape(-1, BLOCK_SIZE)
