"""Bit-sliced Hamming distance search: one machine word holds the same bit of 64 fingerprints.

A probe is compared with a block one bit plane at a time. The 64 distances accumulate in bit-sliced counters, one word
per binary digit, and the block is pruned once all of them exceed the radius.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from chargetrace.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)

LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 1 << 14


def find_hamming_pairs(
    probes: Ragged, candidates: Ragged, radius: int, bits: Sequence[int] = range(64)
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of probes and candidates in the same row that differ in at most ``radius`` of the ``bits``."""
    block_counts = -(-candidates.lengths // LANES)
    block_offsets = lengths_to_offsets(block_counts)
    lane_to_candidate = np.full(block_offsets[-1] * LANES, -1)
    lane_to_candidate[concat_ranges(block_offsets[:-1] * LANES, candidates.lengths)] = (
        np.arange(len(candidates.values))
    )
    planes = _pack(_unpack(candidates.values[lane_to_candidate]).T)
    padding_mask = _pack(lane_to_candidate < 0)

    row = probes.row_numbers()
    for part in iter_batch_slices(block_counts[row], _BLOCKS_PER_BATCH):
        counts = block_counts[row[part]]
        probe = np.arange(part.start, part.stop).repeat(counts)
        block = concat_ranges(block_offsets[row[part]], counts)
        active, match_masks = _compare_blocks(
            probes.values[probe], planes, block, padding_mask[block], radius, bits
        )
        hit, lane = _unpack(match_masks).nonzero()
        yield probe[active][hit], lane_to_candidate[block[active][hit] * LANES + lane]


def _compare_blocks(
    probes: np.ndarray,
    planes: np.ndarray,
    block: np.ndarray,
    exceeded: np.ndarray,
    radius: int,
    bits: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of unpruned probe-block pairs and, for each, a bitmask of the lanes within the radius."""
    # Bias the counters so that they overflow when the distance exceeds the radius.
    n_digits = max(1, radius.bit_length())
    bias = 2**n_digits - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES * (bias >> digit & 1))
        for digit in range(n_digits)
    ]
    active = np.arange(len(probes))
    for offset in range(0, len(bits), 2):
        first, *rest = (
            planes[bit].take(block) ^ _broadcast_bit(probes, bit)
            for bit in bits[offset : offset + 2]
        )
        carry, counters[0] = _carry_save_add(
            counters[0], first, rest[0] if rest else np.uint64(0)
        )
        for digit in range(1, n_digits):
            carry, counters[digit] = counters[digit] & carry, counters[digit] ^ carry
        exceeded |= carry
        if (offset + 2) % _PLANES_BETWEEN_CHECKS == 0:
            keep = np.flatnonzero(exceeded != _ALL_LANES)
            active, probes, block, exceeded, *counters = (
                x[keep] for x in (active, probes, block, exceeded, *counters)
            )
    return active, ~exceeded


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in every lane and return the carry and sum bits."""
    partial_sum = a ^ b
    return a & b | partial_sum & c, partial_sum ^ c


def _broadcast_bit(fingerprints: np.ndarray, bit: int) -> np.ndarray:
    """Broadcast one bit of each signed fingerprint to all lanes."""
    return (fingerprints << 63 - bit >> 63).view(np.uint64)


def _unpack(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, LANES)


def _pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(
        np.uint64
    )
