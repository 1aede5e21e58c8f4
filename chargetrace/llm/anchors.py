"""Split texts into segments so that identical windows, at any position, fall into segments with the same anchor.

A window's anchor is the minimum hash of its n-grams (its minimizer; Roberts et al., 2004), so it depends only on the
window's contents. A segment is a run of consecutive windows with the same anchor.
"""

from typing import NamedTuple

import numpy as np

from chargetrace.llm.ragged import Ragged, concat_ranges

# Only periodic text has long runs of one anchor. Split runs at this multiple of the windows a single anchor can cover.
_MAX_RUN_LENGTH = 6
_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays with one entry per segment. ``start`` is a symbol offset into the concatenated texts."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    # Whether the anchor occurs more than once in the segment. If not, the segment has no duplicate windows.
    periodic: np.ndarray


def split_into_segments(texts: Ragged, window_size: int, anchor_size: int) -> Segments:
    """Split texts into segments. Each window of ``window_size`` symbols within a text belongs to exactly one."""
    n_windows = max(0, len(texts.values) - window_size + 1)
    anchors = np.empty(n_windows, np.int64)
    starts_with_anchor = np.empty(n_windows, bool)
    for offset in range(0, n_windows, _CHUNK_SIZE):
        hashes = _rolling_hashes(
            texts.values[offset : offset + _CHUNK_SIZE + window_size - 1], anchor_size
        )
        anchors[offset : offset + _CHUNK_SIZE] = minimizers = _sliding_min(
            hashes, window_size - anchor_size + 1
        )
        starts_with_anchor[offset : offset + _CHUNK_SIZE] = (
            hashes[: len(minimizers)] == minimizers
        )

    max_windows = _MAX_RUN_LENGTH * (window_size - anchor_size + 1)
    start_limits = np.maximum(texts.offsets[1:] - window_size + 1, texts.offsets[:-1])
    bounds = np.unique(
        np.concatenate(
            [
                np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
                texts.offsets,
                start_limits,
            ]
        )
    )
    row = texts.offsets.searchsorted(bounds[:-1], "right") - 1
    n_segments = np.where(
        bounds[:-1] < start_limits[row], -(-np.diff(bounds) // max_windows), 0
    )
    start = bounds[:-1].repeat(n_segments) + max_windows * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    last_window = np.minimum(start + max_windows, bounds[1:].repeat(n_segments)) - 1
    # If a run continues after its anchor slides out of the window, the anchor must occur again.
    anchor_positions = np.flatnonzero(starts_with_anchor)
    periodic = anchor_positions.searchsorted(start) < anchor_positions.searchsorted(
        last_window
    )
    return Segments(
        row.repeat(n_segments),
        start,
        last_window - start + window_size,
        anchors[start],
        periodic,
    )


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of every window of ``size`` symbols by combining the hashes of its two halves."""
    width = 8 // data.itemsize if size >= 8 else 1
    hashes = np.ndarray(
        len(data) - width + 1, f"<u{width * data.itemsize}", data, strides=data.strides
    )
    hashes = hashes.astype(np.uint64)
    hashes *= _HASH_MULTIPLIER
    while width < size:
        step = min(width, size - width)
        mixed = hashes[:-step] >> 29
        mixed ^= hashes[:-step]
        mixed += hashes[step:]
        mixed *= _HASH_MULTIPLIER
        hashes, width = mixed, width + step
    return hashes.view(np.int64)


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
