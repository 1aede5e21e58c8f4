"""Sorted, zstd-compressed runs of per-document link counts between pairs of token ids.

Each pair is encoded as one integer, ``b << ID_BITS | a``, so sorting groups pairs by B id. A run consists of two
frames: the *tally* stores each distinct pair with its link count, and the *postings* store the contributing documents.
Counting reads only tallies, and merging tallies produces another tally.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import zstandard

from chargetrace.llm.ragged import Ragged, run_offsets

ID_BITS = 21
_PAIR_COUNT_DTYPE = np.dtype([("pair", "<i8"), ("links", "<i8")])
_RECORDS_PER_READ = 1024


class SortedRun(NamedTuple):
    """One partition of a spill: the records whose B ids have low bits equal to ``radix``."""

    radix: int
    tally: bytes
    postings: bytes


def build_sorted_runs(
    pairs: Ragged, link_counts: np.ndarray, radix_bits: int
) -> Iterator[SortedRun]:
    """Radix-partition and sort records. ``pairs`` has one row per document; ``link_counts`` is a parallel array."""
    radixes = pairs.values >> ID_BITS & (1 << radix_bits) - 1
    radix_order = radixes.astype(np.uint16).argsort(kind="stable")
    doc_idx = pairs.row_numbers()
    partition_offsets = run_offsets(radixes[radix_order])
    for start, stop in zip(partition_offsets[:-1], partition_offsets[1:]):
        record_idx = radix_order[start:stop]
        record_idx = record_idx[pairs.values[record_idx].argsort(kind="stable")]
        offsets = run_offsets(pairs.values[record_idx])
        tally = np.empty(len(offsets) - 1, _PAIR_COUNT_DTYPE)
        tally["pair"] = pairs.values[record_idx[offsets[:-1]]]
        tally["links"] = np.add.reduceat(
            link_counts[record_idx], offsets[:-1], dtype=np.int64
        )
        postings = np.concatenate(
            [
                np.diff(offsets),
                np.diff(doc_idx[record_idx], prepend=0),
                link_counts[record_idx],
            ]
        )
        yield SortedRun(
            int(radixes[record_idx[0]]),
            zstandard.compress(tally.tobytes()),
            pack(postings, "<i4"),
        )


def merge_pair_counts(tallies: Iterable[bytes]) -> bytes:
    """Sum pair counts with a streaming k-way heap merge, buffering only a few decompressed records per tally."""
    groups = groupby(heapq.merge(*map(_iter_records, tallies)), itemgetter(0))
    totals = ((pair, sum(count for _, count in group)) for pair, group in groups)
    return zstandard.compress(np.fromiter(totals, _PAIR_COUNT_DTYPE).tobytes())


class GlobalPairCounts:
    """Corpus-wide pair counts for one radix partition, used to score each of its runs."""

    def __init__(self, tally: bytes) -> None:
        records = np.frombuffer(zstandard.decompress(tally), _PAIR_COUNT_DTYPE)
        self._pairs = records["pair"].copy()
        self._links = records["links"].copy()
        self._is_best = self._links == self._over_b_id(np.maximum)

    def columns(self) -> list[np.ndarray]:
        """Return each pair's A id, B id, link count, fraction of the B id's total, and whether it is the B id's max."""
        b_ids, a_ids = np.divmod(self._pairs, 1 << ID_BITS)
        return [
            a_ids,
            b_ids,
            self._links,
            self._links / self._over_b_id(np.add),
            self._is_best,
        ]

    def contributions(self, tally: bytes, postings: bytes) -> np.ndarray:
        """Return a run's per-document score contributions as a two-row array.

        Row 0 counts links whose pair is the most frequent for its B id. Row 1 sums the corpus-wide count of each link.
        """
        pair_idx = self._pairs.searchsorted(
            np.frombuffer(zstandard.decompress(tally), _PAIR_COUNT_DTYPE)["pair"]
        )
        decoded = unpack(postings, "<i4").astype(np.int64)
        doc_deltas, link_counts = decoded[len(pair_idx) :].reshape(2, -1)
        pair_idx = pair_idx.repeat(decoded[: len(pair_idx)])
        doc_idx = doc_deltas.cumsum()
        sums = np.zeros((2, doc_idx.max() + 1), np.int64)
        np.add.at(sums[0], doc_idx, link_counts * self._is_best[pair_idx])
        np.add.at(sums[1], doc_idx, link_counts * self._links[pair_idx])
        return sums

    def _over_b_id(self, reducer: np.ufunc) -> np.ndarray:
        group_offsets = run_offsets(self._pairs >> ID_BITS)
        return reducer.reduceat(self._links, group_offsets[:-1]).repeat(
            np.diff(group_offsets)
        )


def pack(values: np.ndarray, dtype: str) -> bytes:
    """Compress integers into a zstd frame, byte-shuffling first so high-order bytes take almost no space."""
    byte_planes = values.astype(dtype).reshape(-1, 1).view(np.uint8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(frame: bytes, dtype: str) -> np.ndarray:
    """Decode a frame written by ``pack`` into a flat integer array."""
    byte_planes = np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.copy().view(dtype).ravel()


def _iter_records(tally: bytes) -> Iterator[tuple[int, int]]:
    with zstandard.ZstdDecompressor().stream_reader(tally) as reader:
        while block := reader.read(_RECORDS_PER_READ * _PAIR_COUNT_DTYPE.itemsize):
            yield from np.frombuffer(block, _PAIR_COUNT_DTYPE).tolist()
