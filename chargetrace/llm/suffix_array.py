"""Suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

The Lyndon prefix of a suffix extends to the next smaller suffix. The algorithm is non-recursive and has two phases:

1. Group suffixes by their first symbol and process the groups in descending order. A group's common prefix is complete
   by the time the group is processed. It is appended to the prefix of each member's previous smaller suffix, which
   then moves to a new group directly above its old one.
2. Emit the groups in ascending order. Members share a Lyndon prefix, so they are ordered by the suffix that follows
   it, which belongs to a lower group and has already been ranked.

Each step in either phase touches only one group, which is too little work to amortize a NumPy call. The sort is
therefore vectorized across many texts, with each step processing the next group of every text.
"""

from typing import NamedTuple

import numpy as np

from chargetrace.llm.ragged import Ragged, concat_ranges, run_offsets

# Sort keys pack three positions or counts into one 64-bit integer.
_BITS = 21
_MASK = (1 << _BITS) - 1
MAX_SYMBOLS = _MASK


class _Step(NamedTuple):
    """The suffixes processed in one step: one group per text, sorted by position."""

    members: np.ndarray
    group: np.ndarray
    # Number of consecutive repeats of the Lyndon prefix starting at each member, and the position after the last one.
    repeats: np.ndarray
    rest: np.ndarray


def build_suffix_arrays(texts: Ragged) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in ``texts.values``.

    Values must be bytes or other integers in ``[0, MAX_SYMBOLS)``.
    """
    if len(texts.values) + len(texts) >= MAX_SYMBOLS:
        raise ValueError(f"Sort fewer than {MAX_SYMBOLS} symbols at a time")
    # Surround each text with sentinels that sort before every symbol.
    symbols = np.insert(texts.values.astype(np.int64) + 1, texts.offsets, 0)
    sentinels = texts.offsets + np.arange(len(texts) + 1)
    rank = _rank_suffixes(_group_by_lyndon_prefix(symbols, sentinels), len(symbols))
    order = np.full(len(symbols), -1)
    order[rank[symbols > 0]] = np.arange(len(texts.values))
    return order[order >= 0]


class _SuffixGroups:
    """The current suffix groups. Each covers a range of ranks and uses the lowest as its id.

    Deletion is lazy: a moved suffix is added to its new group's list, and the stale entry is skipped on read.
    """

    def __init__(self, symbols: np.ndarray, sentinels: np.ndarray) -> None:
        n_symbols = len(symbols)
        text_ids = np.arange(len(sentinels)).repeat(
            np.diff(sentinels, append=n_symbols)
        )
        keys = np.sort((text_ids << _BITS | symbols) << _BITS | np.arange(n_symbols))
        self.group_of, self.ending_at, self._size, self._list_start, self._list_size = (
            np.zeros((5, n_symbols), np.int32)
        )
        self._lists = np.empty(2 * n_symbols, np.int32)
        self._used = 0
        offsets = run_offsets(keys >> _BITS)
        self._create(offsets[:-1], offsets, keys & _MASK)

    def members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the current members of ``groups`` and the group id of each member."""
        sizes = self._list_size.take(groups)
        entries = self._lists.take(concat_ranges(self._list_start.take(groups), sizes))
        group_ids = groups.repeat(sizes)
        valid_indices = (self.group_of.take(entries) == group_ids).nonzero()[0]
        return entries.take(valid_indices), group_ids.take(valid_indices)

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes with extended prefixes to new groups at the top of their old ones, by ascending ``repeats``."""
        keys = (
            self.group_of.take(suffixes).astype(np.int64) << _BITS | repeats
        ) << _BITS | suffixes
        keys.sort()
        offsets = run_offsets(keys >> _BITS)
        old_groups = keys.take(offsets[:-1]) >> 2 * _BITS
        splits = run_offsets(old_groups)
        old_groups = old_groups.take(splits[:-1])
        moved_offsets = offsets.take(splits)
        n_remaining = self._size.take(old_groups) - (
            moved_offsets[1:] - moved_offsets[:-1]
        )
        self._size[old_groups] = n_remaining
        self.ending_at[old_groups + np.maximum(n_remaining - 1, 0)] = old_groups
        new_groups = (old_groups + n_remaining - moved_offsets[:-1]).repeat(
            splits[1:] - splits[:-1]
        ) + offsets[:-1]
        self._create(new_groups, offsets, keys & _MASK)

    def _create(
        self, groups: np.ndarray, offsets: np.ndarray, suffixes: np.ndarray
    ) -> None:
        sizes = offsets[1:] - offsets[:-1]
        self.group_of[suffixes] = groups.repeat(sizes)
        self.ending_at[groups + sizes - 1] = groups
        self._size[groups] = self._list_size[groups] = sizes
        self._list_start[groups] = self._used + offsets[:-1]
        self._lists[self._used : self._used + len(suffixes)] = suffixes
        self._used += len(suffixes)


def _group_by_lyndon_prefix(symbols: np.ndarray, sentinels: np.ndarray) -> list[_Step]:
    """Group suffixes (phase 1). Unprocessed ones form a linked list whose back links are previous-smaller pointers."""
    groups = _SuffixGroups(symbols, sentinels)
    steps = []
    prev_links = np.arange(-1, len(symbols) - 1, dtype=np.int32)
    next_links = np.arange(1, len(symbols) + 1, dtype=np.int32)
    min_rank = sentinels[:-1]
    max_rank = sentinels[1:] - 1
    while (is_active := max_rank > min_rank).any():
        min_rank = min_rank[is_active]
        current_groups = groups.ending_at.take(max_rank[is_active])
        max_rank = current_groups - 1
        members, group_ids = groups.members(current_groups)
        # Members that are adjacent in the list share a previous smaller suffix and are unlinked together.
        predecessors = prev_links.take(members)
        chain_offsets = np.concatenate(
            [[True], predecessors[1:] != members[:-1], [True]]
        ).nonzero()[0]
        lengths = chain_offsets[1:] - chain_offsets[:-1]
        previous_smaller = predecessors.take(chain_offsets[:-1])
        successors = next_links.take(members.take(chain_offsets[1:] - 1))
        next_links[previous_smaller], prev_links[successors] = (
            successors,
            previous_smaller,
        )
        repeats = chain_offsets[1:].repeat(lengths) - np.arange(len(members))
        steps.append(_Step(members, group_ids, repeats, successors.repeat(lengths)))
        groups.promote(previous_smaller, lengths)
    return steps


def _rank_suffixes(steps: list[_Step], n_symbols: int) -> np.ndarray:
    """Compute the rank of every suffix (phase 2). Sentinels keep rank 0."""
    rank = np.zeros(n_symbols, np.int32)
    for members, group_ids, repeats, successors in reversed(steps):
        order = (
            (group_ids.astype(np.int64) << _BITS | repeats) << _BITS
            | rank.take(successors)
        ).argsort()
        offsets = run_offsets(group_ids)
        rank[members.take(order)] = (
            group_ids
            + np.arange(len(members))
            - offsets[:-1].repeat(offsets[1:] - offsets[:-1])
        )
    return rank
