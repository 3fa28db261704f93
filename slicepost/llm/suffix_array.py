"""Non-recursive suffix array construction by Lyndon grouping.

Implements Baier, "Linear-time Suffix Sorting" (2016). The first phase processes suffix groups in
descending order until all suffixes in a group share the same longest Lyndon prefix. The second
induces the order within each group by following previous-smaller pointers. Both phases are
sequential within a text, so they are vectorised across many short texts, with each array
operation processing one group per text.
"""

import numpy as np

from slicepost.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    runs,
)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of each text ``data[offsets[i]:offsets[i + 1]]`` in suffix order."""
    # Prepend a sentinel to each text that sorts before all of its suffixes.
    padded_offsets = offsets + np.arange(len(offsets))
    sentinels = padded_offsets[:-1]
    stops = padded_offsets[1:]
    text_ids = counts_to_segment_ids(stops - sentinels)
    symbols = np.insert(data.astype(np.int16) + 1, offsets[:-1], 0)
    groups = _SuffixGroups(text_ids << 9 | symbols)
    prev_smaller, next_smaller = _group_by_lyndon_prefix(groups, sentinels, stops)
    order = np.delete(
        _induce_suffix_order(
            groups.group_of, prev_smaller, next_smaller, sentinels, stops
        ),
        sentinels,
    )
    return order - text_ids[order] - 1


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's id is the first rank it will occupy.

    Member lists are stored in an append-only pool. Stale entries are filtered out on read.
    """

    def __init__(self, keys: np.ndarray):
        count = len(keys)
        self.group_of, self._size, self._listed, self._listed_at = np.zeros(
            (4, count), np.int64
        )
        self._ending_at = np.zeros(count + 1, np.int64)
        self._pool = np.zeros(2 * count, np.int64)
        self._used = 0
        members = np.sort(keys * count + np.arange(count)) % max(count, 1)
        self._add(*runs(keys[members]), members)

    def below(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups that end just before ``ranks`` and their members in text order."""
        groups = self._ending_at[ranks]
        counts = self._listed[groups]
        entries = self._pool[concat_ranges(self._listed_at[groups], counts)]
        return groups, entries[self.group_of[entries] == np.repeat(groups, counts)]

    def promote(self, members: np.ndarray, priorities: np.ndarray) -> None:
        """Move ``members`` to new groups just above their current one, by ascending priority."""
        keys = self.group_of[members] << 32 | priorities
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        run_starts, n_moved = runs(keys >> 32)
        groups = keys[run_starts] >> 32
        n_remaining = self._size[groups] - n_moved
        self._size[groups] = n_remaining
        group_ends = groups + n_remaining
        non_empty = n_remaining > 0
        self._ending_at[group_ends[non_empty]] = groups[non_empty]
        run_starts, sizes = runs(keys)
        self._add(concat_ranges(group_ends, n_moved)[run_starts], sizes, members[order])

    def _add(self, groups: np.ndarray, sizes: np.ndarray, members: np.ndarray) -> None:
        self.group_of[members] = np.repeat(groups, sizes)
        self._size[groups] = self._listed[groups] = sizes
        self._ending_at[groups + sizes] = groups
        self._listed_at[groups] = self._used + counts_to_offsets(sizes)[:-1]
        self._pool[self._used : self._used + len(members)] = members
        self._used += len(members)


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, sentinels: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine ``groups`` in place and return each suffix's previous and next smaller suffix.

    The members of a group share a prefix, initially one byte. When the group is processed, that
    prefix is final and is appended to the prefix of each member's previous smaller suffix.
    """
    count = len(groups.group_of)
    prefix_stop = np.arange(1, count + 1)
    prefix_ending_at = np.arange(-1, count)
    prev_smaller = np.zeros(count, np.int64)
    ranks, min_ranks = stops, sentinels + 1
    while (active := ranks > min_ranks).any():
        (ranks, members), min_ranks = groups.below(ranks[active]), min_ranks[active]
        # Members with adjacent prefixes share the same previous smaller suffix.
        ends = prefix_stop[members]
        run_starts = np.flatnonzero(np.append(True, members[1:] != ends[:-1]))
        run_lengths = np.append(run_starts[1:], len(members)) - run_starts
        parents = prefix_ending_at[members[run_starts]]
        new_stops = ends[run_starts + run_lengths - 1]
        prev_smaller[members] = np.repeat(parents, run_lengths)
        prefix_stop[parents], prefix_ending_at[new_stops] = new_stops, parents
        groups.promote(parents, run_lengths)
    prefix_stop[sentinels] = -1
    return prev_smaller, prefix_stop


def _induce_suffix_order(
    group_of: np.ndarray,
    prev_smaller: np.ndarray,
    next_smaller: np.ndarray,
    sentinels: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Induce the order within each group by scanning upwards from the empty suffix.

    At each position, every suffix whose Lyndon prefix ends there is appended to its group.
    """
    order = np.zeros(len(group_of), np.int64)
    next_free_rank = np.arange(len(group_of))
    order[sentinels] = stops
    ranks = sentinels
    while len(ranks):
        positions = order[ranks]
        suffixes = positions - 1
        while len(
            suffixes := suffixes[is_ready := next_smaller[suffixes] == positions]
        ):
            groups = group_of[suffixes]
            slots = next_free_rank[groups]
            order[slots], next_free_rank[groups] = suffixes, slots + 1
            suffixes = prev_smaller[suffixes]
            positions = positions[is_ready]
        active = ranks + 1 < stops
        ranks, stops = ranks[active] + 1, stops[active]
    return order
