"""Suffix array construction by greedy grouping (GSACA, Baier 2016), without recursion or renaming.

Phase one groups the suffixes by their longest Lyndon prefix. It processes the groups in descending
order and appends each group's prefix to that of its members' previous smaller suffixes. Phase two
sorts each group using the suffixes that follow its members' prefixes.

Both phases are sequential within a text. A task has thousands of short texts, so the work is
vectorized across them: each NumPy call processes the current group of every text.
"""

import numpy as np

from uptake.llm.arrays import changes, concat_ranges, find_runs


def build_suffix_arrays(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a suffix array for each byte string concatenated in `data`, given their `sizes`.

    The result contains offsets into `data`: those of the first string in suffix order, then those
    of the second, and so on.
    """
    text_ids = np.arange(len(sizes)).repeat(sizes + 1)
    ends = (sizes + 1).cumsum() - 1
    is_byte = np.ones(len(text_ids), bool)
    is_byte[ends] = False
    # Give each text a sentinel smaller than any byte, and a symbol range above all earlier texts.
    symbols = text_ids * 257
    symbols[is_byte] += data.astype(np.int64) + 1

    group_ids, next_smaller = compute_lyndon_groups(symbols, ends - sizes, ends)
    suffix_array = _order_groups(group_ids, next_smaller, ends - sizes, ends)
    suffix_array = suffix_array[is_byte[suffix_array]]
    return suffix_array - text_ids[suffix_array]


def compute_lyndon_groups(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group start rank and the position just after its Lyndon prefix."""
    groups = _SuffixGroups(symbols)
    # Unprocessed suffixes form a doubly linked list in text order. Once a suffix is processed,
    # its links point to its previous and next smaller suffixes.
    prev_links = np.roll(np.arange(len(symbols)), 1)
    next_links = np.arange(1, len(symbols) + 1)

    min_ranks, group_ends = starts + 1, ends + 1
    while len(active := (group_ends > min_ranks).nonzero()[0]):
        min_ranks = min_ranks[active]
        group_ends = group_ends[active]
        group_starts = groups.of[groups.order[group_ends - 1]]
        members = groups.order[concat_ranges(group_starts, group_ends - group_starts)]
        members.sort()

        # Members that are adjacent in the linked list share the same previous smaller suffix.
        predecessors = prev_links[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = predecessors[1:] != members[:-1]
        run_starts, run_lengths = find_runs(is_run_start)
        prev_smaller = predecessors[run_starts]
        successors = next_links[members[run_starts + run_lengths - 1]]
        next_links[prev_smaller], prev_links[successors] = successors, prev_smaller

        groups.promote(prev_smaller, run_lengths)
        group_ends = group_starts
    return groups.of, next_links


class _SuffixGroups:
    """An ordered partition of suffixes. Each group is a range of `order`, keyed by its start."""

    def __init__(self, symbols: np.ndarray):
        self.order = symbols.argsort(kind="stable")
        self.rank, self.of, self.end = np.empty((3, len(symbols)), np.int64)
        starts, sizes = find_runs(changes(symbols[self.order]))
        self.rank[self.order] = np.arange(len(symbols))
        self.of[self.order] = starts.repeat(sizes)
        self.end[starts] = starts + sizes

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes to new groups just after their old ones, by ascending repeat count."""
        keys = self.of[suffixes] << 32 | repeat_counts
        sort_order = keys.argsort(kind="stable")
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]

        old_groups = keys >> 32
        run_starts, moved_counts = find_runs(changes(old_groups))
        old_groups = old_groups[run_starts]
        split_points = self.end[old_groups] - moved_counts
        self.end[old_groups] = split_points
        targets = concat_ranges(split_points, moved_counts)

        # Move non-promoted suffixes that occupy target slots into the vacated slots.
        vacated = self.rank[suffixes]
        self.order[vacated] = -1
        displaced = self.order[targets]
        self.order[targets], self.rank[suffixes] = suffixes, targets
        displaced = displaced[displaced >= 0]
        vacated = vacated[self.order[vacated] < 0]
        self.order[vacated], self.rank[displaced] = displaced, vacated

        run_starts, sizes = find_runs(changes(keys))
        new_groups = targets[run_starts]
        self.of[suffixes], self.end[new_groups] = (
            new_groups.repeat(sizes),
            new_groups + sizes,
        )


def _order_groups(
    group_ids: np.ndarray,
    next_smaller: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Sort each group by the rank of its members' next smaller suffixes, in one ascending scan."""
    size = len(group_ids)
    next_smaller[ends] = size
    dependents = next_smaller.argsort(kind="stable")
    counts = np.bincount(next_smaller, minlength=size)
    dependent_offsets = counts.cumsum() - counts

    suffix_array = np.empty(size, np.int64)
    next_free_slot = np.arange(size)
    suffix_array[starts], rank = ends, starts
    while len(active := (rank < ends).nonzero()[0]):
        rank, ends = rank[active], ends[active]
        current = suffix_array[rank]
        suffixes = dependents[
            concat_ranges(dependent_offsets[current], counts[current])
        ]
        groups = group_ids[suffixes]
        slots = next_free_slot[groups]
        suffix_array[slots], next_free_slot[groups] = suffixes, slots + 1
        rank = rank + 1
    return suffix_array
