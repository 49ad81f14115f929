"""Suffix array construction with GSACA (Baier, "Linear-time suffix sorting", 2016).

Phase 1 groups suffixes by their longest Lyndon prefix. It processes groups in descending order,
finds the previous smaller suffix of each member, and moves those suffixes to the end of their own
groups. Phase 2 scans the array in ascending order and follows the same pointers to induce the order
within each group. The algorithm needs no lexicographic renaming or recursion.

Both phases are sequential within a string, so the work is vectorized across strings: each NumPy
operation advances all of them by one step.
"""

import numpy as np

from stintwise.llm.batches import ranges, run_starts, runs


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a suffix array for each of the byte strings concatenated in ``data``.

    Returns the suffix arrays concatenated in input order, as offsets into ``data``.
    """
    # Prefix each string with a sentinel smaller than any byte. It also terminates the previous one.
    sentinels = lengths.cumsum() - lengths + np.arange(len(lengths))
    string_ids = np.arange(len(lengths), dtype=np.int32).repeat(lengths + 1)
    symbols = np.insert(data.astype(np.uint16) + 1, lengths.cumsum() - lengths, 0)
    group, previous_smaller = _group_by_lyndon_prefix(
        symbols, string_ids, sentinels, lengths
    )
    suffix_array = _emit_in_order(group, previous_smaller, sentinels, lengths)
    suffix_array = np.delete(suffix_array, sentinels)
    return suffix_array - string_ids[suffix_array] - 1


def _group_by_lyndon_prefix(
    symbols: np.ndarray,
    string_ids: np.ndarray,
    sentinels: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group ID (the group's first slot) and previous smaller suffix."""
    size = len(symbols)
    by_symbol = symbols.argsort(kind="stable")
    key = (string_ids.astype(np.int64) << 9 | symbols)[by_symbol]
    starts, counts = runs(run_starts(key))
    order = key[starts].argsort()
    ids = np.empty_like(counts)
    ids[order] = counts[order].cumsum() - counts[order]

    # Members are stored in text order. Moving one leaves a stale entry, which is skipped on read.
    member_buffer = np.empty(2 * size, np.int32)
    group, list_start, list_length, group_end, group_by_end = np.zeros(
        (5, size + 1), np.int32
    )
    write_offset = 0

    def create_groups(
        members: np.ndarray, starts: np.ndarray, counts: np.ndarray, ids: np.ndarray
    ):
        nonlocal write_offset
        member_buffer[write_offset : write_offset + len(members)] = members
        group[members] = ids.repeat(counts)
        list_start[ids], list_length[ids] = write_offset + starts, counts
        group_end[ids], group_by_end[ids + counts] = ids + counts, ids
        write_offset += len(members)

    create_groups(by_symbol, starts, counts, ids)

    # Unprocessed suffixes form a linked list, in which a member's left neighbour is either in the
    # same group or its previous smaller suffix.
    left, right = np.arange(-1, size, dtype=np.int32), np.arange(
        1, size + 1, dtype=np.int32
    )
    previous_smaller = np.zeros(size, np.int32)
    lower_bounds, cursors = sentinels + 1, sentinels + lengths + 1
    while (active := cursors > lower_bounds).any():
        lower_bounds, cursors = lower_bounds[active], group_by_end[cursors[active]]
        counts = list_length[cursors]
        members = member_buffer[ranges(list_start[cursors], counts)]
        members = members[group[members] == cursors.repeat(counts)]

        neighbours = left[members]
        starts, child_counts = runs(
            np.concatenate([[True], neighbours[1:] != members[:-1]])
        )
        parents, successors = (
            neighbours[starts],
            right[members[starts + child_counts - 1]],
        )
        previous_smaller[members] = parents.repeat(child_counts)
        right[parents], left[successors] = successors, parents

        # Children extend their parent's Lyndon prefix, so parents with more children sort higher.
        key = group[parents].astype(np.int64) << 32 | child_counts
        order = key.argsort(kind="stable")
        key = key[order]
        starts, moved_counts = runs(run_starts(key >> 32))
        old_ids = key[starts] >> 32
        ends = group_end[old_ids] - moved_counts
        group_end[old_ids] = ends
        group_by_end[ends[ends > old_ids]] = old_ids[ends > old_ids]
        starts, counts = runs(run_starts(key))
        create_groups(
            parents[order], starts, counts, ranges(ends, moved_counts)[starts]
        )
    return group[:size], previous_smaller


def _emit_in_order(
    group: np.ndarray,
    previous_smaller: np.ndarray,
    sentinels: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Sort each group's members by the suffixes that follow their Lyndon prefixes.

    The suffixes whose Lyndon prefix ends just before a position are found by starting one position
    to its left and following previous-smaller pointers until reaching an already emitted suffix.
    """
    suffix_array = np.empty_like(group)
    free_slot = np.arange(len(group), dtype=np.int32)
    pending = np.ones(len(group), bool)
    pending[sentinels] = False
    # Each step emits a suffix or advances one slot, so a string of length n takes 2n - 1 steps.
    longest_first = np.argsort(-lengths)
    slots = sentinels[longest_first]
    heads = (sentinels + lengths)[longest_first]
    steps = np.arange(2 * lengths.max(initial=0) - 1)
    for num_active in np.searchsorted(1 - 2 * lengths[longest_first], -steps).tolist():
        heads = heads[:num_active]
        can_emit = pending[heads]
        emitting = can_emit.nonzero()[0]
        advancing = (~can_emit).nonzero()[0]
        suffixes = heads[emitting]
        group_ids = group[suffixes]
        suffix_array[free_slot[group_ids]] = suffixes
        free_slot[group_ids] += 1
        pending[suffixes] = False
        heads[emitting] = previous_smaller[suffixes]
        slots[advancing] += 1
        heads[advancing] = suffix_array[slots[advancing]] - 1
    return suffix_array
