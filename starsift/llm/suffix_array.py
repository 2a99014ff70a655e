"""Non-recursive, linear-time suffix array construction by grouping on Lyndon prefixes.

Implements U. Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array
Construction" (CPM 2016). The Lyndon prefix of a suffix extends up to the next smaller suffix.
"""

import numpy as np


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic suffix order."""
    symbols = np.append(
        np.frombuffer(data, np.uint8).astype(np.uint16) + 1, np.uint16(0)
    )
    group, previous_smaller = _group_by_lyndon_prefix(symbols)
    return np.array(_emit_groups(group, previous_smaller)[1:], np.int64)


def _group_by_lyndon_prefix(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return the group start index and the previous smaller suffix for each suffix.

    Suffixes are initially grouped by their first symbol. The highest unvisited group is final.
    Its prefix is appended to the prefixes of its members' previous smaller suffixes, which move to
    new groups directly above their old one. The more times it is appended, the higher the group.
    """
    n = len(symbols)
    counts = np.bincount(symbols)
    group_offsets = np.cumsum(counts) - counts
    by_symbol = np.argsort(symbols, kind="stable").tolist()
    # Position -1 is a sentinel before the text, in a group that sorts below all others.
    group = [*group_offsets[symbols].tolist(), -1]
    previous_smaller = [-1] * n
    # Members are stored in text order. Stale entries are skipped when their old group is visited.
    members, sizes = [None] * n, [0] * n
    for offset, count in zip(
        group_offsets[counts > 0].tolist(), counts[counts > 0].tolist()
    ):
        members[offset], sizes[offset] = (
            offset,
            by_symbol[offset : offset + count],
        ), count

    for start, suffixes in filter(None, reversed(members)):
        extended, last_prev, n_repeats = {}, -1, 0
        for suffix in suffixes:
            if group[suffix] == start:
                prev = suffix - 1
                while (offset := group[prev]) >= start:
                    prev = previous_smaller[prev]
                previous_smaller[suffix] = prev
                if prev != last_prev:
                    last_prev, n_repeats = prev, 0
                    if offset in extended:
                        extended[offset].append(prev)
                    else:
                        extended[offset] = [prev]
                elif prev >= 0:
                    n_repeats += 1
                    extended.setdefault((offset, n_repeats), []).append(prev)

        for subgroup in extended.values():
            offset = group[subgroup[0]]
            sizes[offset] -= len(subgroup)
            offset += sizes[offset]
            members[offset], sizes[offset] = (offset, subgroup), len(subgroup)
            for suffix in subgroup:
                group[suffix] = offset
        members[start] = None
    return group, previous_smaller


def _emit_groups(group: list[int], previous_smaller: list[int]) -> list[int]:
    """Sort each group by the suffix that follows its common prefix, in one ascending pass.

    Suffixes whose Lyndon prefix ends just before a given suffix form a chain of previous smaller
    suffixes. Each is placed in the next free slot of its group. Overwrites `group` in place.
    """
    n = len(previous_smaller)
    result, next_free = [n - 1] * n, list(range(n))
    for next_suffix in result:
        suffix = next_suffix - 1
        while (offset := group[suffix]) >= 0:
            result[next_free[offset]] = suffix
            next_free[offset] += 1
            group[suffix] = -1
            suffix = previous_smaller[suffix]
    return result
