"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


def find_common_blocks(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[range]:
    """Return the aligned runs that are contiguous in both sequences, as index ranges in ``target``."""
    blocks = []
    indexed_matches = enumerate(align(source, target))
    for _, run in groupby(
        indexed_matches,
        key=lambda entry: (entry[1][0] - entry[0], entry[1][1] - entry[0]),
    ):
        positions = [position for _, (_, position) in run]
        blocks.append(range(positions[0], positions[-1] + 1))
    return blocks


def find_moved_blocks(
    source: Sequence[Hashable],
    target: Sequence[Hashable],
    aligned_blocks: Sequence[range],
) -> list[range]:
    """Return the common runs that ``aligned_blocks`` misses because they are reordered or repeated in ``target``.

    These are all remaining maximal runs of ``target`` that also occur in ``source``. They may overlap.
    """
    aligned_set = set(aligned_blocks)
    length_pairs = pairwise([*_match_lengths(source, target), 0])
    runs = (
        range(stop - length, stop)
        for stop, (length, next_length) in enumerate(length_pairs, 1)
        if next_length <= length
    )
    return [run for run in runs if run and run not in aligned_set]


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return index pairs ``(i, j)`` with ``a[i] == b[j]``, increasing in both ``i`` and ``j``.

    The common prefix and suffix are matched first. The longest increasing subsequence of anchors then splits the
    remainder into gaps, which are aligned in the same way.
    """
    matches, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a_start, a_stop, b_start, b_stop = gaps.pop()
        while a_start < a_stop and b_start < b_stop and a[a_start] == b[b_start]:
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_stop and b_start < b_stop and a[a_stop - 1] == b[b_stop - 1]:
            a_stop, b_stop = a_stop - 1, b_stop - 1
            matches.append((a_stop, b_stop))
        anchors = [
            (a_start + i, b_start + j)
            for i, j in _longest_increasing_subsequence(
                _find_anchors(a[a_start:a_stop], b[b_start:b_stop])
            )
        ]
        if anchors:
            matches += anchors
            gap_bounds = pairwise(
                [(a_start - 1, b_start - 1), *anchors, (a_stop, b_stop)]
            )
            gaps += [
                (i + 1, k, j + 1, m)
                for (i, j), (k, m) in gap_bounds
                if k > i + 1 and m > j + 1
            ]
    return sorted(matches)


def _find_anchors(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Match items that occur once on each side, in ``b`` order. Fall back to each shared item's last occurrence."""
    a_positions, b_positions = (
        {item: position for position, item in enumerate(sequence)}
        for sequence in (a, b)
    )
    shared = sorted(a_positions.keys() & b_positions.keys(), key=b_positions.get)
    occurrences = Counter([*a, *b])
    unique = [item for item in shared if occurrences[item] == 2]
    return [(a_positions[item], b_positions[item]) for item in unique or shared]


def _longest_increasing_subsequence(anchors: list[Match]) -> list[Match]:
    """Find the longest subsequence of anchors with increasing first index, using patience sorting with backpointers."""
    pile_tops, piles = [], []
    for anchor in anchors:
        pile_idx = bisect_left(pile_tops, anchor[0])
        pile_tops[pile_idx : pile_idx + 1] = [anchor[0]]
        piles[pile_idx : pile_idx + 1] = [
            (anchor, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        anchor, node = node
        subsequence.append(anchor)
    return subsequence[::-1]


def _match_lengths(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> Iterator[int]:
    """Yield the length of the longest run ending at each ``target`` item that occurs in ``source``, in linear time."""
    transitions, suffix_links, max_lengths = _build_suffix_automaton(source)
    state = length = 0
    for item in target:
        while state and item not in transitions[state]:
            state = suffix_links[state]
            length = max_lengths[state]
        if item in transitions[state]:
            state = transitions[state][item]
            length = length + 1
        yield length


def _build_suffix_automaton(
    items: Sequence[Hashable],
) -> tuple[list[dict[Hashable, int]], list[int], list[int]]:
    """Return each state's transitions, suffix link and maximum match length (Blumer et al., TCS 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for item in items:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and item not in transitions[state]:
            transitions[state][item] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = suffix_links[last] = transitions[state][item]
        if max_lengths[next_state] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and transitions[state][item] == next_state:
                transitions[state][item] = clone
                state = suffix_links[state]
    return transitions, suffix_links, max_lengths
