"""Suffix array construction by grouping: linear in the text, without recursive renaming."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` (numbers above 0) in lexicographic order.

    First, suffixes are grouped by their Lyndon prefix. Groups are handled from the highest
    to the lowest: each member points back to the nearest suffix of a lower group, whose
    prefix it extends, and suffixes pointed to more often move to higher groups. Then the
    groups are read in order, and every suffix placed settles the places of those before it.
    """
    text = [*text, 0]
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n
    start = 0
    for k, i in enumerate(order):
        if k and text[i] != text[order[k - 1]]:
            start = k
        place[i], group[i] = k, start
        size[start] += 1

    smaller = [-1] * n
    end = n
    while end:
        g = group[order[end - 1]]
        votes: dict[int, int] = {}
        for i in sorted(order[g:end]):
            j = i - 1
            while j >= 0 and group[j] >= g:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                votes[j] = votes.get(j, 0) + 1
        if votes:
            by_votes: dict[int, list[int]] = {}
            for j, count in votes.items():
                by_votes.setdefault(count, []).append(j)
            for count in sorted(by_votes, reverse=True):
                _raise(by_votes[count], order, place, group, size)
        end = g

    placed, following, result = [False] * n, list(range(n)), [n - 1] * n
    placed[n - 1] = True
    for k in range(n):
        j = result[k] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            result[following[g]] = j
            following[g] += 1
            placed[j] = True
            j = smaller[j]
    return result[1:]


def _raise(members: list[int], order: list[int], place: list[int], group: list[int], size: list[int]) -> None:
    """Split ``members`` off their groups, each into a new group right above the old one."""
    left: dict[int, int] = {}
    for j in members:
        g = group[j]
        left[g] = last = left.get(g, size[g]) - 1
        other, at = order[g + last], place[j]
        order[at], order[g + last] = other, j
        place[other], place[j] = at, g + last
    for g, rest in left.items():
        if rest:
            size[g + rest], size[g] = size[g] - rest, rest
    for j in members:
        g = group[j]
        group[j] = g + left[g]
