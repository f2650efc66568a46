"""Suffix arrays in linear time by grouping suffixes.

Suffixes are grouped by their longest Lyndon prefix. Groups are processed from the largest down: each
suffix of a group points to the last suffix before it that lies in a smaller group, and what is pointed to
moves to a new group right behind its own, since its Lyndon prefix now reaches over the processed ones. The
groups and pointers then give the order of all suffixes in one pass, without renaming and recursion.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


class _Group:
    """Suffixes with the same Lyndon prefix, between the next smaller and the next larger group."""

    __slots__ = ("larger", "members", "place", "smaller")

    def __init__(self, members: list[int], smaller: _Group | None, larger: _Group | None):
        self.members, self.smaller, self.larger, self.place = members, smaller, larger, 0
        if smaller is not None:
            smaller.larger = self
        if larger is not None:
            larger.smaller = self


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Starts of the suffixes of a sequence in ascending order; a suffix comes before those it begins."""
    n = len(symbols)
    by_symbol = defaultdict(list)
    for i, x in enumerate(symbols):
        by_symbol[x].append(i)
    group: list[_Group | None] = [None] * n
    largest = None
    for x in sorted(by_symbol):
        largest = _Group(by_symbol[x], largest, None)
        for i in largest.members:
            group[i] = largest

    before = [-1] * n
    done = bytearray(n)
    current = smallest = largest
    while current is not None:
        current.members = [i for i in current.members if group[i] is current]
        pointed: dict[int, int] = {}
        for i in current.members:
            done[i] = 1
            j = i - 1
            while j >= 0 and done[j]:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        # What several suffixes of the group point to repeats its prefix, and is the larger the more do.
        by_count = defaultdict(list)
        for j, count in pointed.items():
            by_count[count].append(j)
        for count in sorted(by_count, reverse=True):
            moved: dict[_Group, _Group] = {}
            for j in by_count[count]:
                old = group[j]
                if old not in moved:
                    moved[old] = _Group([], old, old.larger)
                moved[old].members.append(j)
                group[j] = moved[old]
        smallest, current = current, current.smaller

    place, current = 0, smallest
    while current is not None:
        current.place = place
        place += len(current.members)
        current = current.larger
    order = [n] * (n + 1)  # the empty suffix comes first and starts the pass
    placed = bytearray(n)
    for k in range(n + 1):
        j = order[k] - 1
        while j >= 0 and not placed[j]:
            own = group[j]
            placed[j] = 1
            order[own.place + 1] = j
            own.place += 1
            j = before[j]
    return order[1:]
