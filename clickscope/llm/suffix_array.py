"""Suffix arrays by linear grouping."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """The start places of all suffixes of ``text`` in ascending order.

    First, suffixes are grouped by the longest Lyndon word they start with. Groups
    are taken from the highest to the lowest. For each suffix of a group, the
    pointer ``smaller`` leads to the nearest earlier suffix in a lower group; what
    it points to goes to a new group just above its old one, because its Lyndon
    word has grown by the group's. Then a single pass from the lowest suffix up
    puts every suffix into the next free place of its group.
    """
    length = len(text)
    if length == 0:
        return []
    by_value: dict[int, list[int]] = {}
    for i, value in enumerate(text):
        by_value.setdefault(value, []).append(i)
    members = [by_value[value] for value in sorted(by_value)]
    group = [0] * length
    for g, places in enumerate(members):
        for i in places:
            group[i] = g
    size = [len(places) for places in members]
    above = [*range(1, len(members)), -1]
    below = list(range(-1, len(members) - 1))
    start = [0] * len(members)
    smaller = [-1] * length
    done = bytearray(length + 1)  # the last entry stands for the place before the text

    def raise_above(g: int, places: list[int]) -> None:
        new = len(size)
        size[g] -= len(places)
        for i in places:
            group[i] = new
        size.append(len(places))
        members.append(places)
        start.append(0)
        above.append(above[g])
        below.append(g)
        below[above[g]] = new
        above[g] = new

    end, g = length, len(members) - 1
    while g >= 0:
        places = members[g]
        if len(places) != size[g]:
            places = [i for i in places if group[i] == g]
        end -= len(places)
        start[g] = end
        times: dict[int, int] = {}
        for i in places:
            done[i] = 1
            j = i - 1
            while done[j]:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        if len(times) == 1:
            (j,) = times
            if size[group[j]] > 1:
                raise_above(group[j], [j])
        elif times:
            # What is pointed to more often has grown by more copies of the word, and goes higher.
            moves: dict[tuple[int, int], list[int]] = {}
            for j, count in times.items():
                moves.setdefault((-count, group[j]), []).append(j)
            for _, old in sorted(moves):
                moved = moves[_, old]
                if len(moved) < size[old]:
                    raise_above(old, moved)
        g = below[g]

    order = [-1] * length
    placed = bytearray(length + 1)
    placed[-1] = 1

    def place_before(i: int) -> None:
        j = i - 1
        while not placed[j]:
            g = group[j]
            order[start[g]] = j
            start[g] += 1
            placed[j] = 1
            j = smaller[j]

    place_before(length)
    for k in range(length):
        place_before(order[k])
    return order
