"""Suffix arrays of many short texts at once, by linear grouping of Lyndon prefixes.

Suffixes start in groups by first letter. The groups are visited in descending order. Each member
of the visited group points to the nearest suffix on its left that lies in a smaller group, and
such a suffix takes the member's prefix into its own: it leaves its group for a new one just above,
the higher the more members point to it. When all groups are visited, each holds the suffixes with
one Lyndon prefix, in the right order of groups. A second pass from the smallest suffix upwards
then puts every group's members in order along the same pointers. Nothing is renamed or sorted
again, and each text takes time in proportion to its length.

Texts don't depend on each other, so every step is taken for all texts together with numpy. Texts
of similar length should go together: there are as many steps as the longest one needs.
"""

from __future__ import annotations

import numpy as np

from meterlens.llm.text import ragged


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, with the end as last entry."""
    return np.append(np.flatnonzero(np.append(True, values[1:] != values[:-1])), len(values)) if len(values) else np.zeros(1, np.int64)


class Groups:
    """The suffixes of all texts, in groups that are stretches of one array."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        size = len(symbols)
        self.bounds = bounds
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        letter = text * (int(symbols.max(initial=0)) + 1) + symbols
        self.order = np.argsort(letter, kind="stable")
        self.place = np.empty(size, np.int64)
        self.place[self.order] = np.arange(size)
        edges = runs(letter[self.order])
        #: First place of each suffix's group. The last entry stands left of the first text.
        self.group = np.full(size + 1, -1)
        self.group[self.order] = np.repeat(edges[:-1], np.diff(edges))
        self.end = np.zeros(size, np.int64)
        self.end[edges[:-1]] = edges[1:]
        #: The nearest suffix on the left in a smaller group; one of another text if there is none.
        self.smaller = np.arange(size) - 1
        self.moving = np.zeros(size, bool)

    def visit_all(self) -> None:
        begin, upper = self.bounds[:-1], self.bounds[1:].copy()
        while len(begin):
            start = self.group[self.order[upper - 1]]
            sizes = upper - start
            members = self.order[ragged(start, sizes)]
            low = np.repeat(start, sizes)
            left = self.point(members, low)
            self.extend(left[left >= np.repeat(begin, sizes)])
            upper = start
            left_over = upper > begin
            begin, upper = begin[left_over], upper[left_over]

    def point(self, members: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Find the members' nearest suffixes on the left in a group below ``low``."""
        left = members - 1
        open_ = np.flatnonzero(self.group[left] >= low)
        while len(open_):
            further = self.smaller[left[open_]]
            left[open_] = further
            # Members of one group may follow each other; they share what is found so far.
            self.smaller[members[open_]] = further
            open_ = open_[self.group[further] >= low[open_]]
        self.smaller[members] = left
        return left

    def extend(self, pointed: np.ndarray) -> None:
        """Move the suffixes pointed to into new groups just above their own, by number of pointers."""
        if not len(pointed):
            return
        pointed = np.sort(pointed)
        edges = runs(pointed)
        moved, times = pointed[edges[:-1]], np.diff(edges)
        old = self.group[moved]
        by_group = np.lexsort((times, old))
        moved, times, old = moved[by_group], times[by_group], old[by_group]
        edges = runs(old)
        counts, groups = np.diff(edges), old[edges[:-1]]
        tail = self.end[groups] - counts
        target = ragged(tail, counts)
        self.moving[moved] = True
        here = self.order[target]
        staying = here[~self.moving[here]]
        self.moving[moved] = False
        places = self.place[moved]
        free = places[places < np.repeat(tail, counts)]
        self.order[free], self.place[staying] = staying, free
        self.order[target], self.place[moved] = moved, target
        self.end[groups] = tail
        edges = runs(old * (int(times.max()) + 1) + times)
        first = target[edges[:-1]]
        self.group[moved] = np.repeat(first, np.diff(edges))
        self.end[first] = first + np.diff(edges)

    def emit(self) -> np.ndarray:
        """The order of all suffixes, text after text."""
        out = np.empty(len(self.order), np.int64)
        free = np.arange(len(self.order))
        placed = np.zeros(len(self.order) + 1, bool)
        begin, end = self.bounds[:-1], self.bounds[1:]
        at, own = begin.copy(), end - 1
        out[begin], placed[own], free[begin] = own, True, begin + 1
        current = own - 1
        while len(at):
            go = (current >= begin) & ~placed[current]
            suffix = current[go]
            group = self.group[suffix]
            out[free[group]] = suffix
            free[group] += 1
            placed[suffix] = True
            current[go] = self.smaller[suffix]
            wait = np.flatnonzero(~go)
            at[wait] += 1
            done = at == end
            if done.any():
                begin, end, at, current, go = (x[~done] for x in (begin, end, at, current, go))
                wait = np.flatnonzero(~go)
            current[wait] = out[at[wait]] - 1
        return out


def suffix_order(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the suffixes of each text start, in ascending order, text after text.

    ``bounds`` tells where each text begins, with the end as last entry. Each text must end with a
    symbol that is smaller than all others in it.
    """
    groups = Groups(symbols, bounds)
    groups.visit_all()
    return groups.emit()
