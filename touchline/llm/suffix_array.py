"""Suffix arrays of integer strings by linear grouping.

The Lyndon prefix of a suffix is its longest prefix smaller than all its own
suffixes.  Suffixes are grouped by it: groups are taken in descending order,
and each member lengthens the prefix of the suffix that its previous-smaller
pointer names, which moves that suffix up within its group.  Once all groups
are final, one pass from the smallest suffix on puts each group's members in
order.  Nothing is renamed and no smaller problem is solved on the way.
"""

from __future__ import annotations

import numpy as np


def _group(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Each suffix's group (the place where it starts in the final order) and previous smaller suffix."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    group = np.empty(n, np.int64)
    group[order] = np.repeat(starts, np.diff(np.append(starts, n)))
    at = np.empty(n, np.int64)
    at[order] = np.arange(n)
    group, at, order = group.tolist(), at.tolist(), order.tolist()
    end_of = dict(zip(starts.tolist(), [*starts[1:].tolist(), n]))  # by group: where it ends
    smaller = [-1] * n
    end = n
    while end:
        start = group[order[end - 1]]
        longer: dict[int, int] = {}
        for i in order[start:end] if end - start < 2 else sorted(order[start:end]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                longer[j] = longer.get(j, 0) + 1
        end = start
        if not longer:
            continue
        times = set(longer.values())
        for t in sorted(times, reverse=True):  # more copies of this group's prefix: further up
            begun: dict[int, int] = {}
            for j, n_times in longer.items() if len(times) > 1 else ((j, t) for j in longer):
                if n_times != t:
                    continue
                old = group[j]
                last = end_of[old] - 1
                if last == old and old not in begun:  # alone in its group
                    continue
                a, other = at[j], order[last]
                order[a], order[last], at[other], at[j] = other, j, a, last
                end_of[old] = last
                begun.setdefault(old, last + 1)
            for old, stop in begun.items():
                new = end_of[old]
                end_of[new] = stop
                for k in range(new, stop):
                    group[order[k]] = new
    return group, smaller


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` in ascending order; any integers will do."""
    if not len(symbols):
        return np.zeros(0, np.int64)
    text = np.append(symbols, symbols.min() - 1)  # a smallest last symbol
    group, smaller = _group(text)
    n = len(text)
    out, free, placed = [0] * n, list(range(n)), bytearray(n + 1)
    out[0] = n - 1
    placed[n - 1] = placed[n] = 1
    for k in range(n):
        j = out[k] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            out[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = smaller[j]
    return np.array(out[1:])
