"""Local links within one task, kept as few edges instead of all pairs."""

from __future__ import annotations

import numpy as np


def groups_of(links: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each row of a symmetric link matrix."""
    size = len(links)
    labels = np.arange(size)
    touched = np.flatnonzero(links.sum(1) > links.diagonal())
    if not len(touched):
        return labels
    part = links[np.ix_(touched, touched)] | np.eye(len(touched), dtype=bool)
    low = np.arange(len(touched))
    while True:
        new = np.where(part, low, size).min(1)
        new = new[new]
        if (new == low).all():
            labels[touched] = touched[low]
            return labels
        low = new


def tree_edges(members: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Edges that join the ``members`` with equal ``labels``, two columns.

    Each group is joined as a binary tree in rising order, so no member has more
    than three edges and the path to the smallest is short."""
    order = np.lexsort((members, labels))
    members, labels = members[order], labels[order]
    first = np.r_[True, labels[1:] != labels[:-1]]
    starts = np.flatnonzero(first)[np.cumsum(first) - 1] if len(members) else members
    rank = np.arange(len(members)) - starts
    child = rank > 0
    parent = starts + (rank - 1) // 2
    return np.stack([members[parent[child]], members[child]], 1)


class Forest:
    """Union-find over 0 .. size - 1."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def join(self, pairs: np.ndarray) -> None:
        for a, b in pairs.tolist():
            a, b = self.root(a), self.root(b)
            self.parent[max(a, b)] = min(a, b)

    def labels(self) -> np.ndarray:
        return np.array([self.root(i) for i in range(len(self.parent))])
