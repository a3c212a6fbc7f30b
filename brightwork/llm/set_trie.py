"""A prefix tree over sorted sets, searched for all sets that are similar to one of them."""

from __future__ import annotations

import numpy as np


class SetTrie:
    """Sets of unsigned integers in ascending order; sets with the same first elements share their nodes.

    A node holds the elements that all its sets have next, so a search counts the common
    elements of such sets once.  It leaves a node out when not even the longest set below
    could still reach the similarity.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(x) for x in sets])
        text = [x.astype(">u8").tobytes() for x in sets]
        order = sorted(range(len(sets)), key=text.__getitem__)
        common = [_common(sets[a], sets[b]) for a, b in zip(order, order[1:])]
        elements, self.number = np.unique(np.concatenate(sets), return_inverse=True)
        self.first = np.r_[0, np.cumsum(self.sizes)]
        self.marked = np.zeros(len(elements), bool)
        # Nodes: the set whose elements they hold, from and to, the range of sets below, children, largest size.
        self.order, self.nodes = np.array(order), []
        self.left = []
        self._build(common)

    def _build(self, common: list[int]) -> None:
        common = np.array(common, np.int64)
        todo = [(0, len(self.order), 0, -1)]
        while todo:
            low, high, depth, parent = todo.pop()
            own = self.order[low]
            end = int(common[low:high - 1].min()) if high - low > 1 else int(self.sizes[own])
            number = len(self.nodes)
            span = self.number[self.first[own] + depth:self.first[own] + end]
            self.nodes.append((span, end, [], int(self.sizes[self.order[low:high]].max()), parent,
                               int(own) if high - low == 1 else -1))
            self.left.append(high - low)
            if parent >= 0:
                self.nodes[parent][2].append(number)
            if high - low > 1:
                cuts = [low, *(low + 1 + np.flatnonzero(common[low:high - 1] == end)), high]
                todo += [(int(a), int(b), end, number) for a, b in zip(cuts, cuts[1:])]
        self.leaf = {node[5]: i for i, node in enumerate(self.nodes) if node[5] >= 0}

    def remove(self, own: int) -> None:
        """Leave a set out of later searches."""
        node = self.leaf[own]
        while node >= 0:
            self.left[node] -= 1
            node = self.nodes[node][4]

    def similar(self, own: int, percent: int) -> list[int]:
        """Remaining sets with ``100 * common elements >= percent * all elements`` of both."""
        elements, size = self.number[self.first[own]:self.first[own + 1]], int(self.sizes[own])
        self.marked[elements] = True
        found, todo = [], [(0, 0)]
        while todo:
            number, shared = todo.pop()
            if not self.left[number]:
                continue
            span, end, below, largest, _, leaf = self.nodes[number]
            shared += int(np.count_nonzero(self.marked[span]))
            if (100 + percent) * (shared + largest - end) >= percent * (size + largest):
                if leaf >= 0:
                    found.append(leaf)
                else:
                    todo += [(child, shared) for child in below]
        self.marked[elements] = False
        return found


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading elements that two sets share."""
    size = min(len(a), len(b))
    differ = a[:size] != b[:size]
    return int(differ.argmax()) if differ.any() else size


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it is linked with, directly or through others."""
    trie, group = SetTrie(sets), np.full(len(sets), -1)
    for start in range(len(sets)):
        if group[start] >= 0:
            continue
        group[start], todo = start, [start]
        trie.remove(start)
        while todo:
            for other in trie.similar(todo.pop(), percent):
                group[other] = start
                trie.remove(other)
                todo.append(other)
    return group
