"""Join n-gram sets by overlap with a prefix tree.

The sets hold their n-grams in one global order.  Sets that begin alike share
a path of the tree, so what a probe has in common with the shared part is
counted once.  A subtree is left as soon as what remains of the probe and of
the subtree's sets can't reach the required overlap.
"""

from __future__ import annotations

import numpy as np


class SetTrie:
    """A path-compressed prefix tree over sorted integer arrays.

    ``sizes`` are the full sizes of the sets; the arrays may leave out
    members that no other set has.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.members, flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(flat.astype(np.int64), np.cumsum([len(s) for s in sets])[:-1])
        self.sizes = sizes
        order = sorted(range(len(sets)), key=lambda i: self.sets[i].astype(">u4").tobytes())
        nodes: list[list] = []  # parent, level, first and last depth, a set that passes
        path: list[int] = []
        self.leaf = np.zeros(len(sets), np.int64)
        before = self.sets[order[0]][:0]
        for i in order:
            own = self.sets[i]
            n = min(len(own), len(before))
            differ = np.flatnonzero(own[:n] != before[:n])
            shared = int(differ[0]) if len(differ) else n
            while path and nodes[path[-1]][2] >= shared:
                if nodes[path[-1]][2] == shared == nodes[path[-1]][3]:
                    break
                path.pop()
            if path and nodes[path[-1]][3] > shared:  # part the node where the sets part
                top = path.pop()
                parent, _, first, last, through = nodes[top]
                nodes.append([parent, 0, first, shared, through])
                nodes[top] = [len(nodes) - 1, 0, shared, last, through]
                path.append(len(nodes) - 1)
            nodes.append([path[-1] if path else -1, 0, shared, len(own), i])
            path.append(len(nodes) - 1)
            self.leaf[i] = path[-1]
            before = own
        self._lay_out(nodes)

    def _lay_out(self, nodes: list[list]) -> None:
        """Number the nodes by level, with bounds of the sets below each."""
        def level(n: int) -> int:
            chain = []
            while n >= 0 and nodes[n][1] == 0:
                chain.append(n)
                n = nodes[n][0]
            at = nodes[n][1] if n >= 0 else 0
            for x in reversed(chain):
                at += 1
                nodes[x][1] = at
            return at

        levels = np.array([level(n) for n in range(len(nodes))])
        order = np.argsort(levels, kind="stable")
        rank = np.empty(len(nodes), np.int64)
        rank[order] = np.arange(len(nodes))
        self.leaf = rank[self.leaf]
        self.parent = np.array([rank[nodes[n][0]] if nodes[n][0] >= 0 else -1 for n in order])
        self.level_ends = np.searchsorted(levels[order], np.arange(1, levels.max() + 1), "right")
        parts = [self.sets[nodes[n][4]][nodes[n][2]:nodes[n][3]] for n in order]
        self.lengths = np.array([len(p) for p in parts])
        self.tokens = np.concatenate(parts)
        self.begins = np.cumsum(self.lengths) - self.lengths
        depth = np.array([nodes[n][3] for n in order])
        self.below = np.zeros(len(nodes), np.int64)  # most members below a node
        self.smallest = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(self.smallest, self.leaf, self.sizes)
        np.maximum.at(self.below, self.leaf, [len(s) for s in self.sets])
        for n in range(len(nodes) - 1, -1, -1):
            if (up := self.parent[n]) >= 0:
                self.below[up] = max(self.below[up], self.below[n])
                self.smallest[up] = min(self.smallest[up], self.smallest[n])
        self.below -= depth

    def overlaps(self, probe: int, wanted: np.ndarray, percent: int) -> np.ndarray:
        """Sets among ``wanted`` whose Jaccard similarity to a set is at least ``percent`` / 100."""
        has = np.zeros(len(self.members), bool)
        has[self.sets[probe]] = True
        size, left = int(self.sizes[probe]), len(self.sets[probe])
        live = np.zeros(len(self.parent), bool)
        live[self.leaf[wanted]] = True
        for end, start in zip(self.level_ends[::-1], [*self.level_ends[-2::-1], 0]):
            up = self.parent[start:end][live[start:end]]
            live[up[up >= 0]] = True
        common = np.zeros(len(self.parent), np.int64)
        start = 0
        for end in self.level_ends:
            nodes = start + np.flatnonzero(live[start:end])
            up = self.parent[nodes]
            if start:
                nodes, up = nodes[live[up]], up[live[up]]
            live[start:end] = False
            start = end
            if not len(nodes):
                continue
            n = self.lengths[nodes]
            ends = np.cumsum(n)
            at = np.arange(ends[-1]) + np.repeat(self.begins[nodes] - ends + n, n)
            counted = np.concatenate([[0], np.cumsum(has[self.tokens[at]])])
            common[nodes] = counted[ends] - counted[ends - n] + np.where(up >= 0, common[up], 0)
            most = common[nodes] + np.minimum(self.below[nodes], left - common[nodes])
            reach = (100 + percent) * most >= percent * (size + self.smallest[nodes])
            live[nodes[reach]] = True
        leaf = self.leaf[wanted]
        enough = (100 + percent) * common[leaf] >= percent * (size + self.sizes[wanted])
        return wanted[enough & live[leaf]]


def linked(trie: SetTrie, percent: int, group: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever the pairs of sufficient similarity connect.

    Sets that are connected already aren't compared again.  With ``group``,
    only pairs between different groups count.
    """
    label = np.arange(len(trie.sets))
    links = []
    for probe in range(len(trie.sets)):
        wanted = np.flatnonzero(label != label[probe])
        if group is not None:
            wanted = wanted[group[wanted] != group[probe]]
        else:
            wanted = wanted[wanted > probe]
        if not len(wanted):
            continue
        for other in trie.overlaps(probe, wanted, percent):
            if label[other] != label[probe]:
                links.append((probe, int(other)))
                label[label == label[other]] = label[probe]
    return links
