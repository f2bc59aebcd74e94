"""Hierarchical navigable small-world graphs, searched for many queries in step.

Every vector belongs to the lowest layer and, with falling probability, to
higher ones.  A search descends through the layers and keeps a beam of the
nearest vectors seen.  All queries of a batch take each step together, so the
work is a few array operations per step.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BATCH = 512


@dataclass
class SmallWorld:
    """A graph over unit vectors; similarity is the inner product."""

    vectors: np.ndarray
    links: int = 16
    build_beam: int = 48
    layers: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        n = len(self.vectors)
        self.vectors = np.ascontiguousarray(self.vectors, np.float32)
        if self.layers:
            return
        rng = np.random.default_rng(0)
        height = (-np.log(1 - rng.random(n)) / np.log(self.links)).astype(int)
        order = np.argsort(-height, kind="stable")
        self.layers = [np.full((n, self.links * (2 if level == 0 else 1)), -1, np.int32)
                       for level in range(height.max() + 1)]
        self.entry = order[:1]
        done = 1
        while done < n:
            new = order[done:done + min(done, BATCH)]
            at = np.repeat(self.entry[None], len(new), 0)
            for level in range(len(self.layers) - 1, -1, -1):
                beam = self.build_beam if (height[new] >= level).any() else 1
                near, _ = self._search_layer(level, self.vectors[new], at, beam)
                joining = height[new] >= level
                self._connect(level, new[joining], near[joining])
                at = near[:, :4]
            done += len(new)
        self.entry = order[:1]

    def _connect(self, level: int, new: np.ndarray, near: np.ndarray) -> None:
        """Link new nodes with the nearest that aren't closer to a nearer one, and back."""
        table = self.layers[level]
        most = table.shape[1]
        for node, found in zip(new, near):
            found = found[found >= 0]
            if not len(found):
                continue
            among = self.vectors[found] @ self.vectors[found].T
            own = self.vectors[found] @ self.vectors[node]
            chosen: list[int] = []
            for i in range(len(found)):
                if len(chosen) == self.links:
                    break
                if not chosen or among[i, chosen].max() < own[i]:
                    chosen.append(i)
            rest = [i for i in range(len(found)) if i not in chosen]
            chosen += rest[:self.links // 2 - len(chosen)] if len(chosen) < self.links // 2 else []
            table[node, :len(chosen)] = found[chosen]
            for other in found[chosen]:
                row = table[other]
                free = np.flatnonzero(row < 0)
                if len(free):
                    row[free[0]] = node
                    continue
                pool = np.append(row, node)
                table[other] = pool[np.argsort(-(self.vectors[pool] @ self.vectors[other]))[:most]]

    def _search_layer(self, level: int, queries: np.ndarray, at: np.ndarray,
                      beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found for each query, nearest first; -1 where there are fewer."""
        n, table = len(queries), self.layers[level]
        seen = np.zeros((n, len(self.vectors) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        ids = np.full((n, beam), -1, np.int64)
        sims = np.full((n, beam), -np.inf, np.float32)
        open_ = np.zeros((n, beam), bool)
        rows, new = np.arange(n), at.astype(np.int64)
        while len(rows):
            new = np.sort(new, axis=1)
            repeated = np.zeros(new.shape, bool)
            repeated[:, 1:] = new[:, 1:] == new[:, :-1]
            new[repeated | seen[rows[:, None], new]] = -1
            seen[rows[:, None], new] = True
            values = np.einsum("qd,qkd->qk", queries[rows], self.vectors[new])
            values[new < 0] = -np.inf
            all_ids = np.concatenate([ids[rows], new], 1)
            all_sims = np.concatenate([sims[rows], values], 1)
            all_open = np.concatenate([open_[rows], new >= 0], 1)
            best = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
            ids[rows] = np.take_along_axis(all_ids, best, 1)
            sims[rows] = np.take_along_axis(all_sims, best, 1)
            open_[rows] = np.take_along_axis(all_open, best, 1)
            rows = rows[open_[rows].any(1)]
            if not len(rows):
                break
            # The nearest nodes of the beam that haven't been expanded.
            pick = np.argsort(~open_[rows], axis=1, kind="stable")[:, :max(2, beam // 16)]
            nodes = np.where(np.take_along_axis(open_[rows], pick, 1), np.take_along_axis(ids[rows], pick, 1), -1)
            open_[rows[:, None], pick] = False
            new = np.where(nodes[:, :, None] >= 0, table[nodes], -1).reshape(len(rows), -1).astype(np.int64)
        return ids, sims

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """``beam`` nodes near each query, with their similarities."""
        at = np.repeat(self.entry[None], len(queries), 0)
        for level in range(len(self.layers) - 1, 0, -1):
            at = self._search_layer(level, queries, at, 4)[0]
        return self._search_layer(0, queries, at, beam)

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """``(query, node)`` pairs found with at least this similarity.

        A query whose whole beam is that near is searched again with a wider one.
        """
        found = []
        for start in range(0, len(queries), BATCH):
            rows, width = np.arange(start, min(start + BATCH, len(queries))), min(beam, len(self.vectors))
            while len(rows):
                # Wide beams take more memory per query, so fewer queries go together.
                part = max(8, BATCH * 32 // max(width, 32))
                results = [self.search(queries[rows[i:i + part]], width) for i in range(0, len(rows), part)]
                ids, sims = (np.concatenate(x) for x in zip(*results))
                near = (ids >= 0) & (sims >= least)
                full = near.all(1) & (width < len(self.vectors))
                q, k = np.nonzero(near & ~full[:, None])
                found.append(np.stack([rows[q], ids[q, k]]))
                rows, width = rows[full], min(4 * width, len(self.vectors))
        pairs = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
        return pairs[0], pairs[1]


# Neighbours per query that an audit looks for.
_NEIGHBOURS = 10


def audited_beam(graph: SmallWorld, queries: np.ndarray, least: float, recall: float,
                 beam: int = 16, sample: int = 200, near_recall: float = 0.9) -> int:
    """The first beam, doubling from ``beam``, that finds enough of what a full comparison finds.

    The audit takes ``sample`` queries spread evenly over all.  Of the nodes of
    similarity ``least`` a share of ``recall`` must be found, and of each
    query's nearest nodes ``near_recall``, so that a beam is also tested where
    hardly any node is that similar.  The very nearest node doesn't count: it
    is the query itself when this is its own graph.
    """
    chosen = queries[np.linspace(0, len(queries) - 1, min(sample, len(queries))).astype(int)]
    values = chosen @ graph.vectors.T
    order = np.argsort(-values, axis=1, kind="stable")[:, :_NEIGHBOURS + 1]
    nearest = order[:, 1:]
    known = np.take_along_axis(values, order[:, :1], 1) >= least
    true = int((values >= least).sum() - known.sum())
    while beam < len(graph.vectors):
        query, node = graph.within(chosen, least, beam)
        found = int((node != order[query, 0]).sum())
        ids = graph.search(chosen, beam)[0]
        close = (nearest[:, :, None] == ids[:, None, :]).any(2).mean() if nearest.size else 1.0
        if found >= recall * true and close >= near_recall:
            break
        beam *= 2
    return beam
