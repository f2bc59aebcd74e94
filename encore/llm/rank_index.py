"""A learned index from a boundary's rank to its offset.

Token boundaries advance almost evenly through a text, so a few straight
segments predict each boundary's offset within a fixed error.  What a segment
misses by is stored as one signed byte per boundary, which makes every answer
exact at an eighth of the memory that the offsets take.
"""

from __future__ import annotations

import numpy as np

# Furthest that a segment may miss a boundary; with rounding it still fits a signed byte.
ERROR = 126


class RankIndex:
    """Fits segments to rising ``offsets``; ``offsets_of`` returns any of them by rank."""

    def __init__(self, offsets: np.ndarray):
        firsts, bases, slopes = [], [], []
        self.residuals = np.empty(len(offsets), np.int8)
        at, reach = 0, 1024
        while at < len(offsets):
            n, slope = self._segment(offsets, at, reach)
            firsts.append(at)
            bases.append(offsets[at])
            slopes.append(slope)
            line = offsets[at] + np.rint(slope * np.arange(n)).astype(np.int64)
            self.residuals[at:at + n] = offsets[at:at + n] - line
            at, reach = at + n, max(64, 2 * n)
        self.firsts = np.array(firsts, np.int64)
        self.bases = np.array(bases, np.int64)
        self.slopes = np.array(slopes, np.float64)

    @staticmethod
    def _segment(offsets: np.ndarray, at: int, reach: int) -> tuple[int, float]:
        """How many boundaries from ``at`` on one line can serve, and its slope.

        Each boundary allows a range of slopes; the segment ends where no
        slope is left that suits all of them.
        """
        while True:
            part = offsets[at + 1:at + reach]
            if not len(part):
                return 1, 0.0
            steps, rise = np.arange(1, len(part) + 1), part - offsets[at]
            least = np.maximum.accumulate((rise - ERROR) / steps)
            most = np.minimum.accumulate((rise + ERROR) / steps)
            broken = np.flatnonzero(least > most)
            if len(broken) or at + reach >= len(offsets):
                n = int(broken[0]) if len(broken) else len(part)
                return n + 1, float((least[n - 1] + most[n - 1]) / 2)
            reach *= 4

    def offsets_of(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, "right") - 1
        line = np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)
        return self.bases[segment] + line + self.residuals[ranks]
