"""Cuckoo filters over arrays of 64-bit keys: small sets that also forget.

A filter keeps a 16-bit fingerprint of each key in one of two buckets of four
slots.  A key that finds both full takes a slot from another, which moves to
its own second bucket.  ``contains`` misses no key that was added; about one
in 8,000 others is taken for known.
"""

from __future__ import annotations

import numpy as np

_SLOTS, _LOAD, _MOVES = 4, 0.8, 64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


class CuckooFilter:
    """One or more tables; keys that no longer fit open another one, twice as large."""

    def __init__(self, stored: list[bytes] = ()):
        self._tables = [np.frombuffer(t, np.uint16).reshape(-1, _SLOTS).copy() for t in stored]

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self._tables]

    @staticmethod
    def _places(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints (never 0, which marks a free slot) and first buckets."""
        mixed = _mixed(keys)
        return ((mixed >> np.uint64(48)).astype(np.uint16) | np.uint16(1),
                (mixed & np.uint64(len(table) - 1)).astype(np.int64))

    @staticmethod
    def _other(bucket: np.ndarray, print_: np.ndarray, table: np.ndarray) -> np.ndarray:
        return bucket ^ (_mixed(print_.astype(np.uint64)) & np.uint64(len(table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self._tables:
            print_, bucket = self._places(keys, table)
            for b in (bucket, self._other(bucket, print_, table)):
                found |= (table[b] == print_[:, None]).any(1)
        return found

    @staticmethod
    def _fill(table: np.ndarray, bucket: np.ndarray, print_: np.ndarray) -> np.ndarray:
        """Put fingerprints into free slots; which of them found none."""
        left = np.arange(len(bucket))
        for slot in range(_SLOTS):
            free = left[table[bucket[left], slot] == 0]
            _, first = np.unique(bucket[free], return_index=True)
            table[bucket[free[first]], slot] = print_[free[first]]
            left = np.setdiff1d(left, free[first], assume_unique=True)
        return left

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that the filter doesn't contain."""
        if not self._tables:
            self._open(len(keys))
        while len(keys):
            table = self._tables[-1]
            room = max(0, int(table.size * _LOAD) - int(np.count_nonzero(table)))
            self._insert(table, keys[:room])
            keys = keys[room:]
            if len(keys):
                self._open(max(len(keys), 2 * table.size))

    def _open(self, keys: int) -> None:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / _LOAD / _SLOTS))))
        self._tables.append(np.zeros((buckets, _SLOTS), np.uint16))

    def _insert(self, table: np.ndarray, keys: np.ndarray) -> None:
        print_, bucket = self._places(keys, table)
        for move in range(_MOVES):
            left = self._fill(table, bucket, print_)
            print_, bucket = print_[left], self._other(bucket[left], print_[left], table)
            left = self._fill(table, bucket, print_)
            print_, bucket = print_[left], bucket[left]
            if not len(left):
                return
            # One key per bucket takes a slot; the others try again with the key it drives out.
            _, first = np.unique(bucket, return_index=True)
            slot = move % _SLOTS
            driven = table[bucket[first], slot]
            table[bucket[first], slot] = print_[first]
            print_[first] = driven
            bucket[first] = self._other(bucket[first], driven, table)
        self._spill(table, bucket, print_)

    def _spill(self, table: np.ndarray, bucket: np.ndarray, print_: np.ndarray) -> None:
        """Fingerprints that still have no slot go to further tables of the same size."""
        while len(bucket):
            extra = np.zeros_like(table)
            left = self._fill(extra, bucket, print_)
            self._tables.insert(0, extra)
            bucket, print_ = bucket[left], print_[left]

    def remove(self, keys: np.ndarray) -> None:
        """Forget distinct keys that were added."""
        for table in self._tables:
            print_, bucket = self._places(keys, table)
            left = np.arange(len(keys))
            for b in (bucket, self._other(bucket, print_, table)):
                for slot in range(_SLOTS):
                    held = left[table[b[left], slot] == print_[left]]
                    _, first = np.unique(b[held], return_index=True)
                    table[b[held[first]], slot] = 0
                    left = np.setdiff1d(left, held[first], assume_unique=True)
            keys = keys[left]
