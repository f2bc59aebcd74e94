"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

A passage's windows of consecutive words are the patterns.  Patterns of
similar length are searched together: a table gives, for the block of bytes
that ends the current position, how far the search may jump without missing
a pattern.  Where it may not jump, the block's hash selects the few patterns
to compare directly.  Many stretches of text are searched in step, so that
each table look-up serves thousands of positions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import append_columns
from encore.llm.exchange import stored

# Digits, letters a-z and all bytes of non-ASCII characters form words; the rest parts them.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
               else 32 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Stretch of text that one cursor searches.
_STRETCH = 2048


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_LOWER).split() if text else []


def windows_of(words: list[bytes], size: int) -> set[bytes]:
    """All runs of ``size`` words, or all words when there are fewer; blank-delimited."""
    if not words:
        return set()
    return {b" " + b" ".join(words[i:i + size]) + b" "
            for i in range(max(1, len(words) - size + 1))}


def _load(text: np.ndarray, at: np.ndarray, mask: np.uint64) -> np.ndarray:
    """The eight bytes from each position, without those that ``mask`` clears."""
    view = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    return view[at] & mask


def _slot(blocks: np.ndarray, bits: int) -> np.ndarray:
    return ((blocks * _MIX) >> np.uint64(64 - bits)).astype(np.int64)


@dataclass
class PatternGroup:
    """Shift table and suffix buckets of patterns whose shortest has ``m`` bytes."""

    patterns: list[bytes]

    def __post_init__(self):
        self.patterns.sort()
        self.m = min(map(len, self.patterns))
        self.block = min(8, max(2, self.m // 2))
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        joined = np.frombuffer(b"".join(p[:self.m] for p in self.patterns) + bytes(8), np.uint8)
        starts = np.arange(len(self.patterns)) * self.m
        jump = self.m - self.block + 1
        # About eight slots for each block of the patterns, so most others allow full jumps.
        self.bits = min(24, (8 * jump * len(self.patterns)).bit_length())
        self.shift = np.full(1 << self.bits, min(jump, 255), np.uint8)
        for end in range(jump):  # later blocks of the pattern allow shorter jumps
            slots = _slot(_load(joined, starts + end, self.mask), self.bits)
            self.shift[slots] = np.minimum(self.shift[slots], min(jump - 1 - end, 255))
        last = _load(joined, starts + jump - 1, self.mask)
        self.order = np.argsort(last, kind="stable")
        self.last = last[self.order]
        head = b"".join(p[:8].ljust(8, b"\0") for p in self.patterns)
        self.heads = np.frombuffer(head, "<u8")
        self.head_masks = np.array(
            [(1 << 8 * min(8, len(p))) - 1 for p in self.patterns], np.uint64)

    def search(self, text: bytes) -> list[tuple[int, int]]:
        """``(position, pattern number)`` of every occurrence in ``text``."""
        if len(text) < self.m:
            return []
        data = np.frombuffer(text + bytes(8), np.uint8)
        last_start = len(text) - self.m
        at = np.arange(0, last_start + 1, _STRETCH)
        stop = np.minimum(at + _STRETCH, last_start + 1)
        found = []
        while len(at):
            blocks = _load(data, at + self.m - self.block, self.mask)
            shift = self.shift[_slot(blocks, self.bits)].astype(np.int64)
            here = np.flatnonzero(shift == 0)
            if len(here):
                low = np.searchsorted(self.last, blocks[here], "left")
                n = np.searchsorted(self.last, blocks[here], "right") - low
                spot = np.repeat(at[here], n)
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
                pattern = self.order[nth]
                same = _load(data, spot, np.uint64(2**64 - 1)) & self.head_masks[pattern]
                for s, p in zip(spot[same == self.heads[pattern]].tolist(),
                                pattern[same == self.heads[pattern]].tolist()):
                    if text.startswith(self.patterns[p], s):
                        found.append((s, p))
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return found


class PassageSearch:
    """All windows of the given items, in groups of similar length."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        owners: dict[bytes, set[str]] = {}
        for item, text in items:
            for pattern in windows_of(words_of(text), window):
                owners.setdefault(pattern, set()).add(item)
        sizes: dict[int, list[bytes]] = {}
        for pattern in owners:
            sizes.setdefault(min(len(pattern).bit_length(), 7), []).append(pattern)
        self.groups = [PatternGroup(patterns) for _, patterns in sorted(sizes.items())]
        self.owners = owners

    def hits(self, texts: list[str | None]) -> tuple[list[int], list[list[int]], list[list[str]]]:
        """Per text: its number of words, the numbers of hit words, the items found."""
        words = [words_of(t) for t in texts]
        counts = [len(w) for w in words]
        # A text is blank-delimited, and a line break keeps patterns from crossing texts.
        joined = b"\n".join(b" " + b" ".join(w) + b" " for w in words)
        hit: list[set[int]] = [set() for _ in texts]
        items: list[set[str]] = [set() for _ in texts]
        found = [(s, g.patterns[p]) for g in self.groups for s, p in g.search(joined)]
        if found:
            data = np.frombuffer(joined, np.uint8)
            breaks = np.flatnonzero(data == 10)
            blanks = np.flatnonzero(data == 32)
            spots = np.array([s for s, _ in found])
            rows = np.searchsorted(breaks, spots)
            first = np.searchsorted(blanks, np.concatenate([[0], breaks + 1]))
            word = np.searchsorted(blanks, spots) - first[rows]
            for row, at, (_, pattern) in zip(rows.tolist(), word.tolist(), found):
                hit[row].update(range(at, at + pattern.count(b" ") - 1))
                items[row] |= self.owners[pattern]
        return counts, [sorted(h) for h in hit], [sorted(i - {None}) for i in items]


def mark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = 10,
                  group_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` plus ``n_words long, hit_words array<long>, found_items array<string>``.

    A window is ``window`` consecutive words of an item (all of them, when it
    has fewer); a document's word inside any occurrence of one is hit.
    ``found_items`` are the ids, in string order, of items with an occurring
    window.  Null and wordless texts have no words and no hits, and match
    nothing as items; an item without an id marks words but is not listed.
    Input columns with the names of the new ones are replaced.

    Items are searched in groups of about ``group_bytes`` of text.  The result
    is stored between groups, so a task holds the tables of one group only,
    however large the benchmark is.
    """
    total = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    groups = total // group_bytes + 1
    named = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("t"))
    marked = docs.drop("n_words", "hit_words", "found_items")
    for group in range(groups):
        if group:
            marked = stored(marked, "marked-passages")
        rows = named.where(F.pmod(F.xxhash64("id", "t"), F.lit(groups)) == group).distinct()
        marked = _mark(marked, [tuple(r) for r in rows.toLocalIterator()], text, window)
    return marked


def _mark(docs: DataFrame, items: list[tuple[str, str]], text: str, window: int) -> DataFrame:
    earlier = [c for c in ("hit_words", "found_items") if c in docs.columns]

    def start():
        search = PassageSearch(items, window)

        def compute(texts, *before):
            counts, hits, found = [], [], []
            for i in range(0, len(texts), 512):
                n, h, f = search.hits(texts[i:i + 512].to_pylist())
                counts += n
                hits += h
                found += f
            if before:
                olds = [column.to_pylist() for column in before]
                hits = [sorted({*a, *b}) for a, b in zip(hits, olds[0])]
                found = [sorted({*a, *b}) for a, b in zip(found, olds[1])]
            return counts, hits, found
        return compute

    return append_columns(docs, [text, *earlier],
                          "n_words long, hit_words array<long>, found_items array<string>", start)
