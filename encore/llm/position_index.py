"""Find words that differ by one letter, many at a time, with sets kept as bits.

For every position and letter the index holds one bit per word: does it have
this letter there?  A word is compared with all indexed words at once.  Letter
by letter, three sets are carried on: words equal so far, words with one letter
replaced so far, and words that lack one of the letters so far, whose later
letters stand one position earlier.
"""

from __future__ import annotations

from collections.abc import Iterator


class PositionIndex:
    """Sets of words are integers; bit ``i`` stands for ``words[i]``."""

    def __init__(self, words: list[str]):
        self._everything = (1 << len(words)) - 1
        self._letters: list[dict[str, int]] = [{} for _ in range(max(map(len, words), default=0))]
        self._lengths: dict[int, int] = {}
        for i, word in enumerate(words):
            bit = 1 << i
            self._lengths[len(word)] = self._lengths.get(len(word), 0) | bit
            for letters, letter in zip(self._letters, word):
                letters[letter] = letters.get(letter, 0) | bit

    def near(self, word: str) -> Iterator[int]:
        """Numbers of the words that ``word`` becomes when one letter is replaced or left out.

        ``word`` must not be longer than the longest indexed word.
        """
        same, replaced, shorter, earlier = self._everything, 0, 0, {}
        for letters, letter in zip(self._letters, word):
            here = letters.get(letter, 0)
            equal = same & here
            shorter = (shorter & earlier.get(letter, 0)) | same
            replaced = (replaced & here) | (same ^ equal)
            same, earlier = equal, letters
        found = (replaced & self._lengths.get(len(word), 0)) | (shorter & self._lengths.get(len(word) - 1, 0))
        while found:
            least = found & -found
            yield least.bit_length() - 1
            found ^= least
