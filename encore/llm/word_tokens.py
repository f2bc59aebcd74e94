"""Token ids of whole texts, encoding every distinct word once per task.

The tokenizer treats white space as a boundary: no token spans it, and what
stands on one side never changes the ids on the other.  A text's ids are
therefore the ids of its space-separated parts, joined.  Natural text
repeats its words, so looking parts up costs far less than encoding them.
"""

from __future__ import annotations

import re
import struct

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_BYTES = 4

# A run of Latin letters, then punctuation: two units of their own for the tokenizer.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# A mark between a letter and a space is a unit of its own, so it can stand apart.
_MARK = re.compile(rb"(?<=[a-z])([.,]) ")


class WordEncoder(dict):
    """Maps a part of a text to its ids as little-endian unsigned 32-bit integers.

    ``max_words`` bounds the memory: a full table is emptied and refilled.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 500_000):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._max_words = max_words
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelled = {c: spell(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def __missing__(self, part: bytes) -> bytes:
        text = part.decode()
        plain = _PLAIN.fullmatch(text)
        if plain is None:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            value = struct.pack(f"<{len(ids)}I", *ids)
        elif plain[2]:
            value = self[plain[1].lower().encode()] + self._encode_unit(plain[2])
        else:
            value = self._encode_unit(text.lower())
        self[part] = value
        return value

    def _encode_unit(self, unit: str) -> bytes:
        if not unit.isascii():
            unit = unit.translate(self._spelled)
        ids = [t.id for t in self._model.tokenize(unit)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for null."""
        if not text:
            return b""
        if len(self) > self._max_words:
            self.clear()
        raw = text.encode()
        if b"<|" not in raw:  # names of special tokens are case-sensitive
            raw = raw.lower()
        parts = _MARK.sub(rb" \1 ", raw.replace(b"\n", b" ")).split(b" ")
        return b"".join(map(self.__getitem__, parts))


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, which tasks get with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()
