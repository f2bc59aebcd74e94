"""Rearrange texts so that a model learns to fill in their middle.

Two cuts at token boundaries part a text into prefix, middle and suffix, and
the middle moves to the end behind marks.  The cuts are drawn from the
document's key, so every run, and every retry of a task, makes the same ones.
A learned index over the boundaries of a batch of texts finds where they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import append_columns
from encore.llm.rank_index import RankIndex

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Bytes of texts that are indexed together.
_INDEXED = 4 << 20


def token_ends(body: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Byte offsets after each token of texts that lie end to end.

    A token is a word with the white space before it; white space at the end
    of a text is a token too.  ``stops`` are the ends of the non-empty texts.
    """
    space = _SPACE[body]
    last = np.ones(len(body), bool)
    last[:-1] = space[1:]
    last &= ~space
    last[stops - 1] = True
    return np.flatnonzero(last) + 1


def _cuts(body: np.ndarray, sizes: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Tokens, code points of the prefix and code points of the middle of each text.

    ``first`` and ``second`` are two random numbers for each.
    """
    out = np.zeros((3, len(sizes)), np.int64)
    stops = np.cumsum(sizes)
    some = np.flatnonzero(sizes)
    if not len(some):
        return out
    ends = token_ends(body, stops[some])
    until = np.searchsorted(ends, stops[some], "right")
    before = np.concatenate([[0], until[:-1]])
    n = until - before
    # Offsets in code points: bytes that continue a character don't count.
    points = np.concatenate([[0], np.cumsum((body & 0xC0) != 0x80)])
    index = RankIndex(np.concatenate([[0], points[ends]]))
    a, b = first[some] % (n + 1), second[some] % (n + 1)
    start, low, high = (index.offsets_of(before + k) for k in (0, np.minimum(a, b), np.maximum(a, b)))
    out[:, some] = n, low - start, high - low
    return out


def _measure(texts: pa.Array, first: pa.Array, second: pa.Array) -> list:
    texts = texts.fill_null("")
    sizes = pa.compute.binary_length(texts).to_numpy().astype(np.int64)
    draws = first.to_numpy(), second.to_numpy()
    parts, at = [], 0
    group = np.cumsum(sizes) // _INDEXED
    for stop in [*(np.flatnonzero(np.diff(group)) + 1), len(texts)]:
        body = np.frombuffer("".join(texts[at:stop].to_pylist()).encode(), np.uint8)
        parts.append(_cuts(body, sizes[at:stop], *[d[at:stop] for d in draws]))
        at = stop
    return [pa.array(column) for column in np.concatenate(parts, 1)]


def _draw(key: Column, seed: str, number: int) -> Column:
    """The ``number``-th 32-bit random number of a key; null keys draw alike."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: str = "42",
                   percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """``(key, text, n, form, prefix_chars, middle_chars, output)``, a row per document.

    ``n`` counts the text's tokens.  About ``percent`` of the documents are
    rearranged: ``spm`` puts the suffix before the prefix, ``psm`` after it.
    The others are ``plain`` and stay as they are, and so do null (read as
    empty) and empty texts and those that contain a mark.  Lengths are in code points, null
    for plain documents.  Repeated rows stay and are cut alike.
    """
    kept = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    drawn = kept.select("*", *[_draw(F.col("_key"), seed, i).alias(f"_h{i}") for i in (1, 2)])
    cut = append_columns(drawn, ["_text", "_h1", "_h2"], "n long, _prefix long, _middle long", lambda: _measure)
    body, key_ = F.col("_text"), F.col("_key")
    plain = ((body == "") | (_draw(key_, seed, 3) % 100 >= percent)
             | body.contains(PREFIX) | body.contains(SUFFIX) | body.contains(MIDDLE))
    form = (F.when(plain, "plain")
            .when(_draw(key_, seed, 4) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    named = cut.withColumn("form", form)
    p, m = F.col("_prefix").cast("int"), F.col("_middle").cast("int")
    prefix, middle = F.substring(body, F.lit(1), p), F.substring(body, p + 1, m)
    suffix = F.substring(body, p + m + 1, F.char_length(body))
    output = (F.when(F.col("form") == "plain", body)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix,
                                                     F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return named.select(
        key_.alias(key), body.alias(text), "n", "form", F.when(moved, F.col("_prefix")).alias("prefix_chars"),
        F.when(moved, F.col("_middle")).alias("middle_chars"), output.alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made of; no text that is rearranged contains a mark."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
