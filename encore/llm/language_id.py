"""Language identification with string kernels.

Two texts are as similar as the n-grams they share: the kernel counts common
n-grams of one to three bytes (presence, not frequency) and divides by the
geometric mean of the texts' own counts.  A fixed set of landmark texts spans
the feature space (Nystroem), and kernel ridge regression learns one scorer
per language against the rest.  Scoring a text is linear in its n-grams, so
whole batches are scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import append_columns

GRAM_BITS = 16
# Texts per matrix product.
_ROWS = 64


def gram_slots(text: str, seen: np.ndarray) -> np.ndarray:
    """Slots of the distinct n-grams of a whole text; ``seen`` is a cleared scratch table."""
    codes = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    grams = codes
    seen[grams] = True
    for _ in range(2):
        if len(grams) < 2:
            break
        grams = (grams[:-1] << np.uint32(8)) | codes[len(codes) - len(grams) + 1:]
        seen[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)] = True
    slots = np.flatnonzero(seen)
    seen[slots] = False
    return slots


def _presence(texts: list[str]) -> np.ndarray:
    rows, seen = np.zeros((len(texts), 1 << GRAM_BITS), np.float32), np.zeros(1 << GRAM_BITS, bool)
    for row, text in zip(rows, texts):
        row[gram_slots(text, seen)] = 1
    return rows


@dataclass
class LanguageModel:
    """``weights`` has one column per language, over n-gram slots."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Best language and its score (0 to 1); ``und`` and 0 without a letter."""
        names, scores = ["und"] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        for at in range(0, len(known), _ROWS):
            rows = known[at:at + _ROWS]
            grams = _presence([texts[i] for i in rows])
            values = (grams @ self.weights) / np.sqrt(grams.sum(1, keepdims=True))
            for i, best, value in zip(rows, values.argmax(1).tolist(), values.max(1).tolist()):
                names[i], scores[i] = self.languages[best], min(1.0, max(0.0, value))
        return names, scores


def _sample(labelled: DataFrame, text: str, lang: str, per_language: int) -> list[tuple]:
    """N-gram presence, packed to bits, and language of about ``per_language`` different texts of each."""
    texts = F.approx_count_distinct(F.xxhash64(text)).alias("n")
    shares = {r[0]: min(1.0, per_language / max(1, r[1])) for r in labelled.groupBy(lang).agg(texts).collect()}
    if not shares:
        return []
    share = F.coalesce(*[F.when(F.col(lang) == name, F.lit(s)) for name, s in sorted(shares.items())])
    draw = F.pmod(F.xxhash64(text), F.lit(1 << 20)) / F.lit(float(1 << 20))
    drawn = (labelled.select(F.col(text).alias("_text"), F.col(lang).alias("_lang"),
                             draw.alias("_draw"), share.alias("_share"))
             .where(F.col("_draw") < F.col("_share")).select("_text", "_lang").distinct())

    def start():
        return lambda texts: [[np.packbits(_presence([t]) > 0).tobytes() for t in texts.to_pylist()]]

    bits = append_columns(drawn, ["_text"], "bits binary", start).select("_lang", "bits")
    return sorted(tuple(r) for r in bits.limit(2 * per_language * len(shares)).collect())


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  per_language: int = 400, landmarks_per_language: int = 40,
                  ridge: float = 1e-3) -> LanguageModel:
    """Learn from a bounded sample of the labelled rows, whole texts each.

    ``per_language`` texts are drawn of each language by a hash of the text,
    and a text that is repeated, however often, counts once;
    the first ``landmarks_per_language`` of them are landmarks.  Rows without
    a language or without a letter teach nothing.  Without any row the model
    answers ``und``.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    rows = _sample(usable, text, lang, per_language)
    names = sorted({name for name, _ in rows})
    if not names:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), np.float32))
    unpack = lambda part: np.unpackbits(
        np.frombuffer(b"".join(b for _, b in part), np.uint8)).reshape(len(part), -1).astype(np.float32)
    marks = unpack([r for n in names for r in [x for x in rows if x[0] == n][:landmarks_per_language]])
    marks /= np.sqrt(marks.sum(1, keepdims=True))
    to_marks = []
    for at in range(0, len(rows), _ROWS):
        part = unpack(rows[at:at + _ROWS])
        to_marks.append((part @ marks.T) / np.sqrt(part.sum(1, keepdims=True)))
    kernel = np.concatenate(to_marks).astype(np.float64)
    among = (marks @ marks.T).astype(np.float64)
    targets = np.array([[float(name == n) for n in names] for name, _ in rows])
    solved = np.linalg.lstsq(kernel.T @ kernel + ridge * len(rows) * among,
                             kernel.T @ targets, rcond=None)[0]
    return LanguageModel(names, (marks.T @ solved).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, judged on whole texts.

    Null texts and texts without a letter are ``und`` with score 0.  Input
    columns named like the new ones are replaced.
    """
    def start():
        return lambda texts: model.predict(texts.to_pylist())

    return append_columns(docs, [text], "lang_pred string, score double", start)


def held_out(key: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a key belongs to the part that no model may learn from."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(parts)) == part
