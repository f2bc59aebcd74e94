"""Group spelling variants: rare words that differ by one letter from a much more frequent one.

Words that differ by one inserted, deleted or replaced letter agree in their
first or in their last half.  So words meet only others with an equal half,
and the work grows with the vocabulary and not with its square.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import tidy
from encore.llm.exchange import stored
from encore.llm.position_index import PositionIndex

# Latin letters in lower case, and those beyond A-Z in either.
LETTERS = "[a-zÀ-ÿ]"

# Distinct words that a task counts, and pairs that it finds, before it passes them on.
_COUNTED, _PAIRS = 400_000, 1 << 16


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = 7) -> DataFrame:
    """``(word, n)``: how often each run of at least ``min_letters`` letters occurs, A-Z in lower case."""
    pattern = re.compile(f"{LETTERS}{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words, counts = pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())
            seen.clear()
            return pa.RecordBatch.from_arrays([words, counts], names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                # In bytes, lower() changes A-Z only.
                seen.update(pattern.findall((value.as_py() or "").encode().lower().decode()))
                if len(seen) > _COUNTED:
                    yield counted()
        yield counted()

    return (docs.select(text).mapInArrow(tidy(run), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _halves(words: DataFrame) -> DataFrame:
    """Each word under both halves of its length, and of the next length for words with a letter more."""
    length = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    rest = F.col("size") - half
    return (sized.select("word", "n", "size", F.explode(F.array(
        F.struct(F.lit(True).alias("first"), F.substring(F.col("word"), F.lit(1), half).alias("half")),
        F.struct(F.lit(False).alias("first"), F.right(F.col("word"), rest).alias("half")))).alias("_h"))
        .select("size", "_h.first", "_h.half", "word", "n"))


def _near_in_group(group: list[tuple]) -> Iterator[tuple]:
    """``(word, near, near_n)`` among words with an equal half; those with equal first halves count there only."""
    index = PositionIndex([row[3] for row in group])
    for size, first, _, word, n in group:
        # A word is asked for in the groups of its own length, and only found in the others.
        if len(word) != size:
            continue
        for i in index.near(word):
            other, other_n = group[i][3:]
            if first or word[:size // 2] != other[:size // 2]:
                yield word, other, other_n
                if len(other) < size:
                    yield other, word, n


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: in both directions, every pair of distinct words one letter apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        pairs = (pair for _, group in groupby(rows, key=itemgetter(0, 1, 2)) for pair in _near_in_group(list(group)))
        for part in batched(pairs, _PAIRS):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*part), (pa.string(), pa.string(), pa.int64()))],
                names=["word", "near", "near_n"])

    meeting = ("size", "first", "half")
    return (_halves(words).repartition(*meeting).sortWithinPartitions(*meeting)
            .mapInArrow(tidy(run), "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where forms lead.  Each step doubles the distance, so few are needed."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = steps.select("word", "root").join(further, "root", "left")
        steps = stored(joined.select("word", F.coalesce("_next", "root").alias("root"),
                                     F.col("_next").isNotNull().alias("moved")), "spelling-roots")
        if not steps.where("moved").limit(1).count():
            return steps.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = 7, min_count: int = 2,
                      times: int = 10) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)``, a row per word of the corpus.

    Words are runs of Latin letters, A-Z in lower case, of at least
    ``min_letters`` that occur ``min_count`` times or more.  ``n_near`` counts
    the other words one letter apart.  ``form`` is the most frequent of them
    (of equally frequent ones the first in code-point order) if it occurs at
    least ``times`` as often, else null.  ``root`` is where forms lead, or
    the word itself.  Null texts have no words; every row of repeated ones counts.
    """
    words = stored(word_counts(docs, text, min_letters).where(F.col("n") >= min_count), "spelling-words")
    best = F.min(F.struct(-F.col("near_n"), "near")).alias("_best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("_best.col1")
    joined = words.join(near, "word", "left")
    judged = stored(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form_n >= times * F.col("n"), F.col("_best.near")).alias("form"),
        F.when(form_n >= times * F.col("n"), form_n).alias("form_n")), "spelling-forms")
    return (judged.join(_roots(judged.where("form is not null")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))
