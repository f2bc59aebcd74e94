"""From raw documents to packed training sequences.

``run(spark, root)`` applies the stages to the ``documents`` table of a
dataset folder.  Every stage's result is written and read again, so a later
failure never repeats earlier work.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontamination import mark_passages
from encore.llm.exchange import stored
from encore.llm.jobs import tokenizer_json
from encore.llm.language_id import fit_languages, predict_languages
from encore.llm.ngram_join import similar_documents
from encore.llm.packing import pack_documents
from encore.llm.span_dedup import repeated_bytes
from encore.tables import read_table

# Repeated passages from this length on are cut.
SPAN_BYTES = 266


def _free_name(docs: DataFrame) -> str:
    """A column name that the documents don't have."""
    name = "_row"
    while name in docs.columns:
        name += "_"
    return name


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """A number for each row, which tells rows with equal or null ids apart.

    The numbers depend on how the input is split, which can change from one
    read to the next, so they are written once with their rows, packed tightly
    as they hold all texts.
    """
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-rows", "zstd")


def _packed(docs: DataFrame, *apart: str) -> tuple[DataFrame, str]:
    """Each row's columns in one, but for those set ``apart``, so that no stage's new column meets an equal name."""
    name = _free_name(docs)
    others = [docs[f"`{c}`"] for c in docs.columns if c not in apart]
    return docs.select(F.struct(*others).alias(name), *apart), name


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without a letter.

    Letters alone decide: a text stays whichever language it is in, also when
    the documents' labels teach none.  The label ``und`` names no language.
    Documents without a label get the predicted language as theirs.
    """
    model = fit_languages(docs.where(F.col("lang") != "und"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows, name = _packed(docs, "text", "lang")
    judged = predict_languages(rows, model).where(F.col("lang_pred") != "und")
    return (judged.withColumn("lang", F.coalesce("lang", "lang_pred"))
            .select(f"{name}.*", "text", "lang").select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that similar word n-grams connect."""
    name = _free_name(docs)
    rows = _numbered(docs, name)
    groups = similar_documents(rows, key=name)
    kept = groups.where(F.col("component_id") == F.col(name)).select(name)
    return rows.join(kept, name, "left_semi").select(*docs.columns)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings of 266 bytes that occur elsewhere; a document that loses everything goes.

    That is the length of about fifty words.  A character that a cut would
    split goes with the cut.  The other columns travel with their text as its
    key, so nothing has to be joined back.
    """
    rows, name = _packed(docs.drop("n_chars"), "text")
    text = F.try_validate_utf8(F.col("kept"))
    cut = repeated_bytes(rows, key=name, length=SPAN_BYTES)
    cut = cut.where((F.octet_length("kept") > 0) | (F.col("n_bytes") == 0))
    cut = cut.select(f"{name}.*", F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept")), "�", ""))
                     .alias("text"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    rows, name = _packed(docs, "text")
    marked = mark_passages(rows, read_table(spark, root, "benchmark")).where(F.size("hit_words") == 0)
    return marked.select(f"{name}.*", "text").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents with their tokens and their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_json(), end_id=1)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_join", drop_near_copies),
    ("span_dedup", cut_repeated_spans),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name}")
    return docs
