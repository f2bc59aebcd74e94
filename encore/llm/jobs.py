"""One job per question over a dataset folder of training data.

Tables: ``documents (doc_id, text, lang, ...)``, ``benchmark (item_id,
text)``, ``pages (page_id, url, ...)``, ``embeddings (vec_id, embedding,
label)`` and ``conversations (conv_id, turn, role, text)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import chat_format, language_id, packing
from encore.llm.decontamination import mark_passages
from encore.llm.fill_middle import fill_in_middle, restored_text
from encore.llm.hash_ring import assign_shards
from encore.llm.line_dedup import index_lines
from encore.llm.ngram_join import similar_documents as join_similar
from encore.llm.span_dedup import repeated_bytes
from encore.llm.url_templates import judge_urls
from encore.llm.vector_dedup import similar_vectors as find_similar_vectors
from encore.llm.word_tokens import read_tokenizer
from encore.tables import read_table

# Longest fitting rule first decides; a rule covers its host and all subdomains.
URL_RULES = [
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block")]


def tokenizer_json(folder: str | None = None) -> str:
    """The word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of learning."""
    docs = read_table(spark, root, "documents")
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.fit_languages(docs.where(~held_out))
    return (language_id.predict_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many words lie in benchmark passages, and a digest of the items found."""
    marked = mark_passages(read_table(spark, root, "documents").select("doc_id", "text"),
                           read_table(spark, root, "benchmark"))
    return marked.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_json(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard (0 to 15) and place in it, with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"))
    return (assign_shards(docs, ["doc_id", "text_crc32"])
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"),
                    F.lit(None).cast("int").alias("grown_shard")))


def repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many bytes lie in strings of 400 bytes that repeat, and a digest of the rest."""
    cut = repeated_bytes(read_table(spark, root, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of near copies (five-word shingles, Jaccard at least 0.8)."""
    return join_similar(read_table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links and component of near copies (same label, cosine at least 0.98)."""
    return find_similar_vectors(read_table(spark, root, "embeddings"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict by URL rules and path templates, with its template and how much of that is blocked."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template", "blocked_share")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all formatted conversations, read back from the formatted text."""
    back = chat_format.read_back(chat_format.format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def filled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's cuts for filling in its middle, with digests of the result and the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, root, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its lines a document with a smaller id holds too, and a digest of the rest."""
    return (index_lines(read_table(spark, root, "documents")).cleaned()
            .select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")))
