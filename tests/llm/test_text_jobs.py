"""Decontamination, languages, packing, sharding and token files against plain versions."""

import re
import os
import struct
import unicodedata
import zlib
from collections import Counter, defaultdict
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import language_id
from encore.llm.decontamination import mark_passages
from encore.llm.exchange import discard, stored
from encore.llm.hash_ring import assign_shards
from encore.llm.packing import pack_documents
from encore.llm.separators import separator_scan
from encore.llm.word_tokens import WordEncoder, read_tokenizer

DOCS = "doc_id long, text string, lang string"
ODD_TEXTS = [None, "", "   ", "a", "A a a", "!!! ...", "It's A's don't, x.", "ΣΑΣ é é 12a",
             "<|endoftext|> Ab", "long " * 3000, "same text", "same text", "Été. À la!, mode;\n\n x", "½", "² Ⅷ 3", "ª"]


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i != 3 else None, t, None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCS)


# --- Decontamination -------------------------------------------------------------

def plain_words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_hits(text, items, size=10):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        tokens = plain_words(item_text)
        n = min(size, len(tokens))
        windows = {tuple(tokens[i:i + n]) for i in range(len(tokens) - n + 1)} if n else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(words), sorted(hit), sorted(found)


def test_passages_match_plain_search(spark):
    rng = np.random.default_rng(3)
    vocabulary = ["the", "a", "ñandú", "cat", "sat", "on", "mat", "x1", "extraordinary", "b"]
    sentence = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, sentence(rng.integers(1, 30))) for i in range(30)]
    items += [(30, None), (31, "..."), (32, "b"), (2, items[2][1]), (33, sentence(90))]
    texts = [sentence(40) + ", " + (items[i % 30][1] or "").upper() + "! " + sentence(30)
             for i in range(60)] + [None, "", "b", items[33][1] if items[33][1] else "b"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for group_bytes in (16 << 20, 500):
        got = {r["doc_id"]: (r["n_words"], r["hit_words"], r["found_items"])
               for r in mark_passages(docs, bench, group_bytes=group_bytes).collect()}
        assert got == {i: plain_hits(t, items) for i, t in enumerate(texts)}


def test_no_benchmark_and_no_documents(spark, odd_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert mark_passages(odd_docs, none).where(F.size("hit_words") > 0).count() == 0
    assert mark_passages(odd_docs.limit(0), none).count() == 0


# --- Languages -------------------------------------------------------------------

def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = language_id.held_out(F.col("doc_id"))
    model = language_id.fit_languages(docs.where(~held), per_language=60)
    judged = language_id.predict_languages(docs.where(held), model)
    assert judged.where(F.col("lang_pred") == F.col("lang")).count() >= 0.97 * judged.count()


def test_texts_without_letters_are_undetermined(odd_docs):
    model = language_id.fit_languages(odd_docs)
    assert {r[0] for r in language_id.predict_languages(odd_docs, model).select("lang_pred").collect()} == {"und"}
    model = language_id.fit_languages(odd_docs.withColumn("lang", F.lit("xx")))
    rows = language_id.predict_languages(odd_docs, model).select("text", "lang_pred", "score").collect()
    for text, lang, score in rows:
        assert lang == ("xx" if any(unicodedata.category(c)[0] == "L" for c in text or "") else "und")
        assert 0 <= score <= 1


# --- Tokens ----------------------------------------------------------------------

def test_words_encode_like_whole_texts():
    source = read_tokenizer(tokenizer_path())
    whole, encoder = Tokenizer.from_str(source), WordEncoder(source, max_words=5)
    for text in ODD_TEXTS[1:] + ["l'été...Ok ?!x,\tİ\x1cb ² ½a", "<|startoftext|>x <|EndOfText|>", ". , a. . b"]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_packing_is_an_exact_cover(odd_docs):
    source = read_tokenizer(tokenizer_path())
    whole = Tokenizer.from_str(source)
    pieces = pack_documents(odd_docs.withColumn("start", F.lit("clash")), source, end_id=1, capacity=64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for doc_id, text, _ in odd_docs.where("text is null or text != 'same text'").collect():
        parts = sorted(documents[doc_id], key=lambda p: p["start"])
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(p["ids"] for p in parts) == struct.pack(f"<{len(ids)}I", *ids)
        assert [p["start"] for p in parts] == [sum(q["length"] for q in parts[:i]) for i in range(len(parts))]
        assert {p["doc_tokens"] for p in parts} == {len(ids)}
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 64


def test_separators_across_blocks(spark):
    rng = np.random.default_rng(5)
    rows, expected = [], set()
    for file in ("a", "b", None):
        ids = np.where(rng.random(500) < 0.1, 9, 1).astype("<u2")
        ids[100:200] = 1  # a document over many blocks
        ids[-1] = 1 if file == "a" else 9  # one file ends without an end id
        ends = [*np.flatnonzero(ids == 9) + 1] + ([500] if file == "a" else [])
        expected |= {(file, i, int(s), int(e - s)) for i, (s, e) in enumerate(zip([0, *ends], ends))}
        rows += [(file, i, ids[i * 7:i * 7 + 7].tobytes()) for i in range(72)]
    rows.append(("empty", 0, None))
    blocks = spark.createDataFrame(rows, "file string, block long, ids binary")
    assert {tuple(r) for r in separator_scan(blocks, 9).collect()} == expected
    assert separator_scan(blocks.limit(0), 9).count() == 0


# --- Shards ----------------------------------------------------------------------

def test_shards_are_even_and_stable(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "'x' as shard")
    docs = docs.union(spark.createDataFrame([(None, "y")] * 40, "doc_id long, shard string"))
    first = assign_shards(docs, ["doc_id"], 16).collect()
    slots = defaultdict(list)
    for r in first:
        slots[r["shard"]].append(r["slot"])
    assert sorted({len(s) for s in slots.values()}) in ([315], [315, 316], [314, 315]) and len(slots) == 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = {r["doc_id"]: r["shard"] for r in assign_shards(docs, ["doc_id"], 17).collect()}
    moved = sum(again[r["doc_id"]] != r["shard"] for r in first if r["doc_id"] is not None)
    assert moved < 0.3 * 5000  # a new table by remainder would move 94 %
    assert assign_shards(docs.limit(0), ["doc_id"]).count() == 0


def test_discard_removes_only_stored_tables(spark, tmp_path):
    given = str(tmp_path / "given")
    spark.range(3).write.parquet(given)
    table = stored(spark.read.parquet(given), "discarded")
    folder = os.path.dirname(urlparse(table.inputFiles()[0]).path)
    assert table.count() == 3 and os.path.isdir(folder)
    discard(table, table, spark.read.parquet(given))
    assert not os.path.exists(folder)
    assert spark.read.parquet(given).count() == 3
