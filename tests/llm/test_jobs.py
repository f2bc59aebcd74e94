"""Digests and counts that the jobs derive from their operators, against plain versions."""

import hashlib
import os

import numpy as np
import pytest

from encore.llm import jobs
from tests.llm.test_line_dedup import plain_version as plain_lines
from tests.llm.test_text_jobs import plain_hits

DOCS = "doc_id long, text string, lang string, n_words long, kept string"


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = np.random.default_rng(8)
    root = str(tmp_path_factory.mktemp("tables"))
    word = lambda: "".join(rng.choice(list("abcdeé"), rng.integers(1, 9)))
    line = lambda: " ".join(word() for _ in range(12))
    shared, passage = [line() for _ in range(10)], " ".join(word() for _ in range(150))
    texts = [None, "", "\n", "½", "one"]
    for i in range(60):
        own = [line() for _ in range(3)] + [shared[j] for j in rng.integers(0, 10, 2)] + [passage] * (i % 7 == 0)
        texts.append("\n".join(own))
    rows = [(i, t, "xx" if i % 3 else None, 1, "clash") for i, t in enumerate(texts)]
    items = [(1, shared[0]), (2, shared[1] + " " + line()), (30, "one"), (4, None), (5, passage)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts, items


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_lines(spark, tables):
    root, texts, _ = tables
    expected = {(*r[:3], digest(r[3])) for r in plain_lines(list(enumerate(texts)))}
    assert rows_of(jobs.deduplicated_lines(spark, root)) == expected
    assert sum(r[2] for r in expected) > 50


def test_repeated_spans(spark, tables):
    root, texts, _ = tables
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for b in raw:
        for i in range(len(b) - 399):
            seen[b[i:i + 400]] = seen.get(b[i:i + 400], 0) + 1
    expected = set()
    for key, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                gone[i:i + 400] = True
        spans = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        expected.add((key, len(b), int(gone.sum()), spans, digest(bytes(np.frombuffer(b, np.uint8)[~gone]))))
    assert rows_of(jobs.repeated_spans(spark, root)) == expected and max(r[3] for r in expected) == 1


def test_benchmark_passages(spark, tables):
    root, texts, items = tables
    expected = set()
    for key, text in enumerate(texts):
        n, hit, found = plain_hits(text, items)
        expected.add((key, n, len(hit), len(found), digest(",".join(found)), bool(hit)))
    assert rows_of(jobs.contaminated_documents(spark, root)) == expected
    assert len({r[4] for r in expected}) > 3


def test_languages_and_shards_cover_every_document(spark, tables):
    root, texts, _ = tables
    judged = jobs.document_languages(spark, root).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in judged} == {
        i: "xx" if any(c.isalpha() for c in t or "") else "und" for i, t in enumerate(texts)}
    shards = jobs.sharded_documents(spark, root).collect()
    assert {(r["doc_id"], r["size"]) for r in shards} == {(i, len((t or "").encode()) + 1) for i, t in enumerate(texts)}
    counts = np.bincount([r["shard"] for r in shards], minlength=16)
    assert len(counts) == 16 and counts.max() - counts.min() <= 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer folder is set")
def test_packed_pieces_cover_every_document(spark, tables):
    root, texts, _ = tables
    pieces = jobs.packed_documents(spark, root).collect()
    total = {}
    for r in pieces:
        total[r["doc_id"]] = total.get(r["doc_id"], 0) + r["length"]
    assert total == {r["doc_id"]: r["doc_tokens"] for r in pieces} and set(total) == set(range(len(texts)))
