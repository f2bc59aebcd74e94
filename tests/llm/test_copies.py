"""Near copies, repeated spans, vectors and the whole pipeline against plain versions."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm.ngram_join import similar_documents
from encore.llm.shingle_trie import SetTrie, linked
from encore.llm.span_dedup import COVER, PERIOD, repeated_bytes
from encore.llm.vector_dedup import similar_vectors


class Groups:
    """Plain union of linked rows."""

    def __init__(self, n):
        self.of = list(range(n))

    def link(self, a, b):
        old, new = self.of[a], self.of[b]
        self.of = [new if x == old else x for x in self.of]

    def least(self, keys):
        return [min((k for k, g in zip(keys, self.of) if g == own and k is not None), default=None)
                for own in self.of]


def words(rng, n):
    return [f"w{x}" for x in rng.integers(0, 3000, n)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, very short and missing ones."""
    rng = np.random.default_rng(2)
    base, passage = [words(rng, n) for n in (300, 80, 40, 500, 6)], words(rng, 120)
    out = [None, None, "", " \n ", "one", "ONE", "one two", "été " * 900, "x" * 1500]
    for b in base * 6:
        own = list(b)
        for i in rng.integers(0, len(own), int(rng.integers(0, 1 + len(own) // 40))):
            own[i] = "changed"
        out.append(" ".join(own))
    out += [" ".join(words(rng, 60) + passage + words(rng, 60)) for _ in range(12)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 10 else i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, kept string").repartition(5)


def test_ngram_join(docs, texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    groups = Groups(len(sets))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                groups.link(i, j)
    keys = [None if i == 10 else i for i in range(len(texts))]
    expected = Counter(zip(keys, map(len, sets), groups.least(keys)))
    assert Counter(tuple(r) for r in similar_documents(docs).collect()) == expected
    assert similar_documents(docs.limit(0)).count() == 0


def test_trie_joins_parts():
    sets = [np.arange(10, dtype=np.uint64), np.arange(9, dtype=np.uint64), np.arange(50, 60, dtype=np.uint64)]
    trie = SetTrie(sets, np.array([10, 9, 10]))
    assert linked(trie, 80) == [(0, 1)]
    assert linked(trie, 80, np.array([0, 0, 1])) == []


def test_cover_has_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_bytes(docs, texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + 400] for b in raw for i in range(len(b) - 399))
    expected = Counter()
    for i, b in enumerate(raw):
        gone = bytearray(len(b))
        for at in range(len(b) - 399):
            if seen[b[at:at + 400]] > 1:
                gone[at:at + 400] = b"\1" * 400
        expected[(None if i == 10 else i, len(b), bytes(x for x, g in zip(b, gone) if not g))] += 1
    got = repeated_bytes(docs).collect()
    assert Counter((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in got) == expected
    assert all(r["n_bytes"] - len(r["kept"]) == sum(s["stop"] - s["start"] for s in r["removed"]) for r in got)
    assert repeated_bytes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shared, cut", [(399, 0), (400, 400), (401, 401)])
def test_repeats_go_from_the_given_length_on(spark, shared, cut):
    rng = np.random.default_rng(shared)
    passage = "".join(rng.choice(list("abcdefgh"), shared))
    docs = spark.createDataFrame([(1, "1" + passage + "2"), (2, "3" + passage + "4")], "doc_id long, text string")
    assert [r["n_bytes"] - len(r["kept"]) for r in repeated_bytes(docs).collect()] == [cut, cut]


def test_very_long_words_that_swap_letters_differ(spark):
    word = np.array(list("ab" * 5000))
    word[4096] = "c"
    other = word.copy()
    other[[0, 4096]] = other[[4096, 0]]
    docs = spark.createDataFrame([(1, "".join(word)), (2, "".join(other)), (3, "".join(word).upper())],
                                 "doc_id long, text string")
    assert {tuple(r) for r in similar_documents(docs).collect()} == {(1, 1, 1), (2, 1, 2), (3, 1, 1)}


def test_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 8))
    rows = [(i, (centres[i % 40] + rng.normal(size=8) * 0.06).tolist(), i % 2) for i in range(600)]
    rows += [(600 + i, rows[0][1], 0) for i in range(30)]
    bad = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 3]
    rows += [(700 + i, v, 0) for i, v in enumerate(bad)] + [(800, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in similar_vectors(table).collect()}
    good = [r for r in rows if r[0] < 700]
    unit = np.array([v for _, v, _ in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([label for _, _, label in good])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    groups = Groups(len(good))
    for i, j in zip(*np.nonzero(near)):
        if groups.of[i] != groups.of[j]:
            groups.link(i, j)
    found = sum(got[r[0]]["n_links"] for r in good)
    assert 0.95 * near.sum() <= found <= near.sum()
    assert [got[r[0]]["component_id"] for r in good] == groups.least([r[0] for r in good])
    for r in rows[len(good):]:
        assert tuple(got[r[0]]) == (r[0], 0, r[0], True)
    assert similar_vectors(table.limit(0)).count() == 0


def test_pipeline_stages(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, root)
        assert result.columns == docs.columns, name
        before, docs = docs.count(), spark.createDataFrame(result.collect(), docs.schema)
        assert 0.5 * before < docs.count() <= before, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.count()


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_spans])
def test_stages_keep_rows_together_when_splits_change(spark, scratch, stage):
    """The input is split otherwise when the result is read than when the stage began."""
    rng = np.random.default_rng(5)
    texts = {i: " ".join(words(rng, 100)) for i in range(240)}
    rows = [(i, t, "xx", "made up", len(t)) for i, t in texts.items()]
    rows += [(1000 + i, texts[i], "xx", "made up", len(texts[i])) for i in range(0, 240, 3)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .repartition(12, "doc_id").write.option("maxRecordsPerFile", 30).parquet(f"{scratch}/documents"))
    docs = spark.read.parquet(f"{scratch}/documents")
    setting = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(setting, 6)
        result = stage(spark, docs, scratch)
        spark.conf.set(setting, 3)
        got = result.collect()
    finally:
        spark.conf.unset(setting)
    assert len(got) == (240 if stage is corpus_pipeline.drop_near_copies else 160)
    assert len({r["text"] for r in got}) == len(got)
    for r in got:
        assert r["text"] == texts[r["doc_id"] % 1000]


@pytest.mark.parametrize("labels", [[None], ["und"], ["und", "xx"], ["xx", None]])
def test_texts_with_letters_stay_whatever_their_labels(spark, labels):
    texts = ["a plain text", "été", "один текст", "another text", None, "", "12 !?"]
    rows = [(i, t, labels[i % len(labels)]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    # Missing labels are filled in where others taught a language.
    expected = [(i, t, lang or ("xx" if "xx" in labels else None)) for i, t, lang in rows[:4]]
    assert sorted(tuple(r) for r in kept.collect()) == expected
