"""The corpus pipeline as a whole: what goes, what stays, and that other columns come through."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, n_words string, "
          "kept string, host string, _row string, lang_pred string")
OTHERS = ["score", "n_words", "kept", "host", "_row", "lang_pred"]


def words(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghilmnoprstu"), 5)) for _ in range(n))


def write(spark, root, texts, benchmark):
    rows = [(i, t, lang, "s", len(t or ""), *[f"{c} {i}" for c in OTHERS]) for i, (t, lang) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")


@pytest.fixture()
def stages(monkeypatch):
    """Results of the stages by name, as ``run`` makes them."""
    seen = {}
    original = corpus_pipeline.stored

    def stored(df, purpose, *rest):
        made = original(df, purpose, *rest)
        seen[purpose.removeprefix("pipeline-")] = made
        return made

    monkeypatch.setattr(corpus_pipeline, "stored", stored)
    return seen


def test_whole_run(spark, tmp_path, stages):
    passage, copied, question = words(1, 55), words(2, 120), words(3, 30)
    texts = [(words(100 + i, 80), "en" if i % 2 else None) for i in range(12)]
    texts += [(f"{words(200 + i, 40)} {passage} {words(300 + i, 40)}", "en") for i in range(3)]
    texts += [(copied, "en"), (copied, "en"), (copied + " more", "en")]
    texts += [(f"{words(400, 40)} {question} {words(401, 9)}", "en"), (None, "en"), ("", None), ("12 ½ !", "en")]
    write(spark, tmp_path, texts, [(1, question), (2, None)])
    result = corpus_pipeline.run(spark, str(tmp_path))
    ids = {name: {r[0] for r in df.select("doc_id").collect()} for name, df in stages.items() if "doc_id" in df.columns}
    assert ids["language_id"] == set(range(19))
    assert len(ids["ngram_join"] & {15, 16, 17}) == 1 and ids["ngram_join"] >= set(range(15)) | {18}
    assert ids["span_dedup"] == ids["ngram_join"]
    assert ids["decontamination"] == ids["span_dedup"] - {18}
    assert {r[0] for r in result.select("doc_id").collect()} == ids["decontamination"]
    cut = {r["doc_id"]: r for r in stages["decontamination"].collect()}
    for i in range(12):  # clean texts stay as they are
        assert cut[i]["text"] == texts[i][0] and cut[i]["lang"] == "en"
    for i in (12, 13, 14):  # repeated passages of over fifty words go
        assert passage[20:-20] not in cut[i]["text"] and len(cut[i]["text"]) == cut[i]["n_chars"] < 500
    for i, row in cut.items():
        assert [row[c] for c in OTHERS] == [f"{c} {i}" for c in OTHERS]


def test_empty_table(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_without_labels_texts_with_letters_stay(spark, tmp_path):
    write(spark, tmp_path, [("some words", None), ("12", None), (None, None)], [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).select(F.max("doc_id")).first()[0] == 0
