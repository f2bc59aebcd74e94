"""Fill-in-middle texts against a plain version, and the rank index against its offsets."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm.fill_middle import fill_in_middle, restored_text
from encore.llm.jobs import filled_documents
from encore.llm.rank_index import RankIndex

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(key, text):
    text = text or ""
    ends = [0] + [m.end() for m in TOKEN.finditer(text)]
    n = len(ends) - 1
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((ends[h1 % (n + 1)], ends[h2 % (n + 1)]))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_match_plain_version(spark):
    rng = np.random.default_rng(2)
    words = ["a", "été", "naïve", "𝒳y", " ", "\x85", "<P", ">", "<", "\x1c", "long" * 300]
    gaps = [" ", "\n", "\t\t", "\x0b\x0c\r ", "  "]
    pick = lambda parts: parts[rng.integers(len(parts))]
    texts = ["".join(pick(words) + pick(gaps) * int(rng.integers(0, 2)) for _ in range(rng.integers(1, 90)))
             for _ in range(300)]
    texts += [None, "", " ", "\n\n", "x", " x", "x ", "a <M> b", "<P>", "word " * 200_000, "𝒳" * 100_000]
    rows = [(i if i % 50 else None, t, "clash") for i, t in enumerate(texts * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = fill_in_middle(docs).withColumn("back", restored_text(F.col("output"), F.col("form")))
    got = sorted((tuple(r) for r in made.collect()), key=repr)
    assert got == sorted(((k, t or "", *plain_version(k, t), t or "") for k, t, _ in rows), key=repr)
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("jump", [0, 5, 1000, 10**7])
def test_rank_index_returns_every_offset(jump):
    rng = np.random.default_rng(jump)
    steps = rng.integers(1, 12, 20_000)
    steps[rng.random(len(steps)) < 0.01] += jump
    offsets = np.concatenate([[0], np.cumsum(steps)])
    index = RankIndex(offsets)
    assert (index.offsets_of(np.arange(len(offsets))) == offsets).all()
    assert jump > 100 or len(index.firsts) < len(offsets) / 100
    assert len(RankIndex(offsets[:0]).firsts) == 0


def test_registered_digests(spark, tmp_path):
    texts = ["one two  three\nfour ", None, "", "a<S>b c"] * 8
    (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
     .write.parquet(f"{tmp_path}/documents.parquet"))
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = {(k, *v[:4], digest(v[4]), digest(t or ""))
                for k, t in enumerate(texts) for v in [plain_version(k, t)]}
    assert {tuple(r) for r in filled_documents(spark, str(tmp_path)).collect()} == expected
