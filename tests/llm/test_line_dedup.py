"""Line removal against a plain version, also after documents come and go; cuckoo filters."""

import re

import numpy as np
from pyspark.sql import functions as F

from encore.llm.cuckoo import CuckooFilter
from encore.llm.line_dedup import index_lines

BLANKS = " \t\n\x0b\x0c\r"


def line_of(line):
    key = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))
    return key if len(key) >= 10 else None


def plain_version(rows, min_documents=2):
    holders = {}
    for i, (doc, text) in enumerate(rows):
        for key in {line_of(x) for x in (text or "").split("\n")} - {None}:
            holders.setdefault(key, []).append(2**63 - 1 if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if line_of(x) is None or len(holders[line_of(x)]) < min_documents
                or min(holders[line_of(x)]) >= (2**63 - 1 if doc is None else doc)]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def cleaned(index, **kw):
    return sorted((tuple(r) for r in index.cleaned(**kw).collect()), key=repr)


def made_rows(seed, first, n):
    rng = np.random.default_rng(seed)
    lines = [f"common line number {i}" for i in range(40)] + ["short", "", "   ", "Éa" * 5, "éa" * 5, "𝒳" * 9,
                                                              "𝒳" * 10, "\x85 not a blank \x85", " 123456789\t"]
    texts = ["\n".join(("  " if rng.random() < .3 else "") + (x.upper() if rng.random() < .3 else x)
                       for x in [lines[j] for j in rng.integers(0, len(lines), rng.integers(1, 12))]
                       + [f"line of {seed} and {i} alone"]) for i in range(n)]
    return [(first + i, t) for i, t in enumerate(texts)]


def test_documents_come_and_go(spark):
    old = made_rows(1, 100, 150) + [(7, None), (8, ""), (9, "\n\n"), (100, "common line number 1"),
                                    (None, "common line number 2\nonly a null id has this"),
                                    (None, "only a null id has this"), (10, "very long line " * 100_000)]
    new = made_rows(2, 20, 60) + [(11, "x\n" + "very long line " * 100_000)]
    frame = lambda rows: spark.createDataFrame([(*r, "clash") for r in rows],
                                               "doc_id long, text string, block string").repartition(3)
    index = index_lines(frame(old), shard_bits=2)
    assert cleaned(index) == plain_version(old)
    assert cleaned(index, min_documents=5) == plain_version(old, 5)
    grown = index.add(frame(new))
    assert cleaned(grown) == plain_version(old + new)
    gone = {r[0] for r in (old + new)[::3]} - {None}
    left = [r for r in old + new if r[0] not in gone]
    shrunk = grown.remove(spark.createDataFrame([(g,) for g in gone], "id long"))
    assert cleaned(shrunk) == plain_version(left)
    # Lines that have gone come back as new ones.
    again = [r for r in old + new if r[0] in gone]
    assert cleaned(shrunk.add(frame(again))) == plain_version(old + new)
    back = grown.remove(spark.createDataFrame([(r[0],) for r in new], "id long"))
    assert cleaned(back) == cleaned(index)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = index_lines(docs)
    assert cleaned(index) == []
    more = index.add(spark.createDataFrame([(1, "a line of its own"), (2, "a line of its own ")], docs.schema))
    assert cleaned(more) == [(1, 1, 0, "a line of its own"), (2, 1, 1, "")]
    assert cleaned(more.remove(spark.range(1, 3).select(F.col("id")))) == []


def test_filters_forget_only_what_is_removed():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 60_000, np.uint64)
    keys = np.unique(keys)
    known = CuckooFilter()
    for part in np.array_split(keys, 7):
        known.add(part[~known.contains(part)])
    assert known.contains(keys).all()
    strangers = keys + np.uint64(1)
    assert known.contains(strangers).mean() < 0.003
    known = CuckooFilter(known.to_bytes())
    gone, left = keys[::2], keys[1::2]
    fresh = CuckooFilter()
    fresh.add(keys)
    fresh.remove(gone)
    assert fresh.contains(left).all() and fresh.contains(gone).mean() < 0.003
