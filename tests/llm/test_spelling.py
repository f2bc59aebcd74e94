"""Spelling variants against comparing all words with each other."""

import re
from collections import Counter

import numpy as np

from encore.llm.spelling import spelling_variants


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_version(texts):
    counts = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_apart(v, w)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, n, len(near[w]), forms[w], counts[forms[w]] if forms[w] else None, root))
    return rows


def test_variants_match_plain_version(spark):
    rng = np.random.default_rng(4)
    letters = list("abcé÷Àß")
    words = ["".join(rng.choice(letters, rng.integers(7, 11))) for _ in range(60)]
    for _ in range(400):  # variants of words, and of variants
        w, i = words[rng.integers(len(words))], rng.integers(0, 7)
        cut = [w[:i] + w[i + 1:], w[:i] + str(rng.choice(letters)) + w[i:], w[:i] + "x" + w[i + 1:]]
        words.append(cut[rng.integers(3)])
    # A chain of forms: each word is ten times as frequent as the one before.
    chain = ["aaaaaaaa", "aaaaaaab", "aaaaaabb", "aaaaabbb"]
    texts = [" ".join(rng.choice(words, 30)).upper() if i % 3 else " 9".join(rng.choice(words, 40))
             for i in range(400)]
    texts += [" ".join(w for w, n in zip(chain, (2, 20, 200, 2000)) for _ in range(n)), None, "", "short 12",
              "Z" * 70 + "q" * 9000, "z" * 70 + "Q" * 8999, "z" * 70 + "q" * 9000, "z" * 70 + "Q" * 8999]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(4)
    got = spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    expected = plain_version(texts)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert max(n for _, _, n, *_ in expected) > 3 and ("aaaaaaaa", 2, 1, "aaaaaaab", 20, "aaaaabbb") in expected
    assert spelling_variants(docs.limit(0)).count() == 0
