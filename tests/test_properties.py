"""Properties checked on generated inputs against brute-force Python."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from encore.sources.sinks import upsert_table

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

plays_strategy = st.lists(
    st.tuples(st.integers(0, 40), st.integers(1, 6), st.integers(1, 8)), min_size=1, max_size=60)


def _pair_counts(rows):
    songs = defaultdict(set)
    for _, u, s in rows:
        songs[u].add(s)
    out = Counter()
    for ss in songs.values():
        for a, b in combinations(sorted(ss), 2):
            out[(a, b)] += 1
    return out


edge_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3),
                               st.one_of(st.none(), st.sampled_from([0.1, 0.5, 0.9])),
                               st.integers(0, 5)), min_size=1, max_size=20)


@SETTINGS
@given(rows=edge_rows, split=st.integers(0, 20))
def test_upsert_is_order_and_split_independent(spark, rows, split):
    schema = "user_id long, follows_id long, relevance_score double, updated_at long"
    keys, order = ["user_id", "follows_id"], ["updated_at", "relevance_score"]
    whole = upsert_table(None, spark.createDataFrame(rows, schema), keys, order)
    first = upsert_table(None, spark.createDataFrame(rows[split:] or rows[:1], schema), keys, order)
    later = spark.createDataFrame(rows[:split] or rows[:1], schema)
    stepwise = upsert_table(upsert_table(first, later, keys, order), later, keys, order)
    assert _as_set(whole) == _as_set(stepwise)


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


INT_FIELD = re.compile(r"\s*[+-]?[0-9]+\s*")


def _python_parse(value):
    fields = value.split(",")
    if len(fields) < 3:
        return None
    out = []
    for f in fields[:3]:
        if not INT_FIELD.fullmatch(f):
            return None
        n = int(f.strip())
        if not -2**63 <= n < 2**63:
            return None
        out.append(n)
    return tuple(out)
