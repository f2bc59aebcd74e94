"""Runs into the same table return their own rows; readers take back what writers wrote."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from encore.functions.json_fields import profile_fields
from encore.operators.graph import connected_components
from encore.plans import  social
from encore.plans.common import DAY, dataset_as_of
from encore.sources.files import read_encoded_csv
from encore.sources.sinks import write_delimited


def test_relevance_runs_share_a_table(spark, data_root, scratch):
    root, output = os.path.join(data_root, "sf0.001"), f"{scratch}/relevance"
    as_of = dataset_as_of(spark, root)
    latest = social.user_relevance(spark, root, as_of, output).collect()
    earlier = social.user_relevance(spark, root, as_of - DAY, output).collect()
    assert {r["computed_at"] for r in latest} == {as_of}
    assert {r["computed_at"] for r in earlier} == {as_of - DAY}
    some = spark.createDataFrame([(latest[0]["user_id"],)], "user_id long")
    again = social.user_relevance(spark, root, as_of, f"{scratch}/some", some).collect()
    assert sorted(again) == sorted(r for r in latest if r["user_id"] == latest[0]["user_id"])


def test_scoring_some_users_again_leaves_the_others(spark, data_root, scratch):
    root, output = os.path.join(data_root, "sf0.001"), f"{scratch}/relevance"
    as_of = dataset_as_of(spark, root)
    full = sorted(social.user_relevance(spark, root, as_of, output).collect())
    stored = lambda: sorted(tuple(r) for r in spark.read.parquet(output).select(*full[0].__fields__).collect())
    before = stored()
    some = spark.createDataFrame([(full[0]["user_id"],), (full[-1]["user_id"],), (10**12,)], "user_id long")
    again = social.user_relevance(spark, root, as_of, output, some).collect()
    assert sorted(again) == [r for r in full if r["user_id"] in (full[0]["user_id"], full[-1]["user_id"])]
    assert stored() == before
    # At another time only the given users have scores.
    social.user_relevance(spark, root, as_of - DAY, output, some)
    assert len(stored()) < 2 * len(before) and set(before) < set(stored())


def test_profiles_must_be_json_objects(spark):
    texts = ['{"name":"A"}', '{"name":"A"} junk', "{'name':'A'}", '{"name":"A"},{"name":"B"}', "", None, "{}"]
    rows = spark.createDataFrame([(t,) for t in texts], "profile string")
    names = [r[0] for r in rows.select(profile_fields("profile")["name"]).collect()]
    assert names == ["A", None, None, None, None, None, None]


def test_quoted_keys_read_back(spark, scratch):
    rows = [(1, 'a"b,c'), (2, "plain"), (3, '"')]
    table = spark.createDataFrame(rows, "id long, key string")
    write_delimited(table, f"{scratch}/map", ["id", "key"])
    back = read_encoded_csv(spark, f"{scratch}/map", "id long, key string")
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_long_chain_is_one_component(spark):
    chain = [0, *range(120, 0, -1)]
    follows = spark.createDataFrame(list(zip(chain, chain[1:])) + [(500, 500)], "user_id long, follows_id long")
    labels = connected_components(follows.repartition(8, F.rand(1)))
    assert {(r["component_id"], r["count"]) for r in labels.groupBy("component_id").count().collect()} == {(0, 121), (500, 1)}
