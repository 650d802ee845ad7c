"""Tests that the steps shared by all training jobs minimize shuffling and caching of ratings."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starcast.models import boosting, histograms
from starcast.models.boosting import BoostedModel
from starcast.operators.lookup import lookup, plan_salting
from starcast.plans import queries
from tests.support import TINY_SETTINGS, executed_plan, collect_sorted, session_settings

ROW_CNT = 30_000


@pytest.fixture
def facts(spark):
    return spark.range(ROW_CNT).selectExpr(
        "id AS line_no", "nullif(id % 701, 5) AS user", "nullif(id % 499, 7) AS shop"
    )


@pytest.fixture
def tables(spark):
    pairs = spark.range(900).selectExpr(
        "id % 701 AS user", "id % 499 AS shop", "id AS tips"
    )
    shops = spark.range(400).selectExpr("id AS shop", "-id AS stars")
    return [(pairs, ["user", "shop"]), (shops, ["shop"])]


def assert_equals_plain_joins(joined, facts, lookup_tables):
    for table, join_keys in lookup_tables:
        facts = facts.join(table, join_keys, "left")
    assert joined.columns == facts.columns
    assert collect_sorted(joined) == collect_sorted(facts)


def test_composite_key_join_reuses_single_key_shuffle(facts, tables, no_broadcast):
    joined = lookup(facts, *tables, hashed=True)
    assert executed_plan(joined).count("Exchange") == 3
    assert_equals_plain_joins(joined, facts, tables)


def test_shuffle_is_reused_across_broadcast_join(spark, facts, tables, no_broadcast):
    tables.insert(
        1,
        (F.broadcast(spark.range(50).selectExpr("id AS user", "1 AS fans")), ["user"]),
    )
    joined = lookup(facts, *tables, hashed=True)
    assert executed_plan(joined).count("- Exchange") == 3
    assert_equals_plain_joins(joined, facts, tables)


def test_lookup_handles_mismatched_join_key_types(facts, tables, no_broadcast):
    facts = facts.withColumn("shop", F.col("shop").cast("int"))
    assert_equals_plain_joins(lookup(facts, *tables, hashed=True), facts, tables)


def test_hot_key_is_salted_instead_of_reusing_shuffle(
    spark, facts, tables, no_broadcast
):
    facts = facts.withColumn("shop", F.expr("if(line_no % 3 = 0, 0, shop)"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup(facts, *tables, hashed=True)
        partition_ids = (
            joined.withColumn("task", F.spark_partition_id()).toPandas().task
        )
    assert partition_ids.value_counts().max() < 0.2 * ROW_CNT
    assert_equals_plain_joins(joined, facts, tables)


@pytest.mark.parametrize("partitions", ["2", "3", "8"])
def test_hot_key_adds_no_extra_shuffle(spark, facts, tables, no_broadcast, partitions):
    facts = facts.withColumn("shop", F.expr("if(line_no % 3 > 0, 0, shop)"))
    pairs = spark.range(1_400).selectExpr(
        "id % 700 AS user", "id DIV 700 AS shop", "id AS tips"
    )
    tables[0] = pairs, ["user", "shop"]
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert plan_salting(facts, ["shop"])[0].hot
        joined = lookup(facts, *tables, hashed=True)
        assert executed_plan(joined).count("Exchange") == 3
        assert_equals_plain_joins(joined, facts, tables)


def test_hot_key_does_not_duplicate_rows_with_single_partition(
    spark, facts, tables, no_broadcast
):
    facts = facts.withColumn("shop", F.expr("if(line_no % 3 > 0, 0, shop)"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_equals_plain_joins(lookup(facts, *tables, hashed=True), facts, tables)


def test_lookup_handles_hot_key_with_mismatched_join_key_types(
    spark, facts, tables, no_broadcast
):
    facts = facts.selectExpr(
        "line_no", "int(user) AS user", "if(line_no % 3 = 0, 0, shop) AS shop"
    )
    tables[0] = spark.range(700).selectExpr("id AS user", "0L AS shop", "id"), [
        "user",
        "shop",
    ]
    assert_equals_plain_joins(lookup(facts, *tables, hashed=True), facts, tables)


def test_uniform_keys_skip_frequent_items_sketch(facts, monkeypatch):
    monkeypatch.setattr(
        "starcast.operators.lookup.frequent_items", lambda *_: pytest.fail()
    )
    assert [plan.hot for plan in plan_salting(facts, ["user"], ["user", "shop"])] == [
        (),
        (),
    ]


def test_packed_fit_caches_only_current_round_blocks(spark, facts, monkeypatch):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def node_sums_spy(*args):
        cached_rdd_counts.append(len(get_cached_rdd_ids() - initial_rdd_ids))
        return original_node_sums(*args)

    cached_rdd_counts = []
    initial_rdd_ids = get_cached_rdd_ids()
    original_node_sums = histograms.node_sums
    monkeypatch.setattr(boosting, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.setattr(histograms, "node_sums", node_sums_spy)
    training = facts.withColumn("label", F.sqrt("line_no"))
    BoostedModel.fit(
        training, replace(TINY_SETTINGS.model_b, rounds=3, max_depth=2), ["line_no"]
    )
    assert cached_rdd_counts == [1, 1, 2, 1, 2, 1]
