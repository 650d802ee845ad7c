"""Test that the generic operators return correct results and distribute hot keys across tasks."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.operators.as_of import as_of_join
from starcast.operators.frequent import MERGE_GROUPS
from starcast.operators.lookup import SALT, SaltingPlan, lookup, plan_salting
from starcast.operators.ranking import latest_per_key, number_rows, top_per_group
from starcast.operators.running import Slicing
from starcast.session import create_local_df
from tests.support import executed_plan, collect_sorted, session_settings

ROW_CNT = 60_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which key 0 has a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000 + 1)
    return spark.range(ROW_CNT).select(F.col("id").alias("line_no"), key.alias("key"))


@pytest.fixture
def table(spark):
    return (
        spark.range(4_000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.sum("id").alias("value"))
    )


def test_lookup_distributes_hot_key_and_preserves_all_rows(
    spark, facts, table, no_broadcast
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(facts, (table, ["key"]))
        joined_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(joined_pdf.line_no) == list(range(ROW_CNT))
    assert (
        joined_pdf.value.fillna(-1)
        .eq(joined_pdf.key.where(joined_pdf.key < 4_000, -1))
        .all()
    )
    assert joined_pdf.task.value_counts().max() < 0.2 * ROW_CNT


def test_lookup_broadcasts_small_table_without_salting(facts, table):
    plan = executed_plan(lookup(facts, (table, ["key"])))
    assert "BroadcastHashJoin" in plan and SALT not in plan


@pytest.mark.parametrize("partitions", [1, MERGE_GROUPS + 10])
def test_only_hot_keys_are_salted(facts, partitions):
    by_key, by_line = plan_salting(facts.repartition(partitions), ["key"], ["line_no"])
    assert (len(by_key.hot), by_line.hot) == (1, ())


def test_detects_hot_keys_at_threshold_with_many_partitions(spark, monkeypatch):
    monkeypatch.setattr("starcast.operators.lookup.MIN_HOT_ROWS", 1)
    # With 8,000 partitions, 2,000 keys each fill exactly half a partition; all others occur once.
    key = F.when(F.col("id") % 8 == 0, F.col("id") % 16_000).otherwise(-F.col("id"))
    facts_df = spark.range(800_000).withColumn("key", key)
    (salting,) = plan_salting(facts_df, ["key"], partitions=8_000)
    assert facts_df.where(salting.is_hot() & (F.col("key") >= 0)).count() == 100_000
    replicated_cnt = salting.replicate(spark.range(0, 16_000, 8).toDF("key")).count()
    assert len(salting.hot) < 4_000 and replicated_cnt < 12 * salting.ways


def test_precomputed_salting_plan_skips_fact_table_scan(facts, table, no_broadcast):
    unreadable_df = facts.where(F.raise_error("read too early").isNull())
    salting_plans = plan_salting(facts, ["key"])
    assert SALT in executed_plan(
        lookup(unreadable_df, (table, ["key"]), planned=salting_plans)
    )


@pytest.mark.parametrize("combine", [F.max, F.sum])
def test_as_of_join_accumulates_across_range_partitions_of_hot_key(spark, combine):
    rng = random.Random(8)
    times = [*range(99), *[7] * 99]
    facts = [(n, min(rng.randrange(9), 3), rng.choice(times)) for n in range(3_000)]
    events = [(rng.randrange(4), rng.choice([None, *range(99)]), n) for n in range(200)]
    tables = (
        create_local_df(spark, facts, "line_no long, key int, at int"),
        create_local_df(spark, events, "key int, happened int, value long"),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted(as_of_join(*tables, ["key"], "at", combine))
    for (_, key, fact_ts), row in zip(facts, actual, strict=True):
        prior = [
            value
            for event_key, ts, value in events
            if event_key == key and ts in range(fact_ts)
        ]
        assert row[-1] == ((max if combine is F.max else sum)(prior) if prior else None)


@settings(max_examples=10, deadline=None, database=None)
@given(
    keys=st.lists(st.integers(0, 4), max_size=30),
    known=st.sets(st.integers(0, 4)),
    ways=st.integers(1, 5),
)
def test_salted_join_matches_unsalted_join(spark, keys, known, ways):
    facts_df = create_local_df(spark, enumerate(keys), "line_no bigint, key bigint")
    lookup_df = create_local_df(
        spark, [(key, -key) for key in known], "key bigint, value bigint"
    )
    hashes = spark.range(3).select(F.xxhash64("id")).collect()
    salting = SaltingPlan(("key",), tuple(row[0] for row in hashes), ways)
    joined_df = salting.join(salting.scatter(facts_df, "line_no"), lookup_df).select(
        "line_no", "value"
    )
    assert collect_sorted(joined_df) == [
        (n, -key if key in known else None) for n, key in enumerate(keys)
    ]


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    rows = [("a", 9, None), ("a", 2, 1.0), ("A", 1, 5.0)]
    versions_df = create_local_df(
        spark, rows, "key string, line_no bigint, value double"
    )
    assert collect_sorted(latest_per_key(versions_df, ["key"])) == [
        ("A", 1, 5.0),
        ("a", 9, None),
    ]


def test_top_per_group_limits_groups_before_shuffle(facts):
    top_df = top_per_group(facts, ["key"], [F.desc("line_no")], 2)
    assert "Partial" in executed_plan(top_df).split("Exchange")[1]
    assert collect_sorted(top_df.where("key = 0")) == [
        (ROW_CNT - 6, 0, 2),
        (ROW_CNT - 3, 0, 1),
    ]


def test_rows_are_numbered_in_order_across_partitions(spark, facts):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_pdf = number_rows(facts, ["key", "line_no"], "place").toPandas()
    assert list(numbered_pdf.sort_values(["key", "line_no"]).place) == list(
        range(1, ROW_CNT + 1)
    )


@pytest.mark.parametrize("slice_rows", [7, 1_000])
def test_running_totals_are_independent_of_slice_size(spark, slice_rows):
    amounts = {"long": list(range(60)), "short": [5]}
    rows = [
        (g, float(n), amount)
        for g, values in amounts.items()
        for n, amount in enumerate(values)
    ]
    df = create_local_df(spark, rows, "name string, value double, amount bigint")
    slicing = Slicing.plan(df, "name", "value", slice_rows)
    totals_df = slicing.with_totals(df, ["amount"])
    assert collect_sorted(totals_df.select("name", "amount_upto", "amount_total")) == [
        (name, cumsum, sum(values))
        for name, values in amounts.items()
        for cumsum in accumulate(values)
    ]
    assert (
        totals_df.toPandas().value_counts(["name", "slice_no"]).max() <= 2 * slice_rows
    )


def test_lookups_on_same_join_key_share_one_shuffle_without_sorting(
    spark, facts, no_broadcast
):
    tables = [
        (spark.range(5).selectExpr("id AS key", f"-id AS {name}"), ["key"])
        for name in "ab"
    ]
    joined_df = lookup(facts, *tables, hashed=True)
    plan = executed_plan(joined_df)
    assert plan.count("Exchange hashpartitioning(key") == 3
    assert "Sort" not in plan
    expected_df = facts.join(tables[0][0], "key", "left").join(
        tables[1][0], "key", "left"
    )
    assert collect_sorted(joined_df) == collect_sorted(expected_df)
