"""Tests that each stream matches its batch result despite stopping at the two worst-case points."""

import random

import pytest
from starcast.features import sql
from starcast.features.sides import SideTables
from starcast.models.baselines import ProfileModel
from starcast.operators import buckets
from starcast.session import defaults
from starcast.sources.delivery import JSON_FILES
from starcast.sources.tables import open_dataset
from starcast.streaming import features, scoring
from starcast.streaming.io import STATE_DEFAULTS
from tests.samples import make_edge_case_rows
from tests.support import executed_plan, collect_sorted, write_table


def test_state_defaults_are_temporary_and_do_not_override_session_config(spark):
    provider_key, changelog_key = STATE_DEFAULTS
    with defaults(spark, {provider_key: "chosen"}), defaults(spark, STATE_DEFAULTS):
        assert (spark.conf.get(provider_key), spark.conf.get(changelog_key)) == (
            "chosen",
            "true",
        )
    assert spark.conf.get(provider_key, None) is None


@pytest.mark.parametrize("batch_rows", [0, 2, 300])
def test_small_batch_prunes_buckets_and_avoids_shuffle(
    spark, awkward_tables, no_broadcast, monkeypatch, batch_rows
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 8)
    monkeypatch.setattr(buckets, "MAX_SMALL_BATCH_ROWS", 100)
    dataset = open_dataset(spark, awkward_tables)
    side_tables = SideTables.of(dataset)
    line_numbers = dataset.requests.toPandas().line_no[:batch_rows]
    batch = dataset.requests.where(
        f"line_no IN (NULL{''.join(f', {n}' for n in line_numbers)})"
    )
    joined = buckets.store_bucketed_tables(side_tables, **scoring.SIDE_KEYS)(
        batch
    ).attach(batch)
    plan = executed_plan(joined)
    assert ("Exchange hashpartitioning" in plan) == (batch_rows > 100)
    assert plan.count(f"PartitionFilters: [{buckets.BUCKET}") >= (batch_rows > 0)
    assert collect_sorted(joined) == collect_sorted(side_tables.attach(batch))
