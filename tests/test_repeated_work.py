"""Tests that jobs avoid redundant computation and do not block on unneeded steps."""

import pytest
from starcast.features.sides import SideTables
from starcast.models.boosting import BoostedModel
from starcast.plans import queries as plans
from tests.support import TINY_SETTINGS, connect_duckdb, executed_plan


@pytest.fixture
def given_counts(monkeypatch):
    """Record the row count passed to each fit. None forces a full scan to count the rows."""
    row_counts = []
    original_fit_many = BoostedModel.fit_many

    def fit_many_spy(training, fits, row_cnt=None):
        row_counts.append(row_cnt)
        return original_fit_many(training, fits, row_cnt)

    monkeypatch.setattr(BoostedModel, "fit_many", fit_many_spy)
    return row_counts


@pytest.fixture
def rating_cnt(awkward_tables):
    return (
        connect_duckdb(awkward_tables)
        .sql("SELECT count(*) FROM ratings")
        .fetchall()[0][0]
    )


def test_resumable_run_aggregates_side_tables_once(
    spark, awkward_tables, given_counts, rating_cnt, monkeypatch
):
    def attach_spy(side_tables, pairs):
        side_table_plans.extend(
            executed_plan(table) for table, _ in side_tables.keyed()
        )
        return original_attach(side_tables, pairs)

    side_table_plans = []
    original_attach = SideTables.attach
    monkeypatch.setattr(SideTables, "attach", attach_spy)
    plans.resume_stopped_run(spark, awkward_tables, TINY_SETTINGS)
    assert side_table_plans and not any(
        "Aggregate" in plan for plan in side_table_plans
    )
    assert given_counts == [rating_cnt, rating_cnt]
