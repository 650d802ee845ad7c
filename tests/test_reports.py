"""Test error metrics on hand-computed examples and the bootstrap against a normal approximation."""

import math

import pytest

from starcast.evaluation import queries, reports, weights
from starcast.evaluation.bootstrap import rmse_intervals
from starcast.evaluation.sql import PROFILE_ERRORS
from starcast.functions.errors import blend
from starcast.session import create_local_df
from tests.support import assert_same_rows, connect_duckdb, collect_sorted

TWO_MODEL_SCHEMA = "label double, pred_a double, pred_b double"


def make_blended_df(spark, rows, alpha=0.5):
    return create_local_df(spark, rows, TWO_MODEL_SCHEMA).withColumn(
        "prediction", blend(alpha)
    )


def test_error_buckets_are_half_open_and_reported_when_empty(spark):
    rows = [(5, 5, 5), (3, 4.5, 3.5), (1, 3.5, 2.5), (4, 3.75, 3.25), (1, 4.5, 5.5)]
    scored = make_blended_df(spark, [*rows, (5, 5.75, 5.25), (None, 1, 1)])
    summary = reports.error_summary(scored).first()
    assert_same_rows([summary], [(7, 6, math.sqrt(21.5 / 6), 3, 1, 1, 0, 1)])
    assert "RMSE: 1.89297" in reports.format_error_summary(summary)
    assert (">=3 and <4", 0, 0.0) in collect_sorted(reports.error_histogram(scored))


def test_non_finite_errors_are_excluded_from_buckets(spark):
    scored = make_blended_df(spark, [(1, math.nan, 1), (1, math.inf, 1)])
    assert reports.error_summary(scored).first()[3:] == (0,) * 5


@pytest.mark.parametrize(("alpha", "expected"), [(0, -2.0), (1, 7.0), (0.25, 0.25)])
def test_blended_prediction_is_not_clipped(spark, alpha, expected):
    assert make_blended_df(spark, [(1, -2, 7)], alpha).first().prediction == expected


def test_weight_search_breaks_ties_by_smallest_weight(spark):
    trials = weights.search_weights(
        make_blended_df(spark, [(1, 3.3, 3.3), (2, 4.1, 4.1)]), decimals=9
    )
    assert [row.alpha_pct for row in trials.filter("is_best").collect()] == [0]


def test_segment_weights_are_clamped_to_unit_interval(spark):
    rows = [
        ("inside", 2, 1, 5),
        ("beyond", 9, 1, 5),
        ("below", 0, 1, 5),
        ("same", 1, 3, 3),
    ]
    segment_weights = weights.fit_segment_weights(
        create_local_df(spark, rows, f"segment string, {TWO_MODEL_SCHEMA}")
    )
    assert_same_rows(
        segment_weights.drop("labelled_cnt").collect(),
        [
            ("inside", 0.25, 0, 1),
            ("beyond", 1, 4, 6),
            ("below", 0, 1, 3),
            ("same", 0.5, 2, 2),
        ],
    )


def test_bootstrap_intervals_match_normal_approximation(spark, medium_tables):
    intervals = collect_sorted(queries.rmse_confidence_interval(spark, medium_tables))
    assert intervals == collect_sorted(
        queries.rmse_confidence_interval(spark, medium_tables)
    )
    for row, column in zip(intervals, ("pred_a", "pred_b", "prediction"), strict=True):
        sql = f"""SELECT count(*), sqrt(avg(square)), stddev_pop(square)
            FROM (SELECT ({column} - label) ** 2 AS square FROM ({PROFILE_ERRORS}))"""
        ((count, rmse, squared_error_stddev),) = (
            connect_duckdb(medium_tables).sql(sql).fetchall()
        )
        half_width = 0.98 * squared_error_stddev / (rmse * math.sqrt(count))
        assert row[1:3] == (count, pytest.approx(rmse))
        assert row[3:] == pytest.approx(
            (rmse - half_width, rmse + half_width), abs=0.25 * half_width
        )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], (0, None, None, None)), ([(2, 2, 2)], (1, 0, 0, 0))]
)
def test_bootstrap_handles_empty_input_and_zero_error(spark, rows, expected):
    intervals = rmse_intervals(make_blended_df(spark, rows), {"it": "prediction"})
    assert collect_sorted(intervals) == [("it", *expected)]
