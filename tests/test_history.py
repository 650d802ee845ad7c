"""Test point-in-time features and the backtest and leakage experiments that use them."""

from datetime import date, datetime, timedelta

import pytest

from starcast.evaluation.queries import backtest_blend, profile_leakage
from starcast.features.queries import point_in_time_features
from tests.support import (
    TINY_SETTINGS,
    assert_same_rows,
    connect_duckdb,
    collect_sorted,
    write_tables,
)

JULY = datetime(2024, 7, 1)
TICK = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def history(tmp_path_factory) -> str:
    rows = {
        "dated_ratings": [
            (1, "u", "b", 2.0, JULY - TICK),
            (2, "u", "b", 4.0, JULY),
            (3, "u", "b", 4.0, JULY + TICK),
            (4, "U", "c", 4.0, JULY),
            (5, "u", "b", 1.0, None),
        ],
        "user_snapshots": [
            (9, "u", JULY - TICK, 5.0, 7.0, 1.0, 2.0, 3.0, 4.0),
            (2, "u", JULY, None, 8.0, None, None, None, None),
            (1, "u", JULY, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
            (10, "u", None, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0),
        ],
        "business_snapshots": [(1, "b", datetime(1999, 1, 1), 4.0, None)],
        "tips": [
            ("u", "b", JULY),
            ("u", "b", JULY),
            ("u", "b", None),
            ("u", "c", JULY - TICK),
        ],
        "photos": [("c",)],
        "checkins": [(1, "b", [("Mon-9", "6")])],
    }
    return write_tables(tmp_path_factory.mktemp("history"), rows)


def test_point_in_time_features_use_only_strictly_earlier_events(spark, history):
    assert collect_sorted(point_in_time_features(spark, history)) == [
        (1, "u", "b", 2, *[None] * 6, 4, 1, 0, 0, 6),
        (2, "u", "b", 4, 2, 3, 4, 5, 7, 1, 4, 1, 0, 0, 6),
        (3, "u", "b", 4, 0, 0, 0, 3, 8, 0, 4, 1, 2, 0, 6),
        (4, "U", "c", 4, *[None] * 8, 0, 1, 0),
    ]


def test_cutoff_is_inclusive_start_of_test_period(spark, history):
    assert backtest_blend(spark, history, TINY_SETTINGS).collect() == [
        (date(2023, 7, 1), 0, 0, None, None),
        (date(2024, 1, 1), 0, 1, None, None),
        (date(2024, 7, 1), 1, 3, 2, 2),
    ]
    # Profile averages are 4.5, 3.5 and 3 point-in-time, and 3.5, 3.5 and 3 in the latest snapshots.
    assert_same_rows(
        profile_leakage(spark, history, TINY_SETTINGS).collect(),
        [
            ("point_in_time", 1, 3, 0, 2, 0.5**0.5, 2, None),
            ("latest", 1, 3, 1, 2, 0.5**0.5, 2, None),
        ],
    )


def test_empty_history_returns_zero_counts_and_null_metrics(spark, empty_tables):
    backtest_df, leakage_df = (
        query(spark, empty_tables) for query in (backtest_blend, profile_leakage)
    )
    assert [row[1:] for row in backtest_df.collect()] == [(0, 0, None, None)] * 3
    assert [row[1:] for row in leakage_df.collect()] == [(0, 0, 0, *[None] * 4)] * 2


def test_leakage_from_latest_profiles_understates_blend_rmse(spark, medium_tables):
    point_in_time, latest = profile_leakage(spark, medium_tables).collect()
    assert point_in_time.blend_rmse <= 0.95 * point_in_time.baseline_rmse
    assert latest.blend_rmse <= 0.97 * point_in_time.blend_rmse
    assert (
        point_in_time.leak_share
        == point_in_time.exposed_cnt
        == 0
        < latest.leak_share
        < 1
    )


def test_blend_beats_historical_mean_in_every_backtest_period(spark, medium_tables):
    rows = backtest_blend(spark, medium_tables).collect()
    assert all(row.blend_rmse <= 0.95 * row.baseline_rmse for row in rows)
    ((total,),) = (
        connect_duckdb(medium_tables)
        .sql("SELECT count(rated_at) FROM dated_ratings")
        .fetchall()
    )
    train_counts = [row.train_cnt for row in rows]
    assert [*train_counts[1:], total] == [row.train_cnt + row.test_cnt for row in rows]
