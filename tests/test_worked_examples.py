"""Tests for reports and merges on small inputs with hand-computed expected results."""

import math

from starcast.evaluation import queries as evaluation
from starcast.features import queries as features
from starcast.models import queries as models
from tests.support import assert_same_rows, write_tables


def add_line_numbers(*rows: tuple) -> list[tuple]:
    return [(line_no, *row) for line_no, row in enumerate(rows, start=1)]


def users(**stars_by_id: float | None) -> list[tuple]:
    return add_line_numbers(
        *((user_id, stars, *[None] * 5) for user_id, stars in stars_by_id.items())
    )


def businesses(**stars_by_id: float | None) -> list[tuple]:
    return add_line_numbers(
        *(
            (business_id, stars, None, None, None)
            for business_id, stars in stars_by_id.items()
        )
    )


def result(spark, folder, query, **tables) -> list:
    return query(spark, write_tables(folder, tables)).collect()


def test_calibration_bins_include_only_lower_bound(spark, tmp_path):
    # The unknown business defaults to 3 stars, so the predictions are 3.5, 3.95, 4 and -0.25.
    profiles = users(edge=4.0, within=4.9, next=5.0, negative=-3.5)
    labels = [
        ("edge", 3.0),
        ("within", 5.0),
        ("next", 4.0),
        ("next", None),
        ("negative", 1.0),
    ]
    requests = add_line_numbers(*((user_id, "b", stars) for user_id, stars in labels))
    tables = {"user_profiles": profiles, "score_requests": requests}
    assert_same_rows(
        result(spark, tmp_path, evaluation.prediction_calibration, **tables),
        [
            (-1, 1, -0.25, 1, 1.25),
            (7, 2, 3.725, 4, math.sqrt((0.5**2 + 1.05**2) / 2)),
            (8, 1, 4, 4, 0),
        ],
    )


def test_worst_predicted_businesses_require_five_labels_and_break_ties_by_id(
    spark, tmp_path
):
    labels_by_id = {
        "a": [4.0] * 5,
        "B": [2.0] * 6,
        "top": [1.0, 5.0] * 3,
        "few": [9.0] * 4 + [None],
    }
    requests = add_line_numbers(
        *(
            ("u", business_id, stars)
            for business_id, labels in labels_by_id.items()
            for stars in labels
        )
    )
    assert_same_rows(
        result(
            spark,
            tmp_path,
            evaluation.worst_predicted_businesses,
            score_requests=requests,
        ),
        [(1, "top", 6, 2, 3, 3), (2, "B", 6, 1, 3, 2), (3, "a", 5, 1, 3, 4)],
    )


def test_ranking_quality_uses_top_five_and_breaks_ties_by_line_number(spark, tmp_path):
    user_requests = [("u", "tied", float(stars)) for stars in (1, 2, 3, 4, 5)] + [
        ("u", "best", 2.0)
    ]
    other_requests = [
        ("one", "best", 5.0),
        ("one", "best", None),
        ("zero", "a", 0.0),
        ("zero", "b", 0.0),
    ]
    tables = {
        "score_requests": add_line_numbers(*user_requests, *other_requests),
        "business_profiles": businesses(best=5.0),
    }
    dcg = 2 + 1 / math.log2(3) + 2 / 2 + 3 / math.log2(5) + 4 / math.log2(6)
    ideal_dcg = 5 + 4 / math.log2(3) + 3 / 2 + 2 / math.log2(5) + 2 / math.log2(6)
    assert_same_rows(
        result(spark, tmp_path, evaluation.ranking_quality, **tables),
        [("u", 6, dcg, ideal_dcg, dcg / ideal_dcg), ("zero", 2, 0, 0, None)],
    )


def test_history_depth_bin_boundaries(spark, tmp_path):
    error_by_count = {0: 1, 1: 0, 4: 2, 5: 1, 19: 1, 20: -2, 99: 0, 100: 0.5}
    ratings = add_line_numbers(
        *((f"u{count}", "busy", 3.0) for count in error_by_count for _ in range(count))
    )
    requests = [
        (f"u{count}", "busy", 3.0 + error) for count, error in error_by_count.items()
    ]
    tables = {
        "ratings": ratings,
        "score_requests": add_line_numbers(*requests, ("U1", "new", 5.0)),
    }
    assert_same_rows(
        result(spark, tmp_path, evaluation.error_by_history_depth, **tables),
        [
            ("0", "0", 1, 2, 2),
            ("0", "100+", 1, 1, 1),
            ("1-4", "100+", 2, math.sqrt(2), 1),
            ("5-19", "100+", 2, 1, 1),
            ("20-99", "100+", 2, math.sqrt(2), 1),
            ("100+", "100+", 1, 0.5, 0.5),
        ],
    )


def test_mean_baselines_and_label_presence(spark, tmp_path):
    # The means are 3 overall, 5 for user u and 4 for business a.
    # The second request is a cold start for both the user and the business.
    ratings = add_line_numbers(
        ("u", "a", 5.0), ("v", "a", 3.0), ("v", "b", 2.0), ("v", "b", 2.0)
    )
    requests = add_line_numbers(("u", "a", 5.0), ("U", "A", 2.0), ("v", "b", None))
    data_dir = write_tables(tmp_path, {"ratings": ratings, "score_requests": requests})
    assert_same_rows(
        evaluation.mean_baselines(spark, data_dir).collect(),
        [
            ("global", 2, math.sqrt(2.5), 1.5),
            ("user", 2, math.sqrt(0.5), 0.5),
            ("business", 2, 1, 1),
            ("additive", 2, 1, 1),
        ],
    )
    assert evaluation.label_presence(spark, data_dir).collect() == [(3, 2, True)]


def test_feature_statistics_and_drift(spark, tmp_path):
    ratings = [
        ("zero", "b", 5.0),
        ("four", "b", 1.0),
        ("four", "b", 3.0),
        ("nobody", "b", 9.0),
    ]
    tables = {
        "user_profiles": users(zero=0.0, two=2.0, four=4.0),
        "ratings": add_line_numbers(*ratings),
        "score_requests": add_line_numbers(
            *((user_id, "b", None) for user_id in ["two"] * 3 + ["four"])
        ),
    }
    data_dir = write_tables(tmp_path, tables)
    feature_filter = "feature IN ('user_avg_star', 'bus_avg_star', 'tip_cnt')"
    assert_same_rows(
        features.feature_statistics(spark, data_dir).filter(feature_filter).collect(),
        [
            (
                "user_avg_star",
                3,
                1,
                1,
                0,
                4,
                8 / 3,
                math.sqrt(32) / 3,
                -math.sqrt(3) / 2,
            ),
            ("bus_avg_star", 0, 4, 0, None, None, None, None, None),
            ("tip_cnt", 4, 0, 4, 0, 0, 0, 0, None),
        ],
    )
    # At two stars, the empirical CDF is 1/3 for non-null training values and 3/4 for requests.
    assert_same_rows(
        features.feature_drift(spark, data_dir).filter(feature_filter).collect(),
        [
            ("user_avg_star", 0.25, 0, 5 / 12),
            ("bus_avg_star", 1, 1, None),
            ("tip_cnt", 0, 0, 0),
        ],
    )


def test_superseded_records(spark, tmp_path):
    tables = {
        "user_profiles": [
            (line_no, user_id, *[None] * 6)
            for line_no, user_id in zip((7, 2, 4, 9), "uuuU")
        ],
        "business_profiles": businesses(u=1.0),
        "checkins": add_line_numbers(("u", None), ("u", [])),
    }
    assert_same_rows(
        result(spark, tmp_path, features.superseded_records, **tables),
        [
            ("user_profiles", 2, "u", 7, 3),
            ("user_profiles", 4, "u", 7, 3),
            ("checkins", 1, "u", 2, 2),
        ],
    )


def test_item_based_predictions(spark, tmp_path):
    # Across five users, the correlation with business a is 1 for b, 0.8 for c and -1 for d.
    stars_by_id = {"a": "12345", "b": "12345", "c": "21435", "d": "54321"}
    co_ratings = [
        (f"u{n}", business_id, float(stars[n]))
        for business_id, stars in stars_by_id.items()
        for n in range(5)
    ]
    ratings = add_line_numbers(
        ("x", "b", 1.0), *co_ratings, ("x", "b", 9.0), ("x", "c", 3.0), ("x", "d", 3.0)
    )
    requests = add_line_numbers(("x", "a", 1.0), ("X", "b", None), ("x", "new", None))
    tables = {"ratings": ratings, "score_requests": requests}
    # User x's latest rating of b is 5 above its mean of 4, and their rating of c equals its mean.
    assert_same_rows(
        result(spark, tmp_path, models.item_based_predictions, **tables),
        [
            (1, "x", "a", 2, 3 + 5 / 1.8),
            (2, "X", "b", 0, 4),
            (3, "x", "new", 0, 75 / 23),
        ],
    )
