"""Test feature encoding, the feature query plan and sketch error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from starcast.evaluation.queries import approx_error_quantiles
from starcast.evaluation.sql import PROFILE_ERRORS
from starcast.features import audit, queries
from starcast.features.sides import SideTables, count_checkins
from starcast.features.sql import FEATURE_COLUMNS, TRAINING_FEATURES, TRAINING_VALUES
from starcast.session import create_local_df
from starcast.sources.tables import SCHEMAS, open_dataset
from tests.support import connect_duckdb, executed_plan, collect_sorted


def assert_is_quantile(value, values, quantile):
    """Assert `value` is in the sorted `values` at `quantile`, within 0.1% rank error plus one."""
    min_rank = bisect_left(values, value) + 1
    max_rank = bisect_right(values, value)
    tol = 0.001 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tol <= quantile * len(values) <= max_rank + tol
    )


def test_invalid_checkin_counts_are_ignored(spark):
    counts = {
        "a": "2",
        "b": "many",
        "c": "NaN",
        "d": None,
        "e": "1e400",
        "f": "",
        "g": "-0.9",
    }
    checkins_df = create_local_df(spark, [(1, "b", counts)], SCHEMAS["checkins"])
    assert collect_sorted(count_checkins(checkins_df)) == [("b", 2)]


def test_encoding_is_finite_and_one_to_one(spark, awkward_tables):
    rows = (
        queries.encode_missing_features(spark, awkward_tables)
        .orderBy("line_no")
        .collect()
    )
    sql = f"SELECT line_no, label, [{FEATURE_COLUMNS}] FROM ({TRAINING_FEATURES}) ORDER BY 1"
    assert [tuple(row[:3]) for row in rows] == connect_duckdb(awkward_tables).sql(
        sql
    ).fetchall()
    assert all(
        len(row.encoded) == 19 and all(map(math.isfinite, row.encoded)) for row in rows
    )
    pairs = {(tuple(row.features), tuple(row.encoded)) for row in rows}
    assert (
        len(pairs)
        == len({raw for raw, _ in pairs})
        == len({encoded for _, encoded in pairs})
    )


@pytest.mark.parametrize(
    "query", [queries.training_features, queries.business_feature_store]
)
def test_write_overwrites_existing_table(
    spark, small_tables, awkward_tables, tmp_path, query
):
    for data_dir in (small_tables, awkward_tables):
        query(spark, data_dir, str(tmp_path))
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == collect_sorted(
        query(spark, awkward_tables)
    )


def test_feature_plan_has_one_join_per_key_and_no_python_udfs(spark, small_tables):
    dataset = open_dataset(spark, small_tables)
    plan = executed_plan(SideTables.of(dataset).attach(dataset.ratings))
    assert plan.count("Join ") == 3
    for unwanted in ("Python", "SortAggregate", "tipped_at", "city"):
        assert unwanted not in plan


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_feature_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""SELECT feature, list(value ORDER BY value) FROM ({TRAINING_VALUES})
        WHERE value IS NOT NULL GROUP BY feature"""
    values = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    quantiles = collect_sorted(queries.approx_feature_quantiles(spark, data_dir))
    assert len(quantiles) == 11 * 31
    assert quantiles == sorted(quantiles, key=lambda row: (row[0], row[3]))
    for feature, cut_no, value_cnt, cut_value in quantiles:
        assert value_cnt == len(values[feature])
        assert_is_quantile(cut_value, values[feature], cut_no / 32)


def test_features_without_values_have_null_quantiles(spark, empty_tables):
    quantiles = collect_sorted(queries.approx_feature_quantiles(spark, empty_tables))
    assert [row[2:] for row in quantiles] == [(0, None)] * 11 * 31


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_error_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"SELECT segment, list(miss ORDER BY miss) FROM ({PROFILE_ERRORS}) GROUP BY segment"
    errors_by_segment = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    quantiles = collect_sorted(approx_error_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(errors_by_segment)
    for segment, pct, labelled_cnt, abs_error in quantiles:
        assert labelled_cnt == len(errors_by_segment[segment])
        assert_is_quantile(abs_error, errors_by_segment[segment], pct / 100)


def test_distinct_rater_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    sizes = {"one": 1, "few": 300, "edge": 20_000, "many": 150_000}
    ratings_df = create_local_df(
        spark, sizes.items(), "business_id string, size int"
    ).selectExpr(
        "business_id",
        "explode(transform(sequence(1, size), n -> concat('u', n))) AS user_id",
    )
    estimates = collect_sorted(audit.estimate_distinct_raters(ratings_df.coalesce(1)))
    for business, rating_cnt, estimate in estimates:
        assert rating_cnt == sizes[business]
        assert estimate == pytest.approx(sizes[business], rel=0.03)
    with_duplicates = collect_sorted(
        audit.estimate_distinct_raters(ratings_df.union(ratings_df).repartition(7))
    )
    assert with_duplicates == [
        (business, 2 * count, estimate) for business, count, estimate in estimates
    ]


def test_finds_dominant_ids_when_cardinality_exceeds_sketch_capacity(spark):
    ratings_df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 1000 = 1 THEN 'at' WHEN id % 2001 = 2 THEN 'under' ELSE string(id) END"
        " AS user_id",
        "if(id % 4 = 0, 'chain', string(id % 50000)) AS business_id",
    )
    assert collect_sorted(audit.find_dominant_ids(ratings_df)) == [
        ("business", "chain", pytest.approx(100_000, abs=200)),
        ("user", "at", pytest.approx(400, abs=200)),
    ]
    assert audit.find_dominant_ids(ratings_df.limit(0)).isEmpty()
