"""Backtesting for the blended model using time-based train/test splits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.features.history import features_as_of, with_latest_profiles
from starcast.functions.errors import rmse
from starcast.models.baselines import NEUTRAL_STARS
from starcast.models.blended import BlendedModel
from starcast.models.boosting import prepare_training_data
from starcast.models.settings import BlendSettings
from starcast.session import map_concurrently, create_local_df
from starcast.sources.tables import Dataset
from starcast.storage.scratch import write_scratch_table


def backtest_retraining(
    dataset: Dataset, cutoffs: Sequence[date], settings: BlendSettings
) -> DataFrame:
    """Return the RMSE of the blended model and a mean-rating baseline for each cutoff.

    Both are trained on ratings before the cutoff and evaluated on ratings from then until the next
    cutoff. Both RMSEs are null if the training or test set is empty.
    """
    df = write_scratch_table(features_as_of(dataset), "features")
    dates = sorted(set(cutoffs))

    def evaluate_period(period: tuple[date, date | None]) -> tuple:
        start, end = period
        test_df = df.filter(
            ~_is_rated_before(start) & (_is_rated_before(end) if end else F.lit(True))
        )
        *counts, baseline_rmse, _, blend_rmse = _evaluate_split(
            df.filter(_is_rated_before(start)), test_df, settings
        )
        return start, *counts, baseline_rmse, blend_rmse

    return create_local_df(
        df.sparkSession,
        map_concurrently(
            df.sparkSession,
            evaluate_period,
            zip(dates, [*dates[1:], None], strict=False),
        ),
        "cutoff_date date, train_cnt bigint, test_cnt bigint, baseline_rmse double,"
        " blend_rmse double",
    )


def measure_leakage(
    dataset: Dataset, cutoff: date, settings: BlendSettings
) -> DataFrame:
    """Compare test errors after `cutoff` using point-in-time profiles and the latest profiles.

    The latest profiles leak the target: their averages already include the rating being predicted.
    `leak_share` is the fraction of a view's RMSE improvement over the mean-rating baseline that
    disappears with point-in-time profiles.
    """
    point_in_time_df = write_scratch_table(features_as_of(dataset), "features")
    latest_df = write_scratch_table(
        with_latest_profiles(dataset, point_in_time_df), "features"
    )
    is_train = _is_rated_before(cutoff)
    results = map_concurrently(
        point_in_time_df.sparkSession,
        lambda df: _evaluate_split(df.filter(is_train), df.filter(~is_train), settings),
        (point_in_time_df, latest_df),
    )
    exposed_counts = {
        "point_in_time": 0,
        "latest": latest_df.filter(~is_train & F.col("is_exposed")).count(),
    }

    def build_report_row(view: str, result: tuple) -> tuple:
        *counts, baseline_rmse, average_rmse, blend_rmse = result
        beats_baseline = blend_rmse is not None and baseline_rmse > blend_rmse
        leak_share = (
            (results[0][-1] - blend_rmse) / (baseline_rmse - blend_rmse)
            if beats_baseline
            else None
        )
        return (
            view,
            *counts,
            exposed_counts[view],
            baseline_rmse,
            average_rmse,
            blend_rmse,
            leak_share,
        )

    return create_local_df(
        point_in_time_df.sparkSession,
        map(build_report_row, exposed_counts, results),
        "profile_view string, train_cnt bigint, test_cnt bigint, exposed_cnt bigint,"
        " baseline_rmse double, average_rmse double, blend_rmse double, leak_share double",
    )


def _is_rated_before(cutoff: date) -> Column:
    return F.col("rated_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def _evaluate_split(
    train_df: DataFrame, test_df: DataFrame, settings: BlendSettings
) -> tuple:
    """Return train/test counts and test RMSEs for the training mean, profile averages and blend."""
    (train_cnt, train_mean), test_cnt = (
        train_df.agg(F.count("*"), F.avg("label")).first(),
        test_df.count(),
    )
    if not train_cnt or not test_cnt:
        return train_cnt, test_cnt, None, None, None
    avg_stars = (
        F.coalesce(name, F.lit(NEUTRAL_STARS))
        for name in ("user_avg_star", "bus_avg_star")
    )
    scored_df = BlendedModel.fit(prepare_training_data(train_df), settings).predict(
        test_df
    )
    return (
        train_cnt,
        test_cnt,
        *scored_df.agg(
            rmse(F.lit(train_mean)), rmse(sum(avg_stars) / 2), rmse()
        ).first(),
    )
