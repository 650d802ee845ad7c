"""Permutation feature importance and feature ablation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.evaluation.holdout import Holdout
from starcast.evaluation.swaps import permuted_predictions
from starcast.features.sides import COUNT_FEATURES, FEATURES
from starcast.functions.errors import squared_error
from starcast.models.blended import BlendedModel
from starcast.models.boosting import BoostedModel
from starcast.models.packed import FitSpec
from starcast.models.settings import BoostingSettings
from starcast.operators.ranking import number_rows, top_overall
from starcast.operators.stacking import stack_aggregates
from starcast.session import map_concurrently, create_local_df, shuffle_partitions


def _features_excluding(*names: str) -> tuple[str, ...]:
    return tuple(name for name in FEATURES if name not in names)


FEATURE_SETS = {
    "all": FEATURES,
    "no_tips": _features_excluding("tip_cnt"),
    "no_photos": _features_excluding("photo_cnt"),
    "no_checkins": _features_excluding("checkin_cnt"),
    "profiles_only": _features_excluding(*COUNT_FEATURES),
    "with_kids_flag": (*FEATURES, "good_for_kids"),
}


def compare_feature_sets(
    holdout: Holdout,
    settings: BoostingSettings,
    variants: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> DataFrame:
    """Fit one model per feature set and compare holdout RMSEs, with the first set as baseline."""
    spark = holdout.training.sparkSession
    fit_specs = [FitSpec(settings, features) for features in variants.values()]
    models = BoostedModel.fit_many(holdout.training, fit_specs)
    labelled_cnt = holdout.held_out.count()
    rmses = map_concurrently(
        spark, lambda model: holdout.rmse_by_round(model)[-1], models
    )
    return create_local_df(
        spark,
        [
            (
                name,
                len(features),
                labelled_cnt,
                rmse,
                rmse - rmses[0] if labelled_cnt else None,
            )
            for (name, features), rmse in zip(variants.items(), rmses, strict=True)
        ],
        "variant_name string, feature_cnt int, labelled_cnt bigint,"
        " rmse double, rmse_change double",
    )


def permutation_importance(
    model: BlendedModel, labelled_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Rank features by the RMSE after permuting each feature's values across rows.

    The increase in squared error is computed per row before aggregating, so a feature that the
    model ignores yields exactly the base RMSE, with no floating-point drift.
    """
    permuted_cols = {name: F.col("donor")[name] for name in FEATURES}
    predictions = permuted_predictions(labelled_df.sparkSession, model, permuted_cols)
    scored_df = with_shuffled_features(labelled_df, seed).select(
        "label", predictions.alias("predictions")
    )
    base_loss = squared_error(F.col("predictions")[0])
    base_mse = F.avg(base_loss)

    def build_metrics(name: str) -> list[Column]:
        loss_delta = (
            squared_error(F.col("predictions")[FEATURES.index(name) + 1]) - base_loss
        )
        # Floating-point rounding can make a zero MSE slightly negative.
        shuffled_mse = F.abs(base_mse + F.avg(loss_delta))
        return [
            F.count(loss_delta).alias("labelled_cnt"),
            F.sqrt(base_mse).alias("base_rmse"),
            F.sqrt(shuffled_mse).alias("shuffled_rmse"),
        ]

    report_df = stack_aggregates(
        scored_df, "feature", {name: build_metrics(name) for name in FEATURES}
    )
    return top_overall(report_df, [F.desc("shuffled_rmse"), "feature"], len(FEATURES))


def with_shuffled_features(df: DataFrame, seed: int) -> DataFrame:
    """Add a `donor` struct with another row's features, using each row as a donor exactly once.

    Rows are numbered in random order and their features are cyclically shifted by one. This gives
    a global permutation, whereas shuffling within partitions would keep similar rows together.
    """
    sort_keys = [F.xxhash64("line_no", F.lit(seed)), "line_no"]
    numbered_df = number_rows(
        df.select("line_no", "label", *FEATURES), sort_keys, "seat"
    )
    next_position = F.col("seat") % max(df.count(), 1) + 1
    donors_df = numbered_df.select(
        next_position.alias("seat"), F.struct(*FEATURES).alias("donor")
    )
    partitioned_df = numbered_df.repartition(
        shuffle_partitions(df.sparkSession), "seat"
    )
    return partitioned_df.join(donors_df, "seat", "left").drop("seat")
