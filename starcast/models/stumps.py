"""Exact decision stumps for feature screening and deterministic boosting.

Unlike the main learner, which bins and samples, this evaluates every value of every feature. Each
split search is a single pass that aggregates a count and a sum per distinct feature value.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.features.distributions import unpivot_features
from starcast.features.sides import FEATURES
from starcast.models.baselines import mean_label
from starcast.operators.running import SLICE_ROWS, Slicing
from starcast.session import cached, create_local_df
from starcast.storage.scratch import checkpoint

# Gains within this relative tolerance of the maximum are ties, so rounding never decides a split.
TIE_TOLERANCE = 1e-9


class Split(NamedTuple):
    """A split that sends values <= `threshold` left and others right; nulls follow `nulls_left`."""

    feature_no: int
    threshold: float
    nulls_left: bool
    left_cnt: int
    right_cnt: int
    left_mean: float
    right_mean: float
    gain: float

    def side_mean(self) -> Column:
        """Return the mean of the leaf that each row falls into."""
        within_threshold = F.col(FEATURES[self.feature_no]) <= self.threshold
        goes_left = F.coalesce(within_threshold, F.lit(self.nulls_left))
        return F.when(goes_left, self.left_mean).otherwise(self.right_mean)


def screen_features(df: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Return each feature's best split by squared error reduction, omitting constant features."""
    histogram_df = checkpoint(_build_histogram(df, F.col("label")))
    candidates = _find_candidate_splits(
        histogram_df, Slicing.plan(histogram_df, "feature_no", "value", slice_rows)
    )
    best_splits = [
        _select_best_split(group)
        for _, group in groupby(sorted(candidates), key=lambda s: s.feature_no)
    ]
    return create_local_df(
        df.sparkSession,
        [(FEATURES[split.feature_no], *split[1:]) for split in best_splits],
        "feature string, threshold double, nulls_left boolean, left_cnt bigint, right_cnt bigint,"
        " left_mean double, right_mean double, gain double",
    )


@dataclass(frozen=True)
class StumpModel:
    """Boosted stumps: the mean label plus `learning_rate` times each stump's leaf mean residual."""

    mean: float
    learning_rate: float
    splits: Sequence[Split]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        rounds: int = 20,
        learning_rate: float = 0.3,
        slice_rows: int = SLICE_ROWS,
    ) -> "StumpModel":
        """Fit to `prepare_training_data` output, adding the best residual split in each round."""
        with cached(training_df.select("label", *FEATURES)) as df:
            mean = mean_label(df)
            residual = F.col("label") - F.lit(mean)
            slicing = Slicing.plan(
                _build_histogram(df, residual), "feature_no", "value", slice_rows
            )
            splits = []
            for _ in range(rounds):
                candidates = _find_candidate_splits(
                    _build_histogram(df, residual), slicing
                )
                if not candidates:
                    break
                splits.append(_select_best_split(candidates))
                residual -= learning_rate * splits[-1].side_mean()
        return cls(mean, learning_rate, splits)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column to a DataFrame of features."""
        contributions = (
            self.learning_rate * split.side_mean() for split in self.splits
        )
        return df.withColumn("prediction", sum(contributions, F.lit(self.mean)))


def _build_histogram(df: DataFrame, target: Column) -> DataFrame:
    """Aggregate the row count and target sum per feature value, with separate columns for nulls."""
    return (
        unpivot_features(df.withColumn("target", target), "target")
        .groupBy("feature_no", "value")
        .agg(F.count("*").alias("cnt"), F.sum("target").alias("sum"))
        .selectExpr(
            "feature_no",
            "value",
            "if(value IS NULL, 0, cnt) AS known_cnt",
            "if(value IS NULL, 0, sum) AS known_sum",
            "if(value IS NULL, cnt, 0) AS null_cnt",
            "if(value IS NULL, sum, 0) AS null_sum",
        )
    )


def _find_candidate_splits(histogram_df: DataFrame, slicing: Slicing) -> list[Split]:
    """Collect the candidates for the best split, about one per slice of a feature's values.

    A candidate ties with its slice's maximum gain and has a higher gain than every split before
    it in the slice's tie-break order.
    """
    totals_df = slicing.with_totals(
        histogram_df, ["known_cnt", "known_sum", "null_cnt", "null_sum"]
    )
    splits_df = (
        totals_df.filter("value IS NOT NULL")
        .selectExpr("*", "explode(array(true, false)) AS nulls_left")
        .selectExpr(
            "*",
            "value AS threshold",
            "known_cnt_upto + if(nulls_left, null_cnt_total, 0) AS left_cnt",
            "known_sum_upto + if(nulls_left, null_sum_total, 0) AS left_sum",
            "known_cnt_total - known_cnt_upto + if(nulls_left, 0, null_cnt_total) AS right_cnt",
            "known_sum_total - known_sum_upto + if(nulls_left, 0, null_sum_total) AS right_sum",
        )
        .filter("right_cnt > 0")
        .selectExpr(
            "*",
            "left_sum / left_cnt AS left_mean",
            "right_sum / right_cnt AS right_mean",
        )
        .selectExpr(
            "*",
            "pow(left_mean - right_mean, 2) / (1 / left_cnt + 1 / right_cnt) AS gain",
        )
    )
    slice_window = Window.partitionBy("feature_no", "slice_no")
    ordered_window = slice_window.orderBy("threshold", F.desc("nulls_left"))
    max_gains = {
        "highest": F.max("gain").over(slice_window),
        "preferred": F.max("gain").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    candidates_df = splits_df.withColumns(max_gains).filter(
        f"highest - gain <= highest * {TIE_TOLERANCE} AND gain > coalesce(preferred, -1)"
    )
    return [Split(*row) for row in candidates_df.selectExpr(*Split._fields).collect()]


def _select_best_split(candidates: Iterable[Split]) -> Split:
    """Return the highest-gain split. Break ties by feature order, threshold, then nulls left."""
    ranked = sorted(
        candidates, key=lambda s: (s.feature_no, s.threshold, not s.nulls_left)
    )
    max_gain = max(split.gain for split in ranked)
    return next(
        split for split in ranked if max_gain - split.gain <= max_gain * TIE_TOLERANCE
    )
