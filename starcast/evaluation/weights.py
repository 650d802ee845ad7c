"""Tuning the weight used to blend two predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions import errors


def search_weights(
    scored: DataFrame,
    first_col: str = "pred_a",
    second_col: str = "pred_b",
    step_pct: int = 5,
    decimals: int | None = None,
) -> DataFrame:
    """Grid-search `alpha_pct`, the second prediction's weight, computing every RMSE in one pass.

    `is_best` flags the lowest RMSE, rounded to `decimals` if given; ties go to the smaller weight.
    No weight is flagged if there are no labelled pairs.
    """
    trials = [
        F.struct(
            F.lit(pct).alias("alpha_pct"),
            errors.rmse(errors.blend(pct / 100, first_col, second_col)).alias("rmse"),
        )
        for pct in range(0, 101, step_pct)
    ]

    def sort_key(trial: Column) -> Column:
        score = trial["rmse"] if decimals is None else F.round(trial["rmse"], decimals)
        return F.struct(score, trial["alpha_pct"].alias("alpha_pct"))

    best_pct = F.array_min(F.transform("trials", sort_key))["alpha_pct"]
    return (
        scored.filter("label IS NOT NULL")
        .agg(errors.labelled_count(), F.array(*trials).alias("trials"))
        .select("labelled_cnt", best_pct.alias("best"), F.inline("trials"))
        .selectExpr(
            "alpha_pct",
            "labelled_cnt",
            "rmse",
            "alpha_pct = best AND rmse IS NOT NULL AS is_best",
        )
    )


def fit_segment_weights(scored: DataFrame) -> DataFrame:
    """Fit a least-squares `pred_b` weight in [0, 1] per `segment` and compare it to a 50/50 blend.

    MSE is quadratic in the weight, so three means determine it. They are centred on the 50/50
    blend so that rounding error can never make the fitted weight score worse than that baseline.
    """
    baseline_error = errors.error(errors.blend(0.5))
    pred_diff = F.col("pred_b") - F.col("pred_a")
    return (
        scored.filter("label IS NOT NULL")
        .groupBy("segment")
        .agg(
            errors.labelled_count(),
            F.avg(baseline_error * baseline_error).alias("even_mse"),
            F.avg(baseline_error * pred_diff).alias("slope"),
            F.avg(pred_diff * pred_diff).alias("curvature"),
        )
        .withColumn("unbounded", F.expr("coalesce(try_divide(-slope, curvature), 0)"))
        .withColumn("move", F.expr("greatest(-0.5D, least(0.5D, unbounded))"))
        .withColumn("gain", F.expr("curvature * move * (2 * unbounded - move)"))
        .selectExpr(
            "segment",
            "labelled_cnt",
            "0.5D + move AS alpha",
            "sqrt(greatest(even_mse - gain, 0)) AS fitted_rmse",
            "sqrt(even_mse) AS even_rmse",
        )
    )
