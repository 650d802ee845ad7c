"""Prediction blending, and error metrics computed against the `label` column.

The aggregates skip rows without a label, so labelled and unlabelled pairs can be mixed.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report label -> half-open range of absolute error, in stars.
ERROR_BUCKETS = {
    ">=0 and <1": (0.0, 1.0),
    ">=1 and <2": (1.0, 2.0),
    ">=2 and <3": (2.0, 3.0),
    ">=3 and <4": (3.0, 4.0),
    ">=4": (4.0, math.inf),
}
BUCKET_COLUMNS = tuple(f"err_{i}" for i in range(len(ERROR_BUCKETS)))


def blend(
    alpha: float, first_col: str = "pred_a", second_col: str = "pred_b"
) -> Column:
    """Return an unclipped weighted average: alpha 0 gives `first_col`, 1 gives `second_col`."""
    return alpha * F.col(second_col) + (1 - alpha) * F.col(first_col)


def error(prediction: Column | str = "prediction") -> Column:
    """Return the signed error: predicted minus actual stars."""
    return (F.col(prediction) if isinstance(prediction, str) else prediction) - F.col(
        "label"
    )


def squared_error(prediction: Column | str = "prediction") -> Column:
    """Return the square of `error`."""
    difference = error(prediction)
    return difference * difference


def labelled_count() -> Column:
    """Aggregate: the number of rows that have a label, as `labelled_cnt`."""
    return F.count("label").alias("labelled_cnt")


def rmse(prediction: Column | str = "prediction") -> Column:
    """Aggregate: root mean squared error, or null if there are no labelled rows."""
    return F.sqrt(F.avg(squared_error(prediction)))


def mae(prediction: Column | str = "prediction") -> Column:
    """Aggregate: mean absolute error, or null if there are no labelled rows."""
    return F.avg(F.abs(error(prediction)))


def bucket_counts(prediction: Column | str = "prediction") -> list[Column]:
    """Aggregates: the row count for each of `ERROR_BUCKETS`, excluding NaN and infinite errors."""
    abs_error = F.abs(error(prediction))
    return [
        F.count_if((abs_error >= low) & (abs_error < high)).alias(name)
        for name, (low, high) in zip(
            BUCKET_COLUMNS, ERROR_BUCKETS.values(), strict=True
        )
    ]


def cold_start_segment(known_user: Column, known_business: Column) -> Column:
    """Return a pair's cold-start segment, based on whether its user and business have profiles."""
    return (
        F.when(known_user & known_business, "both_known")
        .when(known_business, "unknown_user")
        .when(known_user, "unknown_business")
        .otherwise("both_unknown")
    )
