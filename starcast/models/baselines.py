"""Baseline predictors that need no training, used to benchmark the trained models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.features.sides import get_latest_businesses, get_latest_users
from starcast.functions.errors import blend, cold_start_segment
from starcast.operators.lookup import lookup
from starcast.sources.tables import BUSINESS_KEYS, USER_KEYS, Dataset

NEUTRAL_STARS = 3.0
MEAN_PREDICTORS = ("global", "user", "business", "additive")


@dataclass(frozen=True)
class ProfileModel:
    """Blends the average stars from the user profile (`pred_a`) and business profile (`pred_b`).

    The output columns match those of the boosted blend, so every report supports both models.
    """

    users: DataFrame
    businesses: DataFrame
    alpha: float

    @classmethod
    def of(cls, dataset: Dataset, alpha: float = 0.5) -> "ProfileModel":
        """Build the model from the average stars in the latest user and business profiles."""
        users = get_latest_users(dataset.table("user_profiles")).select(
            *USER_KEYS, "user_avg_star"
        )
        businesses = get_latest_businesses(dataset.table("business_profiles"))
        return cls(users, businesses.select(*BUSINESS_KEYS, "bus_avg_star"), alpha)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `segment` and the predictions. IDs without a profile default to `NEUTRAL_STARS`."""
        user_avg = F.col("user_avg_star")
        business_avg = F.col("bus_avg_star")
        return (
            lookup(pairs, (self.users, USER_KEYS), (self.businesses, BUSINESS_KEYS))
            .select(
                *pairs.columns,
                cold_start_segment(
                    user_avg.isNotNull(), business_avg.isNotNull()
                ).alias("segment"),
                F.coalesce(user_avg, F.lit(NEUTRAL_STARS)).alias("pred_a"),
                F.coalesce(business_avg, F.lit(NEUTRAL_STARS)).alias("pred_b"),
            )
            .withColumn("prediction", blend(self.alpha))
        )


def mean_label(ratings: DataFrame) -> float | None:
    """Return the global mean rating, or None if there are no ratings."""
    return ratings.agg(F.avg("label")).first()[0]


def predict_from_means(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add a prediction column for each of `MEAN_PREDICTORS`, using the mean training ratings.

    IDs without ratings fall back to the global mean. `additive` is user + business - global.
    """
    global_mean = F.lit(mean_label(ratings)).cast("double")
    users = ratings.groupBy(*USER_KEYS).agg(F.avg("label").alias("user_mean"))
    businesses = ratings.groupBy(*BUSINESS_KEYS).agg(
        F.avg("label").alias("business_mean")
    )
    user_mean = F.coalesce("user_mean", global_mean)
    business_mean = F.coalesce("business_mean", global_mean)
    predictions = (
        global_mean,
        user_mean,
        business_mean,
        user_mean + business_mean - global_mean,
    )
    return lookup(pairs, (users, USER_KEYS), (businesses, BUSINESS_KEYS)).select(
        *pairs.columns,
        *(
            value.alias(name)
            for name, value in zip(MEAN_PREDICTORS, predictions, strict=True)
        ),
    )
