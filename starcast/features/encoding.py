"""Encode features as the dense, null-free vectors that Spark's tree learner requires.

A nullable feature takes two slots: nulls are imputed with a low sentinel in the first and a high
sentinel in the second. Splitting on one or the other sends missing values left or right, so each
node learns its own default direction (Twala, Jones and Hand, "Good methods for coping with
missing data in decision trees", 2008).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.features.sides import COUNT_FEATURES, FEATURES

MISSING_VALUE_SENTINEL = 1e30


class FeatureSlot(NamedTuple):
    """One position in the feature vector: a feature name and its fill value for nulls."""

    feature: str
    when_null: float

    def value(self) -> Column:
        """Return the feature column as a double, with nulls replaced by `when_null`."""
        return F.coalesce(F.col(self.feature).cast("double"), F.lit(self.when_null))


def slots(features: Sequence[str] = FEATURES) -> list[FeatureSlot]:
    """Return the slot layout of the feature vector."""
    return [
        FeatureSlot(name, when_null)
        for name in features
        for when_null in (
            (0.0,)
            if name in COUNT_FEATURES
            else (-MISSING_VALUE_SENTINEL, MISSING_VALUE_SENTINEL)
        )
    ]


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Return the features as an array of doubles, preserving nulls."""
    return F.array(*features).cast("array<double>")


def encoded_array(features: Sequence[str] = FEATURES) -> Column:
    """Encode the features losslessly as an array of finite doubles, one per slot."""
    return F.array(*(slot.value() for slot in slots(features)))


def encoded_vector(features: Sequence[str] = FEATURES) -> Column:
    """Return `encoded_array` as an MLlib vector."""
    return array_to_vector(encoded_array(features))
