"""Running totals over groups that may be too large for one task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 1_000_000


@dataclass(frozen=True)
class Slicing:
    """Range boundaries on `order` that split each large group into slices that fit one task.

    Intended for a small, fixed set of groups, such as one per feature. The boundaries only affect
    load balancing, so they can be computed once and reused for data with a similar distribution.
    """

    group: str
    order: str
    cuts: Mapping[object, Sequence[float]]

    @classmethod
    def plan(
        cls, df: DataFrame, group_by: str, order_by: str, slice_rows: int = SLICE_ROWS
    ) -> "Slicing":
        """Compute quantile boundaries for the groups if any has more than `slice_rows` rows."""
        max_group_size = (
            df.groupBy(group_by).count().agg(F.max("count")).first()[0] or 0
        )
        slice_cnt = math.ceil(max_group_size / slice_rows)
        if slice_cnt <= 1:
            return cls(group_by, order_by, {})
        fractions = [i / slice_cnt for i in range(1, slice_cnt)]
        bounds_df = df.groupBy(group_by).agg(
            F.percentile_approx(order_by, fractions, 10 * slice_cnt)
        )
        return cls(
            group_by,
            order_by,
            {key: bounds for key, bounds in bounds_df.collect() if bounds},
        )

    def with_totals(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `slice_no` and, for each column, `<column>_upto` and `<column>_total`.

        These are the inclusive running total in ascending `order` and the group total.
        `order` must be unique within a group, and the columns must not be null.
        """
        sliced_df = df.withColumn("slice_no", self._slice_number())
        window = Window.partitionBy(self.group, "slice_no")
        frame = window.orderBy(self.order).rowsBetween(Window.unboundedPreceding, 0)
        running_df = sliced_df.withColumns(
            {f"{c}_upto": F.sum(c).over(frame) for c in columns}
        )
        if not self.cuts:
            return running_df.withColumns(
                {f"{c}_total": F.sum(c).over(window) for c in columns}
            )
        return (
            running_df.join(
                self._slice_offsets(sliced_df, columns), [self.group, "slice_no"]
            )
            .withColumns(
                {
                    f"{c}_upto": F.col(f"{c}_upto") + F.col(f"{c}_before")
                    for c in columns
                }
            )
            .drop(*(f"{c}_before" for c in columns))
        )

    def _slice_offsets(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(self.group)
        preceding = window.orderBy("slice_no").rowsBetween(
            Window.unboundedPreceding, -1
        )
        sums_df = df.groupBy(self.group, "slice_no").agg(
            *(F.sum(c).alias(c) for c in columns)
        )
        return sums_df.select(
            self.group,
            "slice_no",
            *(
                F.coalesce(F.sum(c).over(preceding), F.lit(0)).alias(f"{c}_before")
                for c in columns
            ),
            *(F.sum(c).over(window).alias(f"{c}_total") for c in columns),
        )

    def _slice_number(self) -> Column:
        slice_no = F.lit(0)
        for key, bounds in self.cuts.items():
            index = F.size(
                F.filter(F.lit(list(bounds)), lambda bound: bound < F.col(self.order))
            )
            slice_no = F.when(F.col(self.group) == key, index).otherwise(slice_no)
        return slice_no
