"""RMSE confidence intervals using a Poisson bootstrap.

Each pair gets a Poisson(1) weight in each resample, which requires no coordination between
tasks (Hanley and MacGibbon, "Creating non-parametric bootstrap samples using Poisson
frequencies", 2006). Pairs with identical errors are pre-aggregated and sampled as one group.
"""

from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.errors import squared_error
from starcast.operators.stacking import stack_aggregates
from starcast.session import shuffle_partitions

# Maximum number of rows for which a task holds all resample weights in memory at once.
RESAMPLE_BATCH_ROWS = 4096


def rmse_intervals(
    scored_df: DataFrame,
    predictors: Mapping[str, Column | str],
    num_resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each predictor's exact RMSE and confidence bounds, `rmse_low` and `rmse_high`.

    All predictors are evaluated on the same resamples.
    """
    columns = {name: f"squares_{i}" for i, name in enumerate(predictors)}
    squared_errors = [
        squared_error(predictors[name]).alias(column)
        for name, column in columns.items()
    ]
    counts_df = (
        scored_df.filter("label IS NOT NULL")
        .groupBy(*squared_errors)
        .agg(F.count("*").alias("size"))
    )
    sums_df = _resampled_sums(counts_df, list(columns.values()), num_resamples, seed)

    is_original = F.col("resample_no") == 0
    tail_prob = (1 - confidence) / 2

    def build_metrics(column: str) -> list[Column]:
        rmse = F.sqrt(F.try_divide(column, "size"))
        bounds = F.percentile(F.when(~is_original, rmse), [tail_prob, 1 - tail_prob])
        return [
            F.zeroifnull(F.max(F.when(is_original, F.col("size")))).alias(
                "labelled_cnt"
            ),
            F.max(F.when(is_original, rmse)).alias("rmse"),
            bounds[0].alias("rmse_low"),
            bounds[1].alias("rmse_high"),
        ]

    return stack_aggregates(
        sums_df, "predictor", {n: build_metrics(c) for n, c in columns.items()}
    )


def _resampled_sums(
    counts_df: DataFrame, columns: list[str], num_resamples: int, seed: int
) -> DataFrame:
    """Return each resample's size and sums of squared errors. Resample 0 is the original data."""

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in chain.from_iterable(
            pa.table(b).to_batches(RESAMPLE_BATCH_ROWS) for b in batches
        ):
            sizes = batch["size"].to_numpy()
            weights = np.vstack(
                [sizes, rng.poisson(sizes, (num_resamples, len(sizes)))]
            )
            sums = {column: weights @ batch[column].to_numpy() for column in columns}
            resample_ids = np.arange(num_resamples + 1)
            yield pa.record_batch(
                {"resample_no": resample_ids, "size": weights.sum(axis=1), **sums}
            )

    # Partition and sort deterministically so that a retried task draws the same weights.
    num_partitions = shuffle_partitions(counts_df.sparkSession)
    partitioned_df = counts_df.repartition(
        num_partitions, *columns
    ).sortWithinPartitions(*columns)
    schema = ", ".join(
        ["resample_no bigint", "size bigint", *(f"{c} double" for c in columns)]
    )
    totals = [F.sum(column).alias(column) for column in ("size", *columns)]
    return (
        partitioned_df.mapInArrow(resample_partition, schema)
        .groupBy("resample_no")
        .agg(*totals)
    )
