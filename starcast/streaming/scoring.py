"""Streaming feature enrichment, scoring and error metrics for user-business pairs.

Joins run inside each micro-batch, so they reuse the batch jobs' logic, including hot-key handling.
Side tables are bucketed by join key when a stream starts, or in advance by `store_side_tables`.
Each batch reads only the buckets for its own keys, and only large batches require a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.features.sides import SideTables
from starcast.functions import errors
from starcast.models.baselines import ProfileModel
from starcast.models.blended import BlendedModel
from starcast.operators.buckets import BucketedTables, store_bucketed_tables
from starcast.plans.predict import score
from starcast.sources.tables import BUSINESS_KEYS, PAIR_KEYS, USER_KEYS, as_pairs
from starcast.storage.versioned import VersionedTable
from starcast.streaming.io import start_table_sink

# Adds `prediction` and `segment` columns to a batch of pairs.
Predictor = Callable[[DataFrame], DataFrame]
Sides = SideTables | BucketedTables[SideTables]
SIDE_KEYS = {"users": USER_KEYS, "businesses": BUSINESS_KEYS, "tips": PAIR_KEYS}


def store_side_tables(side_tables: Sides) -> BucketedTables[SideTables]:
    """Materialise and bucket the side tables once, for reuse across jobs and stream restarts."""
    return (
        side_tables
        if isinstance(side_tables, BucketedTables)
        else store_bucketed_tables(side_tables, **SIDE_KEYS)
    )


def enrich_requests(
    requests: DataFrame, side_tables: Sides, folder: str, every: str | None = None
) -> StreamingQuery:
    """Join features onto each incoming request and append it to the output table."""
    table = VersionedTable(requests.sparkSession, folder)
    bucketed_tables = store_side_tables(side_tables)
    return start_table_sink(
        as_pairs(requests),
        table,
        lambda pairs: bucketed_tables(pairs).attach(pairs),
        every=every,
    )


def load_predictor(side_tables: Sides, model_dir: str) -> Predictor:
    """Load a saved `BlendedModel` once and return a micro-batch predictor, without refitting."""
    full_tables = (
        side_tables.whole if isinstance(side_tables, BucketedTables) else side_tables
    )
    model = BlendedModel.load(full_tables.users.sparkSession, model_dir)
    segment = errors.cold_start_segment(F.col("known_user"), F.col("known_business"))
    bucketed_tables = store_side_tables(side_tables)
    return lambda pairs: score(model, bucketed_tables(pairs), pairs).withColumn(
        "segment", segment
    )


def make_profile_predictor(model: ProfileModel) -> Predictor:
    """Return a micro-batch predictor that blends user and business profile averages."""
    bucketed_model = store_bucketed_tables(
        model, users=USER_KEYS, businesses=BUSINESS_KEYS
    )
    return lambda pairs: bucketed_model(pairs).predict(pairs)


def score_requests(
    requests: DataFrame, predict: Predictor, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append a prediction for each incoming request. Labels are dropped before scoring."""
    pairs = requests.select("line_no", *PAIR_KEYS)
    table = VersionedTable(requests.sparkSession, folder)
    return start_table_sink(
        pairs,
        table,
        lambda df: predict(df).select(*df.columns, "prediction"),
        every=every,
    )


def monitor_errors(
    requests: DataFrame, predict: Predictor, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the running RMSE and error counts per segment for labelled requests.

    The output table also stores each segment's total `squared_error`, so it doubles as the
    aggregation state: each batch's totals are added to the committed totals.
    """
    table = VersionedTable(requests.sparkSession, folder, ["segment"])
    metric_cols = ("labelled_cnt", "squared_error", *errors.BUCKET_COLUMNS)

    def accumulate_metrics(pairs: DataFrame) -> DataFrame:
        squared_error_sum = F.sum(errors.squared_error()).alias("squared_error")
        by_segment = predict(pairs).groupBy("segment")
        totals = by_segment.agg(
            errors.labelled_count(), squared_error_sum, *errors.bucket_counts()
        )
        if table.exists():
            combined = totals.unionByName(table.read().drop("rmse"))
            totals = combined.groupBy("segment").agg(
                *(F.sum(name).alias(name) for name in metric_cols)
            )
        return totals.withColumn("rmse", F.expr("sqrt(squared_error / labelled_cnt)"))

    labelled_pairs = as_pairs(requests).filter("label IS NOT NULL")
    return start_table_sink(labelled_pairs, table, accumulate_metrics, every=every)
