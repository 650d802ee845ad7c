"""Spark session creation and utilities."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MIN_TASK_ROWS = 32_000

# Applied to sessions started by the CLI, unless already set in the cluster config.
SQL_DEFAULTS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def build_session(app_name: str = "starcast") -> SparkSession:
    """Return the active session or create one. Master and resources come from `spark-submit`."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_balanced_task_count(
    spark: SparkSession, row_cnt: int, rows_per_task: int
) -> int:
    """Round the required task count up to a multiple of the cores, capped to avoid tiny tasks."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        math.ceil(row_cnt / rows_per_task / cores) * cores, row_cnt // MIN_TASK_ROWS + 1
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for stored tables is based on file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark workload per item concurrently and return the results in input order.

    Boosting runs many short sequential stages, so a single fit leaves executors idle.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run zero-argument jobs concurrently and return the results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
