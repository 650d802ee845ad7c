"""Helpers for building tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from itertools import count
from pathlib import Path
from typing import TypeVar
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starcast.models.settings import QUICK, BlendSettings
from starcast.sources.tables import SCHEMAS, table_path

Result = TypeVar("Result")

# Minimal models for tests that check pipeline integration rather than accuracy.
TINY_SETTINGS = BlendSettings(
    model_a=replace(QUICK.model_a, rounds=2, max_depth=3),
    model_b=replace(QUICK.model_b, rounds=2, max_depth=3),
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table to `data_dir`. Tables missing from `rows_by_table` are written empty."""
    for table in SCHEMAS:
        write_table(
            Path(table_path(str(data_dir), table)), table, rows_by_table.get(table, [])
        )
    return str(data_dir)


def connect_duckdb(data_dir: str, **named_dfs: DataFrame):
    """Open a DuckDB connection with a view for each table and each named DataFrame."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
        )
    for name, df in named_dfs.items():
        connection.register(name, df.toArrow())
    return connection


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names and rows match the result of a DuckDB query."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
    assert_same_rows(df.collect(), expected.fetchall())


def mean_rating_rmse(data_dir: str) -> float:
    """Return the held-out RMSE of a baseline that always predicts the mean rating."""
    sql = "SELECT sqrt(avg((stars - (SELECT avg(stars) FROM ratings)) ** 2)) FROM score_requests"
    return connect_duckdb(data_dir).sql(sql).fetchall()[0][0]


def assert_predicts_all_requests(
    scored_df: DataFrame, data_dir: str, gain: float
) -> None:
    """Assert one finite prediction per request and RMSE <= (1 - gain) * mean-rating RMSE."""
    ((row_count, valid_count, request_count, rmse),) = (
        connect_duckdb(data_dir, scored=scored_df)
        .sql(
            """SELECT count(*), count(DISTINCT r.line_no) FILTER (isfinite(prediction)),
                (SELECT count(*) FROM score_requests), sqrt(avg((prediction - stars) ** 2))
            FROM scored LEFT JOIN score_requests r USING (line_no, user_id, business_id)"""
        )
        .fetchall()
    )
    assert row_count == valid_count == request_count, (
        row_count,
        valid_count,
        request_count,
    )
    assert rmse <= (1 - gain) * mean_rating_rmse(data_dir), rmse


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(
    spark: SparkSession, job: Callable[[], Result]
) -> tuple[Result, int]:
    """Run a job and return its result and the total shuffle records written by its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        result = job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for info in jobs for stage in info.stageIds if tracker.getStageInfo(stage)
    }
    attempts = map(scala_sc.statusStore().lastStageAttempt, stages)
    return result, sum(attempt.shuffleWriteRecords() for attempt in attempts)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a method to raise `SimulatedCrash` just before, or just after, the given call."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with mock.patch.object(owner, method, inject_crash):
        yield


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list:
    return [(v is None, round(v, 7) if isinstance(v, float) else v) for v in row]
