"""Union tables and unpivot aggregates into rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def stack_aggregates(
    df: DataFrame, key_col: str, aggregates: Mapping[object, Sequence[Column]]
) -> DataFrame:
    """Compute several sets of aggregates in one pass, and return one row per set.

    `key_col` holds the set's key. Every set produces a row, even when the input is empty.
    """
    structs = [
        F.struct(F.lit(key).alias(key_col), *columns)
        for key, columns in aggregates.items()
    ]
    return df.agg(F.array(*structs).alias("sets")).select(F.inline("sets"))
