"""Lookup tables partitioned by key hash, so that lookup cost scales with the batch size."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Generic, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.session import map_concurrently
from starcast.storage.scratch import write_scratch_table

Holder = TypeVar("Holder")

BUCKET = "key_bucket"
BUCKET_ROWS = 500_000
# For batches up to this size, the batch keys and the matching lookup rows are broadcast.
MAX_SMALL_BATCH_ROWS = 250_000


@dataclass(frozen=True)
class BucketedTable:
    """A table with one row per key, partitioned on disk by the key's hash bucket."""

    rows: DataFrame
    keys: Sequence[str]
    bucket: Column

    @classmethod
    def store(cls, table: DataFrame, keys: Sequence[str]) -> "BucketedTable":
        """Write the table to scratch storage."""
        table = write_scratch_table(table, "side")
        bucket_cnt = math.ceil(table.count() / BUCKET_ROWS)
        if bucket_cnt <= 1:
            return cls(table.withColumn(BUCKET, F.lit(0)), keys, F.lit(0))
        bucket = F.pmod(F.hash(*keys), bucket_cnt)
        bucketed_df = table.withColumn(BUCKET, bucket).repartition(BUCKET)
        return cls(write_scratch_table(bucketed_df, "buckets", [BUCKET]), keys, bucket)

    def rows_for(
        self, batch_df: DataFrame, row_cnt: int, buckets: Sequence[int]
    ) -> DataFrame:
        """Prune the table to the batch's `buckets`, and to its keys if `row_cnt` is small."""
        pruned_df = self.rows.filter(F.col(BUCKET).isin(*buckets)).drop(BUCKET)
        if row_cnt > MAX_SMALL_BATCH_ROWS:
            return pruned_df
        batch_keys_df = F.broadcast(batch_df.select(*self.keys))
        return F.broadcast(pruned_df.join(batch_keys_df, list(self.keys), "left_semi"))


@dataclass(frozen=True)
class BucketedTables(Generic[Holder]):
    """A dataclass's stored tables. Use `whole` for all rows, or call with a batch to prune them."""

    whole: Holder
    tables: Mapping[str, BucketedTable]

    def __call__(self, batch_df: DataFrame) -> Holder:
        tables = self.tables.values()
        bucket_aggs = (F.collect_set(table.bucket) for table in tables)
        row_cnt, *buckets = batch_df.agg(F.count("*"), *bucket_aggs).first()
        pruned = (
            t.rows_for(batch_df, row_cnt, ids)
            for t, ids in zip(tables, buckets, strict=True)
        )
        return replace(self.whole, **dict(zip(self.tables, pruned, strict=True)))


def store_bucketed_tables(
    holder: Holder, **keys: Sequence[str]
) -> BucketedTables[Holder]:
    """Store the named tables of a dataclass bucketed by key, so they can be pruned per batch."""

    def store_table(name: str) -> tuple[str, BucketedTable]:
        return name, BucketedTable.store(getattr(holder, name), keys[name])

    tables = dict(
        map_concurrently(
            getattr(holder, next(iter(keys))).sparkSession, store_table, keys
        )
    )
    full_tables = {name: table.rows.drop(BUCKET) for name, table in tables.items()}
    return BucketedTables(replace(holder, **full_tables), tables)
