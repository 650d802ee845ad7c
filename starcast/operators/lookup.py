"""Many-to-one left joins that handle skewed join keys.

Adaptive query execution is not enough: it does not split a skewed partition when the other side
is an aggregate on the join key, which is true of nearly every lookup table here.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.frequent import frequent_items
from starcast.session import estimated_bytes, shuffle_partitions

SALT = "_salt"
_BASE_PARTITION = "_home"
MIN_HOT_ROWS = 1_000
SALTS_PER_PARTITION = 4
# Chosen so that the average bucket size is an eighth of the hot key threshold.
BUCKETS_PER_PARTITION = 16
# The maximum stored table size per shuffle partition for a shuffle hash join.
MAX_HASHED_BYTES = 32 * 2**20


@dataclass(frozen=True)
class SaltingPlan:
    """A plan for a salted join on `keys` that spreads the hottest key over `ways` salt values.

    `hot` holds key hashes, most frequent first. The n-th has at most 1 / n of the rows and gets
    about that fraction of the salts. The plan only affects load balancing, never the join result.
    """

    keys: tuple[str, ...]
    hot: tuple[int, ...] = ()
    ways: int = 1

    @property
    def join_keys(self) -> list[str]:
        """The columns on which `scatter` and `replicate` results are joined."""
        return [*self.keys, SALT] if self.hot else list(self.keys)

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return self.salt_count() > 1 if self.hot else F.lit(False)

    def scatter(self, facts: DataFrame, row_id: str) -> DataFrame:
        """Add a salt to each fact, derived from `row_id` so that task retries are deterministic."""
        if not self.hot:
            return facts
        return facts.withColumn(SALT, F.pmod(F.hash(row_id), self.salt_count()))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate the rows of hot keys once per salt value."""
        if not self.hot:
            return table
        return table.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self.salt_count() - 1))
        )

    def join(
        self, salted_df: DataFrame, *tables: DataFrame, hashed: bool = False
    ) -> DataFrame:
        """Left-join the tables to facts salted by `scatter`, shuffling the facts only once."""
        for table in tables:
            lookup_df = self.replicate(table)
            if hashed and not _fits_broadcast(table) and _fits_hash_join(table):
                lookup_df = lookup_df.hint("shuffle_hash")
            salted_df = salted_df.join(lookup_df, self.join_keys, "left")
        return salted_df.drop(SALT)

    def salt_count(self) -> Column:
        """Return the number of salt values for each row's key."""
        # Build a SQL string, because a JVM call for each of thousands of literals is slow.
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in self.keys)})"
        cases = (
            f"WHEN {key_hash} IN ({', '.join(map(str, self.hot[2**tier - 1 : 2 * 2**tier - 1]))})"
            f" THEN {max(self.ways >> tier, 2)}"
            for tier in range(len(self.hot).bit_length())
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def plan_salting(
    facts: DataFrame, *key_sets: Sequence[str], partitions: int | None = None
) -> list[SaltingPlan]:
    """For each key set, plan salting for keys that would fill over half a shuffle partition.

    All key sets are profiled together. One pass counts rows per hash bucket, and a second sketches
    only the sets with a bucket at or above the threshold. `partitions` defaults to the session's
    shuffle partition count.
    """
    if not key_sets:
        return []
    partitions = partitions or shuffle_partitions(facts.sparkSession)
    hashes = {f"keys_{index}": F.xxhash64(*keys) for index, keys in enumerate(key_sets)}
    row_cnt, max_sizes = _get_max_bucket_sizes(
        facts, hashes, BUCKETS_PER_PARTITION * partitions
    )
    threshold = max(MIN_HOT_ROWS, row_cnt / partitions / 2)
    frequent_keys = dict.fromkeys(hashes, ())
    if skewed := {
        name: hashes[name] for name, size in max_sizes.items() if size >= threshold
    }:
        # At most two keys per partition are hot. Request twice that to allow for sketch error.
        estimates = frequent_items(facts, skewed, 4 * partitions).first()
        frequent_keys |= {name: estimates[name] for name in skewed}
    return [
        SaltingPlan(
            keys=tuple(keys),
            hot=tuple(
                key
                for _, key in sorted((-n, key) for key, n in counts if n >= threshold)
            ),
            ways=SALTS_PER_PARTITION * partitions,
        )
        for keys, counts in zip(key_sets, frequent_keys.values(), strict=True)
    ]


def lookup(
    facts: DataFrame,
    *tables: tuple[DataFrame, Sequence[str]],
    row_id: str = "line_no",
    planned: Iterable[SaltingPlan] = (),
    hashed: bool = False,
) -> DataFrame:
    """Left-join each `(table, keys)` to the facts, leaving nulls for unmatched keys.

    Each table must have at most one row per key, and `row_id` must be unique among a key's facts.
    Spark broadcasts a table that has a broadcast hint or is under the session's size threshold.
    Other tables use a shuffle join with the hot keys salted. Detecting hot keys takes a pass over
    the facts, unless `planned` supplies a plan, such as one computed on the facts' source table.

    Consecutive tables with the same join keys share a shuffle. With `hashed`, shuffled tables that
    are small enough use a shuffle hash join, which avoids sorting the facts. A table without hot
    keys then also shares the next shuffle if that is on a subset of its join keys.
    """
    shuffle_keys = dict.fromkeys(
        tuple(keys) for table, keys in tables if not _fits_broadcast(table)
    )
    plans = {plan.keys: plan for plan in planned if plan.keys in shuffle_keys}
    new_plans = plan_salting(
        facts, *(keys for keys in shuffle_keys if keys not in plans)
    )
    plans |= {plan.keys: plan for plan in new_plans}
    shared = (
        _plan_shared_shuffles(facts, tables, map(plans.get, shuffle_keys))
        if hashed
        else {}
    )
    last_shuffle = None
    for keys, group in groupby(tables, lambda pair: tuple(pair[1])):
        group_tables = [table for table, _ in group]
        if shuffle := shared.get(keys):
            partitioned_df = (
                facts if shuffle == last_shuffle else shuffle.deal(facts, shuffle.wide)
            )
            facts = shuffle.join(partitioned_df, keys, group_tables)
            last_shuffle = shuffle
        else:
            plan = plans.get(keys, SaltingPlan(keys))
            facts = plan.join(plan.scatter(facts, row_id), *group_tables, hashed=hashed)
    return facts.drop(_BASE_PARTITION) if shared else facts


@dataclass(frozen=True)
class _SharedShuffle:
    """A shuffle on the `narrow` keys that is reused for joins on their superset, the `wide` keys.

    A hot narrow key spans several consecutive partitions. Its rows are assigned by wide key, so
    equal wide keys stay co-located, and its row in a narrow-keyed table is replicated to each.
    """

    wide: tuple[str, ...]
    narrow: SaltingPlan
    partitions: int

    def deal(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        partition_id = F.pmod(F.hash(*self.narrow.keys), F.lit(self.partitions))
        if self.narrow.hot:
            salt_cnt = F.least(self.narrow.salt_count(), F.lit(self.partitions))
            salt = F.pmod(F.hash(*self.wide), salt_cnt)
            all_salts = F.explode(F.sequence(F.lit(0), salt_cnt - 1))
            df = df.withColumn(SALT, salt if keys == self.wide else all_salts)
            partition_id = (partition_id + F.col(SALT)) % self.partitions
        return (
            df.withColumn(_BASE_PARTITION, partition_id)
            .drop(SALT)
            .repartitionById(self.partitions, _BASE_PARTITION)
        )

    def join(
        self, df: DataFrame, keys: Sequence[str], tables: Iterable[DataFrame]
    ) -> DataFrame:
        for table in tables:
            if _fits_broadcast(table):
                df = df.join(table, list(keys), "left")
                continue
            lookup_df = self.deal(table, keys)
            if _fits_hash_join(table):
                lookup_df = lookup_df.hint("shuffle_hash")
            df = df.join(lookup_df, [_BASE_PARTITION, *keys], "left")
        return df


def _plan_shared_shuffles(
    facts: DataFrame,
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    plans: Iterable[SaltingPlan],
) -> dict[tuple[str, ...], _SharedShuffle]:
    """Return the shuffles that consecutive joins can share without skew, indexed by join keys."""
    spark, shared = facts.sparkSession, {}
    for wide, narrow in pairwise(plans):
        if wide.hot or not set(narrow.keys) < set(wide.keys):
            continue
        key_sets = wide.keys, narrow.keys
        inputs = [facts, *(table for table, keys in tables if tuple(keys) in key_sets)]
        wide_inputs = [
            facts,
            *(table for table, keys in tables if tuple(keys) == wide.keys),
        ]
        if narrow.hot and not all(
            _is_hash_compatible(wide_inputs, key) for key in wide.keys
        ):
            continue
        if all(_is_hash_compatible(inputs, key) for key in narrow.keys):
            cores = spark.sparkContext.defaultParallelism
            max_partitions = shuffle_partitions(spark)
            size_bytes = min(
                sum(map(estimated_bytes, inputs)), max_partitions * MAX_HASHED_BYTES
            )
            task_waves = max(math.ceil(size_bytes / MAX_HASHED_BYTES / cores), 1)
            shuffle = _SharedShuffle(
                wide.keys, narrow, min(task_waves * cores, max_partitions)
            )
            shared |= dict.fromkeys(key_sets, shuffle)
    return shared


def _is_hash_compatible(tables: Iterable[DataFrame], key: str) -> bool:
    """Return whether equal join key values have the same hash in all the tables."""
    return {dict(table.dtypes).get(key) for table in tables} in (
        {"string"},
        {"int"},
        {"bigint"},
    )


def _get_max_bucket_sizes(
    facts: DataFrame, hashes: Mapping[str, Column], bucket_cnt: int
) -> tuple[int, dict[str, int]]:
    """Return the row count and each hash's largest bucket size, an upper bound on rows per key."""
    names = list(hashes)
    buckets = (
        F.pmod(hashes[name], bucket_cnt) * len(names) + i
        for i, name in enumerate(names)
    )
    sizes_df = (
        facts.select(F.explode(F.array(*buckets)).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    by_hash = sizes_df.groupBy(F.col("bucket") % len(names))
    stats = by_hash.agg(F.sum("count"), F.max("count")).collect()
    return stats[0][1] if stats else 0, {names[i]: max_size for i, _, max_size in stats}


def _fits_broadcast(table: DataFrame) -> bool:
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    has_hint = table._jdf.queryExecution().analyzed().nodeName() == "ResolvedHint"
    return has_hint or estimated_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def _fits_hash_join(table: DataFrame) -> bool:
    return estimated_bytes(table) <= MAX_HASHED_BYTES * shuffle_partitions(
        table.sparkSession
    )
