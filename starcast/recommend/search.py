"""Compute each user's ranked recommendations from ratings and a business catalogue."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.features.encoding import encoded_array
from starcast.features.sides import BUSINESS_FEATURES, USER_FEATURES, SideTables
from starcast.models.blended import BlendedModel
from starcast.operators.lookup import lookup
from starcast.operators.ranking import top_per_group
from starcast.operators.stacking import stack_tables
from starcast.recommend import tiles
from starcast.recommend.catalogue import (
    compute_block_ranges,
    build_catalogue,
    part_count,
    assign_tier,
)
from starcast.recommend.forest import USER_SIDE_FEATURES, read_forest
from starcast.session import shuffle_partitions
from starcast.sources.tables import BUSINESS_KEYS, PAIR_KEYS, USER_KEYS
from starcast.storage.scratch import write_scratch_table

CITY_KEYS = ("city",)
TIER_KEYS = (*CITY_KEYS, "tier")
IS_FIRST_BLOCK = "tier = 0 AND block_no = 0"
# Maximum number of blocks for which one task computes its users' upper bounds.
BLOCKS_PER_GROUP = 1024


@dataclass(frozen=True)
class RecommendSettings:
    """`top` is the number of recommendations per user. Tile sizes only affect partitioning."""

    top: int = 10
    tile_users: int = 2048
    tile_businesses: int = 512


def recommend(
    model: BlendedModel,
    ratings: DataFrame,
    cities: DataFrame,
    side_tables: SideTables,
    settings: RecommendSettings = RecommendSettings(),
) -> DataFrame:
    """Return the top-ranked unrated businesses in each user's home city.

    The home city is the one where the user has the most ratings, with ties broken alphabetically.
    """
    spark = ratings.sparkSession
    # Safe to broadcast: reading the nodes enforces a limit on model size.
    forest = spark.sparkContext.broadcast(read_forest(spark, model))
    businesses = cities.join(side_tables.businesses, "business_id")
    catalogue = build_catalogue(
        businesses, forest, settings.top, settings.tile_businesses
    )
    visits = write_scratch_table(
        _get_interactions(ratings, side_tables.tips, catalogue), "visits"
    )
    eligible_users = write_scratch_table(
        _get_eligible_users(visits, catalogue), "residents"
    )

    with_zero_tips = eligible_users.withColumn("tip_cnt", F.lit(0))
    profiles = write_scratch_table(
        lookup(with_zero_tips, (side_tables.users, USER_KEYS), row_id="user_id"),
        "users",
    )
    users = profiles.select(
        *USER_KEYS,
        *CITY_KEYS,
        "visit_cnt",
        encoded_array(USER_SIDE_FEATURES).alias("slots"),
    )
    unseen = _top_unseen_candidates(forest, users, catalogue, visits, settings)

    user_features = profiles.selectExpr(
        *USER_KEYS, "city AS home_city", "candidate_cnt", *USER_FEATURES
    )
    tipped = _top_tipped_candidates(
        model,
        visits,
        user_features.select(*USER_KEYS, "home_city"),
        side_tables,
        settings.top,
    )
    # Candidates already include business features, so the remaining steps share one shuffle by user.
    candidates = stack_tables([unseen.withColumn("tip_cnt", F.lit(0)), tipped])
    tipped_first_order = [F.desc_nulls_first("score"), "business_id"]
    shortlist = top_per_group(
        candidates, USER_KEYS, tipped_first_order, 2 * settings.top
    ).drop("score", "rank_no")
    columns = ("home_city", "candidate_cnt", "business_id", "prediction")
    scored = model.predict(shortlist.join(user_features, "user_id")).select(
        *USER_KEYS, *columns
    )
    return top_per_group(scored, USER_KEYS, _ranking_order(), settings.top).select(
        *USER_KEYS, "rank_no", *columns
    )


def _ranking_order() -> list[Column | str]:
    return [F.desc("prediction"), "business_id"]


def _top_tipped_candidates(
    model: BlendedModel,
    visits: DataFrame,
    home_cities: DataFrame,
    side_tables: SideTables,
    top: int,
) -> DataFrame:
    """Return each user's top tipped candidates, with business features and `tip_cnt`."""
    tipped = lookup(
        visits.where("rating_cnt = 0"), (home_cities, USER_KEYS), row_id="business_id"
    )
    pairs = tipped.where("city = home_city").select(
        *PAIR_KEYS, F.xxhash64(*PAIR_KEYS).alias("pair_hash")
    )
    scored = model.predict(
        side_tables.attach(write_scratch_table(pairs, "tipped"), row_id="pair_hash")
    )
    top_pairs = top_per_group(scored, USER_KEYS, _ranking_order(), top)
    return top_pairs.select(*PAIR_KEYS, *BUSINESS_FEATURES, "tip_cnt")


def _get_interactions(
    ratings: DataFrame, tips: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the rated or tipped pairs whose business is in the catalogue, with `rating_cnt`."""
    interactions = stack_tables(
        [ratings.select(*PAIR_KEYS, "label"), tips.select(*PAIR_KEYS)]
    )
    pairs = interactions.groupBy(*PAIR_KEYS).agg(F.count("label").alias("rating_cnt"))
    businesses = catalogue.select(*BUSINESS_KEYS, *CITY_KEYS, "block")
    return lookup(pairs, (businesses, BUSINESS_KEYS), row_id="user_id").where(
        "city IS NOT NULL"
    )


def _get_eligible_users(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return users who have candidates, with their home `city`, `visit_cnt` and `candidate_cnt`."""
    user_city_counts = visits.groupBy(*USER_KEYS, *CITY_KEYS).agg(
        F.sum("rating_cnt").alias("rating_cnt"),
        F.count("*").alias("visit_cnt"),
        F.count_if(F.col("rating_cnt") > 0).alias("rated_cnt"),
    )
    home_city = F.min(F.struct(-F.col("rating_cnt"), "city", "visit_cnt", "rated_cnt"))
    home_cities = (
        user_city_counts.where("rating_cnt > 0")
        .groupBy(*USER_KEYS)
        .agg(home_city.alias("home"))
    )
    business_counts = catalogue.groupBy(*CITY_KEYS).agg(
        F.count("*").alias("business_cnt")
    )
    return (
        lookup(
            home_cities.select(*USER_KEYS, "home.*"),
            (business_counts, CITY_KEYS),
            row_id="user_id",
        )
        .selectExpr(
            *USER_KEYS,
            *CITY_KEYS,
            "visit_cnt",
            "business_cnt - rated_cnt AS candidate_cnt",
        )
        .where("candidate_cnt > 0")
    )


def _top_unseen_candidates(
    forest: Broadcast,
    users: DataFrame,
    catalogue: DataFrame,
    visits: DataFrame,
    settings: RecommendSettings,
) -> DataFrame:
    """Return each user's top unseen pairs from the first block and every block not pruned."""
    blocks = write_scratch_table(compute_block_ranges(catalogue), "blocks")
    top = settings.top
    search_blocks = partial(_best_of_blocks, forest, catalogue, visits, settings)
    first_blocks = blocks.where(IS_FIRST_BLOCK).select(*CITY_KEYS, "block")
    candidates = search_blocks(
        lookup(users, (first_blocks, CITY_KEYS), row_id="user_id")
    )
    if not (remaining_blocks := blocks.where(f"NOT ({IS_FIRST_BLOCK})")).isEmpty():
        candidates = write_scratch_table(candidates, "leading")
        threshold = F.when(F.count("*") >= top, F.min("score")).alias("floor")
        thresholds = candidates.groupBy(*USER_KEYS).agg(threshold)
        users_with_threshold = users.join(thresholds, "user_id", "left").fillna(
            float("-inf"), ["floor"]
        )
        user_blocks = _find_candidate_blocks(
            forest, users_with_threshold, remaining_blocks, settings
        )
        candidates = candidates.union(
            search_blocks(lookup(user_blocks, (users, USER_KEYS), row_id="block"))
        )
    return candidates


def _find_candidate_blocks(
    forest: Broadcast, users: DataFrame, blocks: DataFrame, settings: RecommendSettings
) -> DataFrame:
    """Return `user_id, block` pairs whose upper bound meets the user's threshold (`floor`)."""
    # With interactions excluded, a user's top k are among the first top + visit_cnt per signature.
    max_tier = assign_tier(F.col("visit_cnt") + settings.top, settings.top)
    user_tiers = users.withColumn("tier", F.explode(F.sequence(F.lit(0), max_tier)))
    blocks = blocks.withColumn("district", F.expr(f"block_no div {BLOCKS_PER_GROUP}"))
    block_groups = blocks.groupBy(*TIER_KEYS).agg(
        F.collect_set("district").alias("districts")
    )
    user_tiers = lookup(user_tiers, (block_groups, TIER_KEYS), row_id="user_id").select(
        *TIER_KEYS,
        F.explode("districts").alias("district"),
        *USER_KEYS,
        "slots",
        "floor",
    )
    user_blocks = _apply_per_tile(
        user_tiers,
        blocks,
        (*TIER_KEYS, "district"),
        settings.tile_users,
        lambda users_pdf, blocks_pdf: tiles.prune_blocks(
            forest.value, users_pdf, blocks_pdf
        ),
        "user_id string, block long",
    )
    return write_scratch_table(user_blocks, "meetings")


def _best_of_blocks(
    forest: Broadcast,
    catalogue: DataFrame,
    visits: DataFrame,
    settings: RecommendSettings,
    meetings: DataFrame,
) -> DataFrame:
    """Return the top k per user and `block` in `meetings`: ids, `score` and business features."""
    exclusions = visits.groupBy(*USER_KEYS, "block").agg(
        F.collect_list("business_id").alias("skip")
    )
    top = settings.top
    business_columns = [*BUSINESS_KEYS, *BUSINESS_FEATURES]
    feature_fields = (
        f"{name} {dtype}" for name, dtype in catalogue.select(*BUSINESS_FEATURES).dtypes
    )

    def score_tile(
        users_pdf: pd.DataFrame, businesses_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        top_pairs = tiles.top_k_in_tile(forest.value, users_pdf, businesses_pdf, top)
        return top_pairs.merge(businesses_pdf[business_columns], on="business_id")

    return _apply_per_tile(
        meetings.select("block", *USER_KEYS, "slots").join(
            exclusions, [*USER_KEYS, "block"], "left"
        ),
        catalogue.select("block", *business_columns, "kind", "slots"),
        ["block"],
        settings.tile_users,
        score_tile,
        f"user_id string, business_id string, score double, {', '.join(feature_fields)}",
    )


def _apply_per_tile(
    users: DataFrame,
    items: DataFrame,
    keys: Sequence[str],
    size: int,
    job: Callable,
    schema: str,
) -> DataFrame:
    """Apply `job` to each shard of about `size` users, cogrouped with all `items` for its key."""
    shard_counts = write_scratch_table(
        users.groupBy(*keys).agg(part_count(size).alias("shard_cnt")), "shards"
    )
    users = lookup(users, (shard_counts, keys), row_id="user_id")
    all_shards = F.expr("explode(sequence(0, shard_cnt - 1))")
    sharded_dfs = (
        users.withColumn("shard", F.expr("pmod(hash(user_id), shard_cnt)")),
        items.join(shard_counts, list(keys)).withColumn("shard", all_shards),
    )
    # Use a fixed partition count; AQE would otherwise coalesce tasks because their input is small.
    num_partitions = shuffle_partitions(users.sparkSession)
    tile_keys = (*keys, "shard")
    left, right = (
        df.drop("shard_cnt").repartition(num_partitions, *tile_keys)
        for df in sharded_dfs
    )
    return (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInPandas(job, schema)
    )
