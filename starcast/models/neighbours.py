"""Item-based collaborative filtering using the Pearson correlation between businesses' ratings.

Pair generation is quadratic in a user's rating count, so a single account that rated every business
would dominate the job. The similarity join avoids this skew without losing any neighbours by using
a prefix filter (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data
cleaning", 2006). Two businesses with k co-raters still share one after each defers its k - 1 most
prolific raters. Deferred ratings are therefore excluded from pair generation and joined back later,
only for candidate pairs that can still reach k co-raters.

Businesses with k or more prolific raters are called crowded. Where those users generate many pairs
among them, the pairs are computed in dense tiles instead of being shuffled (see `crowds`).

Non-prolific users also avoid shuffling one row per pair. Each rating is partitioned by business and
carries an array of the more popular businesses that the user rated. This co-locates all co-raters
of a pair in one task, which emits only the pairs that can reach k.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.models.baselines import mean_label
from starcast.models.crowds import Crowds
from starcast.operators.codes import IdCodes
from starcast.operators.columns import with_columns_once
from starcast.operators.lookup import lookup, plan_salting
from starcast.operators.ranking import latest_per_key, number_rows, top_per_group
from starcast.session import map_concurrently, shuffle_partitions
from starcast.sources.tables import BUSINESS_KEYS, PAIR_KEYS, USER_KEYS
from starcast.storage.scratch import write_scratch_table

# Round similarities before comparing them so that floating-point error cannot affect the result.
DECIMALS = 9
# Number of ratings, and of pair aggregates, that fit in one task's memory.
RATINGS_PER_TASK = 1_000_000
PAIRS_PER_TASK = 750_000
# Businesses with more raters than this are salted across several tasks.
RATERS_PER_TASK = 4_096
CODE_COLUMNS = ("user_code", "business_code")

# Summary statistics of two businesses' co-ratings x and y, as
# name -> (per-rater SQL expression, aggregate function).
_MOMENTS = {
    "n": ("1L", F.sum),
    "sum_x": ("x", F.sum),
    "sum_y": ("y", F.sum),
    "sum_xx": ("x * x", F.sum),
    "sum_yy": ("y * y", F.sum),
    "sum_xy": ("x * y", F.sum),
    "min_x": ("x", F.min),
    "max_x": ("x", F.max),
    "min_y": ("y", F.min),
    "max_y": ("y", F.max),
}


@dataclass(frozen=True)
class NeighbourSettings:
    """Maximum neighbours per business and minimum co-raters per neighbour.

    Users with more than `chunk_ratings` ratings are treated as prolific, and crowded businesses are
    tiled in blocks of `block_size`. These two settings only affect how the work is partitioned.
    """

    neighbours: int = 20
    min_co_raters: int = 5
    chunk_ratings: int = 256
    block_size: int = 512


@dataclass(frozen=True)
class NeighbourModel:
    """The latest rating per user-business pair and the nearest neighbours of each business.

    `neighbours` has columns `business_id, rank_no, neighbour_id, co_rater_cnt, similarity`, where
    `similarity` is the Pearson correlation over co-raters. Only positive correlations are kept.
    `ratings` is keyed by `CODE_COLUMNS`, which `users` and `businesses` map back to IDs. `prolific`
    holds the `user_code` and `rating_cnt` of users with too many ratings to collect into one array.
    """

    ratings: DataFrame
    neighbours: DataFrame
    users: IdCodes
    businesses: IdCodes
    prolific: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: NeighbourSettings = NeighbourSettings()
    ) -> "NeighbourModel":
        """Compute exact nearest neighbours from all users, regardless of their rating count."""
        users, businesses = map_concurrently(
            ratings.sparkSession, partial(IdCodes.of, ratings), PAIR_KEYS
        )
        encoded = ratings.select(users.code, businesses.code, "line_no", "label")
        latest = latest_per_key(
            encoded.toDF(*CODE_COLUMNS, "line_no", "label"), CODE_COLUMNS
        )
        latest = write_scratch_table(latest.drop("line_no"), "ratings")
        prolific = users.names.filter(F.col("row_cnt") > settings.chunk_ratings)
        prolific = prolific.selectExpr("code AS user_code", "row_cnt AS rating_cnt")
        prolific = write_scratch_table(prolific, "users")
        similarities = _find_similar_businesses(
            latest, users, businesses, prolific, settings
        )
        order_by = [F.round("similarity", DECIMALS).desc(), "neighbour_id"]
        top_neighbours = top_per_group(
            similarities, BUSINESS_KEYS, order_by, settings.neighbours
        )
        columns = (
            "business_id",
            "rank_no",
            "neighbour_id",
            "co_rater_cnt",
            "similarity",
        )
        return cls(latest, top_neighbours.select(*columns), users, businesses, prolific)

    def predict(self, pairs: DataFrame, column: str = "prediction") -> DataFrame:
        """Add a prediction and `neighbour_cnt`, the number of neighbours the user has rated.

        The prediction is the business mean plus the similarity-weighted deviation of the user's
        ratings from those neighbours' means. Unrated businesses fall back to the global mean.

        Ratings and neighbours are joined as a map and an array, so each pair stays a single row.
        Only the pairs of prolific users are exploded into one lookup per neighbour.
        """
        neighbour_lists = self._neighbour_lists()
        join_keys = ["user_code"]
        valid_ratings = self.ratings.dropna()
        regular_ratings = valid_ratings.join(self.prolific, join_keys, "left_anti")
        rating_map = F.map_from_entries(
            F.collect_list(F.struct("business_code", "label"))
        )
        histories = (
            regular_ratings.repartition(*join_keys)
            .groupBy(*join_keys)
            .agg(rating_map.alias("_stars"))
        )
        user_ids = self.users.names.selectExpr(
            "code AS user_code", "user_id AS _rater_id"
        )
        lookups = [
            (histories.join(user_ids, join_keys), join_keys),
            (neighbour_lists.drop("business_code"), BUSINESS_KEYS),
        ]
        count_and_offset = [
            F.zeroifnull(F.array_size("_kept")),
            _weighted_deviation("_kept"),
        ]
        if not self.prolific.isEmpty():
            prolific_ratings = valid_ratings.join(self.prolific, join_keys, "left_semi")
            offsets = write_scratch_table(
                self._shifts(pairs, neighbour_lists, prolific_ratings), "shifts"
            )
            lookups.insert(
                0, (offsets.toDF(*PAIR_KEYS, "_neighbour_cnt", "_shift"), PAIR_KEYS)
            )
            count_and_offset = list(
                map(F.coalesce, ("_neighbour_cnt", "_shift"), count_and_offset)
            )
        joined = lookup(
            pairs.withColumn("user_code", self.users.code), *lookups, hashed=True
        )
        # An unknown user's code may collide with a known user's, so compare the IDs as well.
        rated_neighbours = F.when(
            F.col("_rater_id") == F.col("user_id"), _rated_neighbours()
        )
        baseline = F.coalesce("business_mean", F.lit(mean_label(self.ratings)))
        return with_columns_once(joined, {"_kept": rated_neighbours}).select(
            *pairs.columns,
            count_and_offset[0].alias("neighbour_cnt"),
            (baseline + F.zeroifnull(count_and_offset[1])).alias(column),
        )

    def _neighbour_lists(self) -> DataFrame:
        """Return each rated business's ID, code, `business_mean` and `neighbours`, if any."""
        mean_rating = F.avg("label").alias("business_mean")
        means = self.ratings.groupBy("business_code").agg(mean_rating)
        business_ids = self.businesses.names.selectExpr(
            *BUSINESS_KEYS, "code AS business_code"
        )
        means = business_ids.join(means, "business_code").select(
            *business_ids.columns, "business_mean"
        )
        means = write_scratch_table(means, "means")
        neighbour_means = means.toDF("neighbour_id", "neighbour_code", "neighbour_mean")
        neighbours = write_scratch_table(
            self.neighbours.drop("rank_no", "co_rater_cnt"), "neighbours"
        )
        enriched = lookup(
            neighbours, (neighbour_means, ["neighbour_id"]), row_id="business_id"
        )
        entries = F.collect_list(
            F.struct("neighbour_code", "neighbour_mean", "similarity")
        )
        neighbour_lists = (
            enriched.repartition(*BUSINESS_KEYS)
            .groupBy(*BUSINESS_KEYS)
            .agg(entries.alias("neighbours"))
        )
        return write_scratch_table(
            means.join(neighbour_lists, "business_id", "left"), "lists"
        )

    def _shifts(
        self, pairs: DataFrame, neighbour_lists: DataFrame, prolific_ratings: DataFrame
    ) -> DataFrame:
        """Compute `neighbour_cnt` and `shift` for pairs whose prolific user rated a neighbour."""
        requests = pairs.select(self.users.code, self.businesses.code).toDF(
            *CODE_COLUMNS
        )
        requests = requests.join(self.prolific, "user_code", "left_semi").distinct()
        neighbour_lists = neighbour_lists.select("business_code", "neighbours")
        requests = write_scratch_table(requests, "asked")
        neighbour_lists = neighbour_lists.join(
            requests.select("business_code").distinct(), "business_code", "left_semi"
        )
        joined = lookup(
            requests, (neighbour_lists, ["business_code"]), row_id="user_code"
        )
        neighbour_ratings = prolific_ratings.withColumnRenamed(
            "business_code", "neighbour_code"
        )
        exploded = joined.select(*CODE_COLUMNS, F.inline("neighbours"))
        join_keys = ("user_code", "neighbour_code")
        offsets = (
            lookup(exploded, (neighbour_ratings, join_keys), row_id="business_code")
            .filter("label IS NOT NULL")
            .withColumn("deviation", F.expr("label - neighbour_mean"))
            .groupBy(*CODE_COLUMNS)
            .agg(
                F.count("*").cast("int").alias("neighbour_cnt"),
                F.expr("sum(similarity * deviation) / sum(similarity)").alias("shift"),
            )
        )
        offsets = write_scratch_table(offsets, "shifts").withColumn(
            "pair_hash", F.xxhash64(*CODE_COLUMNS)
        )
        id_lookups = [
            (id_codes.names.selectExpr(id_col, f"code AS {code_col}"), [code_col])
            for id_codes, id_col, code_col in zip(
                (self.users, self.businesses), PAIR_KEYS, CODE_COLUMNS, strict=True
            )
        ]
        return lookup(offsets, *id_lookups, row_id="pair_hash").select(
            *PAIR_KEYS, "neighbour_cnt", "shift"
        )


def _rated_neighbours() -> Column:
    """Filter `neighbours` to those present in the user's `_stars` map."""
    return F.expr(
        "filter(neighbours, n -> try_element_at(_stars, n.neighbour_code) IS NOT NULL)"
    )


def _weighted_deviation(neighbours_col: str) -> Column:
    """Return the weighted mean deviation of `_stars` from the neighbour means, or null if empty."""
    deviation = "_stars[n.neighbour_code] - n.neighbour_mean"
    return F.try_divide(
        F.expr(
            f"aggregate({neighbours_col}, 0D, (total, n) -> total + n.similarity * ({deviation}))"
        ),
        F.expr(f"aggregate({neighbours_col}, 0D, (total, n) -> total + n.similarity)"),
    )


def _find_similar_businesses(
    ratings: DataFrame,
    users: IdCodes,
    businesses: IdCodes,
    prolific: DataFrame,
    settings: NeighbourSettings,
) -> DataFrame:
    """Return unordered similarities that include at least each business's top neighbours."""
    needed = settings.min_co_raters
    row_cnt = F.col("row_cnt")
    eligible = _find_eligible_businesses(ratings, businesses, needed)
    salt_plan = plan_salting(ratings, ["user_code"], ["business_code"])
    with_counts = lookup(
        ratings, (prolific, ["user_code"]), row_id="business_code", planned=salt_plan
    )
    with_counts = with_counts.withColumnRenamed("user_code", "user_id")
    salted_lookup = partial(lookup, row_id="user_id", planned=salt_plan, hashed=True)
    business_ids = eligible.select("business_code", *BUSINESS_KEYS)
    prolific_ratings = salted_lookup(
        with_counts.filter("rating_cnt IS NOT NULL"), (business_ids, ["business_code"])
    )
    prolific_ratings = prolific_ratings.filter("business_id IS NOT NULL").drop(
        "business_code"
    )
    # The prefix filter requires the same user ordering for every business.
    rater_key = F.struct("rating_cnt", "user_id")
    prolific_ratings = write_scratch_table(prolific_ratings, "ratings").withColumn(
        "rater", rater_key
    )
    top_raters = write_scratch_table(
        top_per_group(prolific_ratings, BUSINESS_KEYS, [F.desc("rater")], needed), "top"
    )
    deferred = top_raters.filter(f"rank_no < {needed}").groupBy(*BUSINESS_KEYS)
    deferred = deferred.agg(
        F.min("rater").alias("cut"),
        F.collect_list(F.struct("user_id", "label")).alias("aside"),
    )
    deferred = write_scratch_table(deferred, "aside")
    deferred_cnt = F.zeroifnull(F.array_size("aside")).alias("aside_cnt")
    business_ranks = eligible.join(deferred, "business_id", "left").select(
        *eligible.columns, deferred_cnt
    )
    business_ranks = write_scratch_table(business_ranks, "places")
    regular_ratings = salted_lookup(
        with_counts.filter("rating_cnt IS NULL"),
        (business_ranks.drop(*BUSINESS_KEYS), ["business_code"]),
    )
    pair_cnt = F.sum(
        F.when(row_cnt <= settings.chunk_ratings, row_cnt * (row_cnt - 1) / 2)
    )
    counts = users.names.agg(F.sum(row_cnt), pair_cnt).first()
    pairs = _co_ratings(
        regular_ratings.filter("place IS NOT NULL"), *(int(n or 0) for n in counts)
    )
    moments = _possible_pairs(pairs, business_ranks, needed)

    def finalize_similarities(moments: DataFrame) -> DataFrame:
        candidates = moments.filter(f"n + aside_cnt >= {needed}")
        return _compute_similarities(
            _add_deferred_moments(candidates, deferred, prolific_ratings), needed
        )

    if (crowded := top_raters.filter(f"rank_no = {needed}")).isEmpty():
        return finalize_similarities(moments)
    with_cutoffs = salted_lookup(
        prolific_ratings, (deferred.drop("aside"), BUSINESS_KEYS)
    )
    tile_plan = Crowds.plan(
        crowded, with_cutoffs.filter("cut IS NULL OR rater < cut"), settings.block_size
    )
    sparse_moments = tile_plan.loose_pairs.groupBy("first", "second").agg(
        *_moment_aggregates()
    )
    moments = moments.unionByName(
        sparse_moments.withColumn("aside_cnt", F.lit(needed - 1))
    )
    moments = _merge_moments(moments, F.max("aside_cnt").alias("aside_cnt"))
    moments = tile_plan.locate(write_scratch_table(moments, "moments"))
    dense_neighbours = tile_plan.best_neighbours(
        prolific_ratings, moments, settings.neighbours, needed, DECIMALS
    )
    return finalize_similarities(moments.filter("is_dense IS NULL")).unionByName(
        dense_neighbours
    )


def _find_eligible_businesses(
    ratings: DataFrame, businesses: IdCodes, needed: int
) -> DataFrame:
    """Return businesses with at least `needed` raters and non-constant ratings.

    `place` is the rank by ascending popularity, and `share_cnt` is the number of salt buckets.
    """
    stats = ratings.groupBy(F.col("business_code").alias("code")).agg(
        F.count("*").alias("rater_cnt"),
        (F.min("label") < F.max("label")).alias("varies"),
    )
    eligible = stats.filter(f"rater_cnt >= {needed} AND varies").join(
        businesses.names, "code"
    )
    return number_rows(
        write_scratch_table(eligible, "varied"), ["rater_cnt", "code"], "place"
    ).select(
        *BUSINESS_KEYS,
        F.col("code").alias("business_code"),
        F.col("place").cast("int"),
        F.ceil(F.col("rater_cnt") / RATERS_PER_TASK).alias("share_cnt"),
    )


def _co_ratings(ratings: DataFrame, rating_cnt: int, pair_cnt: int) -> DataFrame:
    """Return each non-prolific user's ratings `x` and `y` of businesses ranked `first < second`.

    The result is partitioned by `first` and the salt `share`, which is null if `first` is unsalted.
    """
    salt = F.expr("if(share_cnt > 1, pmod(user_id, share_cnt), NULL) AS share")
    sorted_ratings = F.sort_array(
        F.collect_list(F.struct("place", "label", "aside_cnt", salt))
    )
    # Set partition counts explicitly: AQE would size the tasks by their small pre-explode input.
    min_partitions = shuffle_partitions(ratings.sparkSession)
    return (
        ratings.repartition(
            max(min_partitions, rating_cnt // RATINGS_PER_TASK), *USER_KEYS
        )
        .groupBy(*USER_KEYS)
        .agg(sorted_ratings.alias("rated"))
        .selectExpr(
            "rated",
            "rated.place AS places",
            "rated.label AS labels",
            "size(rated) AS n",
        )
        .selectExpr(
            "places",
            "labels",
            "n",
            "posexplode(slice(rated, 1, n - 1)) AS (earlier, a)",
        )
        .selectExpr(
            "a.place AS first",
            "a.share",
            "a.aside_cnt",
            "a.label AS x",
            "slice(places, earlier + 2, n) AS second",
            "slice(labels, earlier + 2, n) AS y",
        )
        .repartition(max(min_partitions, pair_cnt // PAIRS_PER_TASK), "first", "share")
        .selectExpr("first", "share", "aside_cnt", "x", "inline(arrays_zip(second, y))")
    )


def _possible_pairs(pairs: DataFrame, places: DataFrame, needed: int) -> DataFrame:
    """Return `_MOMENTS` and `aside_cnt` for candidate pairs, keyed by IDs `first < second`."""
    partial_moments = pairs.groupBy("first", "share", "second", "aside_cnt").agg(
        *_moment_aggregates()
    )
    # If needed > 1, a business with nothing deferred has no prolific raters, so its sums are final.
    may_be_incomplete = F.expr(f"aside_cnt > 0 OR {needed} <= 1")
    is_candidate = F.expr(f"n + aside_cnt >= {needed}") & (
        may_be_incomplete | _is_similar()
    )
    candidates = partial_moments.filter(F.isnotnull("share") | is_candidate)
    moments = _merge_moments(candidates, F.max("aside_cnt").alias("aside_cnt"))
    moments = write_scratch_table(moments.filter(is_candidate), "moments")
    id_lookups = [
        (
            places.select("place", *BUSINESS_KEYS, "aside_cnt").toDF(
                side, f"{side}_id", f"{side}_cnt"
            ),
            [side],
        )
        for side in ("first", "second")
    ]
    with_ids = lookup(moments, id_lookups[0], row_id="second", hashed=True)
    salt_plan = plan_salting(moments, ["second"])
    with_ids = lookup(
        with_ids, id_lookups[1], row_id="first_id", planned=salt_plan, hashed=True
    )
    xy_columns = [(f"{stat}_x", f"{stat}_y") for stat in ("sum", "min", "max")] + [
        ("sum_xx", "sum_yy")
    ]
    swap_map = dict(xy_columns) | {y: x for x, y in xy_columns}
    return with_ids.selectExpr(
        "least(first_id, second_id) AS first",
        "greatest(first_id, second_id) AS second",
        *(
            f"if(first_id < second_id, {name}, {swap_map.get(name, name)}) AS {name}"
            for name in _MOMENTS
        ),
        "least(first_cnt, second_cnt) AS aside_cnt",
    )


def _add_deferred_moments(
    candidates: DataFrame, deferred: DataFrame, prolific_ratings: DataFrame
) -> DataFrame:
    """Merge deferred ratings into the candidates' `_MOMENTS` so they cover all co-raters."""
    if deferred.isEmpty():
        return candidates
    columns = ["first", "second", *_MOMENTS, "aside_cnt"]
    candidates = write_scratch_table(candidates.select(columns), "candidates")
    incomplete = candidates.filter("aside_cnt > 0").drop("aside_cnt")
    missing = _get_deferred_co_ratings(incomplete, deferred, prolific_ratings)
    missing = missing.groupBy("first", "second").agg(*_moment_aggregates())
    complete = candidates.filter("aside_cnt = 0").drop("aside_cnt")
    return complete.unionByName(_merge_moments(incomplete.unionByName(missing)))


def _get_deferred_co_ratings(
    candidates: DataFrame, deferred: DataFrame, prolific_ratings: DataFrame
) -> DataFrame:
    """Return each candidate pair's co-ratings that were deferred by either business.

    The business with the lower cutoff deferred all of them, so only its few deferred ratings need
    to be joined to the other business's ratings.
    """
    first_deferred = deferred.toDF("first", "first_cut", "first_aside")
    second_deferred = deferred.toDF("second", "second_cut", "second_aside")
    pairs = candidates.selectExpr(
        "first", "second", "xxhash64(first, second) AS pair_hash"
    )
    probes = (
        lookup(
            pairs,
            (first_deferred, ["first"]),
            (second_deferred, ["second"]),
            row_id="pair_hash",
        )
        .withColumn("from_first", F.expr("first_cut <= second_cut"))
        .selectExpr(
            "first",
            "second",
            "pair_hash",
            "from_first",
            "if(from_first, second, first) AS business_id",
            "inline(if(from_first, first_aside, second_aside))",
        )
    )
    other_ratings = prolific_ratings.selectExpr(*PAIR_KEYS, "label AS other_label")
    joined = lookup(
        write_scratch_table(probes, "probes"),
        (other_ratings, PAIR_KEYS),
        row_id="pair_hash",
    )
    return joined.filter("other_label IS NOT NULL").selectExpr(
        "first",
        "second",
        "if(from_first, label, other_label) AS x",
        "if(from_first, other_label, label) AS y",
    )


def _moment_aggregates() -> list[Column]:
    return [
        agg_fn(F.expr(expr)).alias(name) for name, (expr, agg_fn) in _MOMENTS.items()
    ]


def _merge_moments(moments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial `_MOMENTS` aggregates into one row per pair."""
    moment_aggs = (agg_fn(name).alias(name) for name, (_, agg_fn) in _MOMENTS.items())
    return moments.groupBy("first", "second").agg(*moment_aggs, *extra_aggs)


def _correlation() -> Column:
    variance_product = F.expr(
        "(n * sum_xx - sum_x * sum_x) * (n * sum_yy - sum_y * sum_y)"
    )
    return F.when(
        variance_product > 0,
        F.expr("n * sum_xy - sum_x * sum_y") / F.sqrt(variance_product),
    )


def _is_similar() -> Column:
    return F.expr("min_x < max_x AND min_y < max_y") & (
        F.round(_correlation(), DECIMALS) > 0
    )


def _compute_similarities(moments: DataFrame, min_co_raters: int) -> DataFrame:
    """Return the similarity of each qualifying pair in both directions.

    A pair needs enough co-raters, non-constant ratings and a positive correlation.
    """
    return (
        moments.filter((F.col("n") >= min_co_raters) & _is_similar())
        .withColumn("similarity", _correlation())
        .selectExpr(
            "stack(2, first, second, second, first) AS (business_id, neighbour_id)",
            "n AS co_rater_cnt",
            "similarity",
        )
    )
