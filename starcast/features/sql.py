"""DuckDB reference SQL that the tests use to verify the feature queries."""

FEATURE_COLUMNS = """useful, funny, cool, user_avg_star, user_review_cnt, user_fans,
    bus_avg_star, bus_review_cnt, tip_cnt, photo_cnt, checkin_cnt"""

FEATURE_NAMES = """['useful', 'funny', 'cool', 'user_avg_star', 'user_review_cnt', 'user_fans',
    'bus_avg_star', 'bus_review_cnt', 'tip_cnt', 'photo_cnt', 'checkin_cnt']"""

LATEST_USERS = """
SELECT user_id, line_no,
    coalesce(useful, 0) AS useful, coalesce(funny, 0) AS funny, coalesce(cool, 0) AS cool,
    coalesce(average_stars, 3) AS user_avg_star, coalesce(review_count, 1) AS user_review_cnt,
    coalesce(fans, 0) AS user_fans
FROM user_profiles QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
"""

USER_FEATURES = f"SELECT * EXCLUDE (line_no) FROM ({LATEST_USERS})"

BUSINESS_FEATURES = """
SELECT business_id, coalesce(stars, 3) AS bus_avg_star,
    coalesce(review_count, 1) AS bus_review_cnt, coalesce(good_for_kids, true) AS good_for_kids
FROM business_profiles QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
"""

TIP_COUNTS = "SELECT user_id, business_id, count(*) AS tip_cnt FROM tips GROUP BY ALL"

PHOTO_COUNTS = "SELECT business_id, count(*) AS photo_cnt FROM photos GROUP BY ALL"

CHECKIN_TOTALS = """
SELECT business_id, coalesce(list_sum(list_filter(
    list_transform(map_values(slot_counts), lambda v: trunc(try_cast(v AS DOUBLE))),
    lambda n: isfinite(n))), 0)::BIGINT AS checkin_cnt
FROM checkins QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
"""

BUSINESS_SIDE = f"""
SELECT business_id, bus_avg_star, bus_review_cnt,
    coalesce(photo_cnt, 0) AS photo_cnt, coalesce(checkin_cnt, 0) AS checkin_cnt
FROM ({BUSINESS_FEATURES})
FULL JOIN ({PHOTO_COUNTS}) USING (business_id)
FULL JOIN ({CHECKIN_TOTALS}) USING (business_id)
"""

_LABELLED_RATINGS = (
    "(SELECT line_no, user_id, business_id, stars AS label FROM ratings) rated"
)

RATINGS_WITH_USERS = (
    f"SELECT * FROM {_LABELLED_RATINGS} LEFT JOIN ({USER_FEATURES}) USING (user_id)"
)

RATINGS_WITH_BUSINESSES = f"""
SELECT * FROM {_LABELLED_RATINGS} LEFT JOIN ({BUSINESS_FEATURES}) USING (business_id)
"""

RATINGS_WITH_TIPS = f"""
SELECT rated.*, coalesce(tip_cnt, 0) AS tip_cnt
FROM {_LABELLED_RATINGS} LEFT JOIN ({TIP_COUNTS}) USING (user_id, business_id)
"""

RATINGS_WITH_PHOTOS = f"""
SELECT rated.*, coalesce(photo_cnt, 0) AS photo_cnt
FROM {_LABELLED_RATINGS} LEFT JOIN ({PHOTO_COUNTS}) USING (business_id)
"""

RATINGS_WITH_CHECKINS = f"""
SELECT rated.*, coalesce(checkin_cnt, 0) AS checkin_cnt
FROM {_LABELLED_RATINGS} LEFT JOIN ({CHECKIN_TOTALS}) USING (business_id)
"""

_PAIR_COLUMNS = """line_no, user_id, business_id, stars AS label,
    useful, funny, cool, user_avg_star, user_review_cnt, user_fans, bus_avg_star, bus_review_cnt,
    coalesce(tip_cnt, 0) AS tip_cnt, coalesce(photo_cnt, 0) AS photo_cnt,
    coalesce(checkin_cnt, 0) AS checkin_cnt"""

_LOOKUP_JOINS = f"""
LEFT JOIN ({USER_FEATURES}) USING (user_id)
LEFT JOIN ({BUSINESS_FEATURES}) USING (business_id)
LEFT JOIN ({TIP_COUNTS}) USING (user_id, business_id)
LEFT JOIN ({PHOTO_COUNTS}) USING (business_id)
LEFT JOIN ({CHECKIN_TOTALS}) USING (business_id)
"""

TRAINING_FEATURES = f"SELECT {_PAIR_COLUMNS} FROM ratings {_LOOKUP_JOINS}"

SCORING_FEATURES = f"SELECT {_PAIR_COLUMNS} FROM score_requests {_LOOKUP_JOINS}"

ALL_FEATURES = f"""
SELECT 'ratings' AS pair_set, * FROM ({TRAINING_FEATURES})
UNION ALL SELECT 'score_requests', * FROM ({SCORING_FEATURES})
"""

POINT_IN_TIME_FEATURES = f"""
WITH users AS (
    SELECT user_id, taken_at,
        coalesce(useful, 0) AS useful, coalesce(funny, 0) AS funny, coalesce(cool, 0) AS cool,
        coalesce(average_stars, 3) AS user_avg_star, coalesce(review_count, 1) AS user_review_cnt,
        coalesce(fans, 0) AS user_fans
    FROM user_snapshots WHERE taken_at IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, taken_at)
), businesses AS (
    SELECT business_id, taken_at, coalesce(stars, 3) AS bus_avg_star,
        coalesce(review_count, 1) AS bus_review_cnt
    FROM business_snapshots WHERE taken_at IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id, taken_at)
), rated AS (
    SELECT r.*, (
        SELECT count(*) FROM tips t
        WHERE t.user_id = r.user_id AND t.business_id = r.business_id AND tipped_at < rated_at
    ) AS tip_cnt, u.* EXCLUDE (user_id, taken_at), b.* EXCLUDE (business_id, taken_at)
    FROM (FROM dated_ratings WHERE rated_at IS NOT NULL) r
    ASOF LEFT JOIN users u ON r.user_id = u.user_id AND rated_at > u.taken_at
    ASOF LEFT JOIN businesses b ON r.business_id = b.business_id AND rated_at > b.taken_at
)
SELECT {_PAIR_COLUMNS} FROM rated
LEFT JOIN ({PHOTO_COUNTS}) USING (business_id)
LEFT JOIN ({CHECKIN_TOTALS}) USING (business_id)
"""

_UNPIVOT_COLUMNS = f"""line_no, label, unnest({FEATURE_NAMES}) AS feature,
    unnest([{FEATURE_COLUMNS}]::DOUBLE[]) AS value"""

TRAINING_VALUES = f"SELECT {_UNPIVOT_COLUMNS} FROM ({TRAINING_FEATURES})"

SCORING_VALUES = f"SELECT {_UNPIVOT_COLUMNS} FROM ({SCORING_FEATURES})"

SUPERSEDED_RECORDS = """
WITH versions(table_name, line_no, entity_id) AS (
    SELECT 'user_profiles', line_no, user_id FROM user_profiles
    UNION ALL SELECT 'business_profiles', line_no, business_id FROM business_profiles
    UNION ALL SELECT 'checkins', line_no, business_id FROM checkins
)
SELECT *, max(line_no) OVER same_id AS winner_line_no, count(*) OVER same_id AS version_cnt
FROM versions WINDOW same_id AS (PARTITION BY table_name, entity_id)
QUALIFY line_no < winner_line_no
"""

LOOKUP_COVERAGE = """
WITH pairs AS (
    SELECT 'ratings' AS pair_set, user_id, business_id FROM ratings
    UNION ALL SELECT 'score_requests', user_id, business_id FROM score_requests
), known(side_table, id) AS (
    SELECT 'user_profiles', user_id FROM user_profiles
    UNION SELECT 'business_profiles', business_id FROM business_profiles
    UNION SELECT 'tips', user_id || ',' || business_id FROM tips
    UNION SELECT 'photos', business_id FROM photos
    UNION SELECT 'checkins', business_id FROM checkins
), wanted AS (
    SELECT pair_set, side_table, CASE side_table WHEN 'user_profiles' THEN user_id
        WHEN 'tips' THEN user_id || ',' || business_id ELSE business_id END AS id
    FROM (
        SELECT pair_set, unnest(
            ['user_profiles', 'business_profiles', 'tips', 'photos', 'checkins']) AS side_table
        FROM unnest(['ratings', 'score_requests']) AS sets(pair_set)
    ) LEFT JOIN pairs USING (pair_set)
)
SELECT pair_set, side_table, count(wanted.id) AS pair_cnt, count(known.id) AS matched_cnt,
    count(DISTINCT wanted.id) FILTER (known.id IS NULL) AS unmatched_key_cnt,
    matched_cnt / nullif(pair_cnt, 0) AS matched_share
FROM wanted LEFT JOIN known USING (side_table, id) GROUP BY pair_set, side_table
"""

FEATURE_STATISTICS = f"""
SELECT feature, count(value) AS value_cnt, count(line_no) - count(value) AS null_cnt,
    count(*) FILTER (value = 0) AS zero_cnt, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_pop(value) AS std_value,
    nullif(corr(value, label), 'NaN') AS label_corr
FROM unnest({FEATURE_NAMES}) AS names(feature) LEFT JOIN ({TRAINING_VALUES}) USING (feature)
GROUP BY feature
"""

FEATURE_DRIFT = f"""
WITH both_sides AS (
    SELECT feature, value, 1 AS train, 0 AS score FROM ({TRAINING_VALUES})
    UNION ALL SELECT feature, value, 0, 1 FROM ({SCORING_VALUES})
), nulls AS (
    SELECT feature, avg((value IS NULL)::INT) FILTER (train = 1) AS train_null_share,
        avg((value IS NULL)::INT) FILTER (score = 1) AS score_null_share
    FROM both_sides GROUP BY feature
), gaps AS (
    SELECT feature, abs(sum(train) OVER up_to / nullif(sum(train) OVER whole, 0)
        - sum(score) OVER up_to / nullif(sum(score) OVER whole, 0)) AS gap
    FROM both_sides WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT * FROM unnest({FEATURE_NAMES}) AS names(feature)
LEFT JOIN nulls USING (feature)
LEFT JOIN (SELECT feature, max(gap) AS ks_distance FROM gaps GROUP BY feature) USING (feature)
"""
