"""What the exact error reports return, stated in DuckDB SQL. The tests hold the queries to it."""

from starcast.features.sql import BUSINESS_FEATURES, USER_FEATURES

RMSE = "sqrt(avg(miss * miss))"

ERROR_BUCKET_COUNTS = """count(*) FILTER (miss < 1) AS err_0, count(*) FILTER (floor(miss) = 1) AS err_1,
    count(*) FILTER (floor(miss) = 2) AS err_2, count(*) FILTER (floor(miss) = 3) AS err_3,
    count(*) FILTER (miss >= 4) AS err_4"""

PROFILE_SCORES = f"""
SELECT line_no, user_id, business_id, stars AS label,
    CASE WHEN user_avg_star IS NULL AND bus_avg_star IS NULL THEN 'both_unknown'
        WHEN user_avg_star IS NULL THEN 'unknown_user'
        WHEN bus_avg_star IS NULL THEN 'unknown_business' ELSE 'both_known' END AS segment,
    coalesce(user_avg_star, 3) AS pred_a, coalesce(bus_avg_star, 3) AS pred_b,
    (pred_a + pred_b) / 2 AS prediction, abs(prediction - stars) AS miss
FROM score_requests
LEFT JOIN ({USER_FEATURES}) USING (user_id) LEFT JOIN ({BUSINESS_FEATURES}) USING (business_id)
"""

PROFILE_ERRORS = f"SELECT * FROM ({PROFILE_SCORES}) WHERE label IS NOT NULL"

LABEL_PRESENCE = """
SELECT count(*) AS request_cnt, count(stars) AS labelled_cnt, count(stars) > 0 AS has_labels
FROM score_requests
"""

PROFILE_BLEND = f"""
SELECT line_no, user_id, business_id, pred_a, pred_b, prediction FROM ({PROFILE_SCORES})
"""

ERROR_SUMMARY = f"""
SELECT count(*) AS request_cnt, count(label) AS labelled_cnt, {RMSE} AS rmse, {ERROR_BUCKET_COUNTS}
FROM ({PROFILE_SCORES})
"""

ERROR_HISTOGRAM = f"""
SELECT bucket, count(miss) AS error_cnt,
    count(miss) / nullif(sum(count(miss)) OVER (), 0) AS error_share
FROM (VALUES (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'), (3, '>=3 and <4'),
    (4, '>=4')) AS buckets(low, bucket)
LEFT JOIN ({PROFILE_ERRORS}) ON low = least(floor(miss), 4) GROUP BY bucket
"""

BLEND_WEIGHT_SEARCH = f"""
WITH trials AS (
    SELECT alpha_pct, (
        SELECT sqrt(avg((alpha_pct / 100 * pred_b + (1 - alpha_pct / 100) * pred_a - label) ** 2))
        FROM ({PROFILE_ERRORS})) AS rmse
    FROM range(0, 101, 5) AS weights(alpha_pct)
)
SELECT alpha_pct::INT AS alpha_pct, rmse,
    rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 9), alpha_pct) = 1 AS is_best
FROM trials
"""

SEGMENT_WEIGHTS = f"""
WITH weighted AS (
    SELECT *, least(1, greatest(0, coalesce(sum((label - pred_a) * (pred_b - pred_a)) OVER own
        / nullif(sum((pred_b - pred_a) ** 2) OVER own, 0), 0.5))) AS alpha
    FROM ({PROFILE_ERRORS}) WINDOW own AS (PARTITION BY segment)
)
SELECT segment, count(*) AS labelled_cnt, min(alpha) AS alpha,
    sqrt(avg((alpha * pred_b + (1 - alpha) * pred_a - label) ** 2)) AS fitted_rmse,
    {RMSE} AS even_rmse
FROM weighted GROUP BY segment
"""

_HISTORY_BAND = """CASE WHEN count(*) < 5 THEN '1-4' WHEN count(*) < 20 THEN '5-19'
    WHEN count(*) < 100 THEN '20-99' ELSE '100+' END"""

ERRORS_BY_HISTORY = f"""
SELECT coalesce(u.band, '0') AS user_band, coalesce(b.band, '0') AS business_band,
    count(*) AS labelled_cnt, {RMSE} AS rmse, avg(miss) AS mae
FROM ({PROFILE_ERRORS})
LEFT JOIN (SELECT user_id, {_HISTORY_BAND} AS band FROM ratings GROUP BY user_id) u USING (user_id)
LEFT JOIN (SELECT business_id, {_HISTORY_BAND} AS band FROM ratings GROUP BY business_id) b
    USING (business_id)
GROUP BY ALL
"""

CALIBRATION = f"""
SELECT floor(2 * prediction)::BIGINT AS band_no, count(*) AS labelled_cnt,
    avg(prediction) AS mean_prediction, avg(label) AS mean_label, {RMSE} AS rmse
FROM ({PROFILE_ERRORS}) GROUP BY ALL
"""

WORST_BUSINESSES = f"""
SELECT row_number() OVER (ORDER BY round(rmse, 9) DESC, business_id)::INT AS rank_no, *
FROM (
    SELECT business_id, count(*) AS labelled_cnt, {RMSE} AS rmse,
        avg(prediction) AS mean_prediction, avg(label) AS mean_label
    FROM ({PROFILE_ERRORS}) GROUP BY business_id HAVING count(*) >= 5
) QUALIFY rank_no <= 100
"""

NDCG_PER_USER = f"""
SELECT user_id, count(*) AS labelled_cnt,
    sum(label / log2(place + 1)) FILTER (place <= 5) AS dcg,
    sum(label / log2(ideal_place + 1)) FILTER (ideal_place <= 5) AS ideal_dcg,
    CASE WHEN ideal_dcg > 0 THEN dcg / ideal_dcg END AS ndcg
FROM (
    SELECT user_id, label,
        row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, line_no) AS place,
        row_number() OVER (PARTITION BY user_id ORDER BY label DESC) AS ideal_place
    FROM ({PROFILE_ERRORS})
) GROUP BY user_id HAVING count(*) >= 2
"""

MEAN_BASELINES = f"""
WITH means AS (
    SELECT stars, overall,
        coalesce(u.mean, overall) AS by_user, coalesce(b.mean, overall) AS by_business
    FROM (SELECT *, (SELECT avg(stars) FROM ratings) AS overall FROM score_requests)
    LEFT JOIN (SELECT user_id, avg(stars) AS mean FROM ratings GROUP BY ALL) u USING (user_id)
    LEFT JOIN (SELECT business_id, avg(stars) AS mean FROM ratings GROUP BY ALL) b
        USING (business_id)
), misses AS (
    SELECT stars, unnest(['global', 'user', 'business', 'additive']) AS predictor,
        abs(unnest([overall, by_user, by_business, by_user + by_business - overall]) - stars)
            AS miss
    FROM means
)
SELECT predictor, count(stars) AS labelled_cnt, {RMSE} AS rmse, avg(miss) AS mae
FROM unnest(['global', 'user', 'business', 'additive']) AS names(predictor)
LEFT JOIN misses USING (predictor) GROUP BY predictor
"""
