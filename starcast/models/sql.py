"""DuckDB SQL reference implementations of the exact model queries, used to verify them in tests."""

from starcast.features.sql import TRAINING_VALUES

BEST_SPLITS = f"""
WITH long_form AS ({TRAINING_VALUES}),
totals AS (
    SELECT feature, count(*) AS n, sum(label) AS s, count(*) FILTER (value IS NULL) AS null_n,
        coalesce(sum(label) FILTER (value IS NULL), 0) AS null_s
    FROM long_form GROUP BY feature
), running AS (
    SELECT DISTINCT feature, value, count(*) OVER up_to AS low_n, sum(label) OVER up_to AS low_s
    FROM long_form WHERE value IS NOT NULL WINDOW up_to AS (PARTITION BY feature ORDER BY value)
), sides AS (
    SELECT feature, value AS threshold, nulls_left,
        low_n + if(nulls_left, null_n, 0) AS left_cnt, n - left_cnt AS right_cnt,
        (low_s + if(nulls_left, null_s, 0)) / left_cnt AS left_mean,
        (s - low_s - if(nulls_left, null_s, 0)) / right_cnt AS right_mean,
        left_cnt * (left_mean - s / n) ** 2 + right_cnt * (right_mean - s / n) ** 2 AS gain
    FROM (SELECT *, unnest([true, false]) AS nulls_left FROM running) JOIN totals USING (feature)
    WHERE right_cnt > 0
), tied AS (
    SELECT * FROM sides QUALIFY gain >= (1 - 1e-9) * max(gain) OVER (PARTITION BY feature)
)
SELECT * FROM tied
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold, nulls_left DESC) = 1
"""

_BIAS_ROUND = """
businesses_{number} AS MATERIALIZED (
    SELECT business_id, sum(rest - coalesce(user_bias, 0)) / (count(*) + 5) AS business_bias
    FROM centred LEFT JOIN users_{previous} USING (user_id) GROUP BY business_id
), users_{number} AS MATERIALIZED (
    SELECT user_id, sum(rest - business_bias) / (count(*) + 5) AS user_bias
    FROM centred JOIN businesses_{number} USING (business_id) GROUP BY user_id
)"""

BIAS_PREDICTIONS = f"""
WITH centred AS MATERIALIZED (SELECT *, stars - avg(stars) OVER () AS rest FROM ratings),
users_0 AS (SELECT DISTINCT user_id, 0 AS user_bias FROM ratings),
{",".join(_BIAS_ROUND.format(number=n, previous=n - 1) for n in range(1, 11))}
SELECT line_no, user_id, business_id, coalesce(u.user_bias, 0) AS user_bias,
    coalesce(b.business_bias, 0) AS business_bias,
    (SELECT avg(stars) FROM ratings) + coalesce(u.user_bias, 0) + coalesce(b.business_bias, 0)
        AS prediction
FROM score_requests LEFT JOIN users_10 u USING (user_id)
LEFT JOIN businesses_10 b USING (business_id)
"""

_LATEST_RATINGS = """
SELECT user_id, business_id, stars FROM ratings
QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, business_id)
"""

# Self-joins each user's ratings, so it only suits small tables without very prolific users.
SIMILAR_BUSINESSES = f"""
WITH latest AS ({_LATEST_RATINGS}),
correlated AS (
    SELECT a.business_id, b.business_id AS neighbour_id, count(*) AS co_rater_cnt,
        corr(a.stars, b.stars) AS similarity
    FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY ALL
    HAVING count(*) >= 5 AND min(a.stars) < max(a.stars) AND min(b.stars) < max(b.stars)
)
SELECT business_id, row_number() OVER (
        PARTITION BY business_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank_no,
    neighbour_id, co_rater_cnt, similarity
FROM correlated WHERE round(similarity, 9) > 0 QUALIFY rank_no <= 20
"""

ITEM_BASED_PREDICTIONS = f"""
WITH counted AS ({_LATEST_RATINGS}),
means AS (SELECT business_id, avg(stars) AS mean FROM counted GROUP BY ALL),
shifts AS (
    SELECT r.line_no, count(*) AS n,
        sum(similarity * (c.stars - m.mean)) / sum(similarity) AS shift
    FROM score_requests r JOIN ({SIMILAR_BUSINESSES}) s USING (business_id)
    JOIN counted c ON c.user_id = r.user_id AND c.business_id = s.neighbour_id
    JOIN means m ON m.business_id = s.neighbour_id
    GROUP BY r.line_no
)
SELECT line_no, user_id, business_id, coalesce(n, 0)::INT AS neighbour_cnt,
    coalesce(mean, (SELECT avg(stars) FROM counted)) + coalesce(shift, 0) AS prediction
FROM score_requests LEFT JOIN means USING (business_id) LEFT JOIN shifts USING (line_no)
"""
