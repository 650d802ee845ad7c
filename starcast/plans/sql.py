"""What the exact batch jobs return, stated in DuckDB SQL. The tests hold the queries to it."""

from starcast.evaluation.sql import PROFILE_SCORES
from starcast.features import sql as stored
from starcast.sources import sql as delivered

WRITTEN_PREDICTIONS = f"""
SELECT row_number() OVER (ORDER BY line_no) AS row_no, user_id, business_id, prediction
FROM ({PROFILE_SCORES})
"""

MERGED_USERS = f"""
WITH old AS ({stored.USER_FEATURES}), new AS ({delivered.DELIVERED_USERS})
SELECT new.*, CASE WHEN old.user_id IS NULL THEN 'inserted' WHEN old = new THEN 'unchanged'
    ELSE 'updated' END AS change_kind
FROM new LEFT JOIN old ON old.user_id = new.user_id
UNION ALL SELECT *, 'untouched' FROM old ANTI JOIN new USING (user_id)
"""

MERGED_BUSINESSES = f"""
SELECT business_id,
    coalesce(profile.bus_avg_star, old.bus_avg_star) AS bus_avg_star,
    coalesce(profile.bus_review_cnt, old.bus_review_cnt) AS bus_review_cnt,
    coalesce(old.photo_cnt, 0) + coalesce(photo.photo_cnt, 0) AS photo_cnt,
    coalesce(checkin.checkin_cnt, old.checkin_cnt, 0) AS checkin_cnt
FROM ({stored.BUSINESS_SIDE}) old
FULL JOIN ({delivered.DELIVERED_BUSINESSES}) profile USING (business_id)
FULL JOIN ({delivered.DELIVERED_PHOTO_COUNTS}) photo USING (business_id)
FULL JOIN ({delivered.DELIVERED_CHECKIN_TOTALS}) checkin USING (business_id)
"""

MERGED_TIP_COUNTS = f"""
SELECT user_id, business_id, coalesce(old.tip_cnt, 0) + coalesce(new.tip_cnt, 0) AS tip_cnt,
    coalesce(new.tip_cnt, 0) AS added_cnt
FROM ({stored.TIP_COUNTS}) old
FULL JOIN ({delivered.DELIVERED_TIP_COUNTS}) new USING (user_id, business_id)
"""

APPENDED_RATINGS = f"""
SELECT 'base' AS batch_name, line_no, user_id, business_id, stars AS label FROM ratings
UNION ALL SELECT 'delivery', * FROM ({delivered.DELIVERED_RATINGS})
"""

CHANGED_REQUEST_FEATURES = f"""
WITH rebuilt AS (
    SELECT line_no, user_id, business_id,
        useful, funny, cool, user_avg_star, user_review_cnt, user_fans,
        bus_avg_star, bus_review_cnt, coalesce(tip_cnt, 0) AS tip_cnt,
        coalesce(photo_cnt, 0) AS photo_cnt, coalesce(checkin_cnt, 0) AS checkin_cnt
    FROM score_requests
    LEFT JOIN ({MERGED_USERS}) USING (user_id)
    LEFT JOIN ({MERGED_BUSINESSES}) USING (business_id)
    LEFT JOIN ({MERGED_TIP_COUNTS}) USING (user_id, business_id)
), earlier AS (
    SELECT line_no, [{stored.FEATURE_COLUMNS}] AS earlier_values FROM ({stored.SCORING_FEATURES})
)
SELECT rebuilt.*, len(list_filter([{stored.FEATURE_COLUMNS}],
    lambda v, i: v IS DISTINCT FROM earlier_values[i]))::INT AS changed_cnt
FROM rebuilt JOIN earlier USING (line_no) WHERE changed_cnt > 0
"""
