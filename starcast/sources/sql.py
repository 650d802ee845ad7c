"""DuckDB reference SQL for the delivery queries, used by the tests to compute expected results."""

_DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

JSON_OUTCOMES = f"""
WITH lines AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS doc
    FROM delivery_lines
    WHERE file_name IN ('user.json', 'business.json', 'tip.json', 'checkin.json', 'photo.json')
), fields AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.user_id') = 'VARCHAR' AND file_name IN ('user.json', 'tip.json')
            THEN doc ->> '$.user_id' END AS user_id,
        CASE WHEN json_type(doc, '$.business_id') = 'VARCHAR' AND file_name <> 'user.json'
            THEN doc ->> '$.business_id' END AS business_id,
        CASE file_name
            WHEN 'user.json' THEN json_extract_string(
                doc, ['average_stars', 'review_count', 'fans', 'useful', 'funny', 'cool'])
            WHEN 'business.json' THEN json_extract_string(doc, ['stars', 'review_count'])
            WHEN 'checkin.json' THEN json_extract_string(doc, '$.time.*')
        END AS numbers
    FROM lines
)
SELECT *, CASE
    WHEN trim(raw_line, ' ' || chr(9)) = '' THEN 'blank'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN file_name IN ('user.json', 'tip.json') AND coalesce(user_id, '') = '' THEN 'missing_id'
    WHEN file_name <> 'user.json' AND coalesce(business_id, '') = '' THEN 'missing_id'
    WHEN len(list_filter(numbers, lambda n:
        NOT (regexp_full_match(n, {_DECIMAL_PATTERN}) AND isfinite(try_cast(n AS DOUBLE))))) > 0
        THEN 'bad_number'
    WHEN file_name = 'checkin.json' AND json_type(doc, '$.time') NOT IN ('OBJECT', 'NULL')
        THEN 'bad_number'
    ELSE 'loaded' END AS outcome
FROM fields
"""

PAIR_OUTCOMES = f"""
WITH lines AS (
    SELECT *, string_split(trim(raw_line, ' ' || chr(9)), ',') AS parts,
        first(raw_line) OVER (PARTITION BY file_name ORDER BY line_no) AS header
    FROM delivery_lines WHERE file_name IN ('train.csv', 'pairs.csv')
), fields AS (
    SELECT *, nullif(parts[1], '') AS user_id, nullif(parts[2], '') AS business_id,
        CASE WHEN regexp_full_match(parts[3], {_DECIMAL_PATTERN}) AND isfinite(try_cast(parts[3] AS DOUBLE))
            THEN try_cast(parts[3] AS DOUBLE) END AS stars
    FROM lines
)
SELECT *, CASE
    WHEN raw_line = header THEN 'header'
    WHEN parts = [''] THEN 'blank'
    WHEN user_id IS NULL OR business_id IS NULL THEN 'missing_id'
    WHEN coalesce(parts[3], '') = '' AND file_name = 'train.csv' THEN 'missing_label'
    WHEN parts[3] <> '' AND stars IS NULL THEN 'bad_number'
    ELSE 'loaded' END AS outcome
FROM fields
"""

JSON_LINES = f"""
SELECT line_no, file_name, outcome, user_id, business_id
FROM ({JSON_OUTCOMES}) WHERE outcome <> 'blank'
"""

PAIR_LINES = f"""
SELECT line_no, file_name, outcome, user_id, business_id, stars
FROM ({PAIR_OUTCOMES}) WHERE outcome NOT IN ('header', 'blank')
"""

DELIVERED_USERS = f"""
SELECT user_id,
    coalesce((doc ->> 'useful')::DOUBLE, 0) AS useful,
    coalesce((doc ->> 'funny')::DOUBLE, 0) AS funny,
    coalesce((doc ->> 'cool')::DOUBLE, 0) AS cool,
    coalesce((doc ->> 'average_stars')::DOUBLE, 3) AS user_avg_star,
    coalesce((doc ->> 'review_count')::DOUBLE, 1) AS user_review_cnt,
    coalesce((doc ->> 'fans')::DOUBLE, 0) AS user_fans
FROM ({JSON_OUTCOMES}) WHERE file_name = 'user.json' AND outcome = 'loaded'
QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
"""

DELIVERED_BUSINESSES = f"""
SELECT business_id,
    coalesce((doc ->> 'stars')::DOUBLE, 3) AS bus_avg_star,
    coalesce((doc ->> 'review_count')::DOUBLE, 1) AS bus_review_cnt,
    (doc -> 'GoodForKids')::VARCHAR IS DISTINCT FROM 'false' AS good_for_kids
FROM ({JSON_OUTCOMES}) WHERE file_name = 'business.json' AND outcome = 'loaded'
QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
"""

DELIVERED_TIP_COUNTS = f"""
SELECT user_id, business_id, count(*) AS tip_cnt
FROM ({JSON_OUTCOMES}) WHERE file_name = 'tip.json' AND outcome = 'loaded' GROUP BY ALL
"""

DELIVERED_PHOTO_COUNTS = f"""
SELECT business_id, count(*) AS photo_cnt
FROM ({JSON_OUTCOMES}) WHERE file_name = 'photo.json' AND outcome = 'loaded' GROUP BY ALL
"""

DELIVERED_CHECKIN_TOTALS = f"""
SELECT business_id,
    coalesce(list_sum(list_transform(numbers, lambda n: trunc(n::DOUBLE))), 0)::BIGINT
        AS checkin_cnt
FROM ({JSON_OUTCOMES}) WHERE file_name = 'checkin.json' AND outcome = 'loaded'
QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
"""

DELIVERED_RATINGS = f"""
SELECT line_no, user_id, business_id, stars AS label
FROM ({PAIR_OUTCOMES}) WHERE file_name = 'train.csv' AND outcome = 'loaded'
"""

DELIVERED_REQUESTS = f"""
SELECT line_no, user_id, business_id, stars AS label
FROM ({PAIR_OUTCOMES}) WHERE file_name = 'pairs.csv' AND outcome = 'loaded'
"""

BAD_JSON_LINES = f"""
SELECT line_no, file_name, outcome AS reason, raw_line
FROM ({JSON_OUTCOMES}) WHERE outcome NOT IN ('loaded', 'blank')
"""

BAD_PAIR_LINES = f"""
SELECT line_no, file_name, outcome AS reason, raw_line
FROM ({PAIR_OUTCOMES}) WHERE outcome NOT IN ('loaded', 'blank', 'header')
"""
