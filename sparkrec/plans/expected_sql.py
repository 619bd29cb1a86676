"""Expected results in SQL (DuckDB dialect) for the queries whose answer is unique.

Each constant is written over the input tables registered as views under their
table names (reviews, review_feed, user_codes, business_codes, user_factors,
item_factors)
and is used by the tests to check the Spark queries of the same name. Queries
whose result is not unique (random splits, open code assignments, top-k lists
with tied scores, trained models) have no SQL here.
"""

REVIEW_PROJECTION = """
SELECT user_id, business_id, stars FROM reviews
"""

TYPED_RATINGS = """
SELECT user_id, business_id, CAST(stars AS FLOAT) AS rating FROM reviews
"""

DISTINCT_USERS = """
SELECT DISTINCT user_id FROM reviews
"""

DISTINCT_BUSINESSES = """
SELECT DISTINCT business_id FROM reviews
"""

HOLDOUT_SPLIT_REPEATABLE = """
SELECT user_id, business_id, CAST(stars AS FLOAT) AS rating,
       CASE WHEN CAST('0x' || substr(md5('42|' || user_id || '|' || business_id), 1, 8) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS side
FROM reviews
"""

# Dot products summed left to right in double precision, then rounded to FLOAT.
_SCORED_REVIEWS = """
WITH uf AS (
    SELECT c.user_id, c.user_map_id, f.features
    FROM user_codes c LEFT JOIN user_factors f ON f.id = c.user_map_id),
bf AS (
    SELECT c.business_id, c.business_map_id, f.features
    FROM business_codes c LEFT JOIN item_factors f ON f.id = c.business_map_id),
scored AS (
    SELECT r.review_id, r.user_id, r.business_id, r.stars,
           uf.user_map_id, bf.business_map_id,
           uf.features AS u, bf.features AS b
    FROM reviews r
    LEFT JOIN uf ON uf.user_id = r.user_id
    LEFT JOIN bf ON bf.business_id = r.business_id)
"""

_DOT = """CASE WHEN u IS NULL OR b IS NULL THEN CAST('NaN' AS FLOAT)
            ELSE CAST(list_reduce(list_transform(list_zip(u, b), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE)),
                                  lambda x, y: x + y) AS FLOAT)
       END"""

PREDICT_RATINGS = (
    _SCORED_REVIEWS
    + """
SELECT review_id, user_id, business_id, CAST(stars AS FLOAT) AS rating, """
    + _DOT
    + """ AS prediction
FROM scored
"""
)

HOLDOUT_RMSE = (
    _SCORED_REVIEWS
    + """,
predicted AS (SELECT stars, """
    + _DOT
    + """ AS prediction FROM scored)
SELECT count(*) FILTER (WHERE NOT isnan(prediction)) AS rows_scored,
       count(*) FILTER (WHERE isnan(prediction)) AS rows_dropped,
       sqrt(avg(power(CAST(prediction AS DOUBLE) - stars, 2)) FILTER (WHERE NOT isnan(prediction))) AS rmse
FROM predicted
"""
)

UNSCORED_REVIEWS = (
    _SCORED_REVIEWS
    + """,
reasons AS (
    SELECT CASE WHEN user_map_id IS NULL THEN 'unknown_user'
                WHEN business_map_id IS NULL THEN 'unknown_business'
                WHEN u IS NULL THEN 'no_user_factors'
                WHEN b IS NULL THEN 'no_item_factors' END AS reason,
           user_id, business_id
    FROM scored)
SELECT reason, count(*) AS "rows",
       count(DISTINCT CASE WHEN reason IN ('unknown_user', 'no_user_factors') THEN user_id ELSE business_id END) AS ids
FROM reasons
WHERE reason IS NOT NULL
GROUP BY reason
"""
)

MODEL_STALENESS_CHECK = """
WITH ru AS (SELECT DISTINCT user_id FROM reviews),
     rb AS (SELECT DISTINCT business_id FROM reviews),
     counts AS (
        SELECT (SELECT count(*) FROM ru) AS users_in_reviews,
               (SELECT count(*) FROM ru WHERE NOT EXISTS
                    (SELECT 1 FROM user_codes c WHERE c.user_id = ru.user_id)) AS unknown_users,
               (SELECT count(*) FROM user_codes c WHERE NOT EXISTS
                    (SELECT 1 FROM ru WHERE ru.user_id = c.user_id)) AS retired_users,
               (SELECT count(*) FROM rb) AS businesses_in_reviews,
               (SELECT count(*) FROM rb WHERE NOT EXISTS
                    (SELECT 1 FROM business_codes c WHERE c.business_id = rb.business_id)) AS unknown_businesses,
               (SELECT count(*) FROM business_codes c WHERE NOT EXISTS
                    (SELECT 1 FROM rb WHERE rb.business_id = c.business_id)) AS retired_businesses)
SELECT users_in_reviews, unknown_users, retired_users,
       businesses_in_reviews, unknown_businesses, retired_businesses,
       unknown_users + unknown_businesses > 0 AS stale
FROM counts
"""

MODEL_SAVE_LOAD = """
SELECT 'user' AS side, id, features FROM user_factors
UNION ALL
SELECT 'item' AS side, id, features FROM item_factors
"""

# Feed payloads: strictly valid JSON that is an object or a non-empty array of
# objects; each field kept only when its JSON type is the expected one.
_FEED_RECORDS = r"""
WITH docs AS (
    SELECT feed_id, received_at, payload, json_type(payload) AS t
    FROM review_feed
    WHERE payload IS NOT NULL AND NOT regexp_full_match(payload, '\s*') AND json_valid(payload)),
elements AS (
    SELECT feed_id, received_at, payload, 0 AS record_index, payload::JSON AS rec FROM docs WHERE t = 'OBJECT'
    UNION ALL
    SELECT feed_id, received_at, payload, i AS record_index, json_extract(payload, '$[' || i || ']') AS rec
    FROM docs, range(CAST(json_array_length(payload) AS BIGINT)) r(i)
    WHERE t = 'ARRAY'
      AND json_array_length(payload) > 0
      AND NOT list_contains(
          list_transform(CAST(json_extract(payload, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT'), false)),
records AS (
    SELECT feed_id, received_at, payload, CAST(record_index AS INTEGER) AS record_index,
           CASE WHEN json_type(rec, '$.review_id') = 'VARCHAR' THEN json_extract_string(rec, '$.review_id') END AS review_id,
           CASE WHEN json_type(rec, '$.user_id') = 'VARCHAR' THEN json_extract_string(rec, '$.user_id') END AS user_id,
           CASE WHEN json_type(rec, '$.business_id') = 'VARCHAR' THEN json_extract_string(rec, '$.business_id') END AS business_id,
           CASE WHEN json_type(rec, '$.stars') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.stars') AS DOUBLE)
                WHEN json_type(rec, '$.stars') = 'VARCHAR'
                     AND regexp_full_match(regexp_replace(json_extract_string(rec, '$.stars'), '^\s+|\s+$', '', 'g'),
                                           '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(regexp_replace(json_extract_string(rec, '$.stars'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS stars,
           CASE WHEN json_type(rec, '$.useful') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '$.useful') AS BIGINT) END AS useful,
           CASE WHEN json_type(rec, '$.funny') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '$.funny') AS BIGINT) END AS funny,
           CASE WHEN json_type(rec, '$.cool') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '$.cool') AS BIGINT) END AS cool,
           CASE WHEN json_type(rec, '$.text') = 'VARCHAR' THEN json_extract_string(rec, '$.text') END AS text,
           CASE WHEN json_type(rec, '$.date') = 'VARCHAR' THEN json_extract_string(rec, '$.date') END AS date
    FROM elements),
judged AS (
    SELECT *,
           CASE WHEN user_id IS NULL OR user_id = '' OR business_id IS NULL OR business_id = '' THEN 'missing_id'
                WHEN stars IS NULL OR stars <> floor(stars) OR stars < 1 OR stars > 5 THEN 'bad_stars' END AS reason
    FROM records)
"""

REVIEW_JSON_SCAN = (
    _FEED_RECORDS
    + """
SELECT feed_id, record_index, review_id, user_id, business_id, stars, useful, funny, cool, text, date
FROM records
"""
)

FEED_STREAM_QUARANTINE = (
    _FEED_RECORDS
    + r"""
SELECT feed_id, CAST(NULL AS INTEGER) AS record_index,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty' ELSE 'malformed' END AS reason,
       payload
FROM review_feed
WHERE feed_id NOT IN (SELECT feed_id FROM records)
UNION ALL
SELECT feed_id, record_index, reason, payload FROM judged WHERE reason IS NOT NULL
"""
)

FEED_APPEND_REVIEWS = (
    _FEED_RECORDS
    + """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM reviews
UNION ALL
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM judged WHERE reason IS NULL
"""
)

_DATED_RATINGS = (
    _FEED_RECORDS
    + """
, ratings AS (
    SELECT user_id, business_id, CAST(stars AS FLOAT) AS rating,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN date END AS date
    FROM (SELECT user_id, business_id, stars, date FROM reviews
          UNION ALL SELECT user_id, business_id, stars, date FROM judged WHERE reason IS NULL)
)
"""
)

POINT_IN_TIME_FEATURES = (
    _DATED_RATINGS
    + """
SELECT user_id, business_id, date, rating,
       count(*) OVER by_user AS user_ratings, avg(rating) OVER by_user AS user_mean,
       count(*) OVER by_business AS business_ratings, avg(rating) OVER by_business AS business_mean,
       (max({'date': date, 'rating': rating}) OVER by_pair).rating AS previous_rating
FROM ratings WHERE date IS NOT NULL
WINDOW by_user AS (PARTITION BY user_id ORDER BY date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_business AS (PARTITION BY business_id ORDER BY date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_pair AS (PARTITION BY user_id, business_id ORDER BY date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
)

CURRENT_RATINGS = (
    _DATED_RATINGS
    + """
SELECT user_id, business_id, rating, date FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY date DESC NULLS LAST, rating DESC) = 1
"""
)
