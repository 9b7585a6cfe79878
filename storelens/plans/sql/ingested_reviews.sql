-- defines: shared CTEs for the ingest queries
-- ingested : newest 400 reviews per registered app in locale en/et, with review_time
WITH objects AS (
  SELECT p.*, r.bank_code, r.bank_name
  FROM review_payloads p JOIN app_registry r USING (package_id)
  WHERE p.lang = 'en' AND p.country = 'et'
    AND json_valid(p.payload) AND json_type(p.payload) = 'OBJECT'
),
flat AS (
  SELECT package_id, fetched_at, landed_at, bank_code, bank_name,
    nullif(json_extract_string(payload, '$.reviewId'), '') AS rid,
    CASE WHEN json_extract(payload, '$.reviewId') IS NULL THEN ''
         ELSE json_extract_string(payload, '$.reviewId') END AS review_id,
    CASE WHEN json_extract(payload, '$.content') IS NULL THEN ''
         ELSE json_extract_string(payload, '$.content') END AS review_text,
    CASE WHEN json_extract(payload, '$.score') IS NULL THEN 0
         ELSE TRY_CAST(json_extract_string(payload, '$.score') AS DOUBLE) END AS rating,
    CASE WHEN json_extract(payload, '$.at') IS NULL THEN strftime(fetched_at, '%Y-%m-%d %H:%M:%S')
         ELSE json_extract_string(payload, '$.at') END AS review_date,
    CASE WHEN json_extract(payload, '$.userName') IS NULL THEN 'Anonymous'
         ELSE json_extract_string(payload, '$.userName') END AS user_name,
    CASE WHEN json_extract(payload, '$.thumbsUpCount') IS NULL THEN 0
         ELSE TRY_CAST(json_extract_string(payload, '$.thumbsUpCount') AS BIGINT) END AS thumbs_up,
    json_extract_string(payload, '$.replyContent') AS reply_content,
    CASE WHEN json_extract(payload, '$.reviewCreatedVersion') IS NULL THEN 'N/A'
         ELSE json_extract_string(payload, '$.reviewCreatedVersion') END AS app_id,
    'Google Play' AS source,
    CASE WHEN json_extract(payload, '$.at') IS NULL THEN fetched_at
         WHEN regexp_full_match(json_extract_string(payload, '$.at'),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(json_extract_string(payload, '$.at'), 'T', ' ') AS TIMESTAMP) END AS review_time
  FROM objects
),
dedup AS (
  SELECT * FROM flat
  QUALIFY rid IS NULL
       OR row_number() OVER (PARTITION BY package_id, rid ORDER BY fetched_at DESC, landed_at DESC) = 1
),
ingested AS (
  SELECT * FROM dedup
  QUALIFY row_number() OVER (PARTITION BY package_id
                             ORDER BY review_time DESC NULLS LAST, review_id ASC NULLS FIRST) <= 400
)
