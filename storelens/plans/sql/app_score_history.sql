WITH o AS (
  SELECT package_id, CAST(fetched_at AS DATE) AS fetch_day, fetched_at, payload FROM app_payloads
  WHERE lang = 'en' AND country = 'et' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
h AS (
  SELECT package_id, fetch_day, count(*) AS snapshots, arg_max(payload, fetched_at) AS payload
  FROM o GROUP BY ALL
)
SELECT package_id, fetch_day, snapshots,
  TRY_CAST(json_extract_string(payload, '$.score') AS DOUBLE) AS score,
  CASE WHEN regexp_full_match(json_extract_string(payload, '$.ratings'), '-?[0-9]+')
       THEN CAST(json_extract_string(payload, '$.ratings') AS BIGINT) END AS ratings,
  CASE WHEN regexp_full_match(json_extract_string(payload, '$.reviews'), '-?[0-9]+')
       THEN CAST(json_extract_string(payload, '$.reviews') AS BIGINT) END AS reviews
FROM h
