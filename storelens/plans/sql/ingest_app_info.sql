WITH objects AS (
  SELECT p.*, r.bank_code, r.bank_name
  FROM app_payloads p JOIN app_registry r USING (package_id)
  WHERE p.lang = 'en' AND p.country = 'et'
    AND json_valid(p.payload) AND json_type(p.payload) = 'OBJECT'
),
latest AS (
  SELECT * FROM objects
  QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY fetched_at DESC, payload DESC) = 1
)
SELECT package_id AS app_id,
  CASE WHEN json_extract(payload, '$.title') IS NULL THEN 'N/A'
       ELSE json_extract_string(payload, '$.title') END AS title,
  CASE WHEN json_extract(payload, '$.score') IS NULL THEN 0
       ELSE TRY_CAST(json_extract_string(payload, '$.score') AS DOUBLE) END AS score,
  CASE WHEN json_extract(payload, '$.ratings') IS NULL THEN 0
       WHEN regexp_full_match(json_extract_string(payload, '$.ratings'), '-?[0-9]+')
       THEN CAST(json_extract_string(payload, '$.ratings') AS BIGINT) END AS ratings,
  CASE WHEN json_extract(payload, '$.reviews') IS NULL THEN 0
       WHEN regexp_full_match(json_extract_string(payload, '$.reviews'), '-?[0-9]+')
       THEN CAST(json_extract_string(payload, '$.reviews') AS BIGINT) END AS reviews,
  CASE WHEN json_extract(payload, '$.installs') IS NULL THEN 'N/A'
       ELSE json_extract_string(payload, '$.installs') END AS installs,
  bank_code, bank_name
FROM latest
