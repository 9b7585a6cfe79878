-- defines: latest en/et app snapshot per registered app (app_info)
, app_objects AS (
  SELECT p.*, r.bank_code AS reg_code, r.bank_name AS reg_name
  FROM app_payloads p JOIN app_registry r USING (package_id)
  WHERE p.lang = 'en' AND p.country = 'et' AND json_valid(p.payload) AND json_type(p.payload) = 'OBJECT'
),
app_latest AS (
  SELECT * FROM app_objects
  QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY fetched_at DESC, payload DESC) = 1
),
app_info AS (
  SELECT package_id AS app_id,
    CASE WHEN json_extract(payload, '$.score') IS NULL THEN 0
         ELSE TRY_CAST(json_extract_string(payload, '$.score') AS DOUBLE) END AS score,
    CASE WHEN json_extract(payload, '$.reviews') IS NULL THEN 0
         WHEN regexp_full_match(json_extract_string(payload, '$.reviews'), '-?[0-9]+')
         THEN CAST(json_extract_string(payload, '$.reviews') AS BIGINT) END AS reviews,
    payload
  FROM app_latest
)
