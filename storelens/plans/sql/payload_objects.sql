-- defines: review payload rows with an object flag and review key
WITH po AS (
  SELECT p.*, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_obj,
    CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT'
         THEN nullif(json_extract_string(payload, '$.reviewId'), '') END END AS rid,
    CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS obj_payload
  FROM review_payloads p
)
