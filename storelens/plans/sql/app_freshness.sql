-- uses: payload_objects
, a AS (
  SELECT package_id, max(fetched_at) AS last_fetched_at,
    max(CASE WHEN is_obj THEN
          CASE WHEN regexp_full_match(json_extract_string(payload, '$.at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN TRY_CAST(replace(json_extract_string(payload, '$.at'), 'T', ' ') AS TIMESTAMP) END END) AS latest_review_at
  FROM po GROUP BY package_id
)
SELECT r.bank_code, r.package_id, a.last_fetched_at, a.latest_review_at,
       (epoch_us(a.last_fetched_at) - epoch_us(a.latest_review_at)) / 3600000000.0 AS lag_hours
FROM app_registry r LEFT JOIN a USING (package_id)
