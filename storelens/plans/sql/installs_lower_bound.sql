WITH o AS (
  SELECT json_extract_string(payload, '$.installs') AS installs FROM app_payloads
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT installs, count(*) AS snapshots,
  CASE WHEN regexp_full_match(installs, '[0-9]{1,3}(,[0-9]{3})*\+|[0-9]+\+')
       THEN TRY_CAST(replace(replace(installs, ',', ''), '+', '') AS BIGINT) END AS lower_bound
FROM o WHERE installs IS NOT NULL GROUP BY installs
