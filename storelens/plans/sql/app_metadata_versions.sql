WITH s AS (
  SELECT DISTINCT package_id, fetched_at, payload, lang, country FROM app_payloads
  WHERE lang = 'en' AND country = 'et' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
f AS (
  SELECT package_id, fetched_at,
    json_extract_string(payload, '$.title') AS title,
    json_extract_string(payload, '$.installs') AS installs,
    json_extract_string(payload, '$.version') AS app_version
  FROM s
),
m AS (
  SELECT *, CASE WHEN lag(title) OVER w IS NOT DISTINCT FROM title
                  AND lag(installs) OVER w IS NOT DISTINCT FROM installs
                  AND lag(app_version) OVER w IS NOT DISTINCT FROM app_version
                  AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS new_version
  FROM f WINDOW w AS (PARTITION BY package_id ORDER BY fetched_at)
),
n AS (SELECT *, sum(new_version) OVER (PARTITION BY package_id ORDER BY fetched_at) AS ver FROM m),
v AS (
  SELECT package_id, ver, title, installs, app_version, min(fetched_at) AS valid_from, count(*) AS snapshots
  FROM n GROUP BY ALL
)
SELECT package_id, valid_from, lead(valid_from) OVER (PARTITION BY package_id ORDER BY ver) AS valid_to,
       title, installs, app_version, snapshots
FROM v
