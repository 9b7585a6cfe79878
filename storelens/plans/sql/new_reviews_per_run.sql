-- uses: payload_objects
, c AS (
  SELECT package_id, run_id, fetched_at, json_extract_string(obj_payload, '$.reviewId') AS rid
  FROM po
  WHERE obj_payload IS NOT NULL
    AND json_type(obj_payload, '$.reviewId') = 'VARCHAR'
    AND NOT regexp_full_match(json_extract_string(obj_payload, '$.reviewId'),
        '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
),
seen AS (SELECT run_id, count(*) AS seen FROM (SELECT DISTINCT run_id, package_id, rid FROM c) GROUP BY run_id),
first AS (
  SELECT first_run AS run_id, count(*) AS first_seen FROM (
    SELECT package_id, rid, arg_min(run_id, (fetched_at, run_id)) AS first_run FROM c GROUP BY ALL
  ) GROUP BY first_run
)
SELECT r.run_id, r.package_id, coalesce(s.seen, 0) AS seen, coalesce(f.first_seen, 0) AS first_seen,
       coalesce(s.seen, 0) - coalesce(f.first_seen, 0) AS refetched
FROM fetch_runs r LEFT JOIN seen s USING (run_id) LEFT JOIN first f USING (run_id)
