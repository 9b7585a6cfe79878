WITH rv AS (SELECT package_id, count(*) AS n, min(fetched_at) AS lo, max(fetched_at) AS hi FROM review_payloads GROUP BY 1),
ap AS (SELECT package_id, count(*) AS n, min(fetched_at) AS lo, max(fetched_at) AS hi FROM app_payloads GROUP BY 1)
SELECT coalesce(rv.package_id, ap.package_id) AS package_id,
  coalesce(rv.n, 0) AS review_rows, coalesce(ap.n, 0) AS app_rows,
  least(rv.lo, ap.lo) AS first_fetched_at, greatest(rv.hi, ap.hi) AS last_fetched_at
FROM rv FULL JOIN ap USING (package_id)
WHERE coalesce(rv.package_id, ap.package_id) NOT IN (SELECT package_id FROM app_registry)
