WITH r AS (SELECT run_id, package_id, lower(lang) AS lang, lower(country) AS country, started_at FROM fetch_runs)
SELECT run_id, package_id, lang, country, started_at,
  lag(run_id) OVER w AS prev_run_id,
  (epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 3600000000.0 AS gap_hours
FROM r WINDOW w AS (PARTITION BY package_id, lang, country ORDER BY started_at, run_id)
