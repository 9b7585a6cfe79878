SELECT package_id, count(*) AS runs,
  count(*) FILTER (WHERE status = 'ok') AS ok_runs,
  count(*) FILTER (WHERE status = 'failed') AS failed_runs,
  count(*) FILTER (WHERE status = 'stopped') AS stopped_runs,
  count(*) FILTER (WHERE attempts > 1) AS retried_runs,
  CAST(sum(attempts) AS BIGINT) AS total_attempts,
  CAST(count(*) FILTER (WHERE status = 'failed') AS DOUBLE) / count(*) AS failure_share
FROM fetch_runs GROUP BY package_id
