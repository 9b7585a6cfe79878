WITH l AS (
  SELECT package_id, CAST(landed_at AS DATE) AS landed_day,
         (epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 AS delay
  FROM review_payloads
)
SELECT package_id, landed_day, count(*) AS late_rows, max(delay) AS max_delay_hours
FROM l WHERE delay > 24 GROUP BY ALL
