-- uses: current_reviews
, c AS (
  SELECT package_id, CAST(date_trunc('month', review_at) AS DATE) AS month, app_version, count(*) AS reviews
  FROM current WHERE review_at IS NOT NULL GROUP BY ALL
)
SELECT package_id, month, app_version, reviews,
  CAST(reviews AS DOUBLE) / sum(reviews) OVER (PARTITION BY package_id, month) AS share
FROM c
