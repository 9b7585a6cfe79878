-- uses: ingested_reviews
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bank_code
                               ORDER BY review_time DESC NULLS LAST, review_id ASC NULLS FIRST) AS rk
  FROM ingested
)
SELECT bank_code, CAST(rk AS INTEGER) AS rank, review_id,
  CASE WHEN rating IS NULL THEN NULL ELSE repeat('⭐', greatest(CAST(floor(rating) AS INTEGER), 0)) END AS stars,
  substr(review_text, 1, 200) || '...' AS preview,
  review_date
FROM ranked WHERE rk <= 3
