-- uses: ingested_reviews
SELECT CAST(row_number() OVER (ORDER BY bank_code ASC NULLS LAST, review_time DESC NULLS LAST,
                               review_id ASC NULLS FIRST) AS INTEGER) AS position,
  review_id, bank_code, rating, review_date, review_text
FROM ingested
ORDER BY position LIMIT 5
