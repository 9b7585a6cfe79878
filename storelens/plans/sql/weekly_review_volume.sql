-- uses: cleaned_exports
SELECT bank_code, CAST(date_trunc('week', review_date) AS DATE) AS week_start, count(*) AS reviews,
  avg(rating) AS avg_rating
FROM processed WHERE bank_code IS NOT NULL AND review_date IS NOT NULL GROUP BY ALL
