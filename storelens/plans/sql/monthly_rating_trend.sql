-- uses: cleaned_exports
SELECT bank_code, review_year, review_month, count(*) AS reviews, avg(rating) AS avg_rating,
  CAST(count(*) FILTER (WHERE rating <= 2) AS DOUBLE) / count(*) AS low_share
FROM processed WHERE bank_code IS NOT NULL AND review_date IS NOT NULL GROUP BY ALL
