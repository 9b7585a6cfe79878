-- uses: cleaned_exports
, d AS (SELECT DISTINCT bank_code, review_date AS day FROM processed
        WHERE bank_code IS NOT NULL AND review_date IS NOT NULL)
SELECT d.bank_code, d.day, count(*) AS window_reviews, avg(p.rating) AS avg_rating_30d
FROM d JOIN processed p ON p.bank_code = d.bank_code
  AND p.review_date BETWEEN d.day - INTERVAL 29 DAY AND d.day
GROUP BY ALL
