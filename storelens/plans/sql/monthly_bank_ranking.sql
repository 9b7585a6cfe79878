-- uses: cleaned_exports
, m AS (SELECT review_year, review_month, bank_code, count(*) AS reviews, sum(rating) AS total
        FROM processed WHERE bank_code IS NOT NULL AND review_date IS NOT NULL GROUP BY ALL)
SELECT a.review_year, a.review_month, a.bank_code, a.reviews, a.total / a.reviews AS avg_rating,
  CAST(1 + (SELECT count(*) FROM m b WHERE b.review_year = a.review_year AND b.review_month = a.review_month
            AND b.total * a.reviews > a.total * b.reviews) AS INTEGER) AS rank
FROM m a
