-- uses: cleaned_exports
, c AS (SELECT bank_code, rating, count(*) AS reviews FROM processed
        WHERE bank_code IS NOT NULL GROUP BY bank_code, rating)
SELECT bank_code, rating, reviews,
  CAST(reviews AS DOUBLE) / sum(reviews) OVER (PARTITION BY bank_code) AS share
FROM c
