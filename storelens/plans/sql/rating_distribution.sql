-- uses: cleaned_exports
, c AS (SELECT rating, count(*) AS reviews FROM processed GROUP BY rating)
SELECT rating, reviews,
  CAST(100 AS DOUBLE) * reviews / sum(reviews) OVER () AS pct,
  repeat('⭐', CAST(floor(rating) AS INTEGER)) AS stars,
  CAST(row_number() OVER (ORDER BY rating DESC) AS INTEGER) AS position
FROM c
