-- uses: cleaned_exports
, cells AS (
  SELECT 'rating' AS column_name, rating AS v,
         rating IS NOT NULL AND rating_value IS NULL AS failed FROM evaluated
  UNION ALL
  SELECT 'thumbs_up', thumbs_up, thumbs_up IS NOT NULL AND thumbs_value IS NULL FROM evaluated
  UNION ALL
  SELECT 'review_date', review_date, review_date IS NOT NULL AND review_day IS NULL FROM evaluated
)
SELECT column_name, count(v) AS present, count(*) FILTER (WHERE failed) AS failures,
       count(DISTINCT v) FILTER (WHERE failed) AS distinct_failures
FROM cells GROUP BY column_name
