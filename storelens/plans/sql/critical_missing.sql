-- uses: cleaned_exports
, u AS (
  SELECT 'review_text' AS column_name, count(*) FILTER (WHERE review_text IS NULL) AS null_count FROM evaluated
  UNION ALL SELECT 'rating', count(*) FILTER (WHERE rating_value IS NULL) FROM evaluated
  UNION ALL SELECT 'bank_name', count(*) FILTER (WHERE bank_name IS NULL) FROM evaluated
)
SELECT column_name, null_count FROM u WHERE null_count > 0
