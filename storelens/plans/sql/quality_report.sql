-- uses: cleaned_exports
, c AS (
  SELECT
    count(*) AS o,
    count(*) FILTER (WHERE fate = 'missing') AS m,
    count(*) FILTER (WHERE fate = 'empty') AS e,
    count(*) FILTER (WHERE fate = 'invalid') AS i,
    count(*) FILTER (WHERE fate = 'kept') AS k,
    min(review_day) FILTER (WHERE fate = 'kept') AS date_min,
    max(review_day) FILTER (WHERE fate = 'kept') AS date_max,
    avg(length(clean_text)) FILTER (WHERE fate = 'kept') AS length_mean,
    median(length(clean_text)) FILTER (WHERE fate = 'kept') AS length_median,
    min(length(clean_text)) FILTER (WHERE fate = 'kept') AS length_min,
    max(length(clean_text)) FILTER (WHERE fate = 'kept') AS length_max
  FROM fated
)
SELECT o AS original_count, m AS rows_removed_missing, o - m AS count_after_missing,
  e AS empty_reviews_removed, o - m - e AS count_after_cleaning,
  i AS invalid_ratings_removed, k AS final_count,
  CAST(100 AS DOUBLE) * k / nullif(o, 0) AS retention_rate,
  CAST(100 AS DOUBLE) - CAST(100 AS DOUBLE) * k / nullif(o, 0) AS error_rate,
  CASE WHEN o = 0 THEN NULL
       WHEN 100 * (o - k) < 5 * o THEN 'EXCELLENT'
       WHEN 100 * (o - k) < 10 * o THEN 'GOOD'
       ELSE 'NEEDS ATTENTION' END AS quality_grade,
  date_min, date_max,
  CAST(length_mean AS DOUBLE) AS length_mean, CAST(length_median AS DOUBLE) AS length_median,
  CAST(length_min AS INTEGER) AS length_min, CAST(length_max AS INTEGER) AS length_max
FROM c
