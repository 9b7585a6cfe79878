-- uses: cleaned_exports
SELECT 'after_missing' AS stage, count(*) AS rows, min(review_day) AS date_min, max(review_day) AS date_max
FROM fated WHERE fate <> 'missing'
UNION ALL
SELECT 'final', count(*), min(review_day), max(review_day) FROM fated WHERE fate = 'kept'
