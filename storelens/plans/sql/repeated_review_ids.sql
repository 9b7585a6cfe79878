-- uses: cleaned_exports
, rec AS (SELECT DISTINCT * FROM evaluated WHERE review_id IS NOT NULL)
SELECT review_id, count(*) AS records, count(DISTINCT export_file) AS files,
  min(thumbs_value) AS thumbs_min, max(thumbs_value) AS thumbs_max,
  count(DISTINCT review_text) AS text_variants
FROM rec GROUP BY review_id HAVING count(*) >= 2
