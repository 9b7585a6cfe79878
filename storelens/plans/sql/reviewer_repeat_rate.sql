-- uses: cleaned_exports
, u AS (SELECT bank_code, user_name, count(DISTINCT review_id) + max(CASE WHEN review_id IS NULL THEN 1 ELSE 0 END) AS n FROM processed WHERE user_name <> 'Anonymous' GROUP BY ALL)
SELECT bank_code, count(*) AS reviewers, count(*) FILTER (WHERE n > 1) AS repeat_reviewers,
  CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) / count(*) AS repeat_share
FROM u GROUP BY bank_code
