-- uses: cleaned_exports
SELECT bank_code, review_text, count(*) AS rows, count(DISTINCT review_id) AS distinct_ids
FROM processed GROUP BY ALL HAVING count(DISTINCT review_id) >= 2
