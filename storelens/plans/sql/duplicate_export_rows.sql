SELECT export_file, line_no, review_id, count(*) AS copies FROM review_exports
GROUP BY ALL HAVING count(*) >= 2
