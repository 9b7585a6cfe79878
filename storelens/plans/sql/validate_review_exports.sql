-- uses: cleaned_exports
, raw_tokens AS (
  SELECT r.export_file, r.line_no, r.review_id,
    (CASE WHEN r.review_id IN (SELECT tok FROM missing_tokens) THEN 1 ELSE 0 END)
    + (CASE WHEN r.review_text IN (SELECT tok FROM missing_tokens) THEN 1 ELSE 0 END)
    + (CASE WHEN r.rating IN (SELECT tok FROM missing_tokens) THEN 1 ELSE 0 END)
    + (CASE WHEN r.review_date IN (SELECT tok FROM missing_tokens) THEN 1 ELSE 0 END)
    + (CASE WHEN r.user_name IN (SELECT tok FROM missing_tokens) THEN 1 ELSE 0 END)
    + (CASE WHEN r.thumbs_up IN (SELECT tok FROM missing_tokens) THEN 1 ELSE 0 END)
    + (CASE WHEN r.reply_content IN (SELECT tok FROM missing_tokens) THEN 1 ELSE 0 END)
    + (CASE WHEN r.bank_code IN (SELECT tok FROM missing_tokens) THEN 1 ELSE 0 END)
    + (CASE WHEN r.bank_name IN (SELECT tok FROM missing_tokens) THEN 1 ELSE 0 END)
    + (CASE WHEN r.app_id IN (SELECT tok FROM missing_tokens) THEN 1 ELSE 0 END)
    + (CASE WHEN r.source IN (SELECT tok FROM missing_tokens) THEN 1 ELSE 0 END) AS token_fields
  FROM review_exports r
)
SELECT f.export_file, f.line_no, r.review_id, f.fate,
  f.rating IS NOT NULL AND f.rating_value IS NULL AS rating_unreadable,
  f.thumbs_up IS NOT NULL AND f.thumbs_value IS NULL AS thumbs_unreadable,
  f.review_date IS NOT NULL AND f.review_day IS NULL AS date_unreadable,
  CAST(r.token_fields AS INTEGER) AS token_fields
FROM fated f
JOIN (SELECT DISTINCT * FROM raw_tokens) r USING (export_file, line_no)
