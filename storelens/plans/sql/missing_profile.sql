-- uses: cleaned_exports
, u AS (
  UNPIVOT (SELECT
      count(*) FILTER (WHERE review_id IS NULL) AS review_id,
      count(*) FILTER (WHERE review_text IS NULL) AS review_text,
      count(*) FILTER (WHERE rating IS NULL) AS rating,
      count(*) FILTER (WHERE review_date IS NULL) AS review_date,
      count(*) FILTER (WHERE user_name IS NULL) AS user_name,
      count(*) FILTER (WHERE thumbs_up IS NULL) AS thumbs_up,
      count(*) FILTER (WHERE reply_content IS NULL) AS reply_content,
      count(*) FILTER (WHERE bank_code IS NULL) AS bank_code,
      count(*) FILTER (WHERE bank_name IS NULL) AS bank_name,
      count(*) FILTER (WHERE app_id IS NULL) AS app_id,
      count(*) FILTER (WHERE source IS NULL) AS source,
      count(*) FILTER (WHERE export_file IS NULL) AS export_file,
      count(*) FILTER (WHERE line_no IS NULL) AS line_no
    FROM tokened)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name, null_count,
  CAST(100 AS DOUBLE) * null_count / nullif((SELECT count(*) FROM tokened), 0) AS null_pct
FROM u
