-- uses: cleaned_exports
, cells AS (
  UNPIVOT (SELECT review_id, review_text, rating, review_date, user_name, thumbs_up,
                  reply_content, bank_code, bank_name, app_id, source FROM review_exports)
  ON COLUMNS(*) INTO NAME column_name VALUE token
)
SELECT column_name, token, count(*) AS fields
FROM cells WHERE token IN (SELECT tok FROM missing_tokens)
GROUP BY column_name, token
