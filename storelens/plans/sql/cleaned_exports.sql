-- defines: shared CTEs for the export queries
-- Cleaning rules over review_exports, stated in DuckDB SQL as an
-- independent statement of what the cleaning returns. Defines:
--   missing_tokens : the token list
--   tokened   : exports with missing-value tokens as NULL
--   evaluated : tokened plus rating_value, clean_text and fate
--   processed : kept rows in the processed layout (plus export_file, line_no)
WITH missing_tokens AS (
  -- the 19 default missing-value spellings, matched exactly
  SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS tok
),
tokened AS (
  SELECT
    CASE WHEN review_id IN (SELECT tok FROM missing_tokens) THEN NULL ELSE review_id END AS review_id,
    CASE WHEN review_text IN (SELECT tok FROM missing_tokens) THEN NULL ELSE review_text END AS review_text,
    CASE WHEN rating IN (SELECT tok FROM missing_tokens) THEN NULL ELSE rating END AS rating,
    CASE WHEN review_date IN (SELECT tok FROM missing_tokens) THEN NULL ELSE review_date END AS review_date,
    CASE WHEN user_name IN (SELECT tok FROM missing_tokens) THEN NULL ELSE user_name END AS user_name,
    CASE WHEN thumbs_up IN (SELECT tok FROM missing_tokens) THEN NULL ELSE thumbs_up END AS thumbs_up,
    CASE WHEN reply_content IN (SELECT tok FROM missing_tokens) THEN NULL ELSE reply_content END AS reply_content,
    CASE WHEN bank_code IN (SELECT tok FROM missing_tokens) THEN NULL ELSE bank_code END AS bank_code,
    CASE WHEN bank_name IN (SELECT tok FROM missing_tokens) THEN NULL ELSE bank_name END AS bank_name,
    CASE WHEN app_id IN (SELECT tok FROM missing_tokens) THEN NULL ELSE app_id END AS app_id,
    CASE WHEN source IN (SELECT tok FROM missing_tokens) THEN NULL ELSE source END AS source,
    export_file,
    line_no
  FROM review_exports
),
evaluated AS (
  SELECT t.*,
    CASE WHEN regexp_full_match(rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(rating AS DOUBLE) END AS rating_value,
    trim(regexp_replace(review_text, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS clean_text,
    CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
         THEN TRY_CAST(substr(review_date, 1, 10) AS DATE) END AS review_day,
    CASE WHEN regexp_full_match(thumbs_up, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(CAST(thumbs_up AS DOUBLE)) AS BIGINT) END AS thumbs_value
  FROM tokened t
),
fated AS (
  SELECT e.*,
    CASE WHEN review_text IS NULL OR rating_value IS NULL OR bank_name IS NULL THEN 'missing'
         WHEN clean_text = '' THEN 'empty'
         WHEN rating_value < 1 OR rating_value > 5 THEN 'invalid'
         ELSE 'kept' END AS fate
  FROM evaluated e
),
processed AS (
  SELECT
    review_id,
    clean_text AS review_text,
    rating_value AS rating,
    review_day AS review_date,
    CAST(year(review_day) AS INTEGER) AS review_year,
    CAST(month(review_day) AS INTEGER) AS review_month,
    bank_code,
    bank_name,
    coalesce(user_name, 'Anonymous') AS user_name,
    coalesce(thumbs_value, 0) AS thumbs_up,
    CAST(length(clean_text) AS INTEGER) AS text_length,
    source,
    export_file,
    line_no
  FROM fated
  WHERE fate = 'kept'
)
