-- uses: cleaned_exports
, k AS (SELECT unnest(['login', 'otp', 'transfer', 'crash', 'update', 'slow']) AS keyword),
pw AS (SELECT bank_code, rating, regexp_extract_all(lower(review_text), '\p{L}+') AS ws FROM processed),
m AS (SELECT pw.bank_code, pw.rating, k.keyword, list_contains(pw.ws, k.keyword) AS hit FROM pw CROSS JOIN k)
SELECT bank_code, keyword, count(*) FILTER (WHERE hit) AS reviews,
  CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS share,
  avg(rating) FILTER (WHERE hit) AS avg_rating
FROM m GROUP BY ALL
