-- uses: cleaned_exports
, w AS (SELECT bank_code, unnest(regexp_extract_all(lower(review_text), '\p{L}+')) AS word FROM processed),
c AS (SELECT bank_code, word, count(*) AS occurrences FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY bank_code ORDER BY occurrences DESC, word COLLATE "C") AS rk FROM c)
SELECT bank_code, CAST(rk AS INTEGER) AS rank, word, occurrences FROM r WHERE rk <= 20
