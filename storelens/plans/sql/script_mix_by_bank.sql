-- uses: cleaned_exports
, s AS (SELECT bank_code, regexp_matches(review_text, '[\x{1200}-\x{137F}]') AS eth,
               regexp_matches(review_text, '[A-Za-z]') AS lat FROM processed)
SELECT bank_code, count(*) AS reviews,
  count(*) FILTER (WHERE eth AND NOT lat) AS ethiopic_only,
  count(*) FILTER (WHERE lat AND NOT eth) AS latin_only,
  count(*) FILTER (WHERE eth AND lat) AS both,
  count(*) FILTER (WHERE NOT eth AND NOT lat) AS neither
FROM s GROUP BY bank_code
