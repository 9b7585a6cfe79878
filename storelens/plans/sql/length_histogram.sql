-- uses: cleaned_exports
, rows AS (SELECT bank_code, text_length AS x FROM processed WHERE bank_code IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM rows),
binned AS (
  SELECT bank_code,
    CASE WHEN hi = lo THEN 25 ELSE least(49, ((x - lo) * 50) // (hi - lo)) END AS bin
  FROM rows, b
),
counts AS (SELECT bank_code, bin, count(*) AS reviews FROM binned GROUP BY ALL),
grid AS (SELECT DISTINCT bank_code, CAST(unnest(range(50)) AS BIGINT) AS bin FROM rows)
SELECT g.bank_code, CAST(g.bin AS INTEGER) AS bin,
  CASE WHEN hi = lo THEN lo - 0.5 + g.bin / 50.0 ELSE lo + g.bin * CAST(hi - lo AS DOUBLE) / 50 END AS bin_lo,
  CASE WHEN hi = lo THEN lo - 0.5 + (g.bin + 1) / 50.0 ELSE lo + (g.bin + 1) * CAST(hi - lo AS DOUBLE) / 50 END AS bin_hi,
  coalesce(c.reviews, 0) AS reviews
FROM grid g CROSS JOIN b LEFT JOIN counts c ON c.bank_code = g.bank_code AND c.bin = g.bin
