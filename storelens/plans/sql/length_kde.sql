-- uses: cleaned_exports
, rows AS (SELECT bank_code, CAST(text_length AS DOUBLE) AS x FROM processed WHERE bank_code IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM rows),
p AS (
  SELECT bank_code, stddev_samp(x) * pow(CAST(count(*) AS DOUBLE), -0.2) AS h
  FROM rows GROUP BY bank_code HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
grid AS (SELECT CAST(unnest(range(200)) AS BIGINT) AS point)
SELECT p.bank_code, CAST(g.point AS INTEGER) AS point,
  b.lo + g.point * (b.hi - b.lo) / 199 AS x,
  (b.hi - b.lo) / 50 * sum(exp(-0.5 * pow((b.lo + g.point * (b.hi - b.lo) / 199 - r.x) / p.h, 2))
                           / (p.h * sqrt(2 * pi()))) AS density
FROM p JOIN rows r USING (bank_code) CROSS JOIN grid g CROSS JOIN b
GROUP BY p.bank_code, g.point, b.lo, b.hi
