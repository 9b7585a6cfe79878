-- uses: cleaned_exports
, pairs AS (SELECT bank_code, bank_name, count(*) AS rows FROM tokened GROUP BY ALL)
SELECT p.bank_code, p.bank_name, p.rows,
  CASE WHEN p.bank_code IS NULL OR p.bank_code NOT IN (SELECT bank_code FROM app_registry)
       THEN 'unknown_code' ELSE 'name_mismatch' END AS issue
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM app_registry r WHERE r.bank_code = p.bank_code AND r.bank_name = p.bank_name)
