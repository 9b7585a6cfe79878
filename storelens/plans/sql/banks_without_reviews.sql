-- uses: ingested_reviews
SELECT bank_code, package_id, bank_name FROM app_registry r
WHERE NOT EXISTS (SELECT 1 FROM ingested i WHERE i.bank_code = r.bank_code)
