-- uses: ingested_reviews
SELECT r.bank_code, r.bank_name, count(i.bank_code) AS reviews
FROM app_registry r LEFT JOIN ingested i ON i.bank_code = r.bank_code
GROUP BY r.bank_code, r.bank_name
