-- uses: cleaned_exports
SELECT bank_code, count(*) AS reviews FROM processed WHERE bank_code IS NOT NULL GROUP BY bank_code
