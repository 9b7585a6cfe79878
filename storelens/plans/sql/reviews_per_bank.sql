-- uses: cleaned_exports
, c AS (SELECT bank_name, count(*) AS reviews FROM processed GROUP BY bank_name)
SELECT bank_name, reviews,
  CAST(row_number() OVER (ORDER BY reviews DESC, bank_name COLLATE "C" ASC) AS INTEGER) AS position
FROM c
