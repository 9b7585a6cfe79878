-- uses: cleaned_exports
SELECT bank_code,
  count(*) AS original_count,
  count(*) FILTER (WHERE fate = 'missing') AS removed_missing,
  count(*) FILTER (WHERE fate = 'empty') AS removed_empty,
  count(*) FILTER (WHERE fate = 'invalid') AS removed_invalid,
  count(*) FILTER (WHERE fate = 'kept') AS final_count,
  CAST(100 AS DOUBLE) * (count(*) - count(*) FILTER (WHERE fate = 'kept')) / count(*) AS error_rate
FROM fated GROUP BY bank_code
