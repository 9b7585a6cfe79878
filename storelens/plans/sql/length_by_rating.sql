-- uses: cleaned_exports
SELECT rating, count(*) AS reviews, avg(text_length) AS length_mean,
  CAST(median(text_length) AS DOUBLE) AS length_median,
  min(text_length) AS length_min, max(text_length) AS length_max
FROM processed GROUP BY rating
