-- uses: cleaned_exports
, rated AS (
  SELECT row_number() OVER () AS id, bank_code, rating <= 2 AS low, regexp_extract_all(lower(review_text), '\p{L}+') AS w
  FROM processed WHERE rating <= 2 OR rating >= 4
),
phrases AS (
  SELECT DISTINCT id, bank_code, low, unnest(list_concat(w, list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])))
    AS phrase
  FROM rated
),
totals AS (SELECT bank_code, count(*) FILTER (WHERE low) AS l, count(*) FILTER (WHERE NOT low) AS h FROM rated GROUP BY ALL),
c AS (
  SELECT p.bank_code, phrase, l, h, count(*) FILTER (WHERE low) AS a, count(*) FILTER (WHERE NOT low) AS b
  FROM phrases p JOIN totals t ON p.bank_code IS NOT DISTINCT FROM t.bank_code GROUP BY ALL
),
cells AS (
  SELECT *, [a, b, l - a, h - b] AS o,
         [(a + b) * l / (l + h), (a + b) * h / (l + h), (l + h - a - b) * l / (l + h), (l + h - a - b) * h / (l + h)] AS e
  FROM c
),
g AS (
  SELECT *, 2 * list_sum(list_transform([1, 2, 3, 4], lambda i: CASE WHEN o[i] = 0 THEN 0 ELSE o[i] * ln(o[i] / e[i]) END))
    AS score
  FROM cells
)
SELECT bank_code, phrase, CASE WHEN a / l > b / h THEN 'low' ELSE 'high' END AS typical_of, a AS low_reviews,
       b AS high_reviews, score
FROM g WHERE score >= 10.83
