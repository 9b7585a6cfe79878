-- uses: current_reviews
, snap AS (
  SELECT package_id, payload FROM app_payloads
  WHERE lang = 'en' AND country = 'et' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY fetched_at DESC, payload DESC) = 1
),
hist AS (
  SELECT package_id, TRY_CAST(json_extract(payload, '$.histogram') AS BIGINT[]) AS h FROM snap
),
five AS (
  SELECT package_id, CASE WHEN len(h) = 5 AND list_count(h) = 5 THEN h END AS h FROM hist
),
grid AS (
  SELECT r.package_id, s.stars, f.h FROM app_registry r
  CROSS JOIN (SELECT unnest(range(1, 6)) AS stars) s
  LEFT JOIN five f USING (package_id)
),
col AS (
  SELECT package_id, CAST(rating AS BIGINT) AS stars, count(*) AS n FROM current
  WHERE rating IN (1, 2, 3, 4, 5) GROUP BY ALL
)
SELECT g.package_id, CAST(g.stars AS INTEGER) AS stars, g.h[g.stars] AS store_count,
  CASE WHEN list_sum(g.h) <> 0 THEN g.h[g.stars] / list_sum(g.h) END AS store_share,
  coalesce(c.n, 0) AS collected_count,
  coalesce(c.n, 0) / sum(c.n) OVER (PARTITION BY g.package_id) AS collected_share
FROM grid g LEFT JOIN col c ON c.package_id = g.package_id AND c.stars = g.stars
