-- uses: current_reviews
, c AS (
  SELECT package_id, reply_content, count(*) AS replies FROM current
  WHERE reply_content IS NOT NULL AND reply_content <> '' GROUP BY ALL
),
r AS (
  SELECT *, CAST(replies AS DOUBLE) / sum(replies) OVER (PARTITION BY package_id) AS share,
    row_number() OVER (PARTITION BY package_id ORDER BY replies DESC, reply_content COLLATE "C") AS rk
  FROM c
)
SELECT package_id, CAST(rk AS INTEGER) AS rank, reply_content, replies, share FROM r WHERE rk <= 5
